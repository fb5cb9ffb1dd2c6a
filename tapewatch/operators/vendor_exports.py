"""Parse vendor CSV exports of bar history, isolating errors to the malformed file or line.

Column order varies between files, so each file is parsed in Spark SQL using its own header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.numbers import finite
from tapewatch.functions.times import parse_time
from tapewatch.operators.strict_json import with_non_inlined_column
from tapewatch.schemas import OHLCV_COLUMNS, PRICE_COLUMNS

EXCHANGE_ZONE = "America/New_York"
EXPORT_COLUMNS = ("export_id", "exported_at", "ticker", "bar_interval")

_FIELD = r'("(?:[^"]|"")*+"|[^,]*+),'
_JSON_NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
_DATE_ONLY = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def parse_exports(exports_df: DataFrame) -> DataFrame:
    """Return one row per data line, with ``line_no``, ``ts`` and OHLCV values, or one row per rejected export.

    Rejected records have a ``reason`` and keep their raw ``text``. An export is rejected with ``no_ticker``, or with
    ``no_header`` unless its header has Date or Datetime, Open, High, Low, Close and Volume. A line is rejected with
    ``wrong_field_count`` or ``bad_time``. Invalid numbers become null without rejecting the line. Empty lines are
    skipped and not counted.
    """
    body = F.col("body")
    lines = F.array_remove(F.split(F.regexp_replace(body, "^\ufeff", ""), "\r?\n"), "")
    files_df = with_non_inlined_column(exports_df, "lines", lines)
    files_df = with_non_inlined_column(
        files_df,
        "layout",
        F.transform(F.array(_split_csv_line(F.get("lines", 0))), _parse_header_layout)[
            0
        ],
    )
    has_missing_column = (
        F.least(*(F.col("layout")[name] for name in ("ts", *OHLCV_COLUMNS))) < 0
    )
    file_error = F.when(F.coalesce("ticker", F.lit("")) == "", "no_ticker").when(
        has_missing_column, "no_header"
    )

    raw_records = F.when(
        file_error.isNull(), F.slice("lines", 2, F.size("lines"))
    ).otherwise(F.array(body))
    lines_df = files_df.select(
        *EXPORT_COLUMNS,
        "layout",
        file_error.alias("fault"),
        F.posexplode(raw_records).alias("place", "text"),
    )
    lines_df = with_non_inlined_column(
        lines_df,
        "fields",
        F.when(F.col("fault").isNull(), _split_csv_line(F.col("text"))),
    )
    lines_df = with_non_inlined_column(lines_df, "ts", _time(_get_field("ts")))
    line_error = F.when(F.size("fields") != F.col("layout.width"), "wrong_field_count")
    reason = F.coalesce("fault", line_error.when(F.col("ts").isNull(), "bad_time"))
    return lines_df.select(
        *EXPORT_COLUMNS,
        F.when(F.col("fault").isNull(), F.col("place") + 2).alias("line_no"),
        "ts",
        *(_parse_double(_get_field(name)).alias(name) for name in PRICE_COLUMNS),
        _parse_long(_get_field("volume")).alias("volume"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("text")).alias("text"),
    )


def deduplicate_export_bars(parsed_df: DataFrame) -> DataFrame:
    """Keep the latest valid line per interval, ticker and timestamp, by export time, export ID and line number."""
    values = F.struct(
        *OHLCV_COLUMNS, F.col("exported_at").alias("fetched_at"), "export_id"
    )
    latest = F.max_by(values, F.struct("exported_at", "export_id", "line_no")).alias(
        "winner"
    )
    bars_df = (
        parsed_df.filter("reason IS NULL")
        .groupBy("bar_interval", "ticker", "ts")
        .agg(latest)
    )
    return bars_df.select("*", "winner.*").drop("winner")


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines and exports. Rejected exports have a null line number."""
    return parsed_df.filter("reason IS NOT NULL").select(
        *EXPORT_COLUMNS, "line_no", "text", "reason"
    )


def _split_csv_line(line: Column) -> Column:
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)
    unquoted = F.transform(
        fields, lambda field: F.regexp_replace(field, r'(?s)^"(.*)"\z', "$1")
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def _parse_header_layout(names: Column) -> Column:
    """Return the header's field count and the index of each required column (-1 if missing)."""

    def index_of(name: str) -> Column:
        return (F.zeroifnull(F.array_position(names, name)) - 1).cast("int")

    ts_index = F.greatest(index_of("Date"), index_of("Datetime")).alias("ts")
    return F.struct(
        F.size(names).alias("width"),
        ts_index,
        *(index_of(name.title()).alias(name) for name in OHLCV_COLUMNS),
    )


def _get_field(name: str) -> Column:
    return F.get("fields", F.col("layout")[name])


def _time(text: Column) -> Column:
    midnight = F.concat(text, F.lit(f" 00:00:00 {EXCHANGE_ZONE}")).try_cast("timestamp")
    return F.when(text.rlike(_DATE_ONLY), midnight).otherwise(parse_time(text))


def _parse_double(text: Column) -> Column:
    return F.when(text.rlike(_JSON_NUMBER), finite(text.try_cast("double")))


def _parse_long(text: Column) -> Column:
    """Parse a long, truncating towards zero. Casts via decimal because a double would lose precision."""
    magnitude = F.abs(_parse_double(text))
    digits = F.when(text.rlike("[eE]"), text).otherwise(F.substring_index(text, ".", 1))
    return F.when(magnitude < 0.5, 0).when(
        magnitude < 1e19, digits.try_cast("DECIMAL(38, 18)").try_cast("long")
    )
