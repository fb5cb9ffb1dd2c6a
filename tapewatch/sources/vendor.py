"""Read price histories exported by market data vendors: ``Date`` or ``Datetime``, ``Open``, ..., ``Volume``."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.numbers import finite
from tapewatch.functions.times import parse_time
from tapewatch.schemas import PRICE_COLUMNS
from tapewatch.sources.tables import read_whole_files

_TIME_COLUMN_NAMES = ("ts", "datetime", "date")
_DATE_ONLY = r"^\d{4}-\d\d-\d\d\z"


def read_exports(
    spark: SparkSession, path: str, ticker: str, bar_interval: str
) -> DataFrame:
    """Read one ticker's CSV files, unparsed, into the ``vendor_exports`` schema."""
    files = (
        read_whole_files(spark, path)
        .drop("path")
        .toDF("export_id", "exported_at", "body")
    )
    return files.withColumns(
        {"ticker": F.lit(ticker), "bar_interval": F.lit(bar_interval)}
    )


def read_vendor_csv(
    spark: SparkSession, path: str, ticker: str | None = None
) -> DataFrame:
    """Read CSV exports that share the same header into a DataFrame of bars."""
    return normalize_bars(
        spark.read.options(header=True, enforceSchema=False).csv(path), ticker
    )


def normalize_bars(
    export_df: DataFrame, ticker: str | None = None, fetched_at: datetime | None = None
) -> DataFrame:
    """Normalize a vendor export to ``schemas.BAR_SCHEMA``.

    Column names are matched case-insensitively, and extra columns are dropped. A single-ticker export is tagged with
    ``ticker``. An unparseable number or timestamp fails the job, because an incorrect bar is worse than a late one.
    """
    export_df = export_df.toDF(*(name.lower() for name in export_df.columns))
    time_col_name = next(
        (name for name in _TIME_COLUMN_NAMES if name in export_df.columns), None
    )
    required_cols = {"close", "volume"} if ticker else {"ticker", "close", "volume"}
    if time_col_name is None or not required_cols <= set(export_df.columns):
        raise ValueError(
            f"An export needs a time and the columns {sorted(required_cols)}, but has {export_df.columns}"
        )

    def parse_number(name: str) -> Column:
        raw_col = (
            F.col(name) if name in export_df.columns else F.lit(None).cast("double")
        )
        return finite(_raise_on_failed_cast(raw_col, raw_col.try_cast("double"), name))

    time_col = F.col(time_col_name)
    if dict(export_df.dtypes)[time_col_name] != "timestamp":
        time_str = time_col.cast("string")
        at_midnight = F.when(
            time_str.rlike(_DATE_ONLY), F.concat(time_str, F.lit(" 00:00:00"))
        )
        time_col = _raise_on_failed_cast(
            time_str, parse_time(F.coalesce(at_midnight, time_str)), time_col_name
        )
    return export_df.select(
        (F.lit(ticker) if ticker else F.col("ticker")).alias("ticker"),
        time_col.alias("ts"),
        *(parse_number(name).alias(name) for name in PRICE_COLUMNS),
        parse_number("volume").cast("long").alias("volume"),
        F.lit(fetched_at or datetime.now(UTC)).alias("fetched_at"),
    )


def _raise_on_failed_cast(raw_col: Column, cast_col: Column, name: str) -> Column:
    error = F.raise_error(
        F.format_string(f"Unreadable {name}: %s", raw_col.cast("string"))
    )
    return F.when(raw_col.isNotNull() & cast_col.isNull(), error).otherwise(cast_col)
