"""Encoding, decoding and windowed statistics for quote messages. All support batch and streaming input."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.numbers import finite, sample_stddev
from tapewatch.functions.text import plain_decimal
from tapewatch.functions.times import (
    MINUTE,
    floor_time,
    iso_text,
    to_micros,
    parse_time,
)
from tapewatch.operators.strict_json import (
    with_non_inlined_column,
    string_value,
    with_parsed_json,
)
from tapewatch.schemas import PRICE_COLUMNS, QUOTE_SCHEMA

PRICE_PLACES = 4
STATS_WINDOW = 5 * MINUTE
WATERMARK_DELAY = 2 * MINUTE

QUOTE_FIELDS = ("ticker", "timestamp", *PRICE_COLUMNS, "volume")

# Parse the ticker as a variant so that a JSON number is not mistaken for a symbol.
_MESSAGE_TYPE = f"STRUCT<{QUOTE_SCHEMA.replace('ticker STRING', 'ticker VARIANT')}>"


def encode_quotes(bars: DataFrame, quote_time: Column) -> DataFrame:
    """Convert bars with cleaned prices to quotes, each with its JSON payload in ``message``."""
    quotes = bars.select(
        "ticker",
        F.col("ts").alias("bar_ts"),
        iso_text(quote_time).alias("timestamp"),
        *(F.bround(name, PRICE_PLACES).alias(name) for name in PRICE_COLUMNS),
        "volume",
    )
    return quotes.withColumn(
        "message", F.to_json(F.struct(*QUOTE_FIELDS), {"ignoreNullFields": "false"})
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed quote fields and ``event_time`` to every message, with a rejection ``reason`` if it is invalid.

    A valid quote is a single UTF-8 JSON object with a non-empty ticker and a parseable timestamp. The reasons are
    ``unreadable``, ``no_ticker`` and ``bad_time``. Invalid numbers become null and do not cause a rejection.
    """
    parsed_df = with_parsed_json(
        messages,
        "_quote",
        F.col("value").cast("string"),
        _MESSAGE_TYPE,
        null_on_mismatch=True,
    )
    quote = F.col("_quote")
    fields_df = with_non_inlined_column(
        parsed_df, "ticker", string_value(quote["ticker"])
    ).withColumn("timestamp", quote["timestamp"])
    timestamped_df = with_non_inlined_column(
        fields_df, "event_time", parse_time(F.col("timestamp"))
    )
    reason = (
        F.when(quote.isNull(), "unreadable")
        .when(F.coalesce("ticker", F.lit("")) == "", "no_ticker")
        .when(F.col("event_time").isNull(), "bad_time")
    )
    numeric_cols = {name: finite(quote[name]) for name in PRICE_COLUMNS} | {
        "volume": quote["volume"]
    }
    return timestamped_df.withColumns(numeric_cols | {"reason": reason}).drop("_quote")


def decode_valid_quotes(messages: DataFrame) -> DataFrame:
    """Decode messages and return the valid quotes, including late and duplicate ones."""
    return get_accepted_quotes(decode_messages(messages))


def get_accepted_quotes(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(F.col("reason").isNull()).drop("value", "reason")


def get_rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return invalid messages with their original payload and rejection reason."""
    return decoded_df.filter(F.col("reason").isNotNull()).select(
        "message_id", "arrived_at", "value", "reason"
    )


def clear_accepted_payloads(decoded_df: DataFrame) -> DataFrame:
    """Set the raw payload of valid quotes to null, since it is not needed after decoding."""
    return decoded_df.withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value"))
    )


def format_quote_line() -> Column:
    """Format a quote as ``[timestamp] ticker | Close: 12.5 | Volume: 300``, with ``None`` for null numbers."""
    close, volume = (
        F.coalesce(text, F.lit("None"))
        for text in (plain_decimal(F.col("close")), F.col("volume").cast("string"))
    )
    return F.concat(
        F.lit("["),
        "timestamp",
        F.lit("] "),
        "ticker",
        F.lit(" | Close: "),
        close,
        F.lit(" | Volume: "),
        volume,
    )


def window_stats(
    quotes: DataFrame,
    window_size: timedelta = STATS_WINDOW,
    slide: timedelta | None = None,
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Compute the mean close, its sample standard deviation and the quote count per ticker and event-time window.

    Windows are tumbling unless ``slide`` is given. In streaming, a window accepts quotes until the maximum event
    time across all tickers is ``watermark_delay`` past its end.
    """
    slide = slide or window_size
    # A new stream's watermark starts at the epoch and would drop pre-1970 quotes (e.g. from a clock reset), even in
    # its initial backlog. Shift them forward by a whole number of slides, then shift their window bounds back.
    shift = F.greatest(-F.unix_micros(floor_time("event_time", slide)), F.lit(0))
    shifted_cols = {
        "_moved_by": shift,
        "event_time": F.timestamp_micros(F.unix_micros("event_time") + shift),
    }
    window_bounds = (
        F.timestamp_micros(F.unix_micros(f"window.{bound}") - F.col("_moved_by")).alias(
            f"window_{bound}"
        )
        for bound in ("start", "end")
    )
    return (
        quotes.withColumns(shifted_cols)
        .withWatermark("event_time", _format_duration(watermark_delay))
        .groupBy(
            "ticker",
            F.window(
                "event_time", _format_duration(window_size), _format_duration(slide)
            ),
            "_moved_by",
        )
        .agg(
            F.avg("close").alias("rolling_avg_close"),
            sample_stddev("close").alias("volatility"),
            F.count("*").alias("quotes"),
        )
        .select("ticker", *window_bounds, "rolling_avg_close", "volatility", "quotes")
    )


def _format_duration(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"
