"""Data quality audits of the stored quote topic."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tapewatch.functions.numbers import percentage, relative_change, sample_stddev
from tapewatch.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    shift,
    utc_date,
)
from tapewatch.operators.bars import current_bars, latest_per_key
from tapewatch.operators.features import previous_non_null
from tapewatch.operators.joins import lookup_join
from tapewatch.operators.quantiles import SKETCH_ACCURACY
from tapewatch.operators.quotes import (
    STATS_WINDOW,
    WATERMARK_DELAY,
    get_accepted_quotes,
    decode_messages,
    get_rejected_messages,
    decode_valid_quotes,
    clear_accepted_payloads,
)
from tapewatch.operators.series import SeriesSpec
from tapewatch.schemas import OHLCV_COLUMNS
from tapewatch.sources.tables import read_payloads, read_table, overwrite_table
from tapewatch.sources.workspace import materialize, new_scratch_path

CANDIDATE_DELAY_MINUTES = (0, 1, 2, 5, 10, 30)
MAX_QUOTE_GAP = 2 * MINUTE
DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def with_stream_progress(quotes: DataFrame) -> DataFrame:
    """Add each quote's ``window_start`` and the stream's event-time ``progress`` when it arrived.

    Assumes the streaming job runs one micro-batch per minute of arrival time. ``progress`` is the maximum event time
    of all earlier batches. The unpartitioned window has one row per minute, so it grows with time, not quote volume.
    """
    time_buckets = {
        "batch": floor_time("arrived_at", MINUTE),
        "window_start": floor_time("event_time", STATS_WINDOW),
    }
    quotes = materialize(quotes).withColumns(time_buckets)
    preceding = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    batches = quotes.groupBy("batch").agg(F.max("event_time").alias("newest"))
    return lookup_join(
        quotes,
        batches.select("batch", F.max("newest").over(preceding).alias("progress")),
        ["batch"],
    )


def is_dropped(delay: timedelta) -> Column:
    """Return whether a watermark with the given ``delay`` had closed the quote's window before it arrived."""
    return F.coalesce(
        shift("window_start", STATS_WINDOW + delay) <= F.col("progress"), F.lit(False)
    )


def compute_watermark_losses(
    quotes: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """Count the dropped quotes and affected windows for each candidate watermark delay."""
    with_progress = with_stream_progress(
        quotes.select("ticker", "arrived_at", "event_time")
    )
    loss_columns = {minutes: f"lost_{minutes}" for minutes in delay_minutes}
    window_counts = with_progress.groupBy("ticker", "window_start").agg(
        F.count("*").alias("quotes"),
        *(
            F.count_if(is_dropped(minutes * MINUTE)).alias(name)
            for minutes, name in loss_columns.items()
        ),
    )
    delay_metrics = (
        F.struct(
            F.lit(minutes).alias("delay_minutes"),
            F.zeroifnull(F.sum("quotes")).alias("quotes"),
            F.zeroifnull(F.sum(name)).alias("dropped"),
            F.count_if(F.col(name) > 0).alias("windows_affected"),
            percentage(F.sum(name), F.sum("quotes")).alias("dropped_percent"),
        )
        for minutes, name in loss_columns.items()
    )
    return window_counts.agg(F.array(*delay_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def find_quote_gaps(quotes: DataFrame, max_gap: timedelta = MAX_QUOTE_GAP) -> DataFrame:
    """Find gaps longer than ``max_gap`` between a ticker's consecutive quotes on the same date.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last event times are compared.
    """
    date = utc_date("event_time").alias("date")
    bucket = floor_time("event_time", max_gap).alias("slot")
    bucket_bounds = quotes.groupBy("ticker", date, bucket).agg(
        F.min("event_time").alias("gap_end"), F.max("event_time").alias("last_time")
    )
    gap_start = F.lag("last_time").over(
        Window.partitionBy("ticker", "date").orderBy("slot")
    )
    return (
        bucket_bounds.select("ticker", gap_start.alias("gap_start"), "gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(F.col("gap_seconds") > max_gap.total_seconds())
    )


def find_stale_runs(quotes: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive quotes for a ticker with identical prices and volume."""
    quotes = materialize(
        quotes.select("ticker", "event_time", "message_id", *OHLCV_COLUMNS)
    )
    series = SeriesSpec.measure(quotes, order=("event_time",))
    ohlcv = F.struct(*OHLCV_COLUMNS)

    def flag_starts(window: WindowSpec) -> dict[str, Column]:
        return {"starts_run": ~ohlcv.eqNullSafe(F.lag(ohlcv).over(window))}

    def forward_fill_start_time(window: WindowSpec) -> dict[str, Column]:
        start = F.when(F.col("starts_run"), F.col("event_time"))
        return {"start_time": F.coalesce(start, previous_non_null(start, window))}

    marked = series.with_columns(quotes, flag_starts, 1, version="message_id").drop(
        "message_id", "open", "high", "low"
    )
    runs = series.with_columns(
        series.reusable(marked),
        forward_fill_start_time,
        0,
        anchors=[F.col("starts_run")],
    )
    return (
        runs.groupBy("ticker", "start_time")
        .agg(
            F.max("event_time").alias("end_time"),
            F.count("*").alias("quotes"),
            F.max("close").alias("close"),
            F.max("volume").alias("volume"),
        )
        .filter(F.col("quotes") > 1)
    )


def with_previous_close(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``previous_ts`` and ``previous_close`` from the ticker's last bar with a non-null close on an earlier date.

    The as-of match is computed once per ticker and date, then equi-joined to the quotes.
    """
    quotes = materialize(quotes).withColumn("date", utc_date("event_time"))
    # Before the first quote date only each ticker's latest bar matters, so clamp those bars to a single date.
    cutoff = quotes.agg(F.date_sub(F.min("date"), 1)).scalar()
    closes = bars.dropna(subset="close").select(
        "ticker", F.greatest(utc_date("ts"), cutoff).alias("date"), "ts", "close"
    )
    daily_closes = latest_per_key(closes, ("ticker", "date"), "ts")
    quote_keys = quotes.select("ticker", "date").distinct()
    asof_window = Window.partitionBy("ticker").orderBy("date", F.asc_nulls_first("ts"))
    matches = (
        daily_closes.unionByName(quote_keys, allowMissingColumns=True)
        .withColumns(
            {
                f"previous_{name}": previous_non_null(name, asof_window)
                for name in ("ts", "close")
            }
        )
        .filter(F.col("ts").isNull())
        .drop("ts", "close")
    )
    return lookup_join(quotes, materialize(matches), ["ticker", "date"], "left").drop(
        "date"
    )


def decode_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the topic's messages into typed quotes with an event time, and quarantine invalid ones with a reason."""
    output_dir = output or new_scratch_path(spark, "decoded-quotes")
    decoded = materialize(
        clear_accepted_payloads(decode_messages(_read_messages(spark, data_dir)))
    )
    overwrite_table(get_rejected_messages(decoded), f"{output_dir}/quarantine")
    return get_accepted_quotes(decoded).drop("arrived_at")


def window_stats_after_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window's statistics with and without the late quotes dropped by the two-minute watermark."""
    quotes = with_stream_progress(
        _read_quotes(spark, data_dir).select(
            "ticker", "arrived_at", "event_time", "close"
        )
    )
    is_late = F.col("late")
    on_time_close = F.when(~is_late, F.col("close"))
    return (
        quotes.withColumn("late", is_dropped(WATERMARK_DELAY))
        .groupBy("ticker", "window_start")
        .agg(
            F.count_if(~is_late).alias("kept"),
            F.count_if(is_late).alias("dropped"),
            F.avg(on_time_close).alias("live_avg_close"),
            sample_stddev(on_time_close).alias("live_volatility"),
            F.avg("close").alias("full_avg_close"),
            sample_stddev("close").alias("full_volatility"),
        )
    )


def watermark_loss_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quotes each candidate delay would drop, to help tune the watermark."""
    return compute_watermark_losses(_read_quotes(spark, data_dir))


def quote_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, invalid and duplicate messages by arrival hour.

    ``resent`` is an hour's valid message count minus the payloads first seen in that hour. A single pass groups the
    messages both by hour and by payload SHA-256, so partial aggregation combines duplicates before the shuffle.
    """
    reason = F.col("reason")
    messages = decode_messages(_read_messages(spark, data_dir)).select(
        floor_time("arrived_at", HOUR).alias("hour"),
        F.coalesce(
            reason, F.when(F.col("close").isNull(), "no_close"), F.lit("sound")
        ).alias("kind"),
        F.when(reason.isNull(), F.unhex(F.sha2("value", 256))).alias("payload"),
        "arrived_at",
    )
    counts = messages.groupingSets(
        [["hour", "kind"], ["payload"]], "hour", "kind", "payload"
    ).agg(
        floor_time(F.min("arrived_at"), HOUR).alias("hour_start"),
        F.count("*").alias("messages"),
    )

    def count_messages(*kinds: str) -> Column:
        return F.sum(F.when(F.col("kind").isin(*kinds), F.col("messages")).otherwise(0))

    invalid_kinds = ("unreadable", "no_ticker", "bad_time")
    valid_kinds = ("no_close", "sound")
    return counts.groupBy("hour_start").agg(
        count_messages(*invalid_kinds, *valid_kinds).alias("messages"),
        *(count_messages(kind).alias(kind) for kind in invalid_kinds),
        count_messages(*valid_kinds).alias("valid"),
        count_messages("no_close").alias("no_close"),
        (count_messages(*valid_kinds) - F.count("payload")).alias("resent"),
    )


def stale_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which an unchanged bar was republished as a new quote, which understates live volatility."""
    return find_stale_runs(_read_quotes(spark, data_dir))


def quote_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two polling intervals in each ticker's one-minute feed."""
    return find_quote_gaps(_read_quotes(spark, data_dir))


def quote_change_since_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's percentage change from its ticker's previous daily close."""
    quotes = _read_quotes(spark, data_dir).select(
        "message_id", "ticker", "event_time", "close"
    )
    joined = with_previous_close(
        quotes, current_bars(read_table(spark, data_dir, "daily_bars"))
    )
    change_percent = relative_change("close", "previous_close") * 100
    return joined.select(
        *quotes.columns,
        "previous_ts",
        "previous_close",
        change_percent.alias("change_percent"),
    )


def quote_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of quote arrival delay, in seconds, per arrival hour."""
    delay = seconds_between("event_time", "arrived_at")
    quantiles = F.percentile_approx(
        delay, list(DELAY_QUANTILES.values()), SKETCH_ACCURACY
    )
    by_hour = _read_quotes(spark, data_dir).groupBy(
        floor_time("arrived_at", HOUR).alias("hour_start")
    )
    return by_hour.agg(
        F.count("*").alias("quotes"),
        *(quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)),
        F.max(delay).alias("max_delay"),
    )


def active_tickers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tickers in each five-minute window, to detect poller outages."""
    by_window = _read_quotes(spark, data_dir).groupBy(
        floor_time("event_time", STATS_WINDOW).alias("window_start")
    )
    return by_window.agg(
        F.count("*").alias("quotes"),
        F.hll_sketch_estimate(F.hll_sketch_agg("ticker", _SKETCH_BITS)).alias(
            "tickers"
        ),
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payloads(spark, data_dir, "quote_messages")


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_valid_quotes(_read_messages(spark, data_dir))
