"""Streaming five-minute mean price and volatility per ticker."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapewatch.functions.times import MINUTE, utc_date
from tapewatch.operators.quotes import decode_valid_quotes, window_stats
from tapewatch.sources.keyed_table import KeyedTable, by_hour
from tapewatch.sources.tables import read_if_present
from tapewatch.sources.topic import StartingOffset, Topic, stored_topic
from tapewatch.sources.workspace import new_scratch_path
from tapewatch.streaming.runner import CONSOLE, RunConfig

WINDOW_STATS_SCHEMA = (
    "ticker STRING, window_start TIMESTAMP, window_end TIMESTAMP, rolling_avg_close DOUBLE, volatility DOUBLE, "
    "quotes BIGINT"
)


def window_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of the latest statistics for each window."""
    return KeyedTable(
        spark,
        path,
        WINDOW_STATS_SCHEMA,
        ("ticker", "window_start"),
        by_hour("window_start"),
    )


def start_window_stats(
    spark: SparkSession,
    topic: Topic,
    sink: str,
    run: RunConfig,
    start: StartingOffset = "latest",
    slide: timedelta | None = None,
) -> StreamingQuery:
    """After each batch, upsert the changed windows into the table at ``sink``, or print them."""
    stats = _build_stats_stream(spark, topic, run, start, slide)
    if sink == CONSOLE:
        return run.to_console(stats, "update")
    return run.each_batch(
        stats, lambda batch_df, _: window_table(spark, sink).upsert(batch_df), "update"
    )


def start_window_updates(
    spark: SparkSession,
    topic: Topic,
    sink: str,
    run: RunConfig,
    start: StartingOffset = "latest",
) -> StreamingQuery:
    """Log every intermediate update, partitioned by batch id. A replayed batch overwrites its own partition."""

    def log_updates(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return run.each_batch(
        _build_stats_stream(spark, topic, run, start), log_updates, "update"
    )


def read_window_updates(spark: SparkSession, sink: str) -> DataFrame:
    return read_if_present(spark, sink, f"{WINDOW_STATS_SCHEMA}, batch_id BIGINT")


def start_closed_windows(
    spark: SparkSession,
    topic: Topic,
    sink: str,
    run: RunConfig,
    start: StartingOffset = "earliest",
) -> StreamingQuery:
    """Append each window once, partitioned by date, after the watermark finalizes it."""
    closed_windows = _build_stats_stream(spark, topic, run, start).withColumn(
        "date", utc_date("window_start")
    )
    return run.to_files(closed_windows, sink, "date")


def stream_window_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the last emitted mean price and volatility per ticker and five-minute window, including open windows."""
    return _compute_final_stats(
        spark, data_dir, output or new_scratch_path(spark, "window-stats")
    ).drop("quotes")


def stream_sliding_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return statistics over five-minute sliding windows with a one-minute slide."""
    return _compute_final_stats(
        spark,
        data_dir,
        output or new_scratch_path(spark, "sliding-stats"),
        slide=MINUTE,
    )


def stream_closed_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return statistics for the five-minute windows finalized by the watermark."""
    output_dir = output or new_scratch_path(spark, "closed-windows")
    sink = f"{output_dir}/windows"
    start_closed_windows(
        spark, stored_topic(data_dir), sink, RunConfig(f"{output_dir}/checkpoint")
    ).awaitTermination()
    return read_if_present(spark, sink, WINDOW_STATS_SCHEMA).drop("quotes", "date")


def _build_stats_stream(
    spark: SparkSession,
    topic: Topic,
    run: RunConfig,
    start: StartingOffset,
    slide: timedelta | None = None,
) -> DataFrame:
    return window_stats(
        decode_valid_quotes(topic.subscribe(spark, run.checkpoint, start)), slide=slide
    )


def _compute_final_stats(
    spark: SparkSession, data_dir: str, output_dir: str, slide: timedelta | None = None
) -> DataFrame:
    sink = f"{output_dir}/windows"
    run = RunConfig(f"{output_dir}/checkpoint")
    start_window_stats(
        spark, stored_topic(data_dir), sink, run, "earliest", slide
    ).awaitTermination()
    return window_table(spark, sink).read().drop("hour")
