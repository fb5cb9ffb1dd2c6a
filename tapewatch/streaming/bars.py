"""Streaming jobs that aggregate trades into bars and publish the latest bars."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.functions.times import MINUTE, floor_time, in_time_buckets
from tapewatch.operators.bars import get_latest_bars
from tapewatch.operators.joins import lookup_join
from tapewatch.operators.quotes import encode_quotes
from tapewatch.operators.trades import resample, clean_trades
from tapewatch.schemas import OHLCV_FIELDS, TRADE_SCHEMA
from tapewatch.sources.keyed_table import KeyedTable, by_hash, by_hour
from tapewatch.sources.tables import stream_table
from tapewatch.sources.topic import FolderTopic, Topic
from tapewatch.sources.workspace import materialize, new_scratch_path
from tapewatch.streaming.runner import RunConfig

PUBLISHING_INTERVAL = "60 seconds"


def trade_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{base_dir}/trades", TRADE_SCHEMA, ("trade_id",), by_hour("ts")
    )


def minute_bar_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    schema = f"ticker STRING, ts TIMESTAMP, {OHLCV_FIELDS}, trades BIGINT"
    return KeyedTable(
        spark, f"{base_dir}/bars", schema, ("ticker", "ts"), by_hour("ts")
    )


def last_published_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the table of the last published quote per ticker, stored under the publisher's checkpoint folder."""
    schema = f"ticker STRING, bar_ts TIMESTAMP, timestamp STRING, {OHLCV_FIELDS}"
    return KeyedTable(
        spark,
        f"{run.checkpoint}/last_published",
        schema,
        ("ticker",),
        by_hash("ticker"),
    )


def start_trade_bars(
    trade_reports: DataFrame, sink: str, run: RunConfig
) -> StreamingQuery:
    """Aggregate a stream of trade reports into minute bars in the ``bars`` table under ``sink``.

    Trades are deduplicated into ``trades``, and only the minutes affected by a batch are read and recomputed.
    Duplicate reports count once and late reports count toward their event-time minute, however late either arrives.
    """
    spark = trade_reports.sparkSession
    trades = trade_table(spark, sink)
    bars = minute_bar_table(spark, sink)
    minute = floor_time("ts", MINUTE).alias("minute")

    def upsert_bars(batch_df: DataFrame, _: int) -> None:
        if trades.exists():
            batch_trades = materialize(clean_trades(batch_df))
            affected_keys = batch_trades.select("ticker", minute).distinct()
            minute_starts = [
                start
                for (start,) in affected_keys.select(F.unix_micros("minute"))
                .distinct()
                .collect()
            ]
            minute_filter = in_time_buckets("ts", minute_starts, MINUTE)
            trades.insert_new(batch_trades, minute_filter)
            candidate_trades = trades.read(
                trades.near(batch_trades) & minute_filter
            ).select("*", minute)
            affected_trades = lookup_join(
                candidate_trades, affected_keys, affected_keys.columns, "left_semi"
            )
        else:
            trades.insert_new(clean_trades(batch_df))
            affected_trades = trades.read()
        bars.upsert(resample(affected_trades, MINUTE))

    return run.each_batch(trade_reports, upsert_bars)


def start_publisher(
    bar_versions: DataFrame,
    topic: Topic,
    checkpoint: str,
    every: str | None = PUBLISHING_INTERVAL,
) -> StreamingQuery:
    """On each trigger, publish the latest bar for every ticker that has new rows.

    The latest bar is held in streaming state, so a restart never reverts to an older one. A batch that fails after
    publishing is published again.
    """
    run = RunConfig(checkpoint, every)
    last_published = last_published_table(bar_versions.sparkSession, run)

    def publish_quotes(latest_bars: DataFrame, _: int) -> None:
        quotes = materialize(encode_quotes(latest_bars, F.lit(datetime.now(UTC))))
        topic.publish(quotes)
        last_published.upsert(quotes)

    return run.each_batch(get_latest_bars(bar_versions), publish_quotes, "update")


def stream_ticks_to_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build minute bars incrementally from the trade stream and return them."""
    output_dir = output or new_scratch_path(spark, "trade-bars")
    trade_reports = stream_table(spark, data_dir, "trade_ticks")
    start_trade_bars(
        trade_reports, output_dir, RunConfig(f"{output_dir}/checkpoint")
    ).awaitTermination()
    return minute_bar_table(spark, output_dir).read().drop("hour")


def stream_publish_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each ticker's latest bar as minute bars arrive, and return the last published quote per ticker."""
    output_dir = output or new_scratch_path(spark, "publisher")
    bar_versions = stream_table(spark, data_dir, "minute_bars")
    run = RunConfig(f"{output_dir}/checkpoint")
    start_publisher(
        bar_versions, FolderTopic(f"{output_dir}/topic"), run.checkpoint, every=None
    ).awaitTermination()
    return last_published_table(spark, run).read().drop("bucket")
