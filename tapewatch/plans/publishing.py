"""Publish stored minute bars as quote messages."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators.bars import (
    Tickers,
    current_bars,
    filter_tickers,
    filter_lookback,
    get_latest_bars,
)
from tapewatch.operators.quotes import encode_quotes
from tapewatch.sources.tables import read_table
from tapewatch.sources.topic import Topic, open_topic
from tapewatch.sources.workspace import materialize, new_scratch_path


def publish_latest_bars(
    versions: DataFrame,
    topic: Topic,
    tickers: Tickers = None,
    sent_at: datetime | None = None,
) -> DataFrame:
    """Publish each ticker's latest bar from the last day, timestamped with the send time. Return the quotes."""
    latest_bars = get_latest_bars(
        filter_tickers(filter_lookback(versions, "1d"), tickers)
    )
    return _send_quotes(
        encode_quotes(latest_bars, F.lit(sent_at or datetime.now(UTC))), topic
    )


def publish_history(versions: DataFrame, topic: Topic) -> DataFrame:
    """Publish the latest version of every bar with its own timestamp. Return the quotes."""
    return _send_quotes(encode_quotes(current_bars(versions), F.col("ts")), topic)


def publish_latest_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the latest minute bar for each ticker on the watchlist."""
    topic = open_topic(output or new_scratch_path(spark, "topic"))
    return publish_latest_bars(
        read_table(spark, data_dir, "minute_bars"),
        topic,
        read_table(spark, data_dir, "watchlist"),
    )


def backfill_quote_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the topic from all stored minute bars, for example after an outage."""
    return publish_history(
        read_table(spark, data_dir, "minute_bars"),
        open_topic(output or new_scratch_path(spark, "topic")),
    )


def _send_quotes(quotes: DataFrame, topic: Topic) -> DataFrame:
    quotes = materialize(quotes)
    topic.publish(quotes)
    return quotes
