"""Quote topic consumers: a human-readable log, an archive and a table of the latest quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.operators.quotes import (
    get_accepted_quotes,
    decode_messages,
    format_quote_line,
    get_rejected_messages,
    decode_valid_quotes,
    clear_accepted_payloads,
)
from tapewatch.schemas import OHLCV_FIELDS, OHLCV_COLUMNS, MESSAGE_SCHEMA
from tapewatch.sources.keyed_table import KeyedTable, by_date, by_hash
from tapewatch.sources.tables import read_if_present
from tapewatch.sources.topic import StartingOffset, Topic, stored_topic
from tapewatch.sources.workspace import materialize, new_scratch_path
from tapewatch.streaming.runner import CONSOLE, RunConfig

LOG_LINE_SCHEMA = "message_id BIGINT, line STRING"


def archive_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table of distinct quotes, partitioned by date and keyed on all columns."""
    schema = f"ticker STRING, event_time TIMESTAMP, {OHLCV_FIELDS}"
    return KeyedTable(
        spark,
        f"{base_dir}/quotes",
        schema,
        ("ticker", "event_time", *OHLCV_COLUMNS),
        by_date("event_time"),
    )


def quarantine_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    schema = f"{MESSAGE_SCHEMA}, reason STRING"
    return KeyedTable(
        spark, f"{base_dir}/quarantine", schema, ("message_id",), by_date("arrived_at")
    )


def latest_quote_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of the latest quote per ticker.

    A batch updates most tickers anyway, so the table is compacted on every write and works with any Parquet reader.
    """
    schema = f"ticker STRING, message_id BIGINT, event_time TIMESTAMP, {OHLCV_FIELDS}, quotes BIGINT"
    return KeyedTable(
        spark, path, schema, ("ticker",), by_hash("ticker"), max_revisions=0
    )


def start_quote_log(
    spark: SparkSession,
    topic: Topic,
    sink: str,
    run: RunConfig,
    start: StartingOffset = "earliest",
) -> StreamingQuery:
    """Write one human-readable line per quote to the table at ``sink`` or to the console."""
    quotes = decode_valid_quotes(topic.subscribe(spark, run.checkpoint, start))
    lines = quotes.select("message_id", format_quote_line().alias("line"))
    return run.to_console(lines) if sink == CONSOLE else run.to_files(lines, sink)


def start_quote_archive(
    spark: SparkSession,
    topic: Topic,
    sink: str,
    run: RunConfig,
    start: StartingOffset = "earliest",
) -> StreamingQuery:
    """Append new quotes to ``quotes`` and rejected messages to ``quarantine`` under the folder ``sink``.

    Quotes are deduplicated against the archive itself. Streaming state would need a watermark to stay bounded,
    which would drop quotes that arrive hours late.
    """
    decoded = clear_accepted_payloads(
        decode_messages(topic.subscribe(spark, run.checkpoint, start))
    )
    archive = archive_table(spark, sink)
    quarantine = quarantine_table(spark, sink)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(batch_df)
        archive.insert_new(
            get_accepted_quotes(batch_df).select(*archive.key).distinct()
        )
        quarantine.insert_new(get_rejected_messages(batch_df))

    return run.each_batch(decoded.drop("timestamp"), write_batch)


def start_latest_quotes(
    spark: SparkSession,
    topic: Topic,
    sink: str,
    run: RunConfig,
    start: StartingOffset = "earliest",
) -> StreamingQuery:
    """Upsert each ticker's latest quote and quote count into the table at ``sink``."""
    latest_quote_col = F.max_by(
        F.struct("message_id", "event_time", *OHLCV_COLUMNS),
        F.struct("event_time", "message_id"),
    )
    latest_quotes = (
        decode_valid_quotes(topic.subscribe(spark, run.checkpoint, start))
        .groupBy("ticker")
        .agg(latest_quote_col.alias("quote"), F.count("*").alias("quotes"))
        .select("ticker", "quote.*", "quotes")
    )
    return run.each_batch(
        latest_quotes,
        lambda batch_df, _: latest_quote_table(spark, sink).upsert(batch_df),
        "update",
    )


def replay_quote_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the topic from the earliest offset and return one human-readable line per quote."""
    output_dir = output or new_scratch_path(spark, "quote-log")
    start_quote_log(
        spark,
        stored_topic(data_dir),
        f"{output_dir}/lines",
        RunConfig(f"{output_dir}/checkpoint"),
    ).awaitTermination()
    return read_if_present(spark, f"{output_dir}/lines", LOG_LINE_SCHEMA)


def stream_quote_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the topic, partitioned by date, and return the deduplicated quotes."""
    output_dir = output or new_scratch_path(spark, "quote-archive")
    start_quote_archive(
        spark, stored_topic(data_dir), output_dir, RunConfig(f"{output_dir}/checkpoint")
    ).awaitTermination()
    return (
        archive_table(spark, output_dir)
        .read()
        .select("ticker", "event_time", "date", *OHLCV_COLUMNS)
    )


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest quote for each ticker. A late-arriving quote never overwrites a newer one."""
    output_dir = output or new_scratch_path(spark, "latest-quotes")
    sink = f"{output_dir}/quotes"
    start_latest_quotes(
        spark, stored_topic(data_dir), sink, RunConfig(f"{output_dir}/checkpoint")
    ).awaitTermination()
    return latest_quote_table(spark, sink).read().drop("bucket")
