"""Build and store price bars."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch import schemas
from tapewatch.functions.times import DAY, HOUR, MINUTE, floor_time, utc_date
from tapewatch.operators.bars import (
    Tickers,
    current_bars,
    filter_tickers,
    filter_lookback,
    get_max_timestamp,
    resample_bars,
    union_intervals,
)
from tapewatch.operators.quotes import decode_valid_quotes
from tapewatch.operators.trades import resample_trade_reports
from tapewatch.schemas import BAR_TABLES, OHLCV_COLUMNS
from tapewatch.sources.keyed_table import KeyedTable, by_month
from tapewatch.sources.tables import (
    read_bar_tables,
    read_payloads,
    read_table,
    overwrite_table,
)
from tapewatch.sources.workspace import materialize, new_scratch_path, scratch_scope

LAST_BATCH_SPAN = 5 * DAY


def bar_history(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    interval: str = "1d",
    period: str = "6mo",
) -> DataFrame:
    """Return close and volume of the given symbols' current bars, over a lookback period ending at the latest bar."""
    if interval not in BAR_TABLES:
        raise ValueError(
            f"Unknown bar interval {interval!r}; choose one of {', '.join(BAR_TABLES)}"
        )
    versions_df = filter_tickers(
        filter_lookback(read_table(spark, data_dir, BAR_TABLES[interval]), period),
        tickers,
    )
    return current_bars(versions_df).select(
        "ticker", "ts", utc_date("ts").alias("date"), "close", "volume"
    )


def bar_history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the bar history table. ``outcome`` is each row's merge result: ``kept``, ``inserted`` or ``updated``."""
    return KeyedTable(
        spark,
        path,
        f"{schemas.BAR_SCHEMA}, outcome STRING",
        ("ticker", "ts"),
        by_month("ts"),
    )


def seed_bar_history(table: KeyedTable, history_df: DataFrame) -> None:
    """Load the initial bars into the table, marked as ``kept``. Existing bars are left unchanged."""
    table.insert_new(current_bars(history_df).withColumn("outcome", F.lit("kept")))


def merge_bars(table: KeyedTable, batch_df: DataFrame) -> None:
    """Upsert bars that are new or fetched later than the stored version. A stale or replayed batch is a no-op."""
    stored = F.col("stored")
    with scratch_scope():
        bars_df = table.with_stored(materialize(current_bars(batch_df)))
        changes_df = bars_df.filter(
            stored.isNull() | (F.col("fetched_at") > stored["fetched_at"])
        )
        table.upsert(
            changes_df.withColumn(
                "outcome", F.when(stored.isNull(), "inserted").otherwise("updated")
            )
        )


def get_last_batch_cutoff(versions_df: DataFrame) -> datetime:
    """Return the fetch time after which rows belong to the last batch: five days before the latest fetch."""
    return get_max_timestamp(versions_df, "fetched_at") - LAST_BATCH_SPAN


def resample_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample raw trades to minute, hourly and daily bars. Each interval is rolled up from the next shorter one."""
    trade_count = F.sum("trades").alias("trades")
    minute_df = materialize(
        resample_trade_reports(read_table(spark, data_dir, "trade_ticks"), MINUTE)
    )
    hourly_df = resample_bars(minute_df, HOUR, trade_count)
    return union_intervals(
        {
            "1m": minute_df,
            "1h": hourly_df,
            "1d": resample_bars(hourly_df, DAY, trade_count),
        }
    )


def rollup_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minute bars to hourly bars. Like the vendor's, they start at half past to align with the market open."""
    minute_df = current_bars(read_table(spark, data_dir, "minute_bars"))
    return resample_bars(
        minute_df, HOUR, F.count("*").alias("minute_count"), offset=30 * MINUTE
    )


def quotes_to_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute bars from polled quotes. Each quote is a bar snapshot, so the latest one per minute is used."""
    quotes_df = decode_valid_quotes(
        read_payloads(spark, data_dir, "quote_messages")
    ).dropna(subset="close")
    latest_quote = F.max_by(
        F.struct(*OHLCV_COLUMNS), F.struct("event_time", "message_id")
    )
    return (
        quotes_df.groupBy("ticker", floor_time("event_time", MINUTE).alias("ts"))
        .agg(latest_quote.alias("last"), F.count("*").alias("quotes"))
        .select("ticker", "ts", "last.*", "quotes")
    )


def watchlist_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six months of daily closes and volumes for the symbols on the watchlist."""
    return bar_history(spark, data_dir, read_table(spark, data_dir, "watchlist"))


def union_bar_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the current bars of all intervals to one table, partitioned by interval and month."""
    bars_df = union_intervals(
        read_bar_tables(spark, data_dir), current_bars
    ).withColumn("date", utc_date("ts"))
    bars_df = bars_df.select(
        "bar_interval",
        "ticker",
        "ts",
        "date",
        *OHLCV_COLUMNS,
        F.trunc("date", "month").alias("month"),
    )
    output_dir = output or new_scratch_path(spark, "bar-history")
    return overwrite_table(
        bars_df, f"{output_dir}/bars", ("bar_interval", "month")
    ).drop("month")


def daily_bars_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed a table with the daily history before the last batch, upsert that batch and return the table's rows."""
    versions_df = read_table(spark, data_dir, "daily_bars")
    in_last_batch = F.col("fetched_at") > get_last_batch_cutoff(versions_df)
    table = bar_history_table(spark, output or new_scratch_path(spark, "daily-bars"))
    seed_bar_history(table, versions_df.filter(~in_last_batch))
    merge_bars(table, versions_df.filter(in_last_batch))
    return table.read().select(*table.columns)
