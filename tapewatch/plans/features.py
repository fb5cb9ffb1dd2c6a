"""Rolling features of daily bars, trades and hourly trade volumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.times import DAY, HOUR
from tapewatch.operators.bars import clean_prices
from tapewatch.operators.features import (
    bar_features,
    is_spike,
    lenient,
    strict,
    trade_bar_features,
    with_features,
)
from tapewatch.operators.refresh import FeatureTable
from tapewatch.operators.series import SeriesSpec
from tapewatch.operators.trades import TRADE_ORDER, priced
from tapewatch.plans.bars import get_last_batch_cutoff
from tapewatch.schemas import ROLLING_FEATURE_COLUMNS, ROLLING_FIELDS
from tapewatch.sources.keyed_table import KeyedTable, by_month
from tapewatch.sources.tables import read_table
from tapewatch.sources.workspace import new_scratch_path

_STORED_FEATURES_SCHEMA = (
    f"ticker STRING, ts TIMESTAMP, close DOUBLE, volume BIGINT, {ROLLING_FIELDS}, "
    "fetched_at TIMESTAMP, frame_version TIMESTAMP"
)


def refresh_daily_features(batch: DataFrame, path: str) -> DataFrame:
    """Incrementally refresh the lenient feature table at ``path`` from a batch of daily bars, and return the table."""
    key = ("ticker", "ts")
    table = KeyedTable(
        batch.sparkSession,
        path,
        _STORED_FEATURES_SCHEMA,
        key,
        by_month("ts"),
        sorted_by=key,
    )
    FeatureTable(table, version="fetched_at", usual_reach=40 * DAY).refresh(
        clean_prices(batch)
    )
    return table.read()


def daily_features_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every daily bar with the strict features used for training, which require full window frames."""
    return bar_features(read_table(spark, data_dir, "daily_bars"), strict)


def daily_features_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every daily bar with the lenient features used for scoring, which allow partial window frames."""
    return bar_features(read_table(spark, data_dir, "daily_bars"), lenient)


def tick_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lenient features for each trade, using the trade price as the close."""
    ticks = read_table(spark, data_dir, "trade_ticks")
    trades = priced(ticks).withColumnRenamed("price", "close")
    # Duplicate ticks are identical, so any column can serve as the version for deduplication.
    return with_features(
        trades, lenient, SeriesSpec.measure(ticks, order=TRADE_ORDER), version="close"
    )


def unusual_volume_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bars whose volume is over two standard deviations from the ticker's 20-bar rolling mean."""
    hourly = trade_bar_features(
        read_table(spark, data_dir, "trade_ticks"), HOUR, lenient
    )
    return hourly.filter(is_spike(F.abs("volume_zscore"))).select(
        "ticker", "ts", "close", "volume", "volume_zscore"
    )


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the daily feature table without the last batch, apply that batch, and return the affected rows.

    A row is affected if it came in the last batch (``delivered``) or its window frame contains a bar that did.
    """
    path = output or new_scratch_path(spark, "daily-features")
    versions = read_table(spark, data_dir, "daily_bars")
    cutoff = get_last_batch_cutoff(versions)
    in_batch = F.col("fetched_at") > cutoff
    refresh_daily_features(versions.filter(~in_batch), path)
    affected = refresh_daily_features(versions.filter(in_batch), path).filter(
        F.col("frame_version") > cutoff
    )
    return affected.select(
        "ticker",
        "ts",
        "close",
        "volume",
        *ROLLING_FEATURE_COLUMNS,
        in_batch.alias("delivered"),
    )
