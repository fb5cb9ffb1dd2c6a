"""Data quality checks on the bar tables. Review these before relying on features and scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.functions.times import DAY, floor_time, utc_date
from tapewatch.operators.bars import (
    bar_rejection_reason,
    current_bars,
    latest_per_key,
    resample_bars,
    union_intervals,
)
from tapewatch.operators.joins import lookup_join
from tapewatch.sources.tables import read_bar_tables, read_table, overwrite_table
from tapewatch.sources.workspace import new_scratch_path


def quarantine_invalid_bars(bars: DataFrame, output_dir: str) -> DataFrame:
    """Write valid bars to ``bars/check=passed`` and invalid bars to ``bars/check=quarantined`` in one pass.

    Return the quarantined bars with their ``reason``.
    """
    check_status = F.when(F.col("reason").isNull(), "passed").otherwise("quarantined")
    validated = bars.withColumn("reason", bar_rejection_reason()).withColumn(
        "check", check_status
    )
    stored = overwrite_table(validated, f"{output_dir}/bars", ("check",), cluster=False)
    return stored.filter(F.col("check") == "quarantined").drop("check")


def validate_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return the current bars that would break or distort feature computation."""
    bars = union_intervals(read_bar_tables(spark, data_dir), current_bars)
    invalid_bars = quarantine_invalid_bars(
        bars, output or new_scratch_path(spark, "checked-bars")
    )
    return invalid_bars.select(
        "bar_interval", "ticker", "ts", "close", "volume", "reason"
    )


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars per interval for every known ticker, including watchlist tickers with no bars."""
    bars = union_intervals(
        read_bar_tables(spark, data_dir),
        lambda df: df.select("ticker", "ts").distinct(),
    )
    watchlist = read_table(spark, data_dir, "watchlist").select("ticker").dropna()
    interval = F.col("bar_interval")
    return (
        bars.unionByName(watchlist, allowMissingColumns=True)
        .groupBy("ticker")
        .agg(
            F.bool_or(interval.isNull()).alias("watched"),
            F.count_if(interval == "1m").alias("minute_count"),
            F.count_if(interval == "1h").alias("hourly_count"),
            F.count_if(interval == "1d").alias("daily_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's daily history, which row-based feature windows would silently span.

    A trading day is a date on which any ticker has a bar. The collected array and each ticker's window partition
    contain only distinct dates, so their size is bounded by the calendar rather than by data volume.
    """
    ticker_dates = read_table(spark, data_dir, "daily_bars").select(
        "ticker", utc_date("ts").alias("date")
    )
    trading_dates = ticker_dates.agg(F.sort_array(F.collect_set("date")).alias("dates"))
    calendar = trading_dates.select(F.posexplode("dates").alias("day_no", "date"))
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    gaps = lookup_join(ticker_dates.distinct(), calendar, ["date"]).select(
        "ticker",
        F.lag("date").over(ticker_window).alias("last_seen"),
        F.col("date").alias("next_seen"),
        (F.col("day_no") - F.lag("day_no").over(ticker_window) - 1)
        .cast("long")
        .alias("missed_days"),
    )
    return gaps.filter(F.col("missed_days") > 0)


def reconcile_hourly_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's hourly bars (used for scoring) with its daily bar (used for training)."""
    hourly_bars, daily_bars = (
        current_bars(read_table(spark, data_dir, name))
        for name in ("hourly_bars", "daily_bars")
    )
    date = utc_date("ts").alias("date")
    hourly = resample_bars(hourly_bars, DAY, F.count("*").alias("hourly_count")).select(
        "ticker",
        date,
        "hourly_count",
        F.col("close").alias("hourly_close"),
        F.col("volume").alias("hourly_volume"),
    )
    first_day = (
        read_table(spark, data_dir, "hourly_bars")
        .agg(floor_time(F.min("ts"), DAY))
        .scalar()
    )
    daily_in_range = daily_bars.filter(F.col("ts") >= first_day).select(
        "ticker", date, "ts", "close", "volume"
    )
    daily = latest_per_key(daily_in_range, ("ticker", "date"), "ts").select(
        "ticker",
        "date",
        F.col("close").alias("daily_close"),
        F.col("volume").alias("daily_volume"),
    )
    return hourly.join(daily, ["ticker", "date"], "left").withColumns(
        {
            "close_ratio": F.try_divide("hourly_close", "daily_close"),
            "volume_ratio": F.try_divide("hourly_volume", "daily_volume"),
        }
    )
