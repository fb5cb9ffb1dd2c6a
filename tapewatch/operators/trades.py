"""Aggregate a venue's trade reports into price bars."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch import settings
from tapewatch.functions.numbers import is_finite
from tapewatch.functions.times import floor_time, to_micros, shift
from tapewatch.operators.joins import lookup_join
from tapewatch.operators.series import SeriesSpec
from tapewatch.sources.workspace import materialize

# Fills of one order share a timestamp, so the trade ID breaks ties.
TRADE_ORDER = ("ts", "trade_id")

_TRADE_AGGREGATES = {
    "trades": F.sum,
    "trade_volume": F.sum,
    "low_price": F.min,
    "high_price": F.max,
    "largest": F.min,
}
_FORWARDS, _BACKWARDS = 1, -1
_BUCKETS_PER_PARTITION = 16


def priced(reports_df: DataFrame) -> DataFrame:
    return reports_df.filter(is_finite(F.col("price")))


def clean_trades(reports_df: DataFrame) -> DataFrame:
    """Keep trades with a finite price and deduplicate them. Repeated reports of a trade are exact duplicates."""
    return priced(reports_df).distinct()


def resample(trades_df: DataFrame, interval: timedelta) -> DataFrame:
    """Build one bar per ticker and ``interval`` that has trades. Null volume counts as zero."""
    return _aggregate_bars_by_slot(
        trades_df.withColumn("_slot", floor_time("ts", interval))
    )


def resample_trade_reports(reports_df: DataFrame, interval: timedelta) -> DataFrame:
    """Combine ``clean_trades`` and ``resample`` in one shuffle by ticker and time slot, which splits a hot ticker.

    Reports are deduplicated before the shuffle only if a single bar is too large for a shuffle partition, which
    costs a second shuffle. Row counts over a few hash buckets of the bar key are enough to detect this skew.
    """
    slotted_df = reports_df.withColumn("_slot", floor_time("ts", interval))
    bar_key = ("ticker", "_slot")
    num_buckets = _BUCKETS_PER_PARTITION * settings.shuffle_partitions(
        reports_df.sparkSession
    )
    bucket_stats = SeriesSpec.count(
        slotted_df.select(
            F.pmod(F.xxhash64(*bar_key), F.lit(num_buckets)).alias("bucket")
        ),
        ["bucket"],
    )
    return _aggregate_bars_by_slot(
        clean_trades(replace(bucket_stats, key=bar_key).by_key(slotted_df))
    )


def _aggregate_bars_by_slot(trades_df: DataFrame) -> DataFrame:
    slotted_df = trades_df.withColumns(
        {"_order": F.struct(*TRADE_ORDER), "ts": F.col("_slot")}
    )
    return slotted_df.groupBy("ticker", "ts").agg(
        F.min_by("price", "_order").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "_order").alias("close"),
        F.sum(F.zeroifnull("volume")).alias("volume"),
        F.count("*").alias("trades"),
    )


def with_trade_summary(
    bars_df: DataFrame, reports_df: DataFrame, duration: timedelta
) -> DataFrame:
    """Add to each bar a summary of its ticker's trades over the bar's ``duration``.

    With time slots of the same duration, a bar spans a suffix of one slot and a prefix of the next. Backward and
    forward cumulative aggregates within each slot give both parts. This avoids a range join between trades and
    bars, so the cost stays linear even if many bars overlap.
    """
    bars_df = materialize(bars_df)
    sweep_key = ("ticker", "slot", "direction")
    start_micros = F.unix_micros("ts")
    bar_edges = F.array(
        F.struct(floor_time("ts", duration), F.lit(_BACKWARDS), -start_micros),
        F.struct(
            floor_time(shift("ts", duration), duration),
            F.lit(_FORWARDS),
            start_micros + to_micros(duration) - 1,
        ),
    )
    edges_df = bars_df.select(
        "ticker", "ts", F.inline(bar_edges).alias("slot", "direction", "position")
    )
    steps_df = materialize(
        _aggregate_sweep_steps(reports_df, edges_df, sweep_key, duration)
    )
    events_df = steps_df.unionByName(edges_df, allowMissingColumns=True).withColumn(
        "is_edge", F.col("ts").isNotNull()
    )
    edge_totals_df = (
        SeriesSpec.measure(events_df, sweep_key, ("position", "is_edge"))
        .running(events_df, _TRADE_AGGREGATES)
        .filter("is_edge")
    )
    summary_df = _aggregate_totals(edge_totals_df, "ticker", "ts").withColumn(
        "largest_trade_id", F.col("largest.trade_id")
    )
    return bars_df.join(
        summary_df.drop("largest").fillna(0, ["trades", "trade_volume"]),
        ["ticker", "ts"],
    )


def _aggregate_sweep_steps(
    reports_df: DataFrame,
    edges_df: DataFrame,
    sweep_key: tuple[str, ...],
    duration: timedelta,
) -> DataFrame:
    """Aggregate trades by position up to each sweep's last edge. Trades up to its first edge form a single step."""
    bounds_df = edges_df.groupBy(*sweep_key).agg(
        F.min("position").alias("first_edge"), F.max("position").alias("last_edge")
    )
    position = F.unix_micros("ts") * F.col("direction")
    joined_df = lookup_join(
        priced(reports_df).withColumn("slot", floor_time("ts", duration)),
        bounds_df,
        ["ticker", "slot"],
    )
    trades_df = (
        joined_df.filter(position <= F.col("last_edge")).drop("last_edge").distinct()
    )
    largest_first = F.struct(F.bitwise_not("volume").alias("smallness"), "trade_id")
    step_columns = {
        "position": F.greatest(position, "first_edge"),
        "trades": F.lit(1),
        "trade_volume": F.col("volume"),
        "low_price": F.col("price"),
        "high_price": F.col("price"),
        "largest": F.when(F.col("volume").isNotNull(), largest_first),
    }
    return _aggregate_totals(
        trades_df.withColumns(step_columns), *sweep_key, "position"
    )


def _aggregate_totals(df: DataFrame, *key: str) -> DataFrame:
    return df.groupBy(*key).agg(
        *(agg_func(name).alias(name) for name, agg_func in _TRADE_AGGREGATES.items())
    )
