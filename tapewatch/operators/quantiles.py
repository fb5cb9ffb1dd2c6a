"""Exact, linearly interpolated quantiles for groups of any size.

The built-in ``percentile`` holds all of a group's values in one task, so it is used for small groups only.
For a large group, histograms narrow the range containing the target rank until a single value is left.
Each pass shuffles counts only, and two passes are typical.

In the search state, ``inside`` is the number of values between ``low`` and ``high``, ``position`` is the zero-based,
fractional target rank among them, and ``next_above`` is the next value above that range.
"""

import sys
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tapewatch import settings
from tapewatch.operators.joins import lookup_join
from tapewatch.sources.workspace import materialize

_BINS = 4096
_VALUE = "_value"

# The relative rank error of an approximate quantile is about 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def quantile(df: DataFrame, column: str, q: float) -> float | None:
    """Compute a quantile of a column's non-null values. ``df`` is scanned several times; only bins are collected."""
    values = _select_non_null_values(df, (), column)
    return _search_quantile(values, q, *values.agg(*_range_aggregates()).first())


def materialize_with_quantile(
    df: DataFrame, column: str, q: float
) -> tuple[DataFrame, float | None]:
    """Materialize ``df`` and compute a quantile, observing the value range during materialization to save a scan."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *_range_aggregates(column)))
    return materialized_df, _search_quantile(
        _select_non_null_values(materialized_df, (), column), q, **observation.get
    )


def _search_quantile(
    values: DataFrame, q: float, inside: int, low: float | None, high: float | None
) -> float | None:
    position, next_above = (inside - 1) * q, high
    while inside and low < high:
        bounded_df = values.withColumns({"low": F.lit(low), "high": F.lit(high)})
        bins = sorted(_histogram(bounded_df, ()).collect())
        cumulative_counts = list(accumulate(row.inside for row in bins))
        bin_idx = bisect_right(cumulative_counts, position)
        _, inside, low, high = bins[bin_idx]
        position -= cumulative_counts[bin_idx] - inside
        next_above = bins[bin_idx + 1].low if bin_idx + 1 < len(bins) else next_above
    fraction = position - (inside - 1)
    return low + fraction * (next_above - low) if inside and fraction > 0 else low


def group_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, q: float, alias: str
) -> DataFrame:
    """Compute a quantile for each group that has a non-null value. ``df`` is scanned several times."""
    values = _select_non_null_values(df, keys, column)
    percentile_agg = F.percentile(_VALUE, q).alias(alias)
    count, low = F.col("inside"), F.col("low")
    large_groups = (
        values.groupBy(*keys)
        .agg(*_range_aggregates())
        .filter(count > settings.max_group_rows(df.sparkSession))
    )
    if large_groups.isEmpty():
        return values.groupBy(*keys).agg(percentile_agg)

    state_df = materialize(
        large_groups.withColumns(
            {"position": (count - 1) * q, "next_above": F.col("high")}
        )
    )
    small_groups = (
        lookup_join(values, state_df.select(*keys), keys, "left_anti")
        .groupBy(*keys)
        .agg(percentile_agg)
    )
    while not state_df.filter("low < high").isEmpty():
        state_df = materialize(
            _narrow_search_range(lookup_join(values, state_df, keys), keys)
        )
    fraction = F.col("position") - (count - 1)
    interpolated = F.when(
        fraction > 0, low + fraction * (F.col("next_above") - low)
    ).otherwise(low)
    return small_groups.unionByName(state_df.select(*keys, interpolated.alias(alias)))


def summarize_with_quantile(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    column: str,
    q: float,
    alias: str,
    largest_group: int | None = None,
) -> DataFrame:
    """Compute ``groupBy(keys).agg(*aggregates)`` plus a quantile, evaluating ``df`` only once.

    ``largest_group`` is an optional upper bound on group size. If it is small enough, a single aggregation is used.
    """
    if largest_group is not None and largest_group <= settings.max_group_rows(
        df.sparkSession
    ):
        return df.groupBy(*keys).agg(*aggregates, F.percentile(column, q).alias(alias))
    df = materialize(df)
    return (
        df.groupBy(*keys)
        .agg(*aggregates)
        .join(group_quantiles(df, keys, column, q, alias), list(keys), "left")
    )


def _select_non_null_values(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    return df.select(*keys, F.col(column).alias(_VALUE)).dropna(subset=_VALUE)


def _range_aggregates(column: str = _VALUE) -> list[Column]:
    return [
        F.count(column).alias("inside"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
    ]


def _histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, minimum and maximum of each equal-width bin between ``low`` and ``high``."""
    value = F.col(_VALUE)
    normalized = F.try_divide(
        _halved(value) - _halved("low"), _halved("high") - _halved("low")
    )
    bin_id = F.coalesce(F.floor(normalized * _BINS).cast("double"), value).alias("bin")
    return (
        df.filter(value.between(F.col("low"), F.col("high")))
        .groupBy(*keys, bin_id)
        .agg(*_range_aggregates())
    )


def _narrow_search_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow each group's search range to the bin containing its target rank."""
    bin_window = Window.partitionBy(*keys).orderBy("bin")
    count = F.col("inside")
    position = F.col("position")
    bins = _histogram(df, (*keys, "position", "next_above")).withColumns(
        {
            "position": position - (F.sum(count).over(bin_window) - count),
            "next_above": F.coalesce(F.lead("low").over(bin_window), "next_above"),
        }
    )
    return bins.filter((position >= 0) & (position < count)).drop("bin")


def _halved(column: Column | str) -> Column:
    """Clamp to the finite double range and halve, so that subtracting two results cannot overflow."""
    return (
        F.greatest(
            F.least(column, F.lit(sys.float_info.max)), F.lit(-sys.float_info.max)
        )
        / 2
    )
