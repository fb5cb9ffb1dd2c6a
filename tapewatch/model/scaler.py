"""Feature standardization, so that no feature dominates because of its units."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.numbers import all_equal, population_stddev
from tapewatch.schemas import FEATURE_COLUMNS


class Scaler(NamedTuple):
    """Per-feature mean and scale, in ``FEATURE_COLUMNS`` order."""

    mean: Sequence[float]
    scale: Sequence[float]

    def scaled(self) -> dict[str, Column]:
        """Return ``(x - mean) / scale`` expressions keyed by feature name."""
        return {
            name: (F.col(name) - mean) / scale
            for name, mean, scale in zip(FEATURE_COLUMNS, *self)
        }


def fit_scalers(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``training_rows`` and the ``mean`` and ``scale`` arrays for each group in a single aggregation.

    The scale is the population standard deviation. A constant feature gets scale 1 and standardizes to exactly 0.
    """
    means = [
        F.when(all_equal(name), F.min(name)).otherwise(F.avg(name))
        for name in FEATURE_COLUMNS
    ]
    scales = [population_stddev(name, if_constant=1.0) for name in FEATURE_COLUMNS]
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("training_rows"),
        F.array(*means).alias("mean"),
        F.array(*scales).alias("scale"),
    )


def fit_scaler(df: DataFrame) -> tuple[Scaler, int]:
    """Fit one scaler on all rows and return it with the row count. Empty input gives an identity scaler."""
    stats = fit_scalers(df).first()
    if not stats.training_rows:
        return Scaler([0.0] * len(FEATURE_COLUMNS), [1.0] * len(FEATURE_COLUMNS)), 0
    return Scaler(stats.mean, stats.scale), stats.training_rows
