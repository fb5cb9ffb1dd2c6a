"""Arithmetic and aggregate expressions that return null, rather than an error or NaN, when undefined."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return ``value / base - 1``, or null if either input is null or the base is zero."""
    return F.try_divide(value, base) - 1


def percentage(part: Column | str, total: Column | str) -> Column:
    return F.try_divide(part, total) * 100


def rounded_percentage(part: Column, total: Column) -> Column:
    """Compute a percentage from two counts, rounded half to even to two decimal places.

    Dividing last keeps exact ties free of floating-point error.
    """
    return F.rint(F.try_divide(part * 10_000.0, total)) / 100


def sample_stddev(value: Column | str) -> Column:
    """Aggregate function: return the sample standard deviation.

    The result is null for fewer than two values and exactly 0 for constant values. The built-in introduces
    floating-point error when merging partial aggregates, which would look like a price movement.
    """
    return F.when((F.count(value) > 1) & all_equal(value), 0.0).otherwise(
        F.stddev_samp(value)
    )


def population_stddev(value: Column | str, if_constant: float = 0.0) -> Column:
    """Aggregate function: return the population standard deviation, or ``if_constant`` if all values are equal."""
    return F.when(all_equal(value), if_constant).otherwise(F.stddev_pop(value))


def all_equal(value: Column | str) -> Column:
    """Aggregate function: return whether all non-null values are equal."""
    return F.min(value) == F.max(value)
