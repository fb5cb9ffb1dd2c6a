"""Joins between a large, possibly skewed DataFrame and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tapewatch import settings
from tapewatch.sources.workspace import materialize

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_SALTS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner, left, semi or anti join to a lookup table with few rows per join key.

    The size of ``lookup_df`` is estimated first, so it should be cheap to scan twice. It is broadcast if small enough.
    Otherwise both sides are shuffled, and the hot keys of ``df`` are salted with a hash of ``salt_by`` (all columns
    by default). Exact duplicates get the same salt and are left to Spark's adaptive skew handling.
    """
    if measure_broadcast_bytes(lookup_df) <= settings.max_broadcast_bytes(
        df.sparkSession
    ):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return _salted_join(df, lookup_df, list(on), how, salt_by or df.columns)


def measure_broadcast_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame when broadcast, in bytes."""
    row_bytes = sum(
        (
            _estimate_value_bytes(F.col(field.name), field.dataType)
            for field in df.schema
        ),
        F.lit(_ROW_OVERHEAD_BYTES),
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_size = F.lit(_FIELD_BYTES).cast("long")
    match data_type:
        case StringType() | BinaryType():
            return base_size + F.zeroifnull(F.octet_length(value))
        case ArrayType(elementType=element_type):
            return base_size + F.zeroifnull(
                F.aggregate(
                    value,
                    base_size,
                    lambda acc, x: acc + _estimate_value_bytes(x, element_type),
                )
            )
        case StructType():
            return sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                base_size,
            )
    return base_size


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str, salt_by: Sequence[str]
) -> DataFrame:
    key_counts = materialize(df.groupBy(*on).count())
    threshold = settings.hot_key_threshold(
        df.sparkSession, key_counts.agg(F.sum("count")).first()[0] or 0
    )
    salts_per_key = F.ceil(F.col("count") * _SALTS_PER_PARTITION / threshold).alias(
        "_salts"
    )
    hot_keys = F.broadcast(
        key_counts.filter(F.col("count") > threshold).select(*on, salts_per_key)
    )

    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_by), n_salts)
    )
    replicated_df = lookup_df.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )
