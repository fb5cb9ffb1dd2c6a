"""Session configuration, mainly the size thresholds for skew handling and broadcast joins."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.tapewatch.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.tapewatch.maxBroadcastBytes"

_MIN_SKEW_PARTITIONS = 8


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group may always be processed by a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 1024 * 1024)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a key is hot, which is at least the average shuffle partition size.

    For any data distribution, this caps the number of hot keys at the shuffle partition count (or eight, if greater).
    """
    return max(
        max_group_rows(spark),
        total_rows // max(shuffle_partitions(spark), _MIN_SKEW_PARTITIONS),
    )


def set_defaults(spark: SparkSession, values: Mapping[str, str]) -> list[str]:
    """Apply the config values that are not already set on the session, and return their keys."""
    missing_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, values[key])
    return missing_keys


@contextmanager
def defaults(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply ``set_defaults`` for work started inside the block, and unset the applied keys on exit."""
    applied_keys = set_defaults(spark, values)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
