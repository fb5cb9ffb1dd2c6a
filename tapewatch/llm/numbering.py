"""Distributed row numbering for groups too large for a window function, including groups of identical rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.operators.joins import lookup_join
from tapewatch.sources.workspace import materialize


def with_row_number(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str] = ()
) -> DataFrame:
    """Add ``place``, a consecutive 0-based row number per ``group``, sorted by ``order``. Group keys must be non-null.

    Rows are range-partitioned and sorted, numbered within each partition, then offset by the row counts of preceding
    partitions. A unique tie-breaker id is materialized first, so identical rows can be split across partitions and
    task retries split them the same way. This writes the rows twice, so prefer a window when groups fit in one task.
    """
    sort_keys = *group, *order, "ticket"
    rows_with_id = materialize(
        rows.withColumn("ticket", F.monotonically_increasing_id())
    )
    sorted_rows = (
        rows_with_id.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("ticket")
    )
    position_columns = {
        "task": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    numbered = materialize(sorted_rows.withColumns(position_columns))

    partition_stats = numbered.groupBy(*group, "task").agg(
        F.count("*").alias("rows"), F.min("place").alias("first")
    )
    preceding_count = F.sum("rows").over(
        Window.partitionBy(*group).orderBy("task")
    ) - F.col("rows")
    offsets = materialize(
        partition_stats.select(
            *group, "task", (preceding_count - F.col("first")).alias("shift")
        )
    )
    rows_with_offset = lookup_join(
        numbered, offsets, [*group, "task"], salt_by=["place"]
    )
    return rows_with_offset.select(
        *rows.columns, (F.col("place") + F.col("shift")).alias("place")
    )
