"""Merge-on-read upserts into a partitioned Parquet table, with cost proportional to the upserted rows.

An updated row is appended to its partition with a higher *revision*, and reads return the latest revision per key.
Once a partition accumulates too many revisions it is *compacted*: rewritten with only the current rows.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapewatch.functions.times import HOUR, utc_date, utc_month
from tapewatch.operators.bars import latest_per_key
from tapewatch.operators.joins import lookup_join
from tapewatch.sources.files import SharedPath
from tapewatch.sources.tables import read_if_present
from tapewatch.sources.workspace import ScratchFolder, materialize, scratch_scope


class Partitioning(NamedTuple):
    """A partition column and the transform that derives it from ``source``, a column determined by the key."""

    name: str
    data_type: str
    source: str
    of: Callable[[Column], Column]


def by_hour(time_column: str) -> Partitioning:
    """Partition by the number of hours since the Unix epoch."""
    return Partitioning(
        "hour",
        "BIGINT",
        time_column,
        lambda ts: F.floor(F.unix_seconds(ts) / HOUR.total_seconds()),
    )


def by_date(time_column: str) -> Partitioning:
    return Partitioning("date", "DATE", time_column, utc_date)


def by_month(time_column: str) -> Partitioning:
    return Partitioning("month", "DATE", time_column, utc_month)


def by_hash(column: str, num_buckets: int = 8) -> Partitioning:
    return Partitioning(
        "bucket", "INT", column, lambda value: F.pmod(F.hash(value), F.lit(num_buckets))
    )


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer Parquet table for which ``read`` returns one row per ``key``.

    Key comparisons are null-safe. Files are sorted by ``sorted_by`` (default: the partition source column), so
    filters on those columns skip most of a partition. Writes are idempotent as seen through ``read``, which
    makes job retries and micro-batch replays safe.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    partitioning: Partitioning
    sorted_by: tuple[str, ...] = ()
    max_revisions: int = 24

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def exists(self) -> bool:
        """Return whether any rows were committed, ignoring empty directories and files left by interrupted writes."""
        return bool(self._scan(self.path).inputFiles())

    def read(
        self, predicate: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, with the partition column. Only partitions with revisions are shuffled.

        Before deduplication, rows can be filtered by a ``predicate`` on key and partition columns, and by a
        semi-join with ``among``, a DataFrame containing a subset of the key columns.
        """
        df = (
            self._scan(self.path)
            if predicate is None
            else self._scan(self.path).filter(predicate)
        )
        revised_partitions = self._folders(
            df.filter("revision > 0"), F.col(self.partitioning.name)
        )
        if among is not None:
            join_key = F.struct(*among.columns).alias("_wanted")
            df = lookup_join(
                df.select("*", join_key),
                among.select(join_key),
                ["_wanted"],
                "left_semi",
            ).drop("_wanted")
        if revised_partitions:
            versions = df.filter(self._in(revised_partitions)).fillna(0, "revision")
            latest_df = latest_per_key(
                versions, (self.partitioning.name, *self.key), "revision"
            )
            df = df.filter(~self._in(revised_partitions)).unionByName(latest_df)
        return df.drop("revision")

    def near(self, df: DataFrame) -> Column:
        """Return a filter for the partitions that ``df`` maps to. Only distinct partition values are collected."""
        return self._in(self._folders(df, self._partition()))

    def with_stored(self, df: DataFrame, predicate: Column | None = None) -> DataFrame:
        """Add a ``stored`` struct with the current row for each key, or null. ``df`` is evaluated several times.

        ``predicate`` limits the lookup and defaults to the range of the partition source column in ``df``.
        """
        self.finish_pending()
        source_column = self.partitioning.source
        join_key = F.struct(*self.key).alias("_key")
        if predicate is None:
            predicate = F.col(source_column).between(
                df.agg(F.min(source_column)).scalar(),
                df.agg(F.max(source_column)).scalar(),
            )
        stored_df = self.read(self.near(df) & predicate, among=df.select(*self.key))
        stored_df = stored_df.select(join_key, F.struct(*self.columns).alias("stored"))
        return df.select("*", join_key).join(stored_df, "_key", "left").drop("_key")

    def insert_new(self, df: DataFrame, predicate: Column | None = None) -> None:
        """Append the rows whose key is not yet in the table. Keys must be unique within ``df``."""
        with scratch_scope():
            if self.exists():
                df = self.with_stored(materialize(df, self.spark), predicate).filter(
                    "stored IS NULL"
                )
            self._append(df, F.lit(0))

    def upsert(self, df: DataFrame) -> None:
        """Insert new rows and update existing rows by key. Keys must be unique within ``df``."""
        self.finish_pending()
        if not self.exists():
            self._append(df, F.lit(0))
            return
        with scratch_scope():
            df, partition_value = materialize(
                df.select(*self.columns), self.spark
            ), self._partition().cast("string")
            affected_partitions = (
                self._scan(self.path)
                .filter(self.near(df))
                .groupBy(F.col(self.partitioning.name).cast("string"))
            )
            next_revisions = dict(
                affected_partitions.agg(F.zeroifnull(F.max("revision")) + 1).collect()
            )
            revision_map = F.map_from_arrays(
                F.lit(["", *next_revisions]), F.lit([0, *next_revisions.values()])
            )
            self._append(
                df, F.zeroifnull(F.try_element_at(revision_map, partition_value))
            )
        if partitions_to_compact := [
            value
            for value, revision in next_revisions.items()
            if revision > self.max_revisions
        ]:
            self.fold(self._in(partitions_to_compact))

    def fold(self, partition_filter: Column | None = None) -> None:
        """Compact partitions, by default those with revisions, so that any Parquet reader sees one row per key."""
        self.finish_pending()
        if partition_filter is None:
            partition_filter = self.near(self._scan(self.path).filter("revision > 0"))
        # Overwriting partitions is not atomic. Write the compacted data to a staging directory first, so that the
        # next write can complete an interrupted overwrite.
        staging_dir = ScratchFolder(self.spark, f"{self.path}/_folding")
        self._writer(self.read(partition_filter), F.lit(0)).parquet(
            staging_dir.location
        )
        self._pending.write_text(staging_dir.location)
        self.finish_pending()
        staging_dir.remove()

    def finish_pending(self) -> None:
        """Complete any pending or interrupted compaction. Call this before deriving new rows from stored ones."""
        if staging_path := self._pending.read_text():
            writer = self._sorted_writer(self._scan(staging_path))
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, "overwrite"
            )
            self._pending.write_text("")

    @property
    def _pending(self) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_folding/pending")

    def _scan(self, path: str) -> DataFrame:
        partition_column, data_type, *_ = self.partitioning
        return read_if_present(
            self.spark,
            path,
            f"{self.schema}, revision INT, {partition_column} {data_type}",
        )

    def _partition(self) -> Column:
        return self.partitioning.of(F.col(self.partitioning.source))

    def _folders(self, df: DataFrame, partition_expr: Column) -> list[str]:
        return [
            value
            for (value,) in df.select(partition_expr.cast("string"))
            .distinct()
            .collect()
        ]

    def _in(self, partition_values: Collection[str]) -> Column:
        return F.col(self.partitioning.name).cast("string").isin(partition_values)

    def _append(self, df: DataFrame, revision: Column) -> None:
        with scratch_scope():
            # Micro-batches of a stateful stream use a session with AQE disabled, and the rebalance hint requires AQE.
            if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "false":
                df = materialize(df, self.spark)
            self._writer(df, revision).parquet(self.path, "append")

    def _writer(self, df: DataFrame, revision: Column) -> DataFrameWriter:
        """Build a writer, rebalancing so that small partitions get one file each and large ones span many tasks."""
        partition_column = self.partitioning.name
        output_df = df.select(
            *self.columns,
            revision.alias("revision"),
            self._partition().alias(partition_column),
        )
        return self._sorted_writer(output_df.hint("rebalance", partition_column))

    def _sorted_writer(self, df: DataFrame) -> DataFrameWriter:
        partition_column = self.partitioning.name
        sort_columns = self.sorted_by or (self.partitioning.source,)
        return df.sortWithinPartitions(
            partition_column, *sort_columns
        ).write.partitionBy(partition_column)
