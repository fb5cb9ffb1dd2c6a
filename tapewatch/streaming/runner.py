"""Trigger, checkpoint and sink configuration for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapewatch import settings
from tapewatch.sources.workspace import scratch_scope

# Pass this instead of a sink path to print rows to the console.
CONSOLE = "console"

# A backlog runs as a single batch so that no rows are dropped as late, which puts all its windows in state at once.
# RocksDB keeps that state on disk rather than on the heap, and checkpoints only the changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint location and trigger interval for a streaming query.

    If ``every`` is set, e.g. to ``"60 seconds"``, the query runs until stopped. Otherwise it ends after the backlog.
    """

    checkpoint: str
    every: str | None = None

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler(batch_df, batch_id)`` for each micro-batch. The last batch is replayed after a failure."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)

        return self._start(
            stream, stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def to_console(self, stream: DataFrame, mode: str = "append") -> StreamingQuery:
        """Print each row as an untruncated JSON line, fetching one partition at a time rather than a whole batch."""

        def print_batch(batch_df: DataFrame, _: int) -> None:
            for (line,) in batch_df.select(
                F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
            ).toLocalIterator():
                print(line)

        return self.each_batch(stream, print_batch, mode)

    def to_files(
        self, stream: DataFrame, path: str, *partition_by: str
    ) -> StreamingQuery:
        """Append to a Parquet table using Spark's file sink, which commits each batch exactly once."""
        return self._start(
            stream,
            stream.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by),
        )

    def _start(self, stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with the RocksDB state store, unless the session or resumed checkpoint specifies another."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with settings.defaults(stream.sparkSession, _STATE_STORE_CONF):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
