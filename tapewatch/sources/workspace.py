"""Working folders under the cluster's shared ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet, not cached, so they outlive a lost executor and later
passes read only the columns they need.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tapewatch import settings
from tapewatch.sources.files import SharedPath

# Once a result is materialized, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchFolder(SharedPath):
    """A uniquely named folder for one intermediate result. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.location = (
            f"{parent}/scratch-{uuid.uuid4().hex}"
            if parent
            else new_scratch_path(spark, "scratch")
        )
        super().__init__(spark, self.location)

    def remove_when_done(self) -> None:
        self._fs.deleteOnExit(self._path)
        if (scoped_folders := _scope.get()) is not None:
            scoped_folders.append(self)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tapewatch-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/tapewatch/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back using ``spark``, which defaults to the DataFrame's own session.

    The files are deleted when the enclosing ``scratch_scope`` or the application exits.
    """
    spark = spark or df.sparkSession
    scratch = ScratchFolder(spark)
    with settings.defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(scratch.location)
    scratch.remove_when_done()
    return spark.read.schema(df.schema).parquet(scratch.location)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so that joining or grouping on that key does not shuffle it.

    Spark only tracks bucketing for catalog tables. The catalog entry is dropped once the scan is planned.
    """
    spark = df.sparkSession
    table_name = f"tapewatch_{uuid.uuid4().hex}"
    scratch = ScratchFolder(spark)
    num_buckets = min(
        settings.shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, format="parquet", path=scratch.location, compression="zstd"
    )
    scratch.remove_when_done()
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized inside the block on exit, so long-running jobs do not accumulate scratch files."""
    scoped_folders: list[ScratchFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch in scoped_folders:
            scratch.remove()
