"""Batch and streaming I/O for Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch import schemas
from tapewatch.sources.files import SharedPath


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the standard tables defined in ``schemas.TABLE_SCHEMAS``."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_bar_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw minute, hourly and daily bar tables, keyed by interval."""
    return {
        interval: read_table(spark, data_dir, name)
        for interval, name in schemas.BAR_TABLES.items()
    }


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``path`` does not exist yet."""
    if not SharedPath(spark, path).exists():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_payloads(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table of JSON payloads, repartitioning if needed to parallelize parsing."""
    df = read_table(spark, data_dir, name)
    return _repartition_for_parsing(df) if _is_underpartitioned(df) else df


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file: ``id`` (a hash of path and mtime), ``modificationTime``, ``body`` and ``path``."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(
            "xxhash64(path, modificationTime) AS id",
            "modificationTime",
            "CAST(content AS STRING) AS body",
            "path",
        )
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path``. By default, the first micro-batch includes all existing files."""
    # With the default maxFileAge, Spark ignores a new file whose mtime is over a week older than the latest file's.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if SharedPath(spark, path).is_file():
        # The file source only accepts directories and glob patterns.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the standard tables as a stream."""
    return stream_files(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])


def repartition_stream_if_needed(stream: DataFrame, path: str) -> DataFrame:
    """Repartition a stream of JSON payloads if the files at ``path`` yield too few partitions for the core count."""
    backlog = stream.sparkSession.read.schema(stream.schema).parquet(path)
    return _repartition_for_parsing(stream) if _is_underpartitioned(backlog) else stream


def overwrite_table(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = (), cluster: bool = True
) -> DataFrame:
    """Overwrite the entire table at ``path`` with ``df`` and read the result back.

    Rows are shuffled by partition to avoid small files; disable ``cluster`` if there are very few partitions.
    """
    clustered_df = (
        df.hint("rebalance", *partition_by) if partition_by and cluster else df
    )
    writer = clustered_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _is_underpartitioned(df: DataFrame) -> bool:
    """Return whether the partition count is at most half the default parallelism.

    Payloads compress well and parse slowly, so even a small file is expensive to process. Large inputs never qualify.
    """
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def _repartition_for_parsing(df: DataFrame) -> DataFrame:
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, df.columns[0]
    )
