"""I/O for directories of JSON records, the interchange format for pipeline stages and external tools."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapewatch.sources.tables import read_whole_files

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_records(rows: DataFrame, path: str, **metrics: Column) -> dict[str, int]:
    """Overwrite ``path`` with JSON Lines files, including null fields.

    Return the row count and any additional ``metrics``, which are observed during the write.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation,
        F.count("*").alias("rows"),
        *(metric.alias(name) for name, metric in metrics.items())
    )
    observed_df.write.mode("overwrite").options(
        ignoreNullFields="false", **_TIMESTAMP_OPTIONS
    ).json(path)
    return observation.get


def read_records(
    spark: SparkSession, path: str, schema: StructType | str, arrays: bool = False
) -> DataFrame:
    """Read JSON Lines, or one JSON array per file if ``arrays`` is set. Malformed records raise an error."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", multiLine=arrays, **_TIMESTAMP_OPTIONS)
        .json(path)
    )


def overwrite_records(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` using ``write_records`` and read the result back."""
    write_records(rows, path)
    return read_records(rows.sparkSession, path, rows.schema)


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON array files as one row each, with the ``record_files`` schema plus a ``path`` column."""
    return read_whole_files(spark, path).toDF("file_id", "written_at", "body", "path")
