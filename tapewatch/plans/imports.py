"""Import vendor CSV exports into a bar table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch import schemas
from tapewatch.operators.vendor_exports import (
    parse_exports,
    get_rejected_records,
    deduplicate_export_bars,
)
from tapewatch.sources.keyed_table import KeyedTable, Partitioning, by_date
from tapewatch.sources.tables import read_payloads
from tapewatch.sources.workspace import materialize, new_scratch_path, scratch_scope

_IMPORTED_BAR_SCHEMA = f"bar_interval STRING, {schemas.BAR_SCHEMA}, export_id BIGINT"
_REJECTED_EXPORT_SCHEMA = (
    "export_id BIGINT, exported_at TIMESTAMP, ticker STRING, bar_interval STRING, line_no INT, text STRING, "
    "reason STRING"
)


def imported_bar_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the imported bar table. Other jobs can read each partition, e.g. ``bars/interval=1d``, as a bar table."""

    def to_partition_value(interval: Column) -> Column:
        return F.coalesce(F.nullif(interval, F.lit("")), F.lit("unknown"))

    partitioning = Partitioning(
        "interval", "STRING", "bar_interval", to_partition_value
    )
    key_cols = ("bar_interval", "ticker", "ts")
    return KeyedTable(
        spark,
        f"{base_dir}/bars",
        _IMPORTED_BAR_SCHEMA,
        key_cols,
        partitioning,
        sorted_by=("ts",),
    )


def rejected_export_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{base_dir}/quarantine",
        _REJECTED_EXPORT_SCHEMA,
        ("export_id", "line_no"),
        by_date("exported_at"),
    )


def import_exports(exports: DataFrame, output_dir: str) -> DataFrame:
    """Upsert exports into ``bars`` under ``output_dir``, write malformed records to ``quarantine`` and return the bars.

    A bar is written only if it is new or comes from a later export, so the import is idempotent.
    """
    spark = exports.sparkSession
    stored = F.col("stored")
    table = imported_bar_table(spark, output_dir)
    is_newer = F.struct("fetched_at", "export_id") > F.struct(
        "stored.fetched_at", "stored.export_id"
    )
    with scratch_scope():
        parsed = materialize(parse_exports(exports))
        rejected_export_table(spark, output_dir).insert_new(
            get_rejected_records(parsed)
        )
        bars = deduplicate_export_bars(parsed)
        table.upsert(
            table.with_stored(materialize(bars)).filter(stored.isNull() | is_newer)
            if table.exists()
            else bars
        )
    return table.read().select(*table.columns)


def import_vendor_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the stored vendor exports into one typed bar table and return each bar with its source export ID."""
    exports = read_payloads(spark, data_dir, "vendor_exports")
    return import_exports(
        exports, output or new_scratch_path(spark, "imported-bars")
    ).drop("fetched_at")
