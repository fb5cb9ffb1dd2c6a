"""Reprocess the record files written by earlier hourly fetches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.model.detector import Detector
from tapewatch.model.store import load_model
from tapewatch.operators.features import lenient, with_features
from tapewatch.operators.joins import lookup_join
from tapewatch.operators.record_files import (
    REJECTED_STATUSES,
    get_accepted_records,
    validate_files,
    get_rejected_files,
)
from tapewatch.operators.series import SeriesSpec
from tapewatch.plans.hourly import (
    select_report_anomalies,
    report_total_columns,
    run_timestamp_column,
)
from tapewatch.sources.json_records import overwrite_records
from tapewatch.sources.tables import read_payloads, overwrite_table
from tapewatch.sources.workspace import materialize, new_scratch_path


def write_file_reports(
    files: DataFrame,
    detector: Detector,
    output_dir: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Process each record file as a separate run and return the reports with one row per anomaly.

    Overwrites ``scored``, ``report/anomalies`` and ``report/totals`` under ``output_dir``. The totals have one record
    per file, including ``path`` if ``files`` has that column. Rejected files get null totals and go to ``quarantine``.
    """
    validated = _validate_files(files, output_dir)
    run_timestamp = run_timestamp_column(run_time)
    scored = overwrite_records(
        detector.detect(_features(validated)), f"{output_dir}/scored"
    )
    anomaly_records = select_report_anomalies(
        scored, run_timestamp, "file_id", "record_no"
    )
    anomalies = overwrite_records(
        anomaly_records, f"{output_dir}/report/anomalies"
    ).drop("run_timestamp")

    is_valid = ~F.col("status").isin(*REJECTED_STATUSES)
    total_cols = report_total_columns(
        F.when(is_valid, F.col("records")), F.when(is_valid, F.zeroifnull("count"))
    )
    id_cols = [name for name in ("file_id", "path") if name in files.columns]
    totals = validated.join(anomalies.groupBy("file_id").count(), "file_id", "left")
    totals = overwrite_records(
        totals.select(run_timestamp, *id_cols, "status", *total_cols),
        f"{output_dir}/report/totals",
    )

    without_anomalies = totals.filter(F.zeroifnull("anomalies_detected") == 0)
    anomalies_with_totals = lookup_join(anomalies, totals, ["file_id"])
    return without_anomalies.unionByName(
        anomalies_with_totals, allowMissingColumns=True
    )


def validate_record_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each record file's status and record counts, and quarantine invalid files."""
    output_dir = output or new_scratch_path(spark, "record-files")
    validated = materialize(
        validate_files(read_payloads(spark, data_dir, "record_files")).drop("parsed")
    )
    overwrite_table(get_rejected_files(validated), f"{output_dir}/quarantine")
    return validated.select("file_id", "status", "records", "bad_records", "first_bad")


def record_file_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write lenient features for every valid record file as JSON records, and quarantine invalid files."""
    output_dir = output or new_scratch_path(spark, "record-features")
    validated = _validate_files(
        read_payloads(spark, data_dir, "record_files"), output_dir
    )
    return overwrite_records(_features(validated), f"{output_dir}/features")


def record_file_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every stored record file and write its run report. A file without anomalies yields only a totals row."""
    files = read_payloads(spark, data_dir, "record_files")
    output_dir = output or new_scratch_path(spark, "record-reports")
    return write_file_reports(files, load_model(spark, data_dir), output_dir).drop(
        "run_timestamp"
    )


def _validate_files(files: DataFrame, output_dir: str) -> DataFrame:
    validated = materialize(validate_files(files))
    overwrite_table(get_rejected_files(validated), f"{output_dir}/quarantine")
    return validated


def _features(validated: DataFrame) -> DataFrame:
    records = get_accepted_records(validated)
    return with_features(
        records,
        lenient,
        SeriesSpec.measure(records, ("file_id", "ticker"), ("ts", "record_no")),
    )
