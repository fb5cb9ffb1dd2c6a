"""The hourly detection job: fetch five days of hourly bars, add features, score them and report."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.numbers import percentage, rounded_percentage
from tapewatch.functions.times import (
    DAY,
    HOUR,
    floor_time,
    iso_text,
    to_micros,
    offset_text,
    parse_time,
)
from tapewatch.model.detector import Detector
from tapewatch.model.store import load_model
from tapewatch.operators.bars import (
    Tickers,
    current_bars,
    filter_tickers,
    filter_lookback,
    get_max_timestamp,
)
from tapewatch.operators.features import bar_features, lenient, with_features
from tapewatch.operators.joins import lookup_join
from tapewatch.operators.series import SeriesSpec
from tapewatch.schemas import ROLLING_FIELDS, PREDICTION_FIELDS
from tapewatch.sources.json_records import read_records, write_records
from tapewatch.sources.keyed_table import KeyedTable, by_date
from tapewatch.sources.tables import read_table
from tapewatch.sources.workspace import materialize, new_scratch_path, scratch_scope

RUN_DAYS = 5
RUN_PERIOD = f"{RUN_DAYS}d"

RAW_RECORD_SCHEMA = "datetime STRING, close DOUBLE, volume BIGINT, ticker STRING"
FEATURE_RECORD_SCHEMA = (
    f"ticker STRING, ts TIMESTAMP, close DOUBLE, volume BIGINT, {ROLLING_FIELDS}"
)
SCORED_RECORD_SCHEMA = f"{FEATURE_RECORD_SCHEMA}, {PREDICTION_FIELDS}"
REPORT_TOTALS_SCHEMA = "run_timestamp STRING, total_data_points BIGINT, anomalies_detected BIGINT, anomaly_rate DOUBLE"
REPORT_ANOMALY_SCHEMA = (
    "ticker STRING, datetime STRING, close DOUBLE, anomaly_score DOUBLE"
)

_ALERT_SCHEMA = (
    "ticker STRING, ts TIMESTAMP, as_of TIMESTAMP, close DOUBLE, anomaly_score DOUBLE"
)
_RESULT_SCHEMA = f"{_ALERT_SCHEMA}, is_anomaly BOOLEAN, alerted_as_of TIMESTAMP"

log = logging.getLogger(__name__)


class StageOutput(NamedTuple):
    """A stage's output directory, bar count and, after scoring, anomaly count."""

    folder: str
    rows: int
    anomalies: int | None = None


@dataclass(frozen=True)
class HourlyRun:
    """The job's four stages, which exchange JSON records through subdirectories of ``folder``.

    Each stage overwrites its own output and reads only the previous stage's, so it can be retried independently.
    """

    spark: SparkSession
    folder: str

    def run(
        self, versions: DataFrame, detector: Detector, tickers: Tickers = None
    ) -> StageOutput:
        as_of = get_max_timestamp(versions)
        self.fetch(versions, tickers, as_of)
        self.compute_features(
            SeriesSpec.measure(filter_lookback(versions, RUN_PERIOD, as_of))
        )
        self.detect(detector)
        return self.report()

    def fetch(
        self,
        versions: DataFrame,
        tickers: Tickers = None,
        as_of: datetime | None = None,
        keep_fraction: bool = True,
    ) -> StageOutput:
        """Write the latest version of each bar in the five days up to ``as_of`` to ``raw``.

        Timestamps keep any fractional seconds by default so that the next stage can order the bars.
        """
        bars = current_bars(
            filter_tickers(filter_lookback(versions, RUN_PERIOD, as_of), tickers)
        )
        datetime_col = offset_text("ts", keep_fraction).alias("datetime")
        return self._write(
            "raw", bars.select(datetime_col, "close", "volume", "ticker")
        )

    def compute_features(self, series: SeriesSpec | None = None) -> StageOutput:
        """Write the raw records with lenient features to ``features``. Pass ``series`` to parse them only once."""
        bars = self.raw_records().select(
            "ticker", parse_time(F.col("datetime")).alias("ts"), "close", "volume"
        )
        return self._write("features", with_features(bars, lenient, series))

    def detect(
        self, detector: Detector, features: DataFrame | None = None
    ) -> StageOutput:
        """Score the stored feature records, or ``features`` if given, and write the results to ``scored``."""
        scored = detector.detect(
            self._read("features", FEATURE_RECORD_SCHEMA)
            if features is None
            else features
        )
        return self._write("scored", scored, anomalies=F.count_if("is_anomaly"))

    def report(self, run_time: datetime | None = None) -> StageOutput:
        """Write every anomaly as a record to ``report/anomalies``, and then one record to ``report/totals``.

        The layout is the same for a run of any size. Both carry the run's time, which tells that they belong together.
        """
        run_timestamp = run_timestamp_column(run_time)
        observation = Observation()
        scored = self.scored_records().observe(observation, F.count("*").alias("rows"))
        anomaly_count = write_records(
            select_report_anomalies(scored, run_timestamp),
            f"{self.folder}/report/anomalies",
        )["rows"]
        total_cols = report_total_columns(
            F.lit(observation.get["rows"]), F.lit(anomaly_count)
        )
        write_records(
            self.spark.range(1, numPartitions=1).select(run_timestamp, *total_cols),
            f"{self.folder}/report/totals",
        )
        return _log_stage_output(
            StageOutput(f"{self.folder}/report", observation.get["rows"], anomaly_count)
        )

    def raw_records(self) -> DataFrame:
        return self._read("raw", RAW_RECORD_SCHEMA)

    def scored_records(self) -> DataFrame:
        return self._read("scored", SCORED_RECORD_SCHEMA)

    def reported_anomalies(self) -> DataFrame:
        """Return one row per anomaly with the run totals, or a single totals row if there are no anomalies."""
        totals = self._read("report/totals", REPORT_TOTALS_SCHEMA)
        anomalies = self._read("report/anomalies", REPORT_ANOMALY_SCHEMA)
        totals_row = totals.first()
        if not totals_row.anomalies_detected:
            return totals.unionByName(anomalies, allowMissingColumns=True)
        total_cols = (
            F.lit(totals_row[field.name]).cast(field.dataType).alias(field.name)
            for field in totals.schema
        )
        return anomalies.select(*total_cols, "*")

    def _read(self, stage: str, schema: str) -> DataFrame:
        return read_records(self.spark, f"{self.folder}/{stage}", schema)

    def _write(self, stage: str, df: DataFrame, **metrics: Column) -> StageOutput:
        path = f"{self.folder}/{stage}"
        return _log_stage_output(
            StageOutput(path, **write_records(df, path, **metrics))
        )


@dataclass(frozen=True)
class RunResultStore:
    """Storage for overlapping runs: ``results`` holds each bar's latest prediction and ``alerts`` its first alert."""

    spark: SparkSession
    folder: str

    @property
    def results(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/results",
            _RESULT_SCHEMA,
            ("ticker", "ts"),
            by_date("ts"),
        )

    @property
    def alerts(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/alerts",
            _ALERT_SCHEMA,
            ("ticker", "ts"),
            by_date("ts"),
        )

    def record_run(
        self, versions: DataFrame, detector: Detector, as_of: datetime
    ) -> None:
        """Score the five days up to ``as_of`` and upsert the results. A rerun adds no duplicate rows or alerts."""
        timestamp_cols = {
            "as_of": F.lit(as_of),
            "alerted_as_of": F.when(F.col("is_anomaly"), as_of),
        }
        with scratch_scope():
            scored = detector.detect(
                compute_recent_features(versions, as_of)
            ).withColumns(timestamp_cols)
            scored = materialize(scored.select(*self.results.columns))
            self.alerts.insert_new(scored.filter("is_anomaly"))
            self.results.upsert(
                _merge_with_stored_results(self.results.with_stored(scored))
            )


def run_timestamp_column(run_time: datetime | None = None) -> Column:
    return iso_text(F.lit(run_time or datetime.now(UTC))).alias("run_timestamp")


def report_total_columns(bar_count: Column, anomaly_count: Column) -> list[Column]:
    rate = rounded_percentage(anomaly_count, bar_count).alias("anomaly_rate")
    return [
        bar_count.alias("total_data_points"),
        anomaly_count.alias("anomalies_detected"),
        rate,
    ]


def select_report_anomalies(
    scored: DataFrame, *leading_cols: Column | str
) -> DataFrame:
    """Filter to anomalous rows and select the report columns."""
    datetime_col = offset_text("ts").alias("datetime")
    return scored.filter("is_anomaly").select(
        *leading_cols, "ticker", datetime_col, "close", "anomaly_score"
    )


def compute_recent_features(
    versions: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute lenient features for a run, using only the five days up to ``as_of``."""
    return bar_features(filter_lookback(versions, RUN_PERIOD, as_of), lenient)


def replay_runs(versions: DataFrame, detector: Detector) -> DataFrame:
    """Compute run totals at the end of every clock hour in which a bar starts, each with a five-day lookback.

    Each bar is exploded to the runs that include it (at most 120), so all runs are computed in a single job.
    """
    hour_micros = to_micros(HOUR)
    first_run = F.unix_micros(floor_time("ts", HOUR)) + hour_micros
    run_times = F.sequence(
        first_run,
        F.unix_micros("ts") + to_micros(RUN_DAYS * DAY) - 1,
        F.lit(hour_micros),
    )
    exploded = current_bars(versions).select(
        "ticker", "ts", "close", "volume", F.explode(run_times).alias("run")
    )
    run_bars = lookup_join(
        exploded,
        versions.select(first_run.alias("run")).distinct(),
        ["run"],
        "left_semi",
    )
    scored = detector.detect(
        with_features(run_bars, lenient, SeriesSpec.measure(versions).within("run"))
    )
    ticker_counts = scored.groupBy("run", "ticker").agg(
        F.count("*").alias("bars"), F.count_if("is_anomaly").alias("flagged")
    )
    return ticker_counts.groupBy(F.timestamp_micros("run").alias("run_ts")).agg(
        F.sum("bars").alias("total_data_points"),
        F.sum("flagged").alias("anomalies_detected"),
        F.count_if(F.col("flagged") > 0).alias("tickers_flagged"),
        percentage(F.sum("flagged"), F.sum("bars")).alias("anomaly_rate"),
    )


def hourly_fetch_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run only the fetch stage: export the last five days of hourly bars as raw JSON with second precision."""
    job = HourlyRun(spark, output or new_scratch_path(spark, "hourly"))
    job.fetch(read_table(spark, data_dir, "hourly_bars"), keep_fraction=False)
    return job.raw_records()


def hourly_detect_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run only the detect stage: score the last five days of hourly bars and write them as JSON records."""
    job = HourlyRun(spark, output or new_scratch_path(spark, "hourly"))
    job.detect(
        load_model(spark, data_dir),
        compute_recent_features(read_table(spark, data_dir, "hourly_bars")),
    )
    return job.scored_records()


def hourly_detection_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all four stages and return the written report, one row per anomaly."""
    job = HourlyRun(spark, output or new_scratch_path(spark, "hourly"))
    job.run(read_table(spark, data_dir, "hourly_bars"), load_model(spark, data_dir))
    return job.reported_anomalies()


def hourly_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every historical hourly run to estimate the detector's alert volume."""
    return replay_runs(
        read_table(spark, data_dir, "hourly_bars"), load_model(spark, data_dir)
    )


def hourly_results_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate an outage by upserting runs three days before and at the latest bar. Return the stored results."""
    versions = read_table(spark, data_dir, "hourly_bars")
    detector = load_model(spark, data_dir)
    store = RunResultStore(spark, output or new_scratch_path(spark, "hourly-results"))
    max_ts = get_max_timestamp(versions)
    for as_of in (max_ts - 3 * DAY, max_ts):
        store.record_run(versions, detector, as_of)
    return store.results.read().drop("date")


def _log_stage_output(output: StageOutput) -> StageOutput:
    anomaly_suffix = (
        "" if output.anomalies is None else f" with {output.anomalies} anomalies"
    )
    log.info("%d rows%s: %s", output.rows, anomaly_suffix, output.folder)
    return output


def _merge_with_stored_results(df: DataFrame) -> DataFrame:
    is_stale = F.col("stored.as_of") > F.col("as_of")
    result_cols = ("as_of", "close", "anomaly_score", "is_anomaly")
    latest_values = {
        name: F.when(is_stale, F.col("stored")[name]).otherwise(F.col(name))
        for name in result_cols
    }
    return df.withColumns(
        latest_values
        | {"alerted_as_of": F.least("alerted_as_of", "stored.alerted_as_of")}
    )
