"""Tests for written job outputs, and for jobs that use wall-clock time or approximate aggregations."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tapewatch import schemas
from tapewatch.functions.times import DAY, HOUR
from tapewatch.model.store import ModelError, load_model
from tapewatch.operators.bars import get_max_timestamp
from tapewatch.operators.quotes import QUOTE_FIELDS, decode_valid_quotes
from tapewatch.operators.trades import with_trade_summary
from tapewatch.plans import (
    bars,
    dashboard,
    feed,
    hourly,
    hourly_sql,
    publishing,
    publishing_sql,
    records,
    shared_sql,
    training,
    upkeep,
)
from tapewatch.sources.json_records import write_records
from tapewatch.sources.tables import read_table
from tapewatch.sources.topic import FolderTopic
from tests.support import (
    as_pandas,
    assert_same_rows,
    at,
    bar,
    create_dataframe,
    run_sql,
)


def documents(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in directory.glob("*.json")
        for line in file.read_text().splitlines()
    ]


def test_hourly_run_reports_all_anomalies_and_overwrites_previous_run(
    spark, small_dir, rough_dir, tmp_path
):
    hourly.hourly_detection_run(spark, small_dir, str(tmp_path))
    started_at = datetime.now(UTC)
    report = hourly.hourly_detection_run(spark, rough_dir, str(tmp_path))
    assert_same_rows(
        report.drop("run_timestamp"),
        run_sql(hourly_sql.REPORT_WITHOUT_RUN_TIME, rough_dir),
    )
    (totals,) = documents(tmp_path / "report/totals")
    assert started_at < at(totals["run_timestamp"]) < datetime.now(UTC)
    assert (
        len(documents(tmp_path / "report/anomalies"))
        == totals["anomalies_detected"]
        > 0
    )
    for stage in ("raw", "features", "scored"):
        assert len(documents(tmp_path / stage)) == totals["total_data_points"]


@pytest.mark.parametrize(
    ("flagged", "rate"), [(0, 0.0), (3, 0.01), (10, 0.02), (30_000, 75.0)]
)
def test_report_schema_is_independent_of_anomaly_count(spark, tmp_path, flagged, rate):
    scored = spark.range(40_000).selectExpr(
        "'A' AS ticker", "timestamp(id) AS ts", f"id < {flagged} AS is_anomaly"
    )
    write_records(scored, f"{tmp_path}/scored")
    hourly.HourlyRun(spark, str(tmp_path)).report(at("2025-03-14"))
    (totals,), anomalies = (
        documents(tmp_path / "report" / subdir) for subdir in ("totals", "anomalies")
    )
    assert list(totals.values()) == [
        "2025-03-14T00:00:00.000000",
        40_000,
        flagged,
        rate,
    ]
    assert (
        list(map(list, anomalies))
        == [["run_timestamp", "ticker", "datetime", "close", "anomaly_score"]] * flagged
    )


def test_stage_can_be_retried_independently(spark, rough_dir, rough_detector, tmp_path):
    hourly.hourly_fetch_records(spark, rough_dir, str(tmp_path))
    job = hourly.HourlyRun(spark, str(tmp_path))
    job.compute_features()
    scored = job.detect(rough_detector)
    assert job.detect(rough_detector) == scored
    assert job.report() == (f"{tmp_path}/report", scored.rows, scored.anomalies)
    assert_same_rows(
        job.reported_anomalies().drop("run_timestamp"),
        run_sql(hourly_sql.REPORT_WITHOUT_RUN_TIME, rough_dir),
    )


def test_subsecond_bar_order_is_preserved_across_stages(spark, detector, tmp_path):
    timestamps = [
        at("2025-03-14T13:30") + step * 250 * datetime.resolution
        for step in (3, 0, 2, 1)
    ]
    bar_versions = create_dataframe(
        spark,
        [bar("A", ts, 1.0 + n, n) for n, ts in enumerate(timestamps)],
        schemas.BAR_SCHEMA,
    )
    job = hourly.HourlyRun(spark, str(tmp_path))
    job.run(bar_versions, detector)
    assert_same_rows(
        job.scored_records(),
        detector.detect(hourly.compute_recent_features(bar_versions)),
        exact=True,
    )


def test_empty_input_reports_zero_counts_and_null_rate(spark, empty_dir):
    (row,) = hourly.hourly_detection_run(spark, empty_dir).collect()
    assert tuple(row)[1:] == (0, 0, None, None, None, None, None)


def test_reruns_do_not_duplicate_alerts(spark, rough_dir, rough_detector, tmp_path):
    results = as_pandas(hourly.hourly_results_upsert(spark, rough_dir, str(tmp_path)))
    result_store = hourly.RunResultStore(spark, str(tmp_path))
    bar_versions = read_table(spark, rough_dir, "hourly_bars")
    for days_back in (0, 3):
        result_store.record_run(
            bar_versions,
            rough_detector,
            get_max_timestamp(bar_versions) - days_back * DAY,
        )
    assert_same_rows(result_store.results.read().drop("date"), results, exact=True)
    alerts = result_store.alerts.read().withColumnRenamed("as_of", "alerted_as_of")[
        "ticker", "ts", "alerted_as_of"
    ]
    assert_same_rows(alerts, results.dropna(subset="alerted_as_of")[alerts.columns])


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (publishing.publish_latest_quotes, publishing_sql.NEWEST_WATCHED_QUOTES),
        (publishing.backfill_quote_topic, publishing_sql.BACKFILLED_QUOTES),
    ],
    ids=["latest", "backfill"],
)
def test_published_quotes_round_trip_through_topic(
    spark, rough_dir, tmp_path, job, sql
):
    published = job(spark, rough_dir, str(tmp_path))
    expected = run_sql(sql, rough_dir)
    assert_same_rows(published.select(*expected.columns), expected, exact=True)
    for row in published.collect():
        assert list(json.loads(row.message).items()) == [
            (name, row[name]) for name in QUOTE_FIELDS
        ]
    consumed = decode_valid_quotes(FolderTopic(str(tmp_path)).read(spark))
    assert_same_rows(
        consumed.select(*QUOTE_FIELDS), published.select(*QUOTE_FIELDS), exact=True
    )


def test_every_message_is_decoded_or_quarantined(spark, rough_dir, tmp_path):
    decoded = feed.decode_quotes(spark, rough_dir, str(tmp_path))
    expected = run_sql(
        f"SELECT message_id, value, reason FROM ({shared_sql.MESSAGES})", rough_dir
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("arrived_at"),
        expected.dropna(subset="reason"),
    )
    assert decoded.count() == expected.reason.isna().sum()


@pytest.mark.parametrize(
    "job", [records.validate_record_files, records.record_file_features]
)
def test_rejected_files_are_quarantined_unchanged(spark, data_dir, tmp_path, job):
    job(spark, data_dir, str(tmp_path))
    rejected = records.validate_record_files(spark, data_dir).where(
        "status NOT IN ('ok', 'empty')"
    )
    expected = read_table(spark, data_dir, "record_files").join(
        rejected["file_id", "status"], "file_id"
    )
    assert not expected.isEmpty()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), expected)


def is_near_quantile(values, estimate: float, q: float, rank_error: float) -> bool:
    min_rank = (values < estimate - 1e-9).sum()
    max_rank = (values <= estimate + 1e-9).sum()
    return (
        min_rank <= (q + rank_error) * len(values) + 1
        and max_rank >= (q - rank_error) * len(values) - 1
    )


def test_approx_threshold_is_within_rank_error(spark, data_dir, empty_dir):
    scored_sql = shared_sql.scored(
        shared_sql.lenient_features(shared_sql.current_closes("minute_bars"))
    )
    scores = run_sql(scored_sql, data_dir).anomaly_score.dropna()
    count, offset = upkeep.calibrate_threshold_approx(spark, data_dir).first()
    assert count == len(scores) and is_near_quantile(scores, offset, 0.05, 0.0005)
    assert tuple(upkeep.calibrate_threshold_approx(spark, empty_dir).first()) == (
        0,
        None,
    )


def test_approx_delay_quantiles_are_within_rank_error(spark, data_dir):
    quotes = run_sql(shared_sql.QUOTES, data_dir)
    delays_by_hour = (
        (quotes.arrived_at - quotes.event_time)
        .dt.total_seconds()
        .groupby(quotes.arrived_at.dt.floor("h"))
    )
    actual = as_pandas(feed.quote_delay_quantiles_approx(spark, data_dir)).set_index(
        "hour_start"
    )
    assert len(actual) == len(delays_by_hour)
    for hour, delays in delays_by_hour:
        row = actual.loc[hour]
        assert (row.quotes, row.max_delay) == (len(delays), pytest.approx(delays.max()))
        assert all(
            is_near_quantile(delays, row[name], q, 0.001)
            for name, q in feed.DELAY_QUANTILES.items()
        )


def test_approx_distinct_ticker_counts_are_within_tolerance(spark, data_dir):
    quotes = run_sql(shared_sql.QUOTES, data_dir)
    tickers_by_window = quotes.ticker.groupby(quotes.event_time.dt.floor("5min"))
    actual = as_pandas(feed.active_tickers_approx(spark, data_dir)).set_index(
        "window_start"
    )
    assert actual.quotes.to_dict() == tickers_by_window.size().to_dict()
    assert actual.tickers.to_dict() == pytest.approx(
        tickers_by_window.nunique().to_dict(), rel=0.03
    )


def test_recalibrated_model_loads_and_matches_reported_anomaly_count(
    spark, small_dir, detector, tmp_path
):
    summary = upkeep.calibrate_threshold(spark, small_dir, str(tmp_path)).first()
    recalibrated = load_model(spark, str(tmp_path))
    training_df = training.training_rows(read_table(spark, small_dir, "daily_bars"))
    assert recalibrated.score_offset == summary.new_offset != detector.score_offset
    assert (
        recalibrated.detect(training_df).where("is_anomaly").count()
        == summary.flagged_after
    )


def test_model_export_preserves_scores_and_requires_all_artifacts(
    spark, small_dir, detector, tmp_path
):
    with pytest.raises(ModelError, match="scaler is missing"):
        upkeep.model_export_reload(spark, str(tmp_path))
    upkeep.model_export_reload(spark, small_dir, str(tmp_path))
    features = hourly.compute_recent_features(
        read_table(spark, small_dir, "hourly_bars")
    )
    assert_same_rows(
        load_model(spark, str(tmp_path)).detect(features),
        detector.detect(features),
        exact=True,
    )


@pytest.mark.parametrize(
    "job", [upkeep.model_export_reload, training.retrain_and_compare]
)
def test_export_and_retrain_reject_source_model_directory_as_output(
    spark, tmp_path, job
):
    with pytest.raises(ModelError, match="choose another folder"):
        job(spark, str(tmp_path), f"file://{tmp_path}/")


def test_trade_is_counted_in_every_hourly_bar_containing_it(spark, either_plan):
    start = at("2025-03-10T13:30")
    epsilon = datetime.resolution
    flagged_bars = create_dataframe(
        spark,
        [("A", start), ("A", start + HOUR / 2), ("B", start)],
        "ticker STRING, ts TIMESTAMP",
    )
    timestamps = [
        start - epsilon,
        start,
        start + HOUR - epsilon,
        start + HOUR - epsilon,
        start + HOUR,
        start + 1.5 * HOUR,
    ]
    trades = [
        (trade_id, "A", ts, float(trade_id), None if trade_id == 1 else 5)
        for trade_id, ts in enumerate(timestamps)
    ]
    actual = with_trade_summary(
        flagged_bars, create_dataframe(spark, trades * 2, schemas.TRADE_SCHEMA), HOUR
    ).orderBy("ticker", "ts")
    assert [tuple(row)[2:] for row in actual.collect()] == [
        (3, 10, 1.0, 3.0, 2),
        (3, 15, 2.0, 4.0, 2),
        (0, 0, None, None, None),
    ]


def test_tickers_interval_and_period_are_configurable(spark, small_dir, detector):
    month_scores = run_sql(
        shared_sql.scored(
            shared_sql.lenient_features(
                shared_sql.current_closes("daily_bars", "1 month")
            )
        ),
        small_dir,
    )
    ticker = month_scores.ticker.min()
    bar_versions = read_table(spark, small_dir, "daily_bars")
    assert_same_rows(
        dashboard.analyze(bar_versions, detector, [ticker], "1mo").bars.drop("date"),
        month_scores[month_scores.ticker == ticker],
    )
    hourly_bars = run_sql(shared_sql.current_closes("hourly_bars", "1 day"), small_dir)
    assert_same_rows(
        bars.bar_history(spark, small_dir, [ticker], "1h", "1d").drop("date"),
        hourly_bars[hourly_bars.ticker == ticker],
    )
    with pytest.raises(ValueError, match="Unknown period"):
        dashboard.analyze(bar_versions, detector, period="5d")
