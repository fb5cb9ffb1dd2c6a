import json
import re

import pytest

from tapewatch import schemas
from tapewatch.catalog import discover_standard_jobs
from tapewatch.cli import main
from tapewatch.functions.times import DAY
from tests.support import at, bar, create_dataframe


def run(command: str) -> None:
    main(command.split())


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in discover_standard_jobs().values())


def test_train_detect_analyze_and_answer_end_to_end(spark, small_dir, tmp_path, caplog):
    daily_path = f"{small_dir}/daily_bars.parquet"
    hourly_path = f"{small_dir}/hourly_bars.parquet"
    model_path = tmp_path / "model"
    run(f"train --bars {daily_path} --model {model_path} --trees 20")
    assert re.search(
        r"Read \d+ rows of 3 tickers and kept \d+ for training; flagged \d+ anomalies \(5.0%\)",
        caplog.text,
    )
    run(f"hourly --bars {hourly_path} --model {model_path} --output {tmp_path}/hourly")
    run(f"alert --bars {hourly_path} --model {model_path} --output {tmp_path}/ledger")
    alert_count = spark.read.parquet(f"{tmp_path}/ledger/alerts").count()
    assert (
        spark.read.json(f"{tmp_path}/hourly/report/totals").first().anomalies_detected
        == alert_count
    )

    run(
        f"analyze --bars {daily_path} --model {model_path} --output {tmp_path}/dashboard --period 3mo"
    )
    snapshot = spark.read.parquet(f"{tmp_path}/dashboard/snapshot").first()
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", snapshot.last_updated)
    run(
        f"answer --requests {small_dir}/scoring_requests.parquet --model {model_path} --output {tmp_path}/answers"
    )
    request_count = spark.read.parquet(f"{small_dir}/scoring_requests.parquet").count()
    assert spark.read.json(f"{tmp_path}/answers/responses").count() == request_count


def test_import_publish_and_consume_topic(spark, tmp_path):
    # Synthetic CSV export.
    (tmp_path / "a.csv").write_text(
        "Datetime,Close,Volume\n2025-01-10 14:30:00,1.5,10\n2025-01-10 14:31:00,2.5,20\n"
    )
    run(f"import-bars --csv {tmp_path}/a.csv --ticker A --output {tmp_path}/bars")
    run(f"publish --bars {tmp_path}/bars --topic {tmp_path}/topic --backfill")
    for job in ("replay", "window-stats"):
        path_args = f"--topic {tmp_path}/topic --sink {tmp_path}/{job} --checkpoint {tmp_path}/at-{job}"
        run(f"{job} {path_args} --start earliest --once")
    lines = sorted(
        row.line for row in spark.read.parquet(f"{tmp_path}/replay").collect()
    )
    assert lines[0] == "[2025-01-10T14:30:00.000000] A | Close: 1.5 | Volume: 10"
    assert [
        row.rolling_avg_close
        for row in spark.read.parquet(f"{tmp_path}/window-stats").collect()
    ] == [2.0]


def test_delisted_ticker_uses_global_training_period(spark, tmp_path, caplog):
    days = [at("2024-01-01") + day * DAY for day in range(300)]
    rows = [
        *(bar("OLD", ts, 1.0 + n % 7, n) for n, ts in enumerate(days)),
        bar("NEW", at("2025-07-18"), 1.0, 1),
    ]
    create_dataframe(spark, rows, schemas.BAR_SCHEMA).write.parquet(f"{tmp_path}/bars")
    run(
        f"train --bars {tmp_path}/bars --model {tmp_path}/model --trees 2 --period 1y --tickers OLD"
    )
    assert "Read 100 rows of 1 tickers" in caplog.text


def test_file_reports_writes_one_report_per_input_file(spark, small_dir, tmp_path):
    # Synthetic records with one extreme outlier. One file is deliberately truncated.
    hourly_records = [
        {"datetime": f"2025-01-10 1{n}:30:00", "close": close, "ticker": "A"}
        for n, close in enumerate([30, 30.5, 9e4])
    ]
    (tmp_path / "in").mkdir()
    for name, content in {
        "sound": json.dumps(hourly_records, indent=1),
        "empty": "[]",
        "cut": json.dumps(hourly_records)[:-9],
    }.items():
        (tmp_path / "in" / name).write_text(content)
    for _ in range(2):
        run(
            f"file-reports --files {tmp_path}/in --model {small_dir} --output {tmp_path}/out"
        )
    totals_df = spark.read.json(f"{tmp_path}/out/report/totals").orderBy("path")
    actual = [
        tuple(row)
        for row in totals_df["status", "total_data_points", "anomaly_rate"].collect()
    ]
    assert actual == [("unreadable", None, None), ("empty", 0, None), ("ok", 3, 33.33)]
    assert [
        row.record_no
        for row in spark.read.json(f"{tmp_path}/out/report/anomalies").collect()
    ] == [2]


def test_review_events_reports_or_quarantines_every_event(spark, small_dir, tmp_path):
    daily_path = f"{small_dir}/daily_bars.parquet"
    events_path = f"{small_dir}/market_events.parquet"
    run(
        f"review-events --bars {daily_path} --events {events_path} --model {small_dir} --output {tmp_path}"
    )
    counts = [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("by_event", "quarantine")
    ]
    assert sum(counts) == spark.read.parquet(events_path).count()


def test_runs_job_by_name_and_saves_result(spark, small_dir, tmp_path):
    run(f"run ticker_coverage --data {small_dir} --save {tmp_path}/coverage")
    assert "daily_count" in spark.read.parquet(f"{tmp_path}/coverage").columns
    with pytest.raises(SystemExit, match="writes no tables"):
        run(f"run ticker_coverage --data {small_dir} --output {tmp_path}/unused")
