"""Tests for streaming jobs, restarting the query between input batches. All messages are synthetic."""

import json
import os
from collections.abc import Callable
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import Mock, call

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch import schemas
from tapewatch.functions.times import MINUTE, iso_text
from tapewatch.operators.quotes import decode_valid_quotes
from tapewatch.plans.publishing import publish_history
from tapewatch.sources.keyed_table import KeyedTable
from tapewatch.sources.tables import read_if_present, read_table, stream_files
from tapewatch.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tapewatch.streaming import (
    alerts,
    alerts_sql,
    bars,
    bars_sql,
    quotes,
    quotes_sql,
    scoring,
    scoring_sql,
    windows,
)
from tapewatch.streaming.runner import CONSOLE, RunConfig
from tests.support import (
    assert_same_rows,
    at,
    bar,
    configured,
    create_dataframe,
    records,
    run_sql,
)

# Batches of (time, close). The third is behind the watermark but its window is still open; the fifth is dropped as late.
MICRO_BATCHES = [
    [("10:00", 100), ("10:01", 102)],
    [("10:06", 110)],
    [("10:02", 104)],
    [("10:08", 112)],
    [("10:03", 999)],
]


class StreamHarness:
    """Test harness with an input topic, a sink and a checkpoint under one temporary directory."""

    def __init__(self, spark, base_dir):
        self.spark, self.sent = spark, 0
        self.topic = FolderTopic(f"{base_dir}/in")
        self.sink = f"{base_dir}/out"
        self.run = RunConfig(f"{base_dir}/checkpoint")

    def send(self, prices: list[tuple[str, float]], day: str = "2025-03-13") -> None:
        payloads = [
            json.dumps({"ticker": "A", "timestamp": f"{day}T{time}:00", "close": close})
            for time, close in prices
        ]
        rows = [
            (self.sent + i, at("2025-03-13T12:00"), payload.encode())
            for i, payload in enumerate([*payloads, "{oops"])
        ]
        self.sent += len(rows)
        self.deliver(create_dataframe(self.spark, rows, schemas.MESSAGE_SCHEMA))

    def deliver(self, df: DataFrame) -> None:
        df.coalesce(1).write.mode("append").parquet(self.topic.path)

    def drain(self, start_query: Callable, starting_offsets: str = "earliest") -> None:
        start_query(
            self.spark, self.topic, self.sink, self.run, starting_offsets
        ).awaitTermination()


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def in_two_deliveries(spark, feed, rough_dir, monkeypatch) -> Callable:
    """Stream a table to a job in two out-of-order batches. The second fails after its first write and is retried."""

    def inject_failure_after(write: Callable) -> Callable:
        def write_then_fail(*args) -> None:
            write(*args)
            raise OSError("stopped")

        return write_then_fail

    def run_batches(table_name: str, start_query: Callable) -> None:
        df = read_table(spark, rough_dir, table_name)
        bucket = F.pmod(F.xxhash64(*df.columns), F.lit(5))
        # Bars and trades may be duplicated across batches, but message and request IDs are unique.
        first_batch = df.filter(bucket < 3)
        second_batch = df.filter(bucket >= (2 if "ts" in df.columns else 3))
        feed.deliver(first_batch)
        stream = stream_files(spark, feed.topic.path, schemas.TABLE_SCHEMAS[table_name])
        start_query(stream).awaitTermination()
        feed.deliver(second_batch)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            for method_name in ("upsert", "insert_new"):
                patch.setattr(
                    KeyedTable,
                    method_name,
                    inject_failure_after(getattr(KeyedTable, method_name)),
                )
            start_query(stream).awaitTermination()
        start_query(stream).awaitTermination()

    return run_batches


def collect_window_stats(df: DataFrame, *sort_cols: str) -> list[tuple]:
    """Return the start time (HH:mm), mean close and volatility of each window."""
    start_time = F.substring(iso_text("window_start"), 12, 5)
    stats_df = df.orderBy(*sort_cols, "window_start").select(
        start_time, "rolling_avg_close", F.round("volatility", 6)
    )
    return [tuple(row) for row in stats_df.collect()]


def test_starting_from_latest_emits_all_subsequent_updates(spark, feed):
    feed.send([("10:00", 5)])
    feed.drain(windows.start_window_updates, "latest")
    for prices in MICRO_BATCHES:
        feed.send(prices)
        feed.drain(windows.start_window_updates, "latest")
    assert collect_window_stats(
        windows.read_window_updates(spark, feed.sink), "batch_id"
    ) == [
        ("10:00", 101.0, 1.414214),
        ("10:05", 110.0, None),
        ("10:00", 102.0, 2.0),
        ("10:05", 111.0, 1.414214),
    ]


@pytest.mark.parametrize("file_time", [1_000_000, 1], ids=["equal", "older"])
def test_files_added_after_subscribing_are_processed_regardless_of_mtime(
    spark, feed, file_time
):
    seen_files = set()
    for close, mtime in ((1, 1_000_000), (2, file_time)):
        feed.send([("10:00", close)])
        (file,) = set(Path(feed.topic.path).glob("*.parquet")) - seen_files
        os.utime(file, (mtime, mtime))
        seen_files.add(file)
        feed.drain(quotes.start_quote_log, "latest")
    assert [row.line[-19:] for row in spark.read.parquet(feed.sink).collect()] == [
        " 2.0 | Volume: None"
    ]


def test_republished_bars_get_higher_message_ids(spark, feed):
    timestamps = [at("2025-03-13T14:00") + minute * MINUTE for minute in range(200)]
    for close in (1.0, 3.0, 2.0):
        publish_history(
            create_dataframe(
                spark, [bar("A", ts, close, 1) for ts in timestamps], schemas.BAR_SCHEMA
            ),
            feed.topic,
        )
    published = records(decode_valid_quotes(feed.topic.read(spark)), "message_id")
    assert [row["close"] for row in published] == [1.0] * 200 + [3.0] * 200 + [
        2.0
    ] * 200
    assert len({row["message_id"] for row in published}) == 600


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_defaults_to_rocksdb_unless_configured(spark, feed, chosen):
    key = "spark.sql.streaming.stateStore.providerClass"
    overrides = (
        {key: f"org.apache.spark.sql.execution.streaming.state.{chosen}"}
        if chosen
        else {}
    )
    feed.send(MICRO_BATCHES[0])
    with configured(spark, overrides):
        query = windows.start_window_stats(
            spark, feed.topic, feed.sink, feed.run, "earliest"
        )
        query.awaitTermination()
        assert spark.conf.get(key, None) == overrides.get(key)
    metrics = query.lastProgress.stateOperators[0].customMetrics
    assert any(name.startswith("rocksdb") for name in metrics) == (chosen is None)


def test_window_table_keeps_latest_update_and_drops_late_quotes(spark, feed):
    for prices in (
        MICRO_BATCHES[0] + MICRO_BATCHES[1],
        MICRO_BATCHES[2] + MICRO_BATCHES[3],
        MICRO_BATCHES[4],
    ):
        feed.send(prices)
        feed.drain(windows.start_window_stats)
    assert collect_window_stats(windows.window_table(spark, feed.sink).read()) == [
        ("10:00", 102.0, 2.0),
        ("10:05", 111.0, 1.414214),
    ]


def test_backlog_writes_one_file_per_hour_not_per_state_partition(
    spark, small_dir, tmp_path
):
    windows.stream_window_stats(spark, small_dir, str(tmp_path))
    assert {
        len(list(hour_dir.glob("*.parquet")))
        for hour_dir in tmp_path.glob("windows/hour=*")
    } == {1}


def test_watermark_drops_no_rows_from_initial_backlog(spark, feed):
    feed.send([("10:00", 1)])
    feed.send([("19:00", 2)], day="1969-12-31")
    feed.drain(windows.start_window_stats)
    assert collect_window_stats(windows.window_table(spark, feed.sink).read()) == [
        ("19:00", 2.0, None),
        ("10:00", 1.0, None),
    ]


def test_late_quote_updates_only_open_sliding_windows(spark, feed):
    for prices in ([("10:09", 1)], [("10:04", 2)]):
        feed.send(prices)
        feed.drain(partial(windows.start_window_stats, slide=MINUTE))
    late_windows_df = (
        windows.window_table(spark, feed.sink).read().filter("rolling_avg_close = 2")
    )
    assert collect_window_stats(late_windows_df) == [
        ("10:03", 2.0, None),
        ("10:04", 2.0, None),
    ]


def test_window_is_appended_once_when_closed(spark, feed):
    closed_windows = [("10:00", 102.0, 2.0)]
    for prices, expected in zip(
        MICRO_BATCHES, [[], [], [], closed_windows, closed_windows]
    ):
        feed.send(prices)
        feed.drain(windows.start_closed_windows)
        assert (
            collect_window_stats(
                read_if_present(spark, feed.sink, windows.WINDOW_STATS_SCHEMA)
            )
            == expected
        )


def test_quote_log_writes_exactly_once_across_restarts(spark, feed):
    for prices in ([("10:06", 12)], [], [("09:00", 0.0007)]):
        feed.send(prices)
        feed.drain(quotes.start_quote_log)
    assert [row["line"] for row in records(spark.read.parquet(feed.sink))] == [
        "[2025-03-13T10:06:00] A | Close: 12.0 | Volume: None",
        "[2025-03-13T09:00:00] A | Close: 0.0007 | Volume: None",
    ]


def test_console_sink_prints_all_rows(spark, feed, capsys):
    feed.send([(f"10:{minute:02}", minute) for minute in range(30)])
    quotes.start_quote_log(spark, feed.topic, CONSOLE, feed.run).awaitTermination()
    assert sorted(
        json.loads(line)["message_id"] for line in capsys.readouterr().out.splitlines()
    ) == list(range(30))


def test_archive_deduplicates_and_keeps_late_quotes(
    spark, feed, in_two_deliveries, rough_dir
):
    in_two_deliveries(
        "quote_messages",
        lambda _: quotes.start_quote_archive(spark, feed.topic, feed.sink, feed.run),
    )
    expected = run_sql(quotes_sql.STREAM_QUOTE_ARCHIVE, rough_dir)
    assert_same_rows(
        quotes.archive_table(spark, feed.sink).read().select(*expected.columns),
        expected,
    )
    messages_df = read_table(spark, rough_dir, "quote_messages")
    invalid_df = messages_df.join(
        decode_valid_quotes(messages_df), "message_id", "left_anti"
    )
    assert records(
        quotes.quarantine_table(spark, feed.sink).read().select(*messages_df.columns)
    ) == records(invalid_df)


def test_latest_quotes_do_not_depend_on_batching(
    spark, feed, in_two_deliveries, rough_dir
):
    in_two_deliveries(
        "quote_messages",
        lambda _: quotes.start_latest_quotes(spark, feed.topic, feed.sink, feed.run),
    )
    actual = quotes.latest_quote_table(spark, feed.sink).read().drop("bucket")
    assert_same_rows(actual, run_sql(quotes_sql.STREAM_LATEST_QUOTES, rough_dir))


def test_minute_bars_count_late_and_duplicate_trades_once(
    spark, feed, in_two_deliveries, rough_dir
):
    in_two_deliveries(
        "trade_ticks", lambda stream: bars.start_trade_bars(stream, feed.sink, feed.run)
    )
    table = bars.minute_bar_table(spark, feed.sink)
    assert_same_rows(
        table.read().select(*table.columns),
        run_sql(bars_sql.STREAM_TICKS_TO_BARS, rough_dir),
    )


def test_bar_scores_do_not_depend_on_batching(
    spark, feed, in_two_deliveries, rough_dir, rough_detector
):
    in_two_deliveries(
        "hourly_bars",
        lambda stream: scoring.start_bar_scoring(
            stream, rough_detector, feed.sink, feed.run
        ),
    )
    expected = run_sql(scoring_sql.STREAM_SCORE_BARS, rough_dir)
    assert_same_rows(
        scoring.scored_bar_table(spark, feed.sink).read().select(*expected.columns),
        expected,
    )


def test_quote_scores_do_not_depend_on_batching(
    spark, feed, in_two_deliveries, rough_dir, rough_detector
):
    in_two_deliveries(
        "quote_messages",
        lambda stream: scoring.start_quote_scoring(
            stream, rough_detector, feed.sink, feed.run
        ),
    )
    expected = run_sql(scoring_sql.STREAM_SCORE_QUOTES, rough_dir)
    assert_same_rows(
        scoring.scored_quote_table(spark, feed.sink).read().select(*expected.columns),
        expected,
    )


def test_new_quote_writes_one_row_regardless_of_table_size(spark, feed, detector):
    row_count_snapshots = []
    for prices in (
        [(f"{hour}:{minute:02}", minute) for hour in (10, 11) for minute in range(59)],
        [("11:59", 7)],
    ):
        feed.send(prices)
        messages_df = feed.topic.subscribe(spark, feed.run.checkpoint)
        scoring.start_quote_scoring(
            messages_df, detector, feed.sink, feed.run
        ).awaitTermination()
        row_count_snapshots.append(
            {
                file: pq.read_metadata(file).num_rows
                for file in Path(feed.sink).rglob("*.parquet")
            }
        )
    before, after = row_count_snapshots
    assert before.items() < after.items() and [
        after[file] for file in after.keys() - before.keys()
    ] == [1]


def test_backlog_alerts_match_reference_sql_and_are_published(
    spark, rough_dir, tmp_path
):
    alerts_df = alerts.stream_quote_alerts(spark, rough_dir, str(tmp_path))
    assert_same_rows(
        alerts_df.drop("message"), run_sql(alerts_sql.ALERTS_WITHOUT_MESSAGE, rough_dir)
    )
    rows = records(alerts_df, "message")
    for row in rows:
        message = json.loads(row["message"])
        assert at(message.pop("timestamp")) == row["event_time"]
        assert message == {
            name: row[name] for name in ("ticker", "close", "anomaly_score")
        }
    received = records(FolderTopic(f"{tmp_path}/topic").read(spark), "value")
    assert rows and [row["value"].decode() for row in received] == [
        row["message"] for row in rows
    ]


def test_alert_cooldown_spans_batches_and_failed_publish_loses_no_alerts(
    spark, feed, detector, monkeypatch
):
    alert_topic = FolderTopic(feed.sink)
    flag_all_detector = replace(detector, score_offset=0.0)

    def run_and_collect_alert_times() -> list[str]:
        alerts.start_quote_alerts(
            spark, feed.topic, alert_topic, flag_all_detector, feed.run
        ).awaitTermination()
        return sorted(
            json.loads(row.value)["timestamp"][11:16]
            for row in alert_topic.read(spark).collect()
        )

    feed.send([("10:00", 1), ("10:03", 2)])
    assert run_and_collect_alert_times() == ["10:00"]
    feed.send([("10:00", 3), ("10:08", 4), ("10:14", 5), ("09:00", 6)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="unreachable"
    ):
        patch.setattr(FolderTopic, "publish", Mock(side_effect=OSError("unreachable")))
        run_and_collect_alert_times()
    assert (
        run_and_collect_alert_times()
        == run_and_collect_alert_times()
        == ["09:00", "10:00", "10:14"]
    )


def test_live_query_processes_one_file_per_batch_and_cleans_up_scratch_tables(
    spark, feed, detector
):
    for close in (10, 20, 60):
        feed.send([(f"10:{close // 10:02}", close)])
    list_scratch_dirs = partial(
        Path(spark.conf.get("spark.checkpoint.dir")).glob, "tapewatch/scratch-*"
    )
    dirs_before = set(list_scratch_dirs())
    run_config = replace(feed.run, every="0 seconds")
    messages_df = replace(feed.topic, files_per_batch=1).subscribe(
        spark, run_config.checkpoint
    )
    query = scoring.start_quote_scoring(messages_df, detector, feed.sink, run_config)
    query.processAllAvailable()
    query.stop()
    scored_rows = records(
        scoring.scored_quote_table(spark, feed.sink).read(), "event_time"
    )
    assert [row["rolling_avg_close"] for row in scored_rows] == [10.0, 15.0, 30.0]
    assert query.lastProgress.batchId >= 2 and set(list_scratch_dirs()) == dirs_before


def test_scoring_handles_extreme_but_parseable_timestamps(spark, feed, detector):
    for time in ("00:00", "00:01"):
        for day in ("0001-01-01", "1582-10-10", "9999-12-31"):
            feed.send([(time, 5)], day)
        messages_df = feed.topic.subscribe(spark, feed.run.checkpoint)
        scoring.start_quote_scoring(
            messages_df, detector, feed.sink, feed.run
        ).awaitTermination()
    assert (
        scoring.scored_quote_table(spark, feed.sink)
        .read()
        .dropna(subset="anomaly_score")
        .count()
        == 6
    )


def test_every_request_is_logged_or_quarantined_once(
    spark, feed, in_two_deliveries, rough_dir, rough_detector
):
    in_two_deliveries(
        "scoring_requests",
        lambda stream: scoring.start_request_scoring(
            stream, rough_detector, feed.sink, feed.run
        ),
    )
    expected = run_sql(scoring_sql.STREAM_SCORE_REQUESTS, rough_dir)
    assert_same_rows(
        scoring.prediction_table(spark, feed.sink).read().select(*expected.columns),
        expected,
    )
    requests_df = read_table(spark, rough_dir, "scoring_requests")
    failed_df = requests_df.filter(
        ~F.col("request_id").isin(set(expected.request_id.tolist()))
    )
    assert_same_rows(
        scoring.failed_request_table(spark, feed.sink)
        .read()
        .select(*requests_df.columns),
        failed_df,
    )


def test_publisher_never_regresses_to_older_bar(spark, feed):
    start = at("2025-03-13T14:00")
    topic = FolderTopic(feed.sink)
    for rows in (
        [
            bar("A", start, 1.0, 1),
            bar("A", start + MINUTE, 2.0, 1),
            bar("B", start, 5.0, 1),
        ],
        [bar("A", start, 9.0, 1, fetch=9)],
        [bar("A", start + MINUTE, 3.0, 1, fetch=1)],
    ):
        feed.deliver(create_dataframe(spark, rows, schemas.BAR_SCHEMA))
        versions_df = stream_files(spark, feed.topic.path, schemas.BAR_SCHEMA)
        bars.start_publisher(
            versions_df, topic, feed.run.checkpoint, every=None
        ).awaitTermination()
    published = records(decode_valid_quotes(topic.read(spark)), "event_time", "ticker")
    assert [(row["ticker"], row["close"]) for row in published] == [
        ("A", 2.0),
        ("B", 5.0),
        ("A", 2.0),
        ("A", 3.0),
    ]


def test_last_published_quote_matches_latest_bar_per_ticker(spark, rough_dir):
    published_df = bars.stream_publish_latest(spark, rough_dir).drop("timestamp")
    assert_same_rows(published_df, run_sql(bars_sql.LAST_PUBLISHED_QUOTES, rough_dir))


def test_open_topic_parses_uris():
    assert open_topic("kafka://one:9092,two:9092/quotes") == KafkaTopic(
        "one:9092,two:9092", "quotes"
    )
    assert open_topic("hdfs://data/quotes") == FolderTopic("hdfs://data/quotes")
    with pytest.raises(ValueError):
        open_topic("kafka://one:9092")


def test_kafka_options_are_passed_to_source_and_sink(spark):
    # Dummy credential, not a real secret.
    options = {
        "kafka.security.protocol": "SSL",
        "kafka.ssl.key.password": "not-a-password",
    }
    topic = open_topic("kafka://one:9092/quotes", options)
    mock_spark = Mock()
    mock_messages = Mock()
    topic.subscribe(mock_spark, "unused", "latest")
    topic.publish(mock_messages)
    connection_options = options | {"kafka.bootstrap.servers": "one:9092"}
    expected_read = (
        call.format("kafka")
        .options(**connection_options, subscribe="quotes", startingOffsets="latest")
        .load()
    )
    expected_write = (
        call.format("kafka").options(**connection_options, topic="quotes").save()
    )
    mock_spark.readStream.assert_has_calls(expected_read.call_list())
    mock_messages.select.return_value.write.assert_has_calls(expected_write.call_list())
    assert "password" not in repr(topic)


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    rows = [
        (b"{}", partition, offset, at("2025-03-13"))
        for offset in range(3)
        for partition in range(3)
    ]
    messages_df = from_kafka_records(
        create_dataframe(
            spark,
            rows,
            "value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP",
        )
    )
    ids = [row.message_id for row in messages_df.collect()]
    assert (
        messages_df.dtypes == create_dataframe(spark, [], schemas.MESSAGE_SCHEMA).dtypes
    )
    assert ids == sorted(set(ids))
