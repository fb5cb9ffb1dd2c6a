from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapewatch import schemas
from tapewatch.functions.times import DAY
from tapewatch.operators.features import bar_features
from tapewatch.plans.bars import (
    bar_history_table,
    daily_bars_upsert,
    get_last_batch_cutoff,
    merge_bars,
    seed_bar_history,
    union_bar_history,
)
from tapewatch.plans.bars_sql import DAILY_BARS_UPSERT
from tapewatch.plans.features import refresh_daily_features
from tapewatch.plans.quality import validate_bars
from tapewatch.sources.json_records import read_records, write_records
from tapewatch.sources.keyed_table import KeyedTable, by_date
from tapewatch.sources.tables import read_table
from tapewatch.sources.workspace import (
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from tests.support import assert_same_rows, at, bar, create_dataframe, records, run_sql

START = at("2024-01-01")
NOTES_SCHEMA = "ts TIMESTAMP, name STRING, note STRING"


@pytest.fixture
def notes(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(
        spark, f"{tmp_path}/notes", NOTES_SCHEMA, ("ts", "name"), by_date("ts")
    )
    assert table.read().isEmpty()
    table.upsert(
        create_dataframe(
            spark,
            [(START, "a", "old"), (START, None, "old"), (START + DAY, "a", "old")],
            NOTES_SCHEMA,
        )
    )
    return table


def read_table_rows(table: KeyedTable) -> list[tuple]:
    return [
        (row["ts"].day, row["name"], row["note"])
        for row in records(table.read(), "ts", "name")
    ]


def list_data_files(table_path: str) -> set[Path]:
    return set(Path(table_path).glob("*=*/*.parquet"))


def count_parquet_rows(files: set[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_upsert_writes_only_incoming_rows(spark, notes):
    for _ in range(2):
        files_before = list_data_files(notes.path)
        notes.upsert(
            create_dataframe(
                spark,
                [(START, None, "new"), (START + 2 * DAY, "a", "new")],
                NOTES_SCHEMA,
            )
        )
        assert read_table_rows(notes) == [
            (1, "a", "old"),
            (1, None, "new"),
            (2, "a", "old"),
            (3, "a", "new"),
        ]
        assert (
            files_before < list_data_files(notes.path)
            and count_parquet_rows(list_data_files(notes.path) - files_before) == 2
        )


def test_exceeding_max_revisions_compacts_partition_and_removes_staging_files(
    spark, notes
):
    files_before = list_data_files(notes.path)
    table = replace(notes, max_revisions=2)
    for note, expected_row_count in (
        ("first", 4),
        ("second", 5),
        ("third", 3),
        (None, 4),
    ):
        table.upsert(create_dataframe(spark, [(START, "a", note)], NOTES_SCHEMA))
        assert read_table_rows(table) == [
            (1, "a", note),
            (1, None, "old"),
            (2, "a", "old"),
        ]
        assert (
            count_parquet_rows(set(Path(table.path).rglob("*.parquet")))
            == expected_row_count
        )
    table.fold()
    assert spark.read.parquet(table.path).count() == 3
    assert [
        path.parent.name for path in files_before & list_data_files(notes.path)
    ] == ["date=2024-01-02"]


def test_insert_new_skips_existing_keys(spark, notes):
    for rows in (
        [(START, None, "new"), (START, "b", "new")],
        [(START, "b", "newer")],
        [],
    ):
        notes.insert_new(create_dataframe(spark, rows, NOTES_SCHEMA))
    assert read_table_rows(notes) == [
        (1, "a", "old"),
        (1, "b", "new"),
        (1, None, "old"),
        (2, "a", "old"),
    ]


def test_upsert_recovers_from_interrupted_partition_swap(spark, notes, monkeypatch):
    original_finish_pending = KeyedTable.finish_pending
    notes = replace(notes, max_revisions=0)

    def fail_during_swap(table: KeyedTable) -> None:
        if Path(table.path, "_folding/pending").exists():
            create_dataframe(spark, [], NOTES_SCHEMA).write.mode("overwrite").parquet(
                f"{table.path}/date=2024-01-01"
            )
            raise OSError("stopped")

    updates_df = create_dataframe(spark, [(START, "a", "new")], NOTES_SCHEMA)
    monkeypatch.setattr(KeyedTable, "finish_pending", fail_during_swap)
    with pytest.raises(OSError):
        notes.upsert(updates_df)
    assert read_table_rows(notes) == [(2, "a", "old")]
    monkeypatch.setattr(KeyedTable, "finish_pending", original_finish_pending)
    notes.upsert(updates_df)
    assert read_table_rows(notes) == [
        (1, "a", "new"),
        (1, None, "old"),
        (2, "a", "old"),
    ]


def test_merge_bars_ignores_replayed_and_stale_batches(spark, tmp_path):
    table = bar_history_table(spark, str(tmp_path / "bars"))
    history = [bar("A", START, 1.0, 1, fetch=5), bar("A", START + DAY, 2.0, 2, fetch=5)]
    new_batch = [
        bar("A", START + DAY, None, None, fetch=9),
        bar("B", START, 3.0, 3, fetch=9),
    ] * 2
    stale_batch = [bar("A", START, 7.0, 7, fetch=1), bar("B", START, 7.0, 7, fetch=1)]
    seed_bar_history(table, create_dataframe(spark, history, schemas.BAR_SCHEMA))
    for rows in (new_batch, new_batch, stale_batch):
        merge_bars(table, create_dataframe(spark, rows, schemas.BAR_SCHEMA))
        actual = [
            (row["close"], row["outcome"])
            for row in records(table.read(), "ticker", "ts")
        ]
        assert actual == [(1.0, "kept"), (None, "updated"), (3.0, "inserted")]
        assert count_parquet_rows(list_data_files(table.path)) == 4


@pytest.mark.parametrize(
    "left_behind",
    ["an empty folder", "uncommitted files", "half a commit", "a finished run"],
)
def test_upsert_job_is_idempotent_after_partial_or_complete_run(
    spark, small_dir, tmp_path, left_behind
):
    versions_df = read_table(spark, small_dir, "daily_bars")
    if left_behind == "uncommitted files":
        versions_df.write.parquet(
            f"{tmp_path}/_temporary/0/_temporary/attempt/month=2024-01-01"
        )
    elif left_behind == "half a commit":
        history_df = versions_df.filter(
            (F.col("fetched_at") <= get_last_batch_cutoff(versions_df))
            & (F.col("ts") < START)
        )
        seed_bar_history(bar_history_table(spark, str(tmp_path)), history_df)
    elif left_behind == "a finished run":
        daily_bars_upsert(spark, small_dir, str(tmp_path))
    assert_same_rows(
        daily_bars_upsert(spark, small_dir, str(tmp_path)),
        run_sql(DAILY_BARS_UPSERT, small_dir),
    )


def test_incremental_refresh_matches_full_recompute(spark, either_plan, tmp_path):
    rng = np.random.default_rng(6)

    def make_bars(ticker: str, days, fetch: int, has_close: bool = True) -> list[tuple]:
        return [
            bar(
                ticker,
                START + day * DAY,
                rng.integers(1, 99) / 4 if has_close else None,
                int(rng.integers(99)),
                fetch,
            )
            for day in days
        ]

    history = [
        *make_bars("DENSE", range(200), 1),
        *make_bars("SPARSE", range(0, 200, 15), 1),
        *make_bars("IDLE", range(9), 1),
    ]
    history += [
        *make_bars("HALTED", range(10), 1),
        *make_bars("HALTED", range(10, 200), 1, has_close=False),
    ]
    new_bars = [
        row
        for ticker in ("DENSE", "SPARSE", "HALTED", "NEW")
        for row in make_bars(ticker, [200, 201], 2)
    ]
    corrections = [
        *make_bars("HALTED", [9], 3),
        *make_bars("DENSE", [100], 3),
        *make_bars("DENSE", [150], 0),
        *make_bars("SPARSE", [-40, 77], 3),
    ]
    ingested_rows = []
    for rows in (history, new_bars, corrections + new_bars):
        ingested_rows += rows
        actual = refresh_daily_features(
            create_dataframe(spark, rows, schemas.BAR_SCHEMA),
            str(tmp_path / "features"),
        )
        expected = bar_features(
            create_dataframe(spark, ingested_rows, schemas.BAR_SCHEMA)
        )
        assert_same_rows(actual.select(*expected.columns), expected, exact=True)


def test_refresh_writes_only_affected_month_partitions(spark, tmp_path):
    path = str(tmp_path / "features")
    refresh_daily_features(
        create_dataframe(
            spark,
            [bar("A", START + day * DAY, 1.0 + day, day) for day in range(120)],
            schemas.BAR_SCHEMA,
        ),
        path,
    )
    files_before = list_data_files(path)
    refresh_daily_features(
        create_dataframe(
            spark, [bar("A", at("2024-02-03"), 9.0, 9, fetch=1)], schemas.BAR_SCHEMA
        ),
        path,
    )
    assert {file.parent.name for file in files_before ^ list_data_files(path)} == {
        "month=2024-02-01"
    }


def test_sparse_corrections_write_only_dependent_rows(spark, tmp_path):
    path = str(tmp_path / "features")
    tickers = "ABCDEFGHIJKL"
    history = [
        bar(ticker, START + day * DAY, 1.0 + day, day)
        for ticker in tickers
        for day in range(365)
    ]
    refresh_daily_features(create_dataframe(spark, history, schemas.BAR_SCHEMA), path)
    files_before = list_data_files(path)
    corrections = [
        bar(ticker, START + 30 * month * DAY, 9.0, 9, fetch=1)
        for month, ticker in enumerate(tickers)
    ]
    actual = refresh_daily_features(
        create_dataframe(spark, corrections, schemas.BAR_SCHEMA), path
    )
    assert files_before < list_data_files(path) and count_parquet_rows(
        list_data_files(path) - files_before
    ) == 20 * len(corrections)
    expected = bar_features(
        create_dataframe(spark, history + corrections, schemas.BAR_SCHEMA)
    )
    assert_same_rows(actual.select(*expected.columns), expected, exact=True)


def test_rerun_completes_partially_committed_refresh(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "features")
    original_upsert = KeyedTable.upsert
    rows = [
        *(bar("A", START + day * DAY, 1.0 + day, day) for day in range(60)),
        bar("A", START + 29 * DAY, 9.0, 9, 1),
    ]
    refresh_daily_features(create_dataframe(spark, rows[:-1], schemas.BAR_SCHEMA), path)
    with monkeypatch.context() as patch:
        patch.setattr(
            KeyedTable,
            "upsert",
            lambda table, df: original_upsert(
                table, df.filter(F.col("ts") < at("2024-02-01"))
            ),
        )
        refresh_daily_features(
            create_dataframe(spark, rows[-1:], schemas.BAR_SCHEMA), path
        )
    actual = refresh_daily_features(
        create_dataframe(spark, rows[-1:], schemas.BAR_SCHEMA), path
    )
    expected = bar_features(create_dataframe(spark, rows, schemas.BAR_SCHEMA))
    assert_same_rows(actual.select(*expected.columns), expected, exact=True)


def test_rerun_overwrites_bar_table_and_validation_counts_reconcile(
    spark, rough_dir, tmp_path
):
    counts = [
        union_bar_history(spark, rough_dir, f"{tmp_path}/bars").count()
        for _ in range(2)
    ]
    invalid_count = validate_bars(spark, rough_dir, f"{tmp_path}/checked").count()
    valid_count = spark.read.parquet(f"{tmp_path}/checked/bars/check=passed").count()
    assert counts == [invalid_count + valid_count] * 2


def test_json_records_round_trip(spark, tmp_path):
    bars_df = create_dataframe(
        spark,
        [
            bar('é "\n', at("2025-03-09T02:30:00.000001"), 0.1 + 0.2, 2**62),
            bar("", START, None, None),
        ],
        schemas.BAR_SCHEMA,
    )
    for _ in range(2):
        assert write_records(bars_df, str(tmp_path), priced=F.count("close")) == {
            "rows": 2,
            "priced": 1,
        }
    assert_same_rows(
        read_records(spark, str(tmp_path), schemas.BAR_SCHEMA), bars_df, exact=True
    )


def test_read_records_supports_json_array_files(spark, tmp_path):
    (tmp_path / "records.json").write_text('[\n {"close": 1.5},\n {"close": null}\n]')
    df = read_records(spark, str(tmp_path), "close DOUBLE", arrays=True)
    assert [row.close for row in df.collect()] == [1.5, None]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope():
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.parent.exists()
    assert outer_scope_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
