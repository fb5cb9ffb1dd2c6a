"""Tests that run the corpus jobs against the standard tables."""

import subprocess
import sys
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.serializers import CloudPickleSerializer

from tapewatch.llm import jobs, jobs_sql
from tapewatch.llm.tables import TABLE_SCHEMAS, read_corpus_table
from tests.llm import plain
from tests.llm.plans import shuffled_columns
from tests.support import (
    TINY_LIMITS,
    as_pandas,
    assert_same_rows,
    configured,
    records,
    run_sql,
)

UNPICKLE_ALL_SCRIPT = "import pathlib, pickle; [pickle.loads(file.read_bytes()) for file in pathlib.Path().iterdir()]"


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(tmp_path, monkeypatch):
    """Check that everything a job pickles for its executors can be unpickled without tapewatch installed."""
    payloads, dumps = [], CloudPickleSerializer.dumps
    monkeypatch.setattr(
        CloudPickleSerializer,
        "dumps",
        lambda self, obj: payloads.append(dumps(self, obj)) or payloads[-1],
    )
    yield
    for index, payload in enumerate(payloads):
        (tmp_path / str(index)).write_bytes(payload)
    prelude = "import sys, pyspark.core.broadcast as shared; sys.modules['tapewatch'], shared._from_id = None, int"
    subprocess.run(
        [sys.executable, "-c", f"{prelude}; {UNPICKLE_ALL_SCRIPT}"],
        cwd=tmp_path,
        check=True,
    )


def stored(data_dir: str, table_name: str) -> list[dict]:
    return (
        pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("doc_id").to_pylist()
    )


def count_held_out_outcomes(
    scored_df, data_dir: str, label_col: str, num_folds: int, fold: int
) -> Counter:
    """Return confusion matrix counts for the held-out rows, keyed by (label, prediction)."""
    rows = {row["doc_id"]: row for row in records(scored_df)}
    assert list(rows) == [doc["doc_id"] for doc in stored(data_dir, "documents")]
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % num_folds == fold)
        for doc_id, row in rows.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows.values())
    pairs = (
        (label_row[label_col], rows[label_row["doc_id"]])
        for label_row in stored(data_dir, "labels")
    )
    return Counter((label, row["predicted"]) for label, row in pairs if row["held_out"])


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.find_near_duplicates, jobs_sql.NEAR_DUPLICATE_COMPONENTS),
        (jobs.nearest_neighbours, jobs_sql.NEAREST_NEIGHBOURS),
    ],
    ids=["near duplicates", "nearest neighbours"],
)
def test_jobs_match_reference_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), run_sql(sql, data_dir, TABLE_SCHEMAS))


def test_quality_rules_keep_good_documents_and_drop_bad_ones_missed_by_base_rules(
    spark, data_dir
):
    report = as_pandas(jobs.apply_quality_rules(spark, data_dir))
    reference_sql = jobs_sql.BASE_QUALITY_MEASURES
    assert_same_rows(
        report.loc[:, :"base_failed"], run_sql(reference_sql, data_dir, TABLE_SCHEMAS)
    )
    keep_rates = (
        report[~report.base_failed]
        .merge(run_sql("FROM labels", data_dir, TABLE_SCHEMAS))
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[1] == 1 and keep_rates[0] < 0.1


def test_mixed_sources_meet_targets_within_tolerance(spark, data_dir):
    rows = as_pandas(jobs.mix_sources(spark, data_dir)).sort_values("doc_id")
    assert rows["size"].tolist() == [
        len(plain.words(doc["text"])) for doc in stored(data_dir, "documents")
    ]
    sizes = rows.groupby("source")["size"].sum().to_dict()
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    for source, target in plain.allocate_source_targets(
        sizes, weights, sum(sizes.values()), 3
    ).items():
        group = rows[rows.source == source]
        assert group.target.tolist() == pytest.approx([target] * len(group))
        assert (
            abs(group.taken.sum() - target) <= group["size"].max() / 2
            and (group.taken <= 3 * group["size"]).all()
        )


def test_token_digests_match_tiktoken(spark, small_dir, coder):
    texts = [doc["text"] for doc in stored(small_dir, "documents")]
    encoded = plain.build_tiktoken_encoding(coder).encode_ordinary_batch(texts)
    assert [
        tuple(row.values())[1:]
        for row in records(jobs.tokenize_documents(spark, small_dir))
    ] == [
        (len(ids), plain.sha256(",".join(map(str, ids))), plain.sha256(text))
        for text, ids in zip(texts, encoded)
    ]


def test_strip_repeated_passages_matches_brute_force(spark, small_dir):
    texts = [doc["text"] for doc in stored(small_dir, "documents")]
    expected = [
        (text, plain.remove_spans(text, spans), spans)
        for text, spans in zip(texts, plain.repeated_spans(texts, 200))
    ]
    assert [
        tuple(row.values())[1:]
        for row in records(jobs.strip_repeated_passages(spark, small_dir))
    ] == [
        (
            len(text.encode()),
            len(text.encode()) - len(stripped),
            len(spans),
            plain.sha256(stripped),
        )
        for text, stripped, spans in expected
    ]


def test_shard_manifest_covers_every_document(spark, data_dir):
    rows, contents = records(jobs.shard_documents(spark, data_dir)), stored(
        data_dir, "documents"
    )
    contents = [doc["text"].encode() for doc in contents]
    assert [(row["size"], row["text_crc32"]) for row in rows] == [
        (len(c) + 1, zlib.crc32(c)) for c in contents
    ]
    assert {row["shard"] for row in rows} == set(range(8))
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {8}


def test_conversations_round_trip(spark, data_dir):
    turns_df = read_corpus_table(spark, data_dir, "conversations")
    conversations = defaultdict(list)
    for row in records(turns_df, "conv_id", "turn"):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    for row, turns in zip(
        records(jobs.audit_chat_format(turns_df)), conversations.values(), strict=True
    ):
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert row["turns_sha256"] == plain.sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        )
        assert row["loss_sha256"] == plain.sha256(loss_text)
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(loss_text))


def test_toxicity_classifier_has_high_held_out_f1(spark, large_dir):
    outcomes = count_held_out_outcomes(
        jobs.score_toxicity(spark, large_dir), large_dir, "toxic", 4, 2
    )
    assert (
        2 * outcomes[1, 1] / (2 * outcomes[1, 1] + outcomes[1, 0] + outcomes[0, 1])
        > 0.9
    )


def test_quality_classifier_has_low_held_out_error_rate(spark, large_dir):
    outcomes = count_held_out_outcomes(
        jobs.score_quality(spark, large_dir), large_dir, "quality", 5, 0
    )
    assert outcomes[0, 1] + outcomes[1, 0] < 0.01 * outcomes.total()


@pytest.mark.parametrize(
    ("job", "held_out"),
    [(jobs.score_toxicity, "% 4 = 2"), (jobs.score_quality, "% 5 = 0")],
)
def test_scores_ignore_held_out_labels_languages_and_sources(
    spark, small_dir, tmp_path_factory, job, held_out
):
    altered_dir = tmp_path_factory.mktemp("altered")
    flip_expr = f"int(crc32(string(doc_id)) {held_out})"
    labels_df, docs_df = (
        read_corpus_table(spark, small_dir, name) for name in ("labels", "documents")
    )
    flipped_df = labels_df.selectExpr(
        "doc_id", f"quality ^ {flip_expr} AS quality", f"toxic ^ {flip_expr} AS toxic"
    )
    flipped_df.write.parquet(f"{altered_dir}/labels.parquet")
    docs_df.drop("lang", "source").write.parquet(f"{altered_dir}/documents.parquet")
    assert_same_rows(
        *(
            job(spark, path).select("doc_id", "score")
            for path in (small_dir, str(altered_dir))
        )
    )


@pytest.mark.parametrize("job", [jobs.score_toxicity, jobs.score_quality])
def test_labels_over_broadcast_limit_give_same_scores_without_shuffling_text(
    spark, small_dir, stored_plans, job
):
    with configured(spark, TINY_LIMITS):
        shuffle_result = as_pandas(job(spark, small_dir))
    assert shuffled_columns(stored_plans()) & {"doc_id", "text"} == {"doc_id"}
    assert_same_rows(shuffle_result, job(spark, small_dir))
