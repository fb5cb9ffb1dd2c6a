import random
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapewatch import settings
from tapewatch.llm.anchors import AnchorSplitter
from tapewatch.llm.copies import get_distinct_texts, drop_hot_key_duplicates
from tapewatch.llm.repeats import RepeatedPassageDetector
from tapewatch.llm.suffix_sort import suffix_ranks
from tests.llm import plain
from tests.llm.plans import shuffled_join_keys
from tests.llm.samples import (
    documents,
    mutate_words,
    listed,
    edge_case_rows,
    preserves_clashing_columns,
    prose,
)
from tests.support import TINY_LIMITS, configured, create_dataframe, records

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a" * 19, b"ab" * 12, b"a", b"b", b"\0", b"\xff"]), max_size=30
).map(b"".join)


def assert_repeats_match_reference(rows: list[dict], min_length: int) -> None:
    expected = plain.repeated_spans([row["text"] for row in rows], min_length)
    assert [
        [(span["start"], span["end"]) for span in row["repeated_spans"]] for row in rows
    ] == expected
    assert all(
        row["kept_bytes"] == plain.remove_spans(row["text"], spans)
        for row, spans in zip(rows, expected)
    )


@given(REPETITIVE_BYTES, st.sampled_from([3, 8, 16, 21, 50]), st.integers(1, 3))
def test_suffix_ranks_match_lexicographic_order(content, length, num_buckets):
    starts = np.arange(max(len(content) - length + 1, 0))
    keys = [(start % num_buckets, content[start : start + length]) for start in starts]
    ranks = suffix_ranks(
        np.frombuffer(content, np.uint8), starts, starts % num_buckets, length
    )
    sorted_keys = sorted(keys)
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


def test_prose_and_periodic_texts_split_into_few_chunks():
    texts = [prose(1, 30_000), "a" * 200_000, "spam " * 40_000]
    chunk_counts = [
        len(summary["places"])
        for summary in AnchorSplitter(200).summarize(pa.array(texts)).to_pylist()
    ]
    assert chunk_counts[0] < len(texts[0]) / 60 and max(chunk_counts[1:]) < 20


@pytest.mark.parametrize("length", [9, 200])
def test_spans_match_brute_force_reference(spark, either_plan, length):
    rng, passage = random.Random(6), prose(1, 70)
    texts = [
        f"{prose(seed, seed % 30)}{passage[seed % 50 : -1 - seed % 7]}{prose(-seed, 9)}"
        for seed in range(2, 120)
    ]
    texts += [mutate_words(prose(200, 400), seed, 6) for seed in range(4)]
    texts += [
        prose(201, 60) + prose(202, 9) + prose(201, 60),
        "ab" * 100,
        "ab" * 101,
        "cd" * 100 + "c",
        "é" * 400,
    ]
    texts += [
        "".join(rng.choices(["x" * 70, "xy" * 40, "y", "z"], k=30)) for _ in range(12)
    ]
    assert_repeats_match_reference(
        listed(RepeatedPassageDetector(length).mark(documents(spark, texts))), length
    )


def test_hot_key_duplicates_are_fetched_once(spark):
    page = prose(1, 80)
    rows = [(1, page)] * 200 + [
        (2, page),
        (3, f"{prose(2, 10)}{page[100:400]}"),
        (4, prose(3, 80)),
    ]
    docs = create_dataframe(spark, rows, "doc_id BIGINT, text STRING")
    with configured(spark, TINY_LIMITS):
        deduplicated_df = drop_hot_key_duplicates(
            docs,
            get_distinct_texts(
                docs, lambda text: F.struct(F.length(text).alias("chars"))
            ),
        )
        assert [row["doc_id"] for row in records(deduplicated_df)] == [1, 3, 4]
        assert_repeats_match_reference(
            listed(RepeatedPassageDetector().mark(docs)), 200
        )


def test_hot_anchors_are_split_before_shuffle(spark, stored_plans):
    docs = documents(
        spark, [f"{prose(seed, 9)} {prose(1, 70)}" for seed in range(2, 70)]
    )
    with configured(spark, {settings.MAX_GROUP_ROWS: "20"}):
        assert_repeats_match_reference(
            listed(RepeatedPassageDetector().mark(docs)), 200
        )
    assert {
        keys for keys in shuffled_join_keys(stored_plans()) if "anchor" in keys
    } == {("anchor", "part")}


def test_match_requires_min_length_within_one_document(spark):
    first, second, third = (
        "".join(random.Random(seed).choices("abcdef", k=200)) for seed in range(3)
    )
    texts = [
        f"<{first}>",
        f"[{first}]",
        f"<{second[1:]}>",
        f"[{second[1:]}]",
        third,
        third[:100],
        third[100:],
    ]
    rows = records(
        RepeatedPassageDetector().mark(
            documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
        )
    )
    assert [row["kept_bytes"].decode() for row in rows] == ["<>", "[]", *texts[2:]]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = listed(RepeatedPassageDetector().mark(odd_docs))
    assert len(rows) == len(edge_case_rows()) and preserves_clashing_columns(rows)
    assert_repeats_match_reference(rows, 200)
    assert RepeatedPassageDetector().remove(no_docs).isEmpty()


def test_remove_leaves_valid_utf8_and_drops_emptied_documents(spark, odd_docs):
    # In UTF-8, é and ũ end with the same byte, and é and è start with the same byte.
    passage = prose(1, 50)
    docs = documents(spark, [f"aé{passage}éb", f"cũ{passage}èd", passage, None, ""])
    assert [row["text"] for row in records(RepeatedPassageDetector().remove(docs))] == [
        "ab",
        "cd",
        None,
        "",
    ]
    cleaned_df = RepeatedPassageDetector().remove(odd_docs)
    assert cleaned_df.columns == odd_docs.columns and preserves_clashing_columns(
        listed(cleaned_df)
    )


def test_rejects_invalid_min_length():
    with pytest.raises(ValueError):
        RepeatedPassageDetector(7)
