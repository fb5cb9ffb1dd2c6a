from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tapewatch.llm.arrays import flatten_bytes, slice_by_size, align_batches_to_groups
from tapewatch.llm.packing import from_varints, pack_lists, to_varints, unpack_lists
from tapewatch.llm.words import Words, words_of
from tests.llm import plain
from tests.support import evaluate_expression

TEXTS = st.lists(
    st.none() | st.text("aAbé \n\x0b\x1c\u00a0\0", max_size=40), max_size=6
)


@given(TEXTS, st.integers(0, 2))
def test_flatten_bytes_respects_slice_offset(texts, skipped):
    data, offsets = flatten_bytes(pa.array(texts, pa.string())[skipped:])
    assert [bytes(data[start:end]).decode() for start, end in pairwise(offsets)] == [
        t or "" for t in texts[skipped:]
    ]


@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_shingles_match(texts, width):
    hashes, offsets = Words.of(pa.array(texts, pa.string())).shingles(width)
    actual = [set(hashes[start:end].tolist()) for start, end in pairwise(offsets)]
    expected = [plain.shingles(text, width) for text in texts]
    assert [[len(a & b) for b in actual] for a in actual] == [
        [len(a & b) for b in expected] for a in expected
    ]


def test_long_word_hash_depends_on_every_byte():
    words = [
        "a" * 100,
        "a" * 101,
        *("a" * index + "b" + "a" * (99 - index) for index in range(100)),
    ]
    assert len(set(Words.of(pa.array([" ".join(words)])).hashes().tolist())) == len(
        words
    )


def test_splits_words_only_on_ascii_whitespace(spark):
    text = "x".join(map(chr, [*range(0x100), 0x2003, 0x2028, 0x3000]))
    assert evaluate_expression(spark, [text, None], "STRING", words_of) == [
        plain.words(text),
        [],
    ]


@given(st.lists(st.integers(0, 2**62)))
def test_varints_round_trip(values):
    data, offsets = to_varints(np.array(values, np.int64))
    assert [array.tolist() for array in from_varints(data)] == [
        values,
        offsets.tolist(),
    ]


def test_packed_lists_round_trip():
    parts = [[0, 7, 400_000], [2, 0, 1], [255, 50_000, 0]]
    assert [
        array.tolist() for array in unpack_lists(pack_lists(*map(np.array, parts)))
    ] == parts


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_rows_within_size_limit(sizes):
    chunks = [sizes[row_slice] for row_slice in slice_by_size(np.array(sizes), 10)]
    assert sum(chunks, []) == sizes and all(sum(chunk[:-1]) < 10 for chunk in chunks)


@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_aligned_batches_do_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    aligned = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ]
    assert sum(aligned, []) == keys and all(
        first[-1] != second[0] for first, second in pairwise(aligned)
    )
