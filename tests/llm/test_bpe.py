import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tapewatch.llm import bpe
from tapewatch.llm.packing import pack_lists, unpack_lists
from tests.llm import plain
from tests.llm.samples import (
    documents,
    listed,
    edge_case_rows,
    preserves_clashing_columns,
    prose,
)
from tests.support import create_dataframe, records


def test_merge_word_matches_tiktoken(coder):
    rng = random.Random(2)
    reference = plain.build_tiktoken_encoding(replace(coder, pattern=r"(?s).+"))
    alphabets = ("ab", "aeinrst ", "é市🙂e", "01.", "=")
    words = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 40)))
        for _ in range(3000)
    ]
    assert [bpe.merge_word(word.encode(), coder.ranks) for word in words] == list(
        map(reference.encode_ordinary, words)
    )


def test_multi_block_encoding_matches_tiktoken(spark, coder):
    rng = random.Random(3)
    fragments = [
        *"aZ9 \n\t\r'.,é市🙂\u00a0\u2028\x1c\x85²Ⅷ\u0301",
        "'s",
        "'LL",
        "  ",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(600)]
    texts += [prose(seed, 30_000) for seed in range(12)]
    encoded = records(replace(coder, block_bytes=1).encode(documents(spark, texts)))
    assert [row["token_ids"] for row in encoded] == plain.build_tiktoken_encoding(
        coder
    ).encode_ordinary_batch(texts)


def test_edge_case_rows_round_trip(odd_docs, coder):
    result_df = coder.decode(coder.encode(odd_docs))
    rows = listed(result_df)
    reference = plain.build_tiktoken_encoding(coder)
    assert "text" not in result_df.columns and preserves_clashing_columns(
        rows, ["token_ids", "decoded"]
    )
    expected = Counter(
        (doc_id, (text or "").encode()) for doc_id, text, *_ in edge_case_rows()
    )
    assert Counter((row["doc_id"], row["decoded"]) for row in rows) == expected
    assert all(
        row["token_ids"] == reference.encode_ordinary(row["decoded"].decode())
        for row in rows
    )


def test_encodes_empty_tables_and_empty_texts(spark, no_docs, coder):
    assert coder.decode(coder.encode(no_docs)).isEmpty()
    assert [
        row["token_ids"] for row in listed(coder.encode(documents(spark, [None, ""])))
    ] == [[], []]


def test_merges_each_word_once_across_blocks(coder, monkeypatch):
    merged_words = []
    monkeypatch.setattr(
        bpe, "merge_word", lambda word, ranks: merged_words.append(word) or list(word)
    )
    packed_words = pack_lists(
        np.array([0, 5]), np.array([2, 1]), np.frombuffer(b"abc", np.uint8)
    )
    batch = pa.record_batch({"block": [1, 2], "parcel": [packed_words] * 2})
    packed_token_ids = pa.Table.from_batches(
        bpe._encode_word_batches([batch] * 2, coder.ranks)
    )["answer"].to_pylist()
    assert merged_words == [b"ab", b"c"]
    assert [unpack_lists(payload)[2].tolist() for payload in packed_token_ids] == [
        list(b"abc")
    ] * 4


def test_shuffles_only_words_and_token_ids(spark, coder, capsys):
    coder.encode(documents(spark, [prose(1)])).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert spark.catalog.listTables() == []


def test_out_of_vocabulary_ids_decode_to_null(spark, coder):
    id_lists = [[coder.ranks[b"a"], coder.ranks[b"b"]], [], None, [None], [-1], [10**6]]
    decoded = records(
        coder.decode(
            create_dataframe(
                spark, list(enumerate(id_lists)), "doc_id INT, token_ids ARRAY<INT>"
            )
        )
    )
    assert [row["decoded"] for row in decoded] == [b"ab", b"", None, None, None, None]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="each single byte"):
        bpe.BytePairCoder({b"a": 0})
