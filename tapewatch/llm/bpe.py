"""Byte-level BPE that shuffles distinct words globally, so each word in the corpus is encoded only once.

1. Texts are split into pre-tokens (*words*), one block of documents at a time. Each block is dictionary-encoded: its
   distinct words are indexed, and each document becomes a list of word indices (``positions``).
2. Each block's words are hash-partitioned and shuffled as packed requests (``parcel``). One task therefore receives
   all requests for a word, encodes it once, and returns a response with the token ids (``answer``) for each request.
   Even the most frequent word is requested only once per block.
3. The responses are joined back to their blocks, and word indices are expanded into token ids. The indices are stored
   bucketed by block, so they are never shuffled.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, count
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapewatch import settings
from tapewatch.llm.arrays import (
    binary_array,
    byte_lengths,
    chunks,
    find_run_offsets,
    flatten_bytes,
    list_array,
    list_lengths,
    lengths_to_offsets,
    slice_by_size,
)
from tapewatch.llm.columns import (
    limit_arrow_batch_bytes,
    nest_columns,
    or_empty,
    unnest_columns,
)
from tapewatch.llm.packing import from_varints, pack_lists, to_varints, unpack_lists
from tapewatch.llm.words import hash_spans
from tapewatch.sources.workspace import materialize_bucketed

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_REMEMBERED_WORDS = 1 << 20
_MOST_TOKENS = 1 << 22


@dataclass(frozen=True)
class BytePairCoder:
    """BPE tokenizer with a fixed vocabulary, whose ``ranks`` are both token ids and merge priorities.

    There are no special tokens. A task holds about ``block_bytes`` of text at a time, or one larger document.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN
    block_bytes: int = 16 * 1024 * 1024

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each single byte"
            )
        if not all(0 <= rank < _MOST_TOKENS for rank in self.ranks.values()):
            raise ValueError(
                f"The vocabulary is broadcast, so its ranks must lie from 0 to below {_MOST_TOKENS}"
            )

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCoder":
        """Load a local rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``token_ids``. Null or empty text produces an empty array.

        Rows are matched by position, never by id, so ids may be null and duplicate rows each get their own result.
        """
        spark = docs.sparkSession
        ranks = spark.sparkContext.broadcast(dict(self.ranks))
        num_shards = settings.shuffle_partitions(spark)
        nested = nest_columns(
            limit_arrow_batch_bytes(docs),
            text=or_empty("text"),
            task=F.spark_partition_id(),
        )
        nested = nested.withColumn("row", F.col("row").dropFields("text"))

        def build_schema(ddl: str) -> StructType:
            return StructType.fromDDL(ddl).add(
                "row", nested.schema["row"].dataType.toNullable()
            )

        splitter = _BlockSplitter(self.pattern, self.block_bytes, num_shards)
        blocks = nested.mapInArrow(
            splitter.split,
            build_schema("block BIGINT, shard INT, parcel BINARY, positions BINARY"),
        )
        blocks = materialize_bucketed(blocks, "block")

        def merge_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _encode_word_batches(batches, ranks.value)

        requests = (
            blocks.filter("parcel IS NOT NULL")
            .repartition(num_shards, "shard")
            .sortWithinPartitions("shard")
        )
        responses = requests.select("block", "parcel").mapInArrow(
            merge_words, "block BIGINT, answer BINARY"
        )
        positions = blocks.filter("positions IS NOT NULL").select(
            "block", "positions", "row"
        )
        joined = positions.groupBy("block").cogroup(responses.groupBy("block"))
        return unnest_columns(
            joined.applyInArrow(
                _assemble_token_ids, build_schema("token_ids ARRAY<INT>")
            ),
            ["token_ids"],
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column.

        The result is null if the array is null or contains a null or unknown id. Token bytes are looked up in a
        broadcast table to avoid a shuffle.
        """
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        unknown_id = max(tokens_by_id) + 1
        token_table = pa.array(
            map(tokens_by_id.get, range(unknown_id + 1)), pa.binary()
        )
        token_table = encoded.sparkSession.sparkContext.broadcast(token_table)

        @F.arrow_udf("BINARY")
        def join_token_bytes(id_lists: pa.Array) -> pa.Array:
            ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
            token_bytes = token_table.value.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
            offsets = lengths_to_offsets(list_lengths(id_lists)).astype(np.int32)
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()),
                b"",
            )

        return limit_arrow_batch_bytes(encoded).withColumn(
            "decoded", join_token_bytes("token_ids")
        )


def merge_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word's bytes as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    token_ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(word[pos : pos + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = token_ends[start]
        if middle is None or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, None, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : token_ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, token_ends[end]))
    return [
        ranks[word[start:end]] for start, end in enumerate(token_ends[:size]) if end
    ]


@dataclass(frozen=True)
class _BlockSplitter:
    """Groups documents into blocks, emitting one row per document and one row per encoding request."""

    pattern: str
    block_bytes: int
    shards: int

    def split(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced = (
            batch[rows]
            for batch in batches
            for rows in slice_by_size(byte_lengths(batch["text"]))
        )
        for block_index, block_batches in enumerate(
            chunks(sliced, attrgetter("nbytes"), self.block_bytes)
        ):
            yield from self._block_rows(
                block_batches[0]["task"][0].as_py() << 32 | block_index, block_batches
            )

    def _block_rows(
        self, block: int, batches: list[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        types = {
            "shard": pa.int32(),
            "parcel": pa.binary(),
            "positions": pa.binary(),
            "row": batches[0]["row"].type,
        }

        def build_batch(num_rows: int, **arrays: pa.Array) -> pa.RecordBatch:
            columns = {
                name: arrays.get(name, pa.nulls(num_rows, data_type))
                for name, data_type in types.items()
            }
            return pa.record_batch({"block": np.full(num_rows, block), **columns})

        words, positions = self._number_words([batch["text"] for batch in batches])
        for batch, indices in zip(batches, positions):
            yield build_batch(len(batch), positions=indices, row=batch["row"])
        if len(words):
            shard_ids, requests = zip(*self._parcels(words))
            yield build_batch(
                len(shard_ids),
                shard=pa.array(shard_ids, pa.int32()),
                parcel=pa.array(requests),
            )

    def _number_words(
        self, text_batches: list[pa.Array]
    ) -> tuple[pa.Array, list[pa.Array]]:
        """Dictionary-encode texts, returning the distinct words and each text's word indices.

        The most frequent words come first so that their indices fit in a single-byte varint.
        """
        find_words = regex.compile(self.pattern).findall
        word_to_index = defaultdict(count().__next__)
        encoded = []
        for texts in text_batches:
            words = [find_words(text) for text in texts.to_pylist()]
            indices = np.fromiter(
                map(word_to_index.__getitem__, chain.from_iterable(words)), np.int32
            )
            encoded.append(
                (indices, lengths_to_offsets([len(doc_words) for doc_words in words]))
            )
        by_frequency = np.argsort(
            -sum(
                np.bincount(indices, minlength=len(word_to_index))
                for indices, _ in encoded
            ),
            kind="stable",
        )
        index_map = np.argsort(by_frequency).astype(np.int32)
        positions = []
        for indices, offsets in encoded:
            data, varint_offsets = to_varints(index_map[indices])
            positions.append(binary_array(data, varint_offsets[offsets]))
        return pa.array(list(word_to_index), pa.string()).take(by_frequency), positions

    def _parcels(self, words: pa.Array) -> Iterator[tuple[int, bytes]]:
        data, offsets = flatten_bytes(words)
        shard_ids = hash_spans(data, offsets[:-1], np.diff(offsets)) % self.shards
        order = np.argsort(shard_ids, kind="stable")
        for indices in np.split(order, find_run_offsets(shard_ids[order])[1:-1]):
            data, offsets = flatten_bytes(words.take(indices))
            yield int(shard_ids[indices[0]]), pack_lists(
                indices, np.diff(offsets), data
            )


def _encode_word_batches(
    batches: Iterator[pa.RecordBatch], ranks: Mapping[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Encode the words in each request. Rare words are re-encoded only if a shard overflows the LRU cache."""
    encode_word = lru_cache(_REMEMBERED_WORDS)(partial(merge_word, ranks=ranks))

    def build_response(request: bytes) -> bytes:
        indices, lengths, data = unpack_lists(request)
        ids = list(
            map(
                encode_word,
                np.asarray(
                    binary_array(data.astype(np.uint8), lengths_to_offsets(lengths))
                ),
            )
        )
        return pack_lists(
            indices,
            np.fromiter(map(len, ids), int),
            np.fromiter(chain.from_iterable(ids), int),
        )

    for batch in batches:
        responses = pa.array(
            map(build_response, batch["parcel"].to_pylist()), pa.binary()
        )
        yield pa.record_batch({"block": batch["block"], "answer": responses})


def _assemble_token_ids(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Expand the word indices of each document in a block into token ids."""
    unpacked = [
        unpack_lists(response) for response in answers["answer"].to_pylist()
    ] or [np.zeros((3, 0), np.int32)]
    indices, lengths, ids = map(np.concatenate, zip(*unpacked))
    ids_by_index = list_array(ids, lengths_to_offsets(lengths)).take(
        np.argsort(indices)
    )

    positions = docs["positions"].combine_chunks()
    encoded = []
    for rows in slice_by_size(byte_lengths(positions)):
        data, offsets = flatten_bytes(positions[rows])
        indices, varint_offsets = from_varints(data)
        id_lists = ids_by_index.take(indices)
        encoded.append(
            list_array(
                id_lists.values,
                id_lists.offsets.to_numpy()[np.searchsorted(varint_offsets, offsets)],
            )
        )
    return pa.table({"token_ids": pa.chunked_array(encoded), "row": docs["row"]})
