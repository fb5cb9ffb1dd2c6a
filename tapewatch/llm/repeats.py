"""Exact substring deduplication with a partitioned suffix array.

The suffixes of the corpus are partitioned by anchor (see ``anchors``). Each task sorts its partitions with the
deep-shallow algorithm (see ``suffix_sort``), and suffixes that match over a full window identify repeated bytes. A
skewed anchor with too many pieces for one task is sorted in several parts, whose distinct windows are then merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewatch import settings
from tapewatch.llm.anchors import (
    LONGEST_WINDOW,
    SHORTEST_WINDOW,
    ANCHOR_SUMMARY_SCHEMA,
    AnchorSplitter,
    Pieces,
)
from tapewatch.llm.arrays import (
    binary_array,
    find_run_offsets,
    flatten_bytes,
    list_lengths,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    slice_by_size,
    find_true_runs,
    align_batches_to_groups,
)
from tapewatch.llm.columns import (
    digest,
    join_nested,
    nest_columns,
    or_empty,
    text_udf,
    unnest_columns,
)
from tapewatch.llm.copies import get_distinct_texts, drop_hot_key_duplicates
from tapewatch.llm.suffix_sort import suffix_ranks
from tapewatch.operators.joins import lookup_join
from tapewatch.sources.workspace import materialize

_PIECE_SCHEMA = (
    "bucket BIGINT, partial BOOLEAN, node BIGINT, place BIGINT, content BINARY"
)
# A span with a non-null ``window`` is a repeat only if another part of its anchor emits the same window.
_MATCH_SCHEMA = "node BIGINT, span BIGINT, window BINARY"
_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"

_SUFFIX_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class RepeatedPassageDetector:
    """Finds every UTF-8 byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere in the corpus.

    All occurrences count, including overlapping ones within a text; matches never cross document boundaries. Null,
    empty and shorter texts contain no such substring and are left unchanged. Duplicate rows match each other like any
    other duplicate text. Ids may be null or non-unique, since rows are keyed by their text.
    """

    min_bytes: int = 200

    def __post_init__(self):
        if not SHORTEST_WINDOW <= self.min_bytes <= LONGEST_WINDOW:
            raise ValueError(
                f"min_bytes must lie between {SHORTEST_WINDOW} and {LONGEST_WINDOW}"
            )

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add ``repeated_spans`` (sorted, maximal [start, end) byte ranges) and ``kept_bytes`` (all other bytes)."""
        marked = join_nested(
            nest_columns(docs, digest=digest("text")), self._spans(docs), ["digest"]
        )
        content = or_empty("row.text").cast("binary")
        remove_spans = F.arrow_udf(
            _remove_spans_from_bytes, f"spans {_SPANS_TYPE}, rest BINARY"
        )
        marked = marked.withColumn(
            "cut", remove_spans(F.when(F.col("spans").isNotNull(), content), "spans")
        )
        result_cols = {
            "repeated_spans": F.col("cut.spans"),
            "kept_bytes": F.coalesce("cut.rest", content),
        }
        return unnest_columns(marked.withColumns(result_cols), list(result_cols))

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove repeated passages and any characters they split from ``text``. Drop documents that become empty."""
        marked = join_nested(
            nest_columns(docs, digest=digest("text")), self._spans(docs), ["digest"]
        )
        remove_spans = F.arrow_udf(
            _remove_spans_from_texts, "STRING"
        ).asNondeterministic()
        marked = marked.withColumn(
            "rest",
            remove_spans(
                F.when(F.col("spans").isNotNull(), F.col("row.text")), "spans"
            ),
        )
        remaining = marked.filter("rest IS DISTINCT FROM ''")
        return unnest_columns(
            remaining.withColumn(
                "row", F.col("row").withField("text", F.coalesce("rest", "row.text"))
            )
        )

    def _spans(self, docs: DataFrame) -> DataFrame:
        """Return the packed, possibly overlapping ``spans`` of each text with repeats, keyed by ``digest``."""
        texts = get_distinct_texts(
            docs,
            text_udf(AnchorSplitter(self.min_bytes).summarize, ANCHOR_SUMMARY_SCHEMA),
        )
        pieces = (
            self._shared_pieces(docs, texts)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        matches = pieces.mapInArrow(
            _WindowProcessor(self.min_bytes).sort_suffixes, _MATCH_SCHEMA
        )
        matches = materialize(
            matches.withColumn("window", F.unhex(F.sha2("window", 256)))
        )

        occurrences = F.count("*").over(Window.partitionBy("window"))
        cross_part_matches = (
            matches.filter("window IS NOT NULL")
            .withColumn("reports", occurrences)
            .filter("reports > 1")
        )
        repeats = matches.filter("window IS NULL").unionByName(
            cross_part_matches.drop("reports")
        )
        repeats = repeats.groupBy("node").agg(F.collect_list("span").alias("found"))

        is_duplicate = (F.col("copies") > 1) & (F.col("n_bytes") >= self.min_bytes)
        passages = F.concat("periodic_spans", F.coalesce("found", F.array()))
        spans = (
            F.when(is_duplicate, F.array("n_bytes")).otherwise(passages).alias("spans")
        )
        return materialize(
            texts.join(repeats, "node", "left")
            .select("digest", spans)
            .filter(F.size("spans") > 0)
        )

    def _shared_pieces(self, docs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the pieces whose anchor occurs more than once, assigned to buckets of bounded size.

        A skewed anchor's pieces are salted into parts on the map side, so no shuffle sends them all to one task.
        """
        pieces = texts.select("node", F.inline(F.arrays_zip("anchors", "places"))).toDF(
            "node", "anchor", "place"
        )
        n_parts = F.ceil(
            F.col("count") / settings.max_group_rows(docs.sparkSession)
        ).alias("parts")
        shared_anchors = materialize(
            pieces.groupBy("anchor")
            .count()
            .filter("count > 1")
            .select("anchor", n_parts)
        )
        pieces = lookup_join(
            pieces, shared_anchors.filter("parts > 1"), ["anchor"], "left"
        ).fillna(1, "parts")
        pieces = pieces.withColumn(
            "part", F.pmod(F.xxhash64("node", "place"), F.col("parts"))
        )
        buckets = shared_anchors.select(
            "anchor", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        )
        pieces = pieces.join(buckets, ["anchor", "part"], "left_semi")

        piece_spec = F.struct(
            F.xxhash64("anchor", "part").alias("bucket"),
            (F.col("parts") > 1).alias("partial"),
            "place",
        )
        piece_specs = pieces.groupBy("node").agg(
            F.collect_list(piece_spec).alias("orders")
        )
        piece_specs = materialize(
            piece_specs.join(texts.select("node", "digest", "first_id"), "node")
        )

        source_docs = drop_hot_key_duplicates(docs, texts).withColumnRenamed(
            "digest", "text_digest"
        )
        joined = source_docs.join(
            piece_specs.hint("shuffle_hash"),
            F.expr("text_digest = digest AND doc_id <=> first_id"),
        )
        return joined.select("node", "text", "orders").mapInArrow(
            _WindowProcessor(self.min_bytes).copy_pieces, _PIECE_SCHEMA
        )


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side processing of ``length``-byte windows: extracts pieces from texts and sorts their suffixes."""

    length: int

    def copy_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            text_idx = offsets_to_segment_ids(
                lengths_to_offsets(list_lengths(batch["orders"]))
            )
            buckets, is_partial, positions = batch["orders"].flatten().flatten()
            pieces = Pieces.unpack(positions.to_numpy())
            starts = offsets[text_idx] + pieces.starts
            sizes = pieces.windows + self.length - 1
            columns = {
                "bucket": buckets,
                "partial": is_partial,
                "node": batch["node"].take(text_idx),
                "place": positions,
            }
            for rows in slice_by_size(sizes):
                content = _substrings(data, starts[rows], sizes[rows])
                yield pa.record_batch(columns)[rows].append_column("content", content)

    def sort_suffixes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "bucket"):
            yield from self._findings(batch)

    def _findings(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Suffix-sort complete buckets and yield matches. Identical pieces match in full and are sorted only once."""
        nodes, pieces = batch["node"].to_numpy(), Pieces.unpack(
            batch["place"].to_numpy()
        )
        encoded = batch["content"].dictionary_encode()
        _, unique_idx, counts = np.unique(
            encoded.indices.to_numpy(), return_index=True, return_counts=True
        )
        is_duplicate = counts[encoded.indices.to_numpy()] > 1
        yield self._finding(
            nodes[is_duplicate],
            pieces.starts[is_duplicate],
            pieces.windows[is_duplicate],
        )

        data, offsets = flatten_bytes(encoded.dictionary)
        nodes, pieces = nodes[unique_idx], Pieces(
            *(field[unique_idx] for field in pieces)
        )
        buckets = offsets_to_segment_ids(
            find_run_offsets(batch["bucket"].to_numpy()[unique_idx])
        )
        is_partial = np.asarray(batch["partial"])[unique_idx]
        window_offsets = lengths_to_offsets(pieces.windows)
        is_repeated = np.zeros(window_offsets[-1], bool)
        for piece_idx, suffix_offsets, partitions in _iter_suffix_batches(
            pieces, buckets
        ):
            ranks = suffix_ranks(
                data, offsets[piece_idx] + suffix_offsets, partitions, self.length
            )
            is_repeated[window_offsets[piece_idx] + suffix_offsets] = (
                np.bincount(ranks)[ranks] > 1
            )
            to_merge = np.flatnonzero(is_partial[piece_idx])
            to_merge = to_merge[np.unique(ranks[to_merge], return_index=True)[1]]
            sizes = np.full(len(to_merge), self.length)
            for rows in slice_by_size(sizes):
                chunk_pieces = piece_idx[to_merge[rows]]
                chunk_offsets = suffix_offsets[to_merge[rows]]
                windows = _substrings(
                    data, offsets[chunk_pieces] + chunk_offsets, sizes[rows]
                )
                yield self._finding(
                    nodes[chunk_pieces],
                    pieces.starts[chunk_pieces] + chunk_offsets,
                    1,
                    windows,
                )

        starts, ends = find_true_runs(is_repeated, window_offsets)
        piece_idx = np.searchsorted(window_offsets, starts, side="right") - 1
        yield self._finding(
            nodes[piece_idx],
            pieces.starts[piece_idx] + starts - window_offsets[piece_idx],
            ends - starts,
        )

    def _finding(
        self,
        nodes: np.ndarray,
        starts: np.ndarray,
        n_windows: np.ndarray | int,
        windows: pa.Array | None = None,
    ) -> pa.RecordBatch:
        """Build a batch of matches whose packed spans each cover ``n_windows`` consecutive windows."""
        spans = starts << 32 | (starts + n_windows + self.length - 1)
        windows = pa.nulls(len(nodes), pa.binary()) if windows is None else windows
        return pa.record_batch({"node": nodes, "span": spans, "window": windows})


def _iter_suffix_batches(
    pieces: Pieces, buckets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of suffixes as arrays of piece index, offset within the piece and partition.

    Windows can be equal only if they start at the same distance before the same anchor, so buckets are subpartitioned
    by that distance.
    """
    n_distances = pieces.leads.max() + 1
    n_batches = pieces.windows.sum() // _SUFFIX_BATCH_SIZE + 1
    for low, high in pairwise(
        np.linspace(0, n_distances, min(n_batches, n_distances) + 1).round().astype(int)
    ):
        starts = np.maximum(pieces.leads - high + 1, 0)
        counts = np.maximum(
            np.minimum(pieces.leads - low + 1, pieces.windows) - starts, 0
        )
        piece_idx = offsets_to_segment_ids(lengths_to_offsets(counts))
        offsets = concat_ranges(starts, counts)
        yield piece_idx, offsets, buckets[piece_idx] * (high - low) + pieces.leads[
            piece_idx
        ] - offsets - low


def _substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return binary_array(data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes))


def _merge_spans(packed: list[int] | None) -> list[tuple[int, int]]:
    """Unpack spans and merge overlapping or adjacent ones."""
    spans = []
    for start, end in (divmod(span, 1 << 32) for span in sorted(packed or ())):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def _iter_bytes_outside_spans(
    content: bytes, spans: list[tuple[int, int]]
) -> Iterator[bytes]:
    for (_, start), (end, _) in pairwise(
        [(0, 0), *spans, (len(content), len(content))]
    ):
        yield content[start:end]


def _remove_spans_from_bytes(contents: pa.Array, packed: pa.Array) -> pa.Array:
    spans = [_merge_spans(row_spans) for row_spans in packed.to_pylist()]
    cleaned = [
        content and b"".join(_iter_bytes_outside_spans(content, row_spans))
        for content, row_spans in zip(contents.to_pylist(), spans)
    ]
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    return pa.StructArray.from_arrays(
        [pa.array(spans, span_type), pa.array(cleaned, pa.binary())], ["spans", "rest"]
    )


def _remove_spans_from_texts(texts: pa.Array, packed: pa.Array) -> pa.Array:
    cleaned = [
        content
        and "".join(
            part.decode(errors="ignore")
            for part in _iter_bytes_outside_spans(content, _merge_spans(spans))
        )
        for content, spans in zip(
            texts.cast(pa.binary()).to_pylist(), packed.to_pylist()
        )
    ]
    return pa.array(cleaned, pa.string())
