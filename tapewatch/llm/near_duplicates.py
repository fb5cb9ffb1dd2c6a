"""Near-duplicate detection with HyperMinHash.

1. Sketch each distinct text and assign it to LSH buckets by banding its compressed registers.
2. Within each bucket, discard pairs whose collision-corrected Jaccard estimate is clearly below the threshold.
   The texts connected by the remaining pairs form *candidate components*.
3. Re-read only the candidate texts and verify matches against their full shingle sets.

Shared boilerplate can fill a bucket with dissimilar texts. Such buckets are first split by lossless prefix filtering.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.llm import hyperminhash
from tapewatch.llm.arrays import (
    binary_array,
    byte_lengths,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_size,
)
from tapewatch.llm.columns import (
    digest,
    join_nested,
    nest_columns,
    text_udf,
    unnest_columns,
)
from tapewatch.llm.copies import get_distinct_texts
from tapewatch.llm.linking import similar_components
from tapewatch.llm.words import Words
from tapewatch.operators.joins import lookup_join
from tapewatch.sources.workspace import materialize

# A pair is discarded without verification only if its estimate is this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5
_SHINGLES_AT_ONCE = 4096
# Buckets larger than this many tiles justify an extra corpus scan for prefix filtering.
_CROWDED_TILES = 8


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased, and shingles are compared by 64-bit hash. A text with fewer than ``shingle_words``
    words is treated as a single shingle. Matches are verified, so there are no false positives. LSH misses a pair
    exactly at the threshold with probability at most ``miss_rate``, and more similar pairs far less often. Each task
    compares about ``tile_rows`` texts or ``tile_bytes`` of text at a time; neither setting affects the result.

    Null texts and texts without words have no shingles and never match, even with each other. Rows are identified by
    text, so duplicate rows belong to the same component, while rows that only share an id do not. ``component_id`` is
    null only if all ids in the component are null.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    tile_rows: int = 512
    tile_bytes: int = 4 * 1024 * 1024

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word at least, and the threshold must lie above 0 and not above 1"
            )

    def label(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` (the row has that id)."""
        return unnest_columns(
            self._labelled(docs), ["n_shingles", "component_id", "kept"]
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per component, choosing the minimum id. All rows without shingles are kept."""
        canonical = self._labelled(docs).filter("kept")
        return unnest_columns(
            canonical.filter("alone").unionByName(
                canonical.filter("NOT alone").dropDuplicates(["component"])
            )
        )

    @property
    def _similarity(self) -> "_Similarity":
        return _Similarity(
            self.shingle_words, Fraction(self.threshold).limit_denominator(10**6)
        )

    def _labelled(self, docs: DataFrame) -> DataFrame:
        similarity = self._similarity
        texts = get_distinct_texts(
            docs, text_udf(similarity.sketch, "n_shingles BIGINT, registers BINARY")
        )
        texts = texts.filter("n_shingles > 0")
        nested = nest_columns(docs, digest=digest("text"))
        members = self._thinned(self._buckets(texts), texts, nested).withColumn(
            "load", F.lit(1 / self.tile_rows)
        )
        candidate_components = similar_components(
            members,
            texts.select("node", "n_shingles", "registers"),
            similarity.estimator,
        )

        load = F.greatest(
            F.least(F.col("n_bytes") / self.tile_bytes, F.lit(0.5)),
            F.lit(1 / self.tile_rows),
        )
        candidates = texts.join(_with_roots(candidate_components), "node").withColumns(
            {"group": F.col("component"), "load": load}
        )
        candidates = _with_text(candidates, ["group", "load"], nested)
        verified_components = similar_components(
            candidates.drop("text"),
            candidates.select("node", "text"),
            similarity.verifier,
        )

        doc_id = F.col("row.doc_id")
        has_no_shingles = F.col("n_shingles").isNull()
        component_id = F.when(has_no_shingles, doc_id).otherwise(F.col("component_id"))
        return join_nested(
            nested,
            _label_components(texts, _with_roots(verified_components)),
            ["digest"],
        ).withColumns(
            {
                "n_shingles": F.zeroifnull("n_shingles"),
                "component_id": component_id,
                "kept": doc_id.eqNullSafe(component_id),
                "alone": has_no_shingles | F.col("alone"),
            }
        )

    def _buckets(self, texts: DataFrame) -> DataFrame:
        """Return the members of LSH buckets with multiple texts, deduplicating buckets that have identical members."""
        width = hyperminhash.band_width(self.threshold, self.miss_rate)

        @F.arrow_udf("ARRAY<BIGINT>")
        def band_keys(registers: pa.Array) -> pa.Array:
            keys = hyperminhash.band_keys(_unpack_registers(registers), width)
            return list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

        bands = texts.select(
            "node", F.explode_outer(band_keys("registers")).alias("key")
        )
        members = lookup_join(
            bands,
            materialize(_group_keys_by_node_set(bands).filter("size > 1").drop("size")),
            ["key"],
        )
        return materialize(members.select("group", "node").distinct())

    def _thinned(
        self, members: DataFrame, texts: DataFrame, nested: DataFrame
    ) -> DataFrame:
        """Use prefix filtering to move texts from oversized buckets into small groups without losing similar pairs.

        With shingles sorted by document frequency across these buckets, similar texts must share a shingle in their
        prefixes. The prefix length is one more than the number of shingles a match may be missing. If a text's prefix
        contains only rare shingles, it only needs to be compared with other texts that contain them.
        """
        bucket_sizes = members.groupBy("group").count()
        hot_buckets = materialize(
            bucket_sizes.filter(
                F.col("count") > _CROWDED_TILES * self.tile_rows
            ).select("group")
        )
        if hot_buckets.isEmpty():
            return members
        hot_members, other_members = (
            lookup_join(members, hot_buckets, ["group"], how)
            for how in ("left_semi", "left_anti")
        )
        hot_texts = _with_text(
            texts.join(hot_members, "node", "left_semi"), ["n_shingles"], nested
        )
        shingles = text_udf(self._similarity.shingles, "ARRAY<BIGINT>")("text")
        threshold = self._similarity.threshold
        n_shingles = F.col("n_shingles")
        prefix_length = (
            n_shingles
            - F.ceil(n_shingles * threshold.numerator / threshold.denominator)
            + 1
        )
        postings = hot_texts.select(
            "node",
            prefix_length.alias("prefix"),
            F.explode_outer(shingles).alias("key"),
        )

        rare_postings = lookup_join(
            postings,
            materialize(
                _group_keys_by_node_set(postings).filter(
                    F.col("size") <= self.tile_rows
                )
            ),
            ["key"],
        )
        rare_postings = rare_postings.withColumn(
            "place",
            F.row_number().over(Window.partitionBy("node").orderBy("size", "key")),
        )
        rare_postings = materialize(
            rare_postings.filter("place = prefix OR place < prefix AND size > 1")
        )
        remaining_hot_members = hot_members.join(
            rare_postings.filter("place = prefix"), "node", "left_anti"
        )
        regrouped = rare_postings.filter("size > 1").select("group", "node")
        return materialize(
            other_members.unionByName(remaining_hot_members)
            .unionByName(regrouped)
            .distinct()
        )


@dataclass(frozen=True)
class _Similarity:
    """Executor-side functions for sketching texts and comparing them by estimated or exact Jaccard similarity."""

    shingle_words: int
    threshold: Fraction

    def shingles(self, texts: pa.Array) -> pa.Array:
        sets = self._shingle_sets(texts)
        return list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets([len(shingle_set) for shingle_set in sets]),
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        sets = self._shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        registers = hyperminhash.compute_registers(
            np.concatenate(sets), lengths_to_offsets(sizes)
        ).view(np.uint8)
        packed = binary_array(
            registers.ravel(), np.arange(len(texts) + 1) * registers.shape[1]
        )
        return pa.StructArray.from_arrays([sizes, packed], ["n_shingles", "registers"])

    def estimator(
        self, batch: pa.RecordBatch
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        registers = _unpack_registers(batch["registers"])
        sizes = batch["n_shingles"].to_numpy()
        standard_error = math.sqrt(
            self.threshold * (1 - self.threshold) / hyperminhash.BUCKETS
        )
        cutoff = (
            self.threshold
            - _ESTIMATE_MARGIN * standard_error
            - 1 / hyperminhash.BUCKETS
        )

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (
                hyperminhash.estimate_jaccard(
                    registers[left], sizes[left], registers[right], sizes[right]
                )
                >= cutoff
            )

        return is_candidate

    def verifier(
        self, batch: pa.RecordBatch
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        texts, threshold = batch["text"], self.threshold
        sets = [
            shingles
            for rows in slice_by_size(byte_lengths(texts))
            for shingles in self._shingle_sets(texts[rows])
        ]
        sizes = np.array([len(shingles) for shingles in sets])

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            overlap = _intersection_sizes(
                [sets[row] for row in left], [sets[row] for row in right]
            )
            return threshold.denominator * overlap >= threshold.numerator * (
                sizes[left, None] + sizes[right] - overlap
            )

        return is_similar

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, offsets = Words.of(texts).shingles(self.shingle_words)
        return [
            _sorted_unique(hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]


def _group_keys_by_node_set(postings: DataFrame) -> DataFrame:
    """Count the nodes for each ``key`` and derive a ``group`` id from an order-independent hash of those nodes."""
    return postings.groupBy("key").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("group")
    )


def _with_text(texts: DataFrame, columns: list[str], nested: DataFrame) -> DataFrame:
    """Materialize ``node`` and ``columns`` of the given distinct texts, joining ``text`` from each one's first copy."""
    lookup = materialize(texts.select("digest", "first_id", "node", *columns))
    matched = join_nested(nested, lookup, ["digest"], "inner").filter(
        "row.doc_id <=> first_id"
    )
    return materialize(
        matched.select("node", *columns, "row.text").dropDuplicates(["node"])
    )


def _with_roots(components: DataFrame) -> DataFrame:
    roots = components.select("component").distinct()
    return components.unionByName(roots.withColumn("node", F.col("component")))


def _label_components(texts: DataFrame, components: DataFrame) -> DataFrame:
    """Label each text with its component, the component's minimum id, and whether the component has only one row."""
    members = components.join(texts.select("node", "first_id"), "node")
    min_ids = materialize(
        members.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    )
    labels = texts.join(
        lookup_join(components, min_ids, ["component"]), "node", "left"
    ).select(
        "digest",
        "n_shingles",
        F.coalesce("component", "node").alias("component"),
        F.coalesce("smallest_id", "first_id").alias("component_id"),
        (F.col("component").isNull() & (F.col("copies") == 1)).alias("alone"),
    )
    return materialize(labels)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _unpack_registers(packed: pa.Array) -> np.ndarray:
    return flatten_bytes(packed)[0].view(np.uint16).reshape(-1, hyperminhash.BUCKETS)


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices, one chunk of shingles at a time."""
    sets = left + right
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    rows = offsets_to_segment_ids(
        lengths_to_offsets([len(shingle_set) for shingle_set in sets])
    )[order]
    columns = lengths_to_offsets(shingles[1:] != shingles[:-1])
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, columns[-1] + 1, _SHINGLES_AT_ONCE):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_AT_ONCE]))
        incidence = np.zeros((len(sets), columns[chunk][-1] + 1 - start), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlap += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlap
