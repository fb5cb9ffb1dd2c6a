"""Exact top-k inner-product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards. Each (block, shard) pair is a *tile*: one matrix
product, from which only each query's top k hits are kept. The per-tile lists are then merged by tree aggregation, so
no step holds more than a few lists per query.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tapewatch.llm.arrays import list_array, list_lengths, lengths_to_offsets
from tapewatch.sources.workspace import materialize

_QUERY_BATCH_SIZE = 128
_MAX_EXACT_DOUBLE_INT = 2**53
_LONG = np.iinfo(np.int64)


@dataclass(frozen=True)
class TopKSearch:
    """Finds each query's ``k`` highest inner products, breaking ties by the smaller id.

    Integer vectors give exact integer scores, clamped to the range of a long; others give doubles. Shorter vectors
    are zero-padded. Rows are dropped if their id or vector is null, or if the vector contains a null, NaN or infinity.
    Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored. ``block_rows``,
    ``shard_rows`` and ``fan_in`` bound per-task memory and do not affect the result.
    """

    k: int = 20
    exclude_self: bool = True
    block_rows: int = 4096
    shard_rows: int = 8192
    fan_in: int = 16

    def __post_init__(self):
        if self.k < 1 or self.fan_in < 2:
            raise ValueError("k must be at least 1 and fan_in at least 2")

    def search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top hits.

        Both inputs need ``vec_id`` and ``embedding`` columns. A query gets fewer rows, or none, if there are fewer
        than ``k`` candidates.
        """
        element_types = [
            df.select("embedding").schema[0].dataType.elementType
            for df in (queries, candidates)
        ]
        numeric_type = (
            "BIGINT"
            if all(isinstance(dtype, IntegralType) for dtype in element_types)
            else "DOUBLE"
        )
        queries, candidates = (
            materialize(_deduplicate_vectors(df, numeric_type))
            for df in (queries, candidates)
        )
        n_blocks = max(math.ceil(queries.count() / self.block_rows), 1)
        n_shards = max(math.ceil(candidates.count() / self.shard_rows), 1)

        left = queries.withColumn("block", _hash_bucket(n_blocks)).withColumn(
            "shard", _explode_buckets(n_shards)
        )
        right = candidates.withColumn("block", _explode_buckets(n_blocks)).withColumn(
            "shard", _hash_bucket(n_shards)
        )
        tiles = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard"))
        schema = f"query_id BIGINT, branch INT, best ARRAY<STRUCT<loss: {numeric_type}, vec_id: BIGINT>>"
        hit_lists = tiles.applyInArrow(
            _make_tile_search(self.k, self.exclude_self), schema
        )

        hits = self._merge(hit_lists, n_shards).select(
            "query_id", F.posexplode("best").alias("place", "hit")
        )
        rank = F.col("place") + 1
        score = 0 - F.col("hit.loss")
        return hits.select(
            "query_id", rank.alias("rank"), "hit.vec_id", score.alias("score")
        )

    def _merge(self, hit_lists: DataFrame, n_branches: int) -> DataFrame:
        """Recursively merge ``fan_in`` lists at a time. Scores are negated, so ascending order puts the best first."""
        top_k = F.slice(
            F.sort_array(F.flatten(F.collect_list("best"))), 1, self.k
        ).alias("best")
        hit_lists = hit_lists.groupBy(
            "query_id", F.floor(F.col("branch") / self.fan_in).alias("branch")
        ).agg(top_k)
        return (
            hit_lists
            if n_branches <= self.fan_in
            else self._merge(hit_lists, math.ceil(n_branches / self.fan_in))
        )


def _make_tile_search(
    k: int, exclude_self: bool
) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Build a function that returns the unsorted top hits for each query in a tile."""

    def search_tile(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        dim = max(
            list_lengths(table["embedding"]).max(initial=1) for table in (block, shard)
        )
        (query_ids, queries), (candidate_ids, candidates) = _to_sorted_matrix(
            block, dim
        ), _to_sorted_matrix(shard, dim)
        score_dtype = queries.dtype
        score_bound = (
            math.prod(
                np.abs(matrix.astype(float)).max(initial=0)
                for matrix in (queries, candidates)
            )
            * dim
        )
        compute_dtype = (
            object
            if score_dtype == np.int64 and score_bound >= _MAX_EXACT_DOUBLE_INT
            else np.float64
        )
        candidates = candidates.astype(compute_dtype).T

        counts = [np.zeros(0, np.int64)]
        losses = [np.zeros(0, score_dtype)]
        hit_ids = [candidate_ids[:0]]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            rows = slice(start, start + _QUERY_BATCH_SIZE)
            scores = queries[rows].astype(compute_dtype) @ candidates
            if compute_dtype is object:
                scores = scores.clip(-_LONG.max, _LONG.max).astype(score_dtype)
            top_k = _top_k_mask(scores, k + exclude_self)
            if exclude_self:
                top_k &= query_ids[rows, None] != candidate_ids
            counts.append(top_k.sum(axis=1))
            losses.append(-scores[top_k].astype(score_dtype))
            hit_ids.append(candidate_ids[np.nonzero(top_k)[1]])
        entries = pa.StructArray.from_arrays(
            [np.concatenate(losses), np.concatenate(hit_ids)], ["loss", "vec_id"]
        )
        top_k = list_array(entries, lengths_to_offsets(np.concatenate(counts)))
        return pa.table(
            {
                "query_id": query_ids,
                "branch": pa.repeat(key[1], len(query_ids)),
                "best": top_k,
            }
        )

    return search_tile


def _deduplicate_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    """Drop invalid rows and keep one row per id. Runs before partitioning, so duplicate ids cannot skew a tile."""
    df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"ARRAY<{numeric_type}>")
    )
    is_finite = F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    valid_rows = df.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _to_sorted_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a matrix, zero-padded to ``dim`` columns."""
    table = table.sort_by("vec_id")
    embeddings = table["embedding"].combine_chunks()
    ids = table["vec_id"].to_numpy()
    values = embeddings.flatten().to_numpy()
    vectors = np.zeros((len(ids), dim), values.dtype)
    vectors[np.arange(dim) < list_lengths(embeddings)[:, None]] = values
    return ids, vectors


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's ``k`` highest scores using partial selection. Ties go to the lowest index."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > threshold
    tied = scores == threshold
    return above | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )
