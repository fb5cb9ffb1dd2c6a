"""Connected components of a similarity graph over candidate groups, without materializing all pairs in a group.

Members are compared in *tiles* of bounded size, and each task emits only a spanning forest of the edges it finds.
A group larger than one tile is split into chunks, each compared internally and against a few replicated pivot members.
This first pass is enough to merge a large cluster of near duplicates in linear time. A second pass compares only the
members outside the group's largest component against every chunk, so no edge that would change a component is missed.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.arrays import find_run_offsets, align_batches_to_groups
from tapewatch.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from tapewatch.operators.joins import lookup_join
from tapewatch.sources.workspace import materialize

# Takes a batch of members and returns a function that maps two arrays of row indices to a boolean similarity matrix.
Comparer = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_MAX_SHARED_TILE_GROUP_SIZE = 8


def similar_components(
    members: DataFrame, payloads: DataFrame, comparer: Comparer
) -> DataFrame:
    """Return the ``connected_components`` of all similar pairs that share a group.

    ``members`` has the columns ``group``, ``node`` and ``load`` (the fraction of a tile that the node occupies).
    ``payloads`` has ``node`` and the columns the comparer needs. Both DataFrames are read more than once.
    """
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), F.ceil(F.sum("load")).alias("chunks")
    )
    large_groups = materialize(group_sizes.filter("chunks > 1"))
    if large_groups.isEmpty():
        return connected_components(
            _find_edges_in_tiles(
                _assign_to_tiles(members, "node", F.lit(0)), payloads, comparer
            )
        )

    members = lookup_join(members, large_groups, ["group"], "left", salt_by=["node"])
    members = members.withColumn("chunk", _hash_bucket(F.coalesce("chunks", F.lit(1))))
    is_pivot = (
        F.pmod(F.xxhash64("group", "node"), F.col("size")) < _MAX_SHARED_TILE_GROUP_SIZE
    )
    replicated = members.withColumn(
        "visit",
        F.explode(F.when(is_pivot, _all_buckets("chunks")).otherwise(F.array("chunk"))),
    )
    initial_components = connected_components(
        _find_edges_in_tiles(
            _assign_to_tiles(replicated, "node", F.col("visit")), payloads, comparer
        )
    )

    labelled = members.filter("chunks > 1").join(initial_components, "node", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    return connected_components(
        initial_components.unionByName(
            _find_edges_in_tiles(
                _assign_unmerged_to_tiles(labelled), payloads, comparer
            )
        )
    )


def _assign_unmerged_to_tiles(members: DataFrame) -> DataFrame:
    """Build a tile grid per group, pairing each batch of members outside the largest component with each chunk."""
    component_loads = members.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    group_stats = component_loads.groupBy("group").agg(
        F.max(F.struct("load", "component"))["component"].alias("main"),
        F.ceil(F.sum("load") - F.max("load")).alias("batches"),
    )
    members = lookup_join(
        members,
        materialize(group_stats.filter("batches > 0")),
        ["group"],
        salt_by=["node"],
    )
    tile = F.col("batch") * F.col("chunks") + F.col("chunk")
    unmerged = members.filter("component != main").withColumn(
        "batch", _hash_bucket(F.col("batches"))
    )
    left_side = _assign_to_tiles(
        unmerged.withColumn("chunk", F.explode(_all_buckets("chunks"))),
        "component",
        tile,
        right=False,
    )
    right_side = _assign_to_tiles(
        members.withColumn("batch", F.explode(_all_buckets("batches"))),
        "component",
        tile,
        left=False,
    )
    return left_side.unionByName(right_side)


def _hash_bucket(num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_buckets)


def _all_buckets(num_buckets_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(num_buckets_col) - 1)


def _assign_to_tiles(
    members: DataFrame,
    label_col: str,
    tile: Column,
    left: bool = True,
    right: bool = True,
) -> DataFrame:
    """Assign members to one or both sides of a tile in their group. Edge endpoints are taken from ``label_col``."""
    side_flags = F.lit(left).alias("left"), F.lit(right).alias("right")
    return members.select(
        F.xxhash64("group", tile).alias("tile"),
        "node",
        F.col(label_col).alias("label"),
        *side_flags
    )


def _find_edges_in_tiles(
    assignments: DataFrame, payloads: DataFrame, comparer: Comparer
) -> DataFrame:
    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in align_batches_to_groups(batches, "tile"):
            is_similar = comparer(batch)
            tile_ids, labels, *side_masks = (
                np.asarray(batch[name]) for name in ("tile", "label", "left", "right")
            )
            for start, end in pairwise(find_run_offsets(tile_ids)):
                left, right = (
                    start + np.flatnonzero(mask[start:end]) for mask in side_masks
                )
                if len(left) and len(right):
                    rows, columns = np.nonzero(
                        is_similar(left, right) & (labels[left, None] != labels[right])
                    )
                    yield np.column_stack([labels[left[rows]], labels[right[columns]]])

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_edges(generate_edges(batches))

    tiles = (
        assignments.join(payloads, "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(compare_tiles, EDGE_SCHEMA)
