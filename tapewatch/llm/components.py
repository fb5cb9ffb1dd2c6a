"""Connected components of a graph stored as an edge list with integer columns ``node`` and ``component``."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tapewatch import settings
from tapewatch.llm.arrays import chunks
from tapewatch.operators.joins import lookup_join
from tapewatch.sources.workspace import materialize

EDGE_SCHEMA = "node BIGINT, component BIGINT"

_MAX_BUFFERED_EDGES = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its root, the smallest node in its component. Roots have no output row of their own.

    If the edge count is small enough, a single task contracts the graph. Otherwise large-star and small-star
    steps alternate until convergence (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    endpoints = ("node", "component")
    edges = materialize(
        edges.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("component")
        )
    )
    prev_checksum, checksum = None, _checksum(edges)
    if checksum.links <= settings.max_group_rows(edges.sparkSession):
        return materialize(edges.coalesce(1).mapInArrow(_contract_all, EDGE_SCHEMA))
    while prev_checksum != checksum:
        edges = materialize(_small_star(materialize(_large_star(edges))))
        prev_checksum = checksum
        checksum = _checksum(edges)
    return edges


def contract_edges(edges: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce arrays of edges to a minimal set with the same connectivity, one bounded buffer at a time."""
    return (
        _contract_to_stars(np.concatenate(buffer))
        for buffer in chunks(filter(len, edges), len, _MAX_BUFFERED_EDGES)
    )


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Connect each node to the smallest node in its component, using root hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_leaf], "component": nodes[roots[is_leaf]]})


def _contract_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [np.column_stack(batch.columns) for batch in batches]:
        yield _contract_to_stars(np.concatenate(edge_arrays))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("component").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "component")
    joined = lookup_join(edges, min_neighbours, ["component"], "left")
    return joined.select(
        "node", F.coalesce("smallest", "component").alias("component")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges), ["node"])
    source = F.when(F.col("component") == F.col("smallest"), F.col("node")).otherwise(
        F.col("component")
    )
    new_edges = joined.select(
        source.alias("node"), F.col("smallest").alias("component")
    )
    return new_edges.filter("node != component").distinct()


def _checksum(edges: DataFrame) -> Row:
    return edges.agg(
        F.count("*").alias("links"), F.bit_xor(F.xxhash64("node", "component"))
    ).first()
