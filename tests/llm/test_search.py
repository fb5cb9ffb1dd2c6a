import math

import numpy as np
import pytest

from tapewatch.llm.search import TopKSearch
from tapewatch.sources.workspace import materialize
from tests.llm import plain
from tests.llm.samples import with_clashing_columns
from tests.support import create_dataframe

INTEGERS, DOUBLES = (
    f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    for element_type in ("BIGINT", "DOUBLE")
)


def collect_search_hits(search: TopKSearch, queries, candidates) -> list[tuple]:
    return sorted(map(tuple, search.search(queries, candidates).collect()))


@pytest.mark.parametrize(
    "search",
    [
        TopKSearch(7),
        TopKSearch(7, block_rows=20, shard_rows=25, fan_in=3),
        TopKSearch(1, exclude_self=False),
    ],
    ids=["one tile", "many tiles", "with self"],
)
def test_top_k_matches_full_sort_with_many_ties(spark, search):
    vectors = dict(
        zip(
            range(-150, 150),
            np.random.default_rng(7).integers(-2, 3, (300, 4)).tolist(),
        )
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 2 == 0}
    input_dfs = (
        create_dataframe(spark, list(embeddings.items()), INTEGERS).repartition(3)
        for embeddings in (queries, vectors)
    )
    assert collect_search_hits(search, *input_dfs) == plain.top_k(
        queries, vectors, search.k, search.exclude_self
    )


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    valid_vectors = {1: [1.0, 0.5], 2: [2.0], 3: [], 4: [-1.0, 0.25, 8.0]}
    edge_cases = [
        (None, [9.0]),
        (5, None),
        (6, [None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (1, [1.0, 0.5]),
        (2, [3.0]),
    ]
    df = with_clashing_columns(
        create_dataframe(spark, [*edge_cases, *valid_vectors.items()], DOUBLES)
    )
    assert collect_search_hits(TopKSearch(shard_rows=2), df, df) == plain.top_k(
        valid_vectors, valid_vectors, 20
    )


def test_deduplicates_ids_before_tiling(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        "tapewatch.llm.search.materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    vectors_df = spark.range(3000).selectExpr(
        "least(id, 2) AS vec_id", "array(id + 1) AS embedding"
    )
    assert collect_search_hits(TopKSearch(1), vectors_df, vectors_df) == [
        (0, 1, 2, 3),
        (1, 1, 2, 6),
        (2, 1, 1, 6),
    ]
    assert [df.count() for df in materialized_dfs] == [3, 3]


def test_integer_scores_are_exact_up_to_bigint_limit(spark):
    query = create_dataframe(spark, [(0, [2**30, 1])], INTEGERS)
    candidates = create_dataframe(
        spark,
        [(1, [2**30, 0]), (2, [2**30, 1]), (3, [2**62, 0]), (4, [-(2**63), 0])],
        INTEGERS,
    )
    expected = [(3, 2**63 - 1), (2, 2**60 + 1), (1, 2**60), (4, 1 - 2**63)]
    assert [
        hit[2:] for hit in collect_search_hits(TopKSearch(), query, candidates)
    ] == expected


def test_returns_no_hits_without_queries_or_other_candidates(spark):
    single_df = create_dataframe(spark, [(1, [1])], INTEGERS)
    empty_df = create_dataframe(spark, [], INTEGERS)
    assert [
        collect_search_hits(TopKSearch(), *inputs)
        for inputs in (
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
        )
    ] == [[], [], []]
