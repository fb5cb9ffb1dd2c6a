import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapewatch.llm import hyperminhash, near_duplicates
from tapewatch.llm.arrays import splitmix64, lengths_to_offsets
from tapewatch.llm.components import EDGE_SCHEMA, connected_components
from tapewatch.llm.linking import similar_components
from tapewatch.llm.near_duplicates import NearDuplicateDetector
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
from tests.support import create_dataframe, records


def build_sketches(*sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(values) for values in sets])
    return (
        hyperminhash.compute_registers(
            splitmix64(np.concatenate(sets)), lengths_to_offsets(sizes)
        ),
        sizes,
    )


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    hashes = np.array(
        [3 << 56 | 0b1_1000000001_111 << 30, 3 << 56 | 1 << 50, 9 << 56 | 1 << 51],
        np.uint64,
    )
    (registers,) = hyperminhash.compute_registers(hashes, np.array([0, 3]))
    assert {
        bucket: divmod(int(registers[bucket]), 1024)
        for bucket in np.flatnonzero(registers)
    } == {
        3: (1 + 8, 0b1000000001),
        9: (1 + 0, 0),
    }


@pytest.mark.parametrize("size", [20, 300, 20_000])
def test_jaccard_estimates_are_unbiased_and_similar_sets_share_lsh_band(size):
    starts = np.arange(60) * 10**6
    left = build_sketches(*(start + np.arange(size) for start in starts))
    right = build_sketches(
        *(start + np.arange(size // 10, size + size // 10) for start in starts)
    )
    estimates = hyperminhash.estimate_jaccard(*left, *right)
    assert (
        np.diag(estimates).mean() == pytest.approx(9 / 11, abs=0.012)
        and np.diag(estimates).std() < 0.035
    )
    width = hyperminhash.band_width(0.8, 1e-5)
    shares_band = (
        hyperminhash.band_keys(left[0], width)[:, None]
        == hyperminhash.band_keys(right[0], width)
    ).any(axis=2)
    assert np.array_equal(shares_band, np.eye(60))


def test_jaccard_estimate_corrects_for_random_collisions():
    left, right = (
        build_sketches(*side)
        for side in np.hsplit(np.arange(300 * 7000).reshape(300, -1), [2000])
    )
    expected = hyperminhash.expected_collisions(left[1][0], right[1][0])
    assert (left[0][:, None] == right[0]).sum(axis=2).mean() == pytest.approx(
        expected, rel=0.06
    )
    assert (
        abs(hyperminhash.estimate_jaccard(*left, *right).mean())
        < 0.06 * expected / hyperminhash.BUCKETS
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, either_plan):
    rng = random.Random(4)
    edges = [
        *pairwise(rng.sample(range(24), 24)),
        *((999, leaf) for leaf in range(500, 700)),
    ]
    edges += [(rng.randrange(-90, -50), rng.randrange(-50, -10)) for _ in range(30)] * 2
    expected = {
        node: root
        for node, root in plain.find_connected_components(edges).items()
        if node != root
    }
    assert sorted(
        map(
            tuple,
            connected_components(create_dataframe(spark, edges, EDGE_SCHEMA)).collect(),
        )
    ) == sorted(expected.items())


def test_large_cluster_avoids_all_pairs_comparison_without_missing_small_clusters(
    spark,
):
    comparisons = spark.sparkContext.accumulator(0)

    def make_colour_matcher(batch):
        colours = batch["colour"].to_numpy()
        return (
            lambda left, right: comparisons.add(len(left) * len(right))
            or colours[left, None] == colours[right]
        )

    payloads_df = spark.range(4000).select(
        F.col("id").alias("node"), F.greatest(F.expr("id DIV 2"), F.lit(1994))
    )
    members_df = payloads_df.select(
        "node", F.lit(0).alias("group"), F.lit(1 / 50).alias("load")
    )
    actual = dict(
        similar_components(
            members_df, payloads_df.toDF("node", "colour"), make_colour_matcher
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 3990), 0) | {
        node: node - 1 for node in range(3991, 4000, 2)
    }
    assert comparisons.value < 4000 * 100


@pytest.mark.parametrize(
    "finder",
    [
        NearDuplicateDetector(),
        NearDuplicateDetector(3, 0.85, tile_rows=8, tile_bytes=5000),
    ],
    ids=["whole groups", "small tiles"],
)
def test_components_match_brute_force(spark, finder):
    chain = [prose(1, 200)]
    for step in range(12):
        chain.append(mutate_words(chain[-1], step, 3))
    cluster = [mutate_words(prose(2, 150), seed, seed % 6) for seed in range(90)]
    shared_footer_texts = [
        f"{prose(seed, 4 + seed % 9)} {prose(3, 70)}" for seed in range(100, 150)
    ]
    short_texts = [
        "a b",
        "A  B\n",
        "a b c",
        "b a",
        "É",
        "é",
        "x y z " * 2,
        "x y z " * 50,
    ]
    texts = [
        *chain,
        *cluster,
        *shared_footer_texts,
        *short_texts,
        *map(prose, range(200, 230)),
    ]
    random.Random(5).shuffle(texts)
    rows = records(finder.label(documents(spark, texts)))
    expected = plain.compute_component_ids(
        dict(enumerate(texts)), finder.shingle_words, str(finder.threshold)
    )
    assert {row["doc_id"]: row["component_id"] for row in rows} == expected
    assert [row["n_shingles"] for row in rows] == [
        len(plain.shingles(text, finder.shingle_words)) for text in texts
    ]


def test_finds_near_duplicates_in_templated_pages_without_comparing_all_pairs(
    spark, monkeypatch
):
    def spy(members_df, *args):
        max_group_sizes.append(
            members_df.groupBy("group").count().agg(F.max("count")).first()[0]
        )
        return similar_components(members_df, *args)

    template, max_group_sizes = prose(1, 150), []
    pages = [f"{prose(seed, 30)} {template}" for seed in range(2, 400)]
    texts = [
        *pages,
        *(mutate_words(page, seed, seed % 8) for seed, page in enumerate(pages[:24])),
    ]
    texts += [
        f"{prose(-num_words, num_words)} {template}" for num_words in (3, 9, 20, 24)
    ]
    monkeypatch.setattr(near_duplicates, "similar_components", spy)
    rows = records(
        NearDuplicateDetector(3, 0.85, tile_rows=4).label(documents(spark, texts))
    )
    expected = plain.compute_component_ids(dict(enumerate(texts)), 3, "0.85")
    assert {
        row["doc_id"]: row["component_id"] for row in rows
    } == expected and max_group_sizes[0] <= 32


def test_large_near_duplicate_cluster_does_not_skew_joins(spark, stored_plans):
    docs_df = documents(spark, [f"{prose(1, 150)} {index}" for index in range(30)])
    assert {
        row["component_id"]
        for row in listed(NearDuplicateDetector(tile_rows=8).label(docs_df))
    } == {0}
    assert shuffled_join_keys(stored_plans()) == {("node",)}


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("aabb", (22, 19, 1002, 851))
    ]
    rows = records(NearDuplicateDetector(3, 0.85).label(documents(spark, texts)))
    assert [(row["component_id"], row["kept"]) for row in rows] == [
        (0, True),
        (0, False),
        (2, True),
        (3, True),
    ]


def test_edge_case_rows_are_distinguished_by_text(odd_docs, either_plan):
    rows = listed(NearDuplicateDetector().label(odd_docs))
    assert len(rows) == len(edge_case_rows()) and preserves_clashing_columns(
        rows, ["kept"]
    )
    assert [
        (row["doc_id"], row["component_id"]) for row in rows if not row["kept"]
    ] == [(6, 5)]
    assert all(row["n_shingles"] == len(plain.shingles(row["text"], 5)) for row in rows)


def test_deduplication_keeps_one_row_per_component(odd_docs, no_docs):
    deduplicated_df = NearDuplicateDetector().drop(odd_docs)
    rows = listed(deduplicated_df)
    assert deduplicated_df.columns == odd_docs.columns and preserves_clashing_columns(
        rows
    )
    assert Counter(doc_id for doc_id, *_ in edge_case_rows()) - Counter(
        row["doc_id"] for row in rows
    ) == {5: 2, 6: 1}
    assert NearDuplicateDetector().drop(no_docs).isEmpty()


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        NearDuplicateDetector(threshold=0)
