import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapewatch.llm.columns import uniform
from tapewatch.llm.mixing import Mixture
from tests.llm import plain
from tests.llm.samples import listed, edge_case_rows, preserves_clashing_columns
from tests.support import as_pandas, create_dataframe

TOKEN_COUNT_SCHEMA = "doc_id BIGINT, source STRING, tokens BIGINT"


def make_skewed_source_rows() -> list[tuple]:
    """Build skewed data: one source has half the rows, and two small ones hit their upsampling caps in turn."""
    rng = random.Random(1)
    counts = {"B": 1500, "a": 700, "é": 12, "z": 150, "": 400, None: 238}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, source, int(rng.lognormvariate(5, 1)))
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    ("mixture", "weights"),
    [
        (Mixture((5, 2, 1)), {"": 5, "B": 2, "a": 1, "z": 5, "é": 2, None: 1}),
        (
            Mixture({"a": 1, None: 3, "absent": 9}, total=0.3, max_copies=2),
            Counter({"a": 1, None: 3}),
        ),
        (Mixture((1,), total=9), dict.fromkeys(["", "B", "a", "z", "é", None], 1)),
    ],
    ids=["cycled", "named", "all at their limit"],
)
def test_each_source_is_within_half_a_document_of_target(spark, mixture, weights):
    rows = listed(
        mixture.allocate(
            create_dataframe(spark, make_skewed_source_rows(), TOKEN_COUNT_SCHEMA),
            size=F.col("tokens"),
        )
    )
    by_source = {
        source: [row for row in rows if row["source"] == source]
        for source in {row["source"] for row in rows}
    }
    sizes = {
        source: sum(row["tokens"] for row in group)
        for source, group in by_source.items()
    }
    targets = plain.allocate_source_targets(
        sizes, weights, mixture.total * sum(sizes.values()), mixture.max_copies
    )
    for source, target in targets.items():
        group, base_copies = by_source[source], int(target // sizes[source])
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in group
        )
        assert (
            abs(sum(row["size"] * row["copies"] for row in group) - target)
            <= max(row["size"] for row in group) / 2
        )
        assert {row["copies"] for row in group} <= {
            base_copies,
            min(base_copies + 1, mixture.max_copies),
        }


def test_samples_lowest_pareto_ranks_regardless_of_partitioning(spark, either_plan):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "'web' AS source", "10L AS tokens", "1 + id % 3 AS worth"
    )
    docs_df = docs_df.repartition(5).withColumn(
        "u", uniform(F.lit(4), "doc_id", "tokens")
    )
    rows = as_pandas(
        Mixture((1,), total=1.4, seed=4).allocate(
            docs_df, size=F.col("tokens"), priority=F.col("worth")
        )
    )
    inclusion_prob = 0.2 * rows.worth
    rank = rows.u / (1 - rows.u) / (inclusion_prob / (1 - inclusion_prob))
    assert set(rows.doc_id[rows.copies == 2]) == set(
        rows.doc_id[np.argsort(rank)[:2400]]
    )
    assert (rows.copies - 1).groupby(rows.worth).mean().tolist() == pytest.approx(
        [0.2, 0.4, 0.6], abs=0.03
    )


@pytest.mark.parametrize(
    "doc_id", ["7L", "bigint(NULL)"], ids=["repeated row", "null ids"]
)
def test_breaks_ties_to_meet_target(spark, doc_id):
    docs_df = spark.range(3000).selectExpr(
        f"if(id < 2900, {doc_id}, id) AS doc_id", "'web' AS source", "10L AS tokens"
    )
    rows = as_pandas(Mixture((1,), total=1.5).allocate(docs_df, size=F.col("tokens")))
    assert rows.copies.value_counts().to_dict() == {1: 1500, 2: 1500}


def test_breaks_ties_by_text_digest(spark):
    docs_df = (
        spark.range(100)
        .selectExpr("1L AS doc_id", "'web' AS source", "concat('text ', id) AS text")
        .repartition(3)
    )
    expected = sorted((f"text {index}" for index in range(100)), key=plain.sha256)[:30]
    assert sorted(
        row["text"] for row in listed(Mixture((1,), total=0.3).mix(docs_df))
    ) == sorted(expected)


def test_edge_case_rows_are_replicated_as_allocated(odd_docs):
    mixture = Mixture((5, 2, 1))
    rows = listed(mixture.allocate(odd_docs))
    assert len(rows) == len(edge_case_rows()) and preserves_clashing_columns(
        rows, ["size", "target", "copies"]
    )
    assert all(
        row["size"] == len(plain.words(row["text"])) and 0 <= row["copies"] <= 3
        for row in rows
    )
    assert {row["copies"] for row in rows if not row["size"]} == {0}
    for source in {row["source"] for row in rows}:
        group = [row for row in rows if row["source"] == source]
        deviation = (
            sum(row["size"] * row["copies"] for row in group) - group[0]["target"]
        )
        assert abs(deviation) <= max(row["size"] for row in group) / 2

    mixed_df = mixture.mix(odd_docs)
    expected = Counter(
        (row["doc_id"], row["text"]) for row in rows for _ in range(row["copies"])
    )
    assert mixed_df.columns == odd_docs.columns and preserves_clashing_columns(
        listed(mixed_df)
    )
    assert Counter((row["doc_id"], row["text"]) for row in listed(mixed_df)) == expected


def test_mix_handles_empty_input(no_docs):
    assert Mixture((1,)).mix(no_docs).isEmpty()


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"weights": {"a": -1}}, {"weights": (1,), "max_copies": 0}],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Mixture(**settings)
