import re
from dataclasses import replace

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapewatch.llm.sharding import HashTree, Shard
from tests.llm.samples import (
    listed,
    edge_case_rows,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support import TINY_LIMITS, as_pandas, assert_same_rows, configured

NUM_KEYS = 30_000


def assign_shards(spark, **trees: HashTree) -> pd.DataFrame:
    return as_pandas(
        spark.range(NUM_KEYS).withColumns(
            {name: tree.shard_of(F.col("id")) for name, tree in trees.items()}
        )
    )


def test_key_distribution_is_proportional_to_shard_weights(spark):
    shards = [
        Shard(10, "eu", "a", 1),
        Shard(11, "eu", "a", 3),
        Shard(12, "eu", "b", 2),
        Shard(40, "us", "a", 4),
    ]
    key_fractions = (
        assign_shards(spark, shard=HashTree(shards))
        .shard.value_counts(normalize=True)
        .to_dict()
    )
    assert key_fractions == pytest.approx(
        {10: 0.1, 11: 0.3, 12: 0.2, 40: 0.4}, abs=0.012
    )


def test_adding_shard_in_new_region_only_moves_keys_to_that_shard(spark):
    reassigned = assign_shards(
        spark, before=HashTree.even(8), after=HashTree.even(9)
    ).query("before != after")
    assert set(reassigned.after) == {8} and len(reassigned) == pytest.approx(
        NUM_KEYS / 9, rel=0.06
    )


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    def make_reweighted_tree(weights: dict[int, float]) -> HashTree:
        shards = reversed(HashTree.even(8).shards)
        return HashTree(
            [replace(shard, weight=weights.get(shard.number, 1)) for shard in shards]
        )

    weight_changes = {
        "same": {},
        "in_rack": {0: 0.5, 1: 1.5},
        "in_region": {0: 0.5, 2: 1.5},
        "heavier": {5: 3},
    }
    assignments = assign_shards(
        spark,
        before=HashTree.even(8),
        **{
            name: make_reweighted_tree(weights)
            for name, weights in weight_changes.items()
        },
    )
    moves = {
        name: {
            move
            for move in zip(assignments.before, assignments[name])
            if move[0] != move[1]
        }
        for name in weight_changes
    }
    assert moves["same"] == set() and moves["in_rack"] == {(0, 1)}
    assert {shard for move in moves["in_region"] for shard in move} == {0, 1, 2, 3}
    assert {target for _, target in moves["heavier"]} == {4, 5, 6, 7}


def test_slots_are_contiguous_and_independent_of_partitioning(spark, either_plan):
    df = spark.range(3000).toDF("doc_id")
    tree = HashTree.even(3)
    assignments = as_pandas(tree.assign(df))
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )
    assert_same_rows(tree.assign(df.repartition(7)), assignments)


def test_splitting_hot_key_preserves_slots(spark):
    doc_id_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS doc_id"
    df = with_clashing_columns(
        spark.range(1500).selectExpr(doc_id_expr, "id % 2 AS variant")
    )
    tree = HashTree.even(3)
    with configured(spark, TINY_LIMITS):
        split_df = tree.assign(df, tie_break=["variant"])
    unsplit_df = tree.assign(df, tie_break=["variant"])
    assert len(split_df.inputFiles()) > len(unsplit_df.inputFiles())
    assert listed(split_df.orderBy("shard", "slot")) == listed(
        unsplit_df.orderBy("shard", "slot")
    )


def test_edge_case_rows_get_unique_slots_without_python_udfs(odd_docs, no_docs, capsys):
    assigned_df = HashTree.even(8).assign(odd_docs, tie_break=["text"])
    rows = listed(assigned_df)
    assert len({(row["shard"], row["slot"]) for row in rows}) == len(edge_case_rows())
    assert len({(row["doc_id"], row["shard"]) for row in rows}) == len(
        {row["doc_id"] for row in rows}
    )
    assert (
        preserves_clashing_columns(rows, ["shard", "slot"])
        and HashTree.even(8).assign(no_docs).isEmpty()
    )
    assigned_df.explain()
    assert not re.search("Python|Arrow|Pandas|SinglePartition", capsys.readouterr().out)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    HashTree.even(2).write(spark.range(500).toDF("doc_id"), f"{tmp_path}/shards")
    slots_per_shard = [
        pq.read_table(shard_dir)["slot"].to_pylist()
        for shard_dir in tmp_path.glob("shards/shard=*")
    ]
    assert sum(map(len, slots_per_shard)) == 500 and all(
        slots == list(range(len(slots))) for slots in slots_per_shard
    )


@pytest.mark.parametrize(
    "shards", [[], [Shard(0, "eu", "a"), Shard(0, "us", "a")], [Shard(0, "eu", "a", 0)]]
)
def test_rejects_invalid_shard_configs(shards):
    with pytest.raises(ValueError):
        HashTree(shards)
