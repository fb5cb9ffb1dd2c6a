"""Sharding with a hierarchical weighted hash tree (Weil et al., "CRUSH", 2006), in pure Spark SQL.

A key is routed from the root to a region, a rack and a shard by weighted rendezvous hashing. At each level, every
child is scored with an exponential variate derived from a hash of the key and the child's name, divided by its weight,
and the lowest score wins. Scores are independent of the other children, so at each level keys move only into or out
of a subtree whose weight has changed.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch import settings
from tapewatch.llm.columns import let, nest_columns, uniform, unnest_columns
from tapewatch.llm.numbering import with_row_number
from tapewatch.operators.joins import lookup_join
from tapewatch.sources.workspace import materialize

_LEVELS = ("region", "rack", "number")
_SHARDS_TYPE = "ARRAY<STRUCT<name: STRING, weight: DOUBLE, below: INT>>"
_RACKS_TYPE = f"ARRAY<STRUCT<name: STRING, weight: DOUBLE, below: {_SHARDS_TYPE}>>"
_REGIONS_TYPE = f"ARRAY<STRUCT<name: STRING, weight: DOUBLE, below: {_RACKS_TYPE}>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the hash tree. The weight of a rack or region is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class HashTree:
    """Distributes keys across shards in proportion to their weights.

    Assignment depends only on the key, the tree and the seed. Rows with the same key therefore go to the same shard,
    as do all rows with a null key. Text length and null texts have no effect.
    """

    shards: Sequence[Shard]
    seed: int = 0

    def __post_init__(self):
        if len({shard.number for shard in self.shards}) < max(len(self.shards), 1):
            raise ValueError(
                "A tree needs at least one shard, and each shard a number of its own"
            )
        if not all(0 < shard.weight < math.inf for shard in self.shards):
            raise ValueError("Weights must be positive; leave a shard out to drain it")

    @classmethod
    def even(
        cls, n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
    ) -> "HashTree":
        """Build a tree of equally weighted shards, filling racks and regions in order.

        Adding a shard in a new region moves rows only to that shard. Adding one to an existing region moves rows into
        that region, and some of them go to the region's other shards.
        """
        racks = [number // shards_per_rack for number in range(n_shards)]
        return cls(
            [
                Shard(number, str(rack // racks_per_region), str(rack))
                for number, rack in enumerate(racks)
            ]
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for ``key``. The key is hashed as a string, so its integer type does not matter."""

        def select_child(children: Column) -> Column:
            def score_child(child: Column, index: Column) -> Column:
                sample = uniform(F.lit(self.seed), child["name"], key.cast("string"))
                return F.struct(
                    (-F.log(sample) / child["weight"]).alias("draw"),
                    index.alias("place"),
                )

            return children[F.array_min(F.transform(children, score_child))["place"]][
                "below"
            ]

        subtree = F.from_json(
            F.lit(json.dumps(_build_subtrees(self.shards, ()))), _REGIONS_TYPE
        )
        for _ in _LEVELS:
            subtree = let(subtree, select_child)
        return subtree

    def assign(
        self, df: DataFrame, key: str = "doc_id", tie_break: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``shard`` and ``slot``, the row's gapless, 0-based position in a deterministic permutation of its shard.

        Rows with equal ``key`` and ``tie_break`` values get consecutive slots. Slots are numbered within hash-range
        blocks and offset by the row count of the preceding blocks, so no task holds a whole shard. A block skewed by
        a hot key is itself numbered across multiple tasks.
        """
        sort_key = F.struct(
            F.xxhash64(key, *tie_break).alias("hash"),
            F.struct(key, *tie_break).alias("values"),
        )
        n_rows = df.count()
        block_bits = (n_rows // len(self.shards)).bit_length() // 2 + 1
        nested = nest_columns(df, shard=self.shard_of(F.col(key)), order=sort_key)
        nested = nested.withColumn("block", F.shiftright("order.hash", 64 - block_bits))

        counts = nested.groupBy("shard", "block").count()
        block_offset = F.sum("count").over(
            Window.partitionBy("shard").orderBy("block")
        ) - F.col("count")
        is_skewed = F.col("count") > settings.hot_key_threshold(df.sparkSession, n_rows)
        offsets = materialize(
            counts.select(
                "shard",
                "block",
                block_offset.alias("before"),
                is_skewed.alias("crowded"),
            )
        )
        assigned = lookup_join(
            nested, offsets, ["shard", "block"], "left", salt_by=["order"]
        )
        index_in_block = (
            F.row_number().over(Window.partitionBy("shard", "block").orderBy("order"))
            - 1
        )
        if offsets.filter("crowded").isEmpty():
            assigned = assigned.withColumn("place", index_in_block)
        else:
            skewed_rows = with_row_number(
                assigned.filter("crowded"), ["shard", "block"], ["order"]
            )
            assigned = (
                assigned.filter("NOT crowded")
                .withColumn("place", index_in_block)
                .unionByName(skewed_rows)
            )
        return unnest_columns(
            assigned.withColumn("slot", F.col("before") + F.col("place")),
            ["shard", "slot"],
        )

    def write(self, df: DataFrame, path: str, key: str = "doc_id") -> None:
        """Write a new Parquet table partitioned by shard. Slots are consecutive across files in filename order."""
        assigned = (
            self.assign(df, key)
            .repartitionByRange("shard", "slot")
            .sortWithinPartitions("shard", "slot")
        )
        assigned.write.partitionBy("shard").parquet(path)


def _build_subtrees(shards: Sequence[Shard], path: tuple) -> list[dict] | int:
    """Return the child subtrees of the node at ``path``, or the shard number for a leaf."""
    if len(path) == len(_LEVELS):
        return path[-1]
    level_key = attrgetter(_LEVELS[len(path)])
    children = {
        (*path, name): list(group)
        for name, group in groupby(sorted(shards, key=level_key), level_key)
    }
    return [
        {
            "name": json.dumps(child),
            "weight": sum(shard.weight for shard in group),
            "below": _build_subtrees(group, child),
        }
        for child, group in children.items()
    ]
