"""Distributed model training for datasets of any size.

Spark fits the scaler, samples a small pool of rows for each batch of trees, builds the batches in parallel
tasks, scores every row and computes the threshold. Only the trees are collected. Rows are sampled by a hash of
their ticker and timestamp, so a model does not depend on row order, partitioning or task retries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.model.detector import MAX_NODES, Detector, Scorer, columns_to_matrix
from tapewatch.model.forest import NODE_COLUMNS, Nodes, grow_trees
from tapewatch.model.scaler import Scaler, fit_scalers
from tapewatch.operators.bars import union_all
from tapewatch.operators.quantiles import materialize_with_quantile
from tapewatch.schemas import FEATURE_COLUMNS
from tapewatch.sources.workspace import materialize

MIN_TRAINING_ROWS = 2

_TREES_PER_BATCH = 25
_TRAINED_NODE_SCHEMA = (
    "set_no BIGINT, seed BIGINT, tree_id BIGINT, node_no BIGINT, depth BIGINT, size BIGINT, "
    "feature_idx BIGINT, threshold DOUBLE"
)


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. ``contamination`` is the fraction of training rows the threshold should flag."""

    n_trees: int = 100
    sample_size: int = 256
    contamination: float = 0.05
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_trees < 1 or self.sample_size < MIN_TRAINING_ROWS or self.seed < 0:
            raise ValueError(
                "A forest needs at least one tree, two rows per tree and a seed of 0 or more"
            )
        if not 0 < self.contamination <= 0.5:
            raise ValueError("contamination must be above 0 and at most 0.5")
        if self.n_trees * 2 * self.sample_size > MAX_NODES:
            raise ValueError(
                f"Such a forest could have more than {MAX_NODES} nodes, too many to broadcast"
            )


class TrainingResult(NamedTuple):
    detector: Detector
    labelled: DataFrame


def train(
    df: DataFrame, bar_interval: str, settings: ForestSettings = ForestSettings()
) -> TrainingResult:
    """Fit a single model across all tickers on complete feature rows, then label those rows with it."""
    df = materialize(df)
    scorer = fit_seeded_scorers(df, [settings.seed], settings)[settings.seed]
    scored_df = df.withColumn("anomaly_score", scorer.score())
    scored_df, offset = materialize_with_quantile(
        scored_df, "anomaly_score", settings.contamination
    )
    detector = Detector(scorer, offset, settings.contamination, bar_interval)
    return TrainingResult(detector, detector.label(scored_df))


def fit_seeded_scorers(
    df: DataFrame, seeds: Sequence[int], settings: ForestSettings
) -> dict[int, Scorer]:
    """Fit one scorer per seed on the same data. ``df`` is scanned twice."""
    results = fit_scorers([df], seeds, settings)
    if not results:
        raise ValueError(
            f"Training needs at least {MIN_TRAINING_ROWS} rows with all features"
        )
    return results[0].scorers


class FitResult(NamedTuple):
    training_rows: int
    scorers: dict[int, Scorer]


def fit_scorers(
    datasets: Sequence[DataFrame], seeds: Sequence[int], settings: ForestSettings
) -> dict[int, FitResult]:
    """Fit a scorer for each dataset and seed, all in the same two Spark jobs.

    The result is keyed by dataset index and omits datasets with too few rows.
    """
    df = union_all(
        dataset.withColumn("set_no", F.lit(index))
        for index, dataset in enumerate(datasets)
    )
    scalers = (
        fit_scalers(df, ["set_no"])
        .filter(F.col("training_rows") >= MIN_TRAINING_ROWS)
        .collect()
    )
    if not scalers:
        return {}
    row_count = F.coalesce(
        *(F.when(F.col("set_no") == row.set_no, row.training_rows) for row in scalers)
    )
    batch_ids = F.sequence(
        F.lit(0), F.lit(math.ceil(settings.n_trees / _TREES_PER_BATCH) - 1)
    )
    exploded_df = df.withColumn("seed", F.explode(F.lit(list(seeds)))).withColumn(
        "grove", F.explode(batch_ids)
    )
    pools = sample_training_pool(
        exploded_df,
        row_count,
        _TREES_PER_BATCH,
        settings.sample_size,
        F.xxhash64("seed", "grove"),
    )
    node_table = _grow_tree_batches(
        pools, settings.n_trees, settings.sample_size
    ).toArrow()

    results = {}
    for row in scalers:
        scaler, scorers = Scaler(row.mean, row.scale), {}
        for seed in seeds:
            trees = node_table.filter(
                (pc.field("set_no") == row.set_no) & (pc.field("seed") == seed)
            )
            nodes = scale_thresholds(
                {name: trees[name].to_numpy() for name in NODE_COLUMNS}, *scaler
            )
            scorers[seed] = Scorer(
                scaler, nodes, min(settings.sample_size, row.training_rows)
            )
        results[row.set_no] = FitResult(row.training_rows, scorers)
    return results


def pool_size(n_trees: int, sample_size: int) -> int:
    """Return a target pool size large enough for every tree to sample different rows.

    The margin keeps the randomly sampled pool safely above one tree's sample size.
    """
    return (n_trees + 1) * sample_size + 1024


def sample_training_pool(
    df: DataFrame, row_count: Column, n_trees: int, sample_size: int, salt: Column
) -> DataFrame:
    """Uniformly sample about ``pool_size`` rows, or keep all rows if ``row_count`` does not exceed that size."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64(salt, "ticker", "ts"), 11) / float(
        1 << 53
    )
    return df.withColumn("draw", uniform_hash).filter(
        F.col("draw") * row_count < pool_size(n_trees, sample_size)
    )


def pool_matrix(pool: pa.Table) -> np.ndarray:
    """Return the pool's feature matrix, sorted so that it does not depend on input row order."""
    return columns_to_matrix(pool.sort_by("draw").select(FEATURE_COLUMNS).columns)


def scale_thresholds(
    nodes: Nodes, mean: Sequence[float], scale: Sequence[float]
) -> Nodes:
    """Convert split thresholds from raw feature units to standardized units.

    This is equivalent to training on standardized rows, but keeps floating-point error in distributed sums
    from affecting the tree structure.
    """
    feature_idx = nodes["feature_idx"]
    return nodes | {
        "threshold": (nodes["threshold"] - np.take(mean, feature_idx))
        / np.take(scale, feature_idx)
    }


def _grow_tree_batches(pools: DataFrame, n_trees: int, sample_size: int) -> DataFrame:
    def grow_batch(key: tuple, pool: pa.Table) -> pa.Table:
        set_no, seed, batch_id = (part.as_py() for part in key)
        tree_ids = np.arange(
            batch_id * _TREES_PER_BATCH, min((batch_id + 1) * _TREES_PER_BATCH, n_trees)
        )
        nodes = grow_trees(
            pool_matrix(pool),
            tree_ids,
            sample_size,
            np.random.default_rng([seed, batch_id]),
        )
        node_count = len(nodes["tree_id"])
        return pa.table(
            {
                "set_no": np.full(node_count, set_no),
                "seed": np.full(node_count, seed),
                **nodes,
            }
        )

    keys = ("set_no", "seed", "grove")
    return (
        pools.select(*keys, "draw", *FEATURE_COLUMNS)
        .groupBy(*keys)
        .applyInArrow(grow_batch, _TRAINED_NODE_SCHEMA)
    )
