"""Isolation forest diagnostics: feature contributions, node visit counts and score convergence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.model.detector import Detector, Scorer, columns_to_matrix
from tapewatch.model.forest import Forest
from tapewatch.schemas import FEATURE_COLUMNS


def feature_contributions(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute each feature's contribution along each row's decision paths. Rows must have no missing features.

    ``splits`` counts the splits on the feature. ``isolation`` is the total log2 reduction in node sample size
    from those splits, averaged over the trees.
    """
    model = scorer.in_tasks
    n_features = len(FEATURE_COLUMNS)

    @F.arrow_udf("array<double>")
    def path_totals(*features: pa.Array) -> pa.Array:
        node_totals = _compute_path_totals(model.forest, n_features)
        blocks = model.forest.leaves(model.scale(columns_to_matrix(features)))
        return _matrix_to_list_array(
            np.concatenate(
                [node_totals.take(leaves.T, axis=0).sum(axis=0) for leaves in blocks]
            )
        )

    totals = F.col("totals")
    contributions = [
        F.struct(
            F.lit(name).alias("feature"),
            scaled_value.alias("scaled_value"),
            totals[feature_idx].cast("long").alias("splits"),
            (totals[n_features + feature_idx] / scorer.n_trees).alias("isolation"),
        )
        for feature_idx, (name, scaled_value) in enumerate(
            scorer.scaler.scaled().items()
        )
    ]
    return df.withColumn("totals", path_totals(*FEATURE_COLUMNS)).select(
        "ticker", "ts", F.inline(F.array(*contributions))
    )


def count_node_visits(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Count the rows that ``reached`` each node, omitting unvisited nodes. Rows must have no missing features.

    Each task emits one count per leaf, which is then rolled up to all of the leaf's ancestors.
    """
    model = scorer.in_tasks

    def count_leaf_visits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        forest = model.forest
        counts = np.zeros(len(forest.node_no), np.int64)
        for batch in batches:
            for leaves in forest.leaves(model.scale(columns_to_matrix(batch.columns))):
                counts += np.bincount(leaves.ravel(), minlength=len(counts))
        nodes = {
            "tree_id": forest.tree_id,
            "leaf": forest.node_no.astype(np.int32),
            "reached": counts,
        }
        yield pa.record_batch(nodes).filter(counts > 0)

    partials_df = df.select(*FEATURE_COLUMNS).mapInArrow(
        count_leaf_visits, "tree_id BIGINT, leaf INT, reached BIGINT"
    )
    visit_count = F.sum("reached").alias("reached")
    path_to_root = F.expr(
        "transform(sequence(0, length(bin(leaf)) - 1), steps -> shiftright(leaf, steps))"
    )
    leaf_counts_df = partials_df.groupBy("tree_id", "leaf").agg(visit_count)
    return (
        leaf_counts_df.withColumn("node_no", F.explode(path_to_root))
        .groupBy("tree_id", "node_no")
        .agg(visit_count)
    )


def evaluate_convergence(
    df: DataFrame, detector: Detector, step: int = 10
) -> DataFrame:
    """Compare predictions on complete rows from the first ``step``, ``2 * step``, ... trees with the full forest."""
    model = detector.scorer.in_tasks
    n_trees = detector.scorer.n_trees
    tree_counts = [*range(step, n_trees, step), n_trees]

    @F.arrow_udf("array<double>")
    def staged_scores(*features: pa.Array) -> pa.Array:
        forest = model.forest
        last_tree_idx = np.array(tree_counts) - 1
        blocks = forest.leaves(model.scale(columns_to_matrix(features)))
        path_sums = [
            forest.path_length.take(leaves).cumsum(axis=1)[:, last_tree_idx]
            for leaves in blocks
        ]
        return _matrix_to_list_array(
            forest.score_of(np.concatenate(path_sums) / tree_counts)
        )

    scores_df = df.select(
        staged_scores.asNondeterministic()(*FEATURE_COLUMNS).alias("scores")
    ).select(
        F.element_at("scores", -1).alias("final"),
        F.posexplode("scores").alias("stage", "score"),
    )
    is_anomaly = detector.flags(F.col("score"))
    score_diff = F.abs(F.col("score") - F.col("final"))
    metrics_df = scores_df.groupBy("stage").agg(
        F.count_if(is_anomaly).alias("anomalies"),
        F.count_if(is_anomaly != detector.flags(F.col("final"))).alias("flags_changed"),
        F.avg(score_diff).alias("mean_gap"),
        F.max(score_diff).alias("max_gap"),
    )
    stages_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(tree_counts)).alias("stage", "trees")
    )
    return (
        stages_df.join(metrics_df, "stage", "left")
        .fillna(0, ["anomalies", "flags_changed"])
        .drop("stage")
    )


def _compute_path_totals(forest: Forest, n_features: int) -> np.ndarray:
    """Return per-feature split counts, followed by per-feature log2 size reductions, along the path to each node."""
    totals = np.zeros((len(forest.left), 2 * n_features))
    for nodes in forest.levels:
        feature = forest.feature[nodes]
        for children in (forest.left[nodes], forest.left[nodes] + 1):
            totals[children] = totals[nodes]
            totals[children, feature] += 1
            totals[children, n_features + feature] += np.log2(
                forest.size[nodes] / forest.size[children]
            )
    return totals


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
