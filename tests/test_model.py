from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from tapewatch import schemas
from tapewatch.model import store
from tapewatch.model.forest import NODE_COLUMNS, Forest, expected_depth, grow_trees
from tapewatch.model.scaler import fit_scaler
from tapewatch.model.store import (
    ModelError,
    load_model,
    load_scaler,
    save_model,
    save_scaler,
)
from tapewatch.sources.tables import read_table
from tests import plain_forest
from tests.support import create_dataframe, records

FEATURE_SCHEMA = f"close DOUBLE, {schemas.ROLLING_FIELDS}"


def test_hand_built_tree_produces_expected_scores():
    nan = np.nan
    nodes = [
        (1, 0, 4, 0, 1.0),
        (2, 1, 1, nan, nan),
        (3, 1, 3, 0, 2.0),
        (6, 2, 1, nan, nan),
        (7, 2, 2, 0, 3.0),
    ]
    nodes += [(14, 3, 1, nan, nan), (15, 3, 1, nan, nan)]
    forest = Forest(
        dict(zip(NODE_COLUMNS, map(np.array, ([7] * 7, *zip(*nodes))))), sample_size=4
    )
    scores = forest.scores(np.array([[1.0], [2.0], [2.5], [np.inf]]))
    assert scores == pytest.approx(
        [-0.687744, -0.472991, -0.325297, -0.325297], abs=1e-6
    )
    assert expected_depth(np.array([1, 2, 3, 256])) == pytest.approx(
        [0, 1, 1.207392, 10.244771], abs=1e-6
    )


def test_scores_are_identical_across_batch_sizes(rough_dir):
    """Large batches use the indexed scoring path. Many values equal a split threshold, and some trees are pruned."""
    table = pq.read_table(f"{rough_dir}/model_nodes.parquet")
    forest = Forest({name: table[name].to_numpy() for name in NODE_COLUMNS}, 256)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(6000, 5))
    for feature in range(5):
        boundary_values = np.append(
            forest.threshold[forest.feature == feature], -np.inf
        )
        x[:3000, feature] = rng.choice(boundary_values, 3000)
    scores = forest.scores(x)
    assert np.array_equal(
        scores, np.concatenate([forest.scores(batch) for batch in np.array_split(x, 7)])
    )
    assert scores == pytest.approx(
        plain_forest.scores(plain_forest.trees_from_node_rows(table.to_pylist()), x),
        rel=1e-12,
    )
    assert forest.scores(x[:0]).shape == (0,)


@pytest.mark.parametrize("rows", [2, 3, 100, 256])
def test_grown_trees_satisfy_isolation_tree_invariants(rows):
    rng = np.random.default_rng(rows)
    samples = np.column_stack(
        [rng.integers(0, 4, rows), np.full(rows, 7), rng.integers(0, 3, rows)]
    ).astype(float)
    nodes = grow_trees(samples, np.arange(5, 25), 256, rng)
    nodes_by_key = {
        (tree_id, node_no): fields for tree_id, node_no, *fields in zip(*nodes.values())
    }
    max_depth = (rows - 1).bit_length()

    def validate_subtree(tree_id: int, node_no: int, x: np.ndarray) -> int:
        depth, size, feature, threshold = nodes_by_key[tree_id, node_no]
        assert (depth, size) == (node_no.bit_length() - 1, len(x))
        assert np.isnan(threshold) == (depth == max_depth or (x == x[0]).all())
        if np.isnan(threshold):
            return 1
        left_mask = x[:, feature] <= threshold
        assert 0 < left_mask.sum() < len(x)
        return (
            1
            + validate_subtree(tree_id, 2 * node_no, x[left_mask])
            + validate_subtree(tree_id, 2 * node_no + 1, x[~left_mask])
        )

    assert sum(
        validate_subtree(tree_id, 1, samples) for tree_id in range(5, 25)
    ) == len(nodes["tree_id"])


def test_splits_are_sampled_uniformly():
    nodes = grow_trees(
        np.array([[0.0, 5, 0], [1.0, 5, 1]]),
        np.arange(4000),
        256,
        np.random.default_rng(1),
    )
    root_mask = nodes["node_no"] == 1
    assert np.bincount(nodes["feature_idx"][root_mask]) == pytest.approx(
        [2000, 0, 2000], abs=120
    )
    assert np.histogram(nodes["threshold"][root_mask], 4, (0, 1))[0] == pytest.approx(
        [1000] * 4, abs=100
    )


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_features(spark):
    features = create_dataframe(
        spark,
        [(value, 0.1, 0.1, 0.1, 0.1) for value in (1.0, 2.0, 3.0)],
        FEATURE_SCHEMA,
    )
    scaler, count = fit_scaler(features)
    assert (count, scaler.mean[:2]) == (3, [2.0, 0.1])
    assert scaler.scale[:2] == pytest.approx([0.816497, 1.0], abs=1e-6)


def test_only_scores_strictly_below_the_offset_are_flagged(spark, detector):
    features = create_dataframe(
        spark,
        [
            (150.0, 150.0, 2.0, 0.0, 0.0),
            (900.0, 5.0, 90.0, 3.0, 4.0),
            (None, 1.0, 0.0, 0.0, 0.0),
        ],
        FEATURE_SCHEMA,
    )
    inlier_score = records(detector.detect(features))[0]["anomaly_score"]
    predictions = records(replace(detector, score_offset=inlier_score).detect(features))
    assert [(row["anomaly"], row["is_anomaly"]) for row in predictions] == [
        (1, False),
        (-1, True),
        (None, False),
    ]
    assert predictions[2]["anomaly_score"] is None


def test_save_load_round_trip_preserves_scores(spark, rough_dir, tmp_path):
    original = load_model(spark, rough_dir)
    save_model(spark, original, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    x = np.random.default_rng(4).normal(
        original.scorer.scaler.mean, original.scorer.scaler.scale, (500, 5)
    )
    features = create_dataframe(spark, x.tolist(), FEATURE_SCHEMA)
    assert records(loaded.detect(features)) == records(original.detect(features))
    assert replace(loaded, scorer=original.scorer) == original


def test_load_model_reports_missing_artifact(spark, detector, small_dir, tmp_path):
    model_dir = str(tmp_path)
    with pytest.raises(ModelError, match="scaler is missing"):
        load_model(spark, model_dir)
    save_scaler(spark, detector.scorer.scaler, model_dir)
    assert load_scaler(spark, model_dir) == detector.scorer.scaler
    with pytest.raises(ModelError, match="forest is missing"):
        load_model(spark, model_dir)
    save_model(spark, detector, model_dir)
    nodes = read_table(spark, small_dir, "model_nodes").filter(
        "NOT (tree_id = 3 AND node_no = 2)"
    )
    nodes.write.mode("overwrite").parquet(f"{model_dir}/model_nodes.parquet")
    with pytest.raises(ModelError, match="lacks trees or nodes"):
        load_model(spark, model_dir)


def test_partially_overwritten_model_fails_to_load(
    spark, detector, tmp_path, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("stopped")

    save_model(spark, detector, str(tmp_path))
    monkeypatch.setattr(store, "save_scaler", raise_os_error)
    with pytest.raises(OSError):
        save_model(spark, detector, str(tmp_path))
    with pytest.raises(ModelError, match="stopped"):
        load_model(spark, str(tmp_path))
