"""Model persistence as a folder of Parquet tables: ``model_scaler``, ``model_nodes`` and ``model_meta``."""

from collections.abc import Collection
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapewatch import schemas
from tapewatch.model.detector import MAX_NODES, Detector, Scorer
from tapewatch.model.forest import NODE_COLUMNS, Nodes
from tapewatch.model.scaler import Scaler
from tapewatch.sources.files import SharedPath
from tapewatch.sources.tables import read_table, overwrite_table, table_path

_PARTS = {"model_scaler": "scaler", "model_nodes": "forest", "model_meta": "threshold"}


class ModelError(ValueError):
    """Raised when a model folder is incomplete or does not contain a usable model."""


def save_scaler(spark: SparkSession, scaler: Scaler, folder: str) -> DataFrame:
    """Write the scaler table to a model folder and return it."""
    columns = [
        range(len(schemas.FEATURE_COLUMNS)),
        schemas.FEATURE_COLUMNS,
        scaler.mean,
        scaler.scale,
    ]
    return _write(
        _create_model_df(spark, "model_scaler", columns), folder, "model_scaler"
    )


def save_model(spark: SparkSession, detector: Detector, folder: str) -> None:
    """Overwrite the model in ``folder``.

    The threshold is invalidated first and written last, so an interrupted save fails to load instead of
    pairing one model's forest with another's scaler.
    """
    scorer = detector.scorer
    metadata = (
        detector.bar_interval,
        scorer.n_trees,
        scorer.sample_size,
        detector.contamination,
        detector.score_offset,
    )
    meta_df = _create_model_df(spark, "model_meta", [[value] for value in metadata])
    _invalidate_threshold(meta_df, folder)
    save_scaler(spark, scorer.scaler, folder)
    is_leaf = _leaf_mask(scorer.nodes)
    nodes = [
        pa.array(
            scorer.nodes[name],
            mask=is_leaf if name in ("feature_idx", "threshold") else None,
        )
        for name in NODE_COLUMNS
    ]
    _write(_create_model_df(spark, "model_nodes", nodes), folder, "model_nodes")
    _write(meta_df, folder, "model_meta")


def copy_model(spark: SparkSession, source: str, folder: str) -> None:
    """Overwrite the model in ``folder`` with the one in ``source``, using the same write order as ``save_model``."""
    require_different_folders(spark, source, folder)
    tables = read_model_tables(spark, source)
    _invalidate_threshold(tables["model_meta"], folder)
    for name, df in tables.items():
        overwrite_table(df, table_path(folder, name))


def require_different_folders(spark: SparkSession, saved: str, new: str) -> None:
    """Raise ``ModelError`` if both paths are the same folder, to avoid overwriting the ``saved`` model."""
    if SharedPath(spark, saved).is_same(SharedPath(spark, new)):
        raise ModelError(
            f"{new} holds the saved model; choose another folder for the new one"
        )


def read_model_tables(
    spark: SparkSession, folder: str, names: Collection[str] = _PARTS
) -> dict[str, DataFrame]:
    """Return the model tables in ``folder`` keyed by name, checking only that they exist."""
    for name in names:
        if not SharedPath(spark, table_path(folder, name)).exists():
            raise ModelError(
                f"The model's {_PARTS[name]} is missing: there is no {table_path(folder, name)}"
            )
    return {name: read_table(spark, folder, name) for name in names}


def load_scaler(spark: SparkSession, folder: str) -> Scaler:
    """Load and validate only the scaler in ``folder``."""
    return _parse_scaler(_collect_tables(spark, folder, ["model_scaler"]), folder)


def load_model(spark: SparkSession, folder: str) -> Detector:
    """Load and validate the model in ``folder``."""
    rows = _collect_tables(spark, folder, list(_PARTS))
    scaler, forest, meta_rows = (
        rows.filter(rows[name].is_valid())
        for name in ("feature", "node_no", "score_offset")
    )
    if meta_rows.num_rows != 1:
        raise ModelError(
            f"The model in {folder} has no single threshold; saving it may have been stopped"
        )
    metadata = meta_rows.to_pylist()[0]
    nodes = {name: forest[name].to_numpy() for name in NODE_COLUMNS}
    if not _is_complete_forest(nodes, metadata["n_trees"]):
        raise ModelError(f"The forest in {folder} lacks trees or nodes")
    scorer = Scorer(_parse_scaler(scaler, folder), nodes, metadata["sample_size"])
    return Detector(
        scorer,
        metadata["score_offset"],
        metadata["contamination"],
        metadata["bar_interval"],
    )


def _collect_tables(spark: SparkSession, folder: str, names: list[str]) -> pa.Table:
    """Union and collect the named tables, so that a single Spark job reads them under one row limit."""
    tables = read_model_tables(spark, folder, names).values()
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    rows = union_df.coalesce(1).limit(MAX_NODES + 1).toArrow()
    if rows.num_rows > MAX_NODES:
        raise ModelError(
            f"The model in {folder} has more than {MAX_NODES} rows and is too large to broadcast"
        )
    return rows


def _parse_scaler(rows: pa.Table, folder: str) -> Scaler:
    columns = rows.sort_by("feature_idx").to_pydict()
    if tuple(columns["feature"]) != schemas.FEATURE_COLUMNS:
        raise ModelError(
            f"The scaler in {folder} does not hold the features {', '.join(schemas.FEATURE_COLUMNS)}"
        )
    return Scaler(columns["mean"], columns["scale"])


def _leaf_mask(nodes: Nodes) -> np.ndarray:
    return np.isnan(nodes["feature_idx"]) | np.isnan(nodes["threshold"])


def _is_complete_forest(nodes: Nodes, n_trees: int) -> bool:
    """Check that all trees are present, each has a root, and every internal node has both children."""
    tree_ids, tree_idx = np.unique(nodes["tree_id"], return_inverse=True)
    node_keys = tree_idx << 32 | nodes["node_no"]
    left_keys = (node_keys + nodes["node_no"])[~_leaf_mask(nodes)]
    required_keys = np.concatenate(
        [np.arange(n_trees) << 32 | 1, left_keys, left_keys + 1]
    )
    return 0 < n_trees == len(tree_ids) and np.isin(required_keys, node_keys).all()


def _invalidate_threshold(meta_df: DataFrame, folder: str) -> None:
    if SharedPath(meta_df.sparkSession, table_path(folder, "model_meta")).exists():
        _write(meta_df.limit(0), folder, "model_meta")


def _create_model_df(spark: SparkSession, name: str, columns: list) -> DataFrame:
    schema = StructType.fromDDL(schemas.TABLE_SCHEMAS[name])
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), schema.fieldNames()), schema
    )


def _write(rows: DataFrame, folder: str, name: str) -> DataFrame:
    return overwrite_table(rows.coalesce(1), table_path(folder, name))
