"""Per-ticker models, stored as table rows. They are trained and applied on executors without being collected.

A models folder contains ``thresholds`` and ``fitted``. The ``trees`` partition of ``fitted`` has one narrow row per
tree (about 2 KB), and the ``scores`` partition has the training scores computed in the same pass as the trees.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewatch.model.detector import Detector, Scorer, columns_to_matrix, prediction
from tapewatch.model.forest import Forest, Nodes, grow_trees
from tapewatch.model.scaler import Scaler, fit_scalers
from tapewatch.model.store import ModelError
from tapewatch.model.training import (
    MIN_TRAINING_ROWS,
    ForestSettings,
    sample_training_pool,
    pool_matrix,
    pool_size,
    scale_thresholds,
)
from tapewatch.operators.joins import lookup_join
from tapewatch.operators.quantiles import group_quantiles
from tapewatch.schemas import FEATURE_COLUMNS
from tapewatch.settings import max_group_rows, shuffle_partitions
from tapewatch.sources.files import SharedPath
from tapewatch.sources.tables import read_if_present, overwrite_table
from tapewatch.sources.workspace import materialize

_NODE_DTYPES = {
    "node_no": np.int32,
    "size": np.int32,
    "feature_idx": np.int8,
    "threshold": np.float64,
}
_TREE_SCHEMA = (
    "tree_id INT, mean ARRAY<DOUBLE>, scale ARRAY<DOUBLE>, "
    "node_no ARRAY<INT>, size ARRAY<INT>, feature_idx ARRAY<TINYINT>, threshold ARRAY<DOUBLE>"
)
_SCORE_SCHEMA = "ts TIMESTAMP, close DOUBLE, ticker_rows BIGINT, anomaly_score DOUBLE"
_TABLES = {
    "trees": ("fitted/part=trees", _TREE_SCHEMA),
    "scores": ("fitted/part=scores", _SCORE_SCHEMA),
    "thresholds": (
        "thresholds",
        "score_offset DOUBLE, contamination DOUBLE, bar_interval STRING",
    ),
}


def train_per_ticker(
    rows: DataFrame,
    folder: str,
    bar_interval: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit and save a model for every ticker with enough complete feature rows, and label those rows.

    Each ticker is trained and scored in a single pass, unless its row count exceeds the training pool size.
    """
    spark = rows.sparkSession
    rows = materialize(rows.select("ticker", "ts", *FEATURE_COLUMNS))
    scalers_df = materialize(
        fit_scalers(rows, ["ticker"]).withColumnRenamed("training_rows", "ticker_rows")
    )
    counts_df = scalers_df.select("ticker", "ticker_rows")
    fitted_df = _grow_forests(
        lookup_join(rows, counts_df, ["ticker"]), scalers_df, settings
    )
    overwrite_table(fitted_df, f"{folder}/fitted", ("part",), cluster=False)

    scored_df = _read(spark, folder, "scores")
    large_tickers_df = counts_df.where(
        F.col("ticker_rows") > pool_size(settings.n_trees, settings.sample_size)
    )
    if not large_tickers_df.isEmpty():
        scored_df = scored_df.unionByName(
            materialize(_score_with_saved_models(rows, large_tickers_df, folder))
        )
    offsets_df = group_quantiles(
        scored_df, ["ticker"], "anomaly_score", settings.contamination, "score_offset"
    )
    metadata_cols = {
        "contamination": F.lit(settings.contamination),
        "bar_interval": F.lit(bar_interval),
    }
    thresholds_df = overwrite_table(
        offsets_df.withColumns(metadata_cols), f"{folder}/thresholds"
    )
    return _label_anomalies(scored_df, thresholds_df).withColumnRenamed(
        "ticker_rows", "training_rows"
    )


def detect_per_ticker(rows: DataFrame, folder: str) -> DataFrame:
    """Score feature rows with each ticker's saved model. Predictions are null if the model or ``close`` is missing."""
    rows = materialize(rows.select("ticker", "ts", *FEATURE_COLUMNS))
    counts_df = materialize(
        rows.groupBy("ticker").agg(F.count("*").alias("ticker_rows"))
    )
    return _label_anomalies(
        _score_with_saved_models(rows, counts_df, folder),
        _read(rows.sparkSession, folder, "thresholds"),
    ).drop("ticker_rows")


def load_ticker_model(spark: SparkSession, folder: str, ticker: str) -> Detector:
    """Load one ticker's model as a ``Detector`` that any scoring job can use."""
    trees, threshold = (
        _read(spark, folder, name).where(F.col("ticker") == ticker).toArrow()
        for name in ("trees", "thresholds")
    )
    if not trees.num_rows or not threshold.num_rows:
        raise ModelError(f"There is no model for {ticker!r} in {folder}")
    mean, scale, nodes, sample_size = _deserialize_model(trees)
    return Detector(
        Scorer(Scaler(mean, scale), nodes, sample_size),
        **threshold.drop("ticker").to_pylist()[0],
    )


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a model table. Empty partitions have no directory, so only ``fitted`` itself must exist."""
    if not SharedPath(spark, f"{folder}/fitted").exists():
        raise ModelError(f"There are no models in {folder}")
    path, fields = _TABLES[name]
    return read_if_present(spark, f"{folder}/{path}", f"ticker STRING, {fields}")


def _label_anomalies(scored_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        scored_df, thresholds_df.select("ticker", "score_offset"), ["ticker"], "left"
    )
    return joined_df.withColumn(
        "anomaly", prediction(F.col("anomaly_score"), F.col("score_offset"))
    ).drop("score_offset")


def _grow_forests(
    features_df: DataFrame, scalers_df: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Train each ticker's forest on a bounded pool of rows. Also score the pool if it holds the full history."""
    n_trees = settings.n_trees
    sample_size = settings.sample_size
    seed = settings.seed
    schema = StructType.fromDDL(
        f"part STRING, ticker STRING, {_TREE_SCHEMA}, {_SCORE_SCHEMA}"
    )
    empty_table = to_arrow_schema(schema).empty_table()
    max_pool_rows = pool_size(n_trees, sample_size)

    def fit_ticker(pool: pa.Table, scaler: pa.Table) -> pa.Table:
        (stats,), partitions = scaler.to_pylist(), {"trees": empty_table.drop("part")}
        if len(pool) >= MIN_TRAINING_ROWS:
            nodes = grow_trees(
                pool_matrix(pool),
                np.arange(n_trees),
                sample_size,
                np.random.default_rng(seed),
            )
            partitions["trees"] = _serialize_model(
                scale_thresholds(nodes, stats["mean"], stats["scale"]), scaler
            )
        if stats["ticker_rows"] <= max_pool_rows:
            partitions["scores"] = _score_chunk(pool, partitions["trees"])
        tables = (
            rows.append_column("part", pa.repeat(name, len(rows)))
            for name, rows in partitions.items()
        )
        return pa.concat_tables(
            [empty_table, *tables], promote_options="default"
        ).combine_chunks()

    pools_df = sample_training_pool(
        features_df, F.col("ticker_rows"), n_trees, sample_size, F.lit(seed)
    )
    return _cogroup(pools_df, scalers_df, "ticker").applyInArrow(fit_ticker, schema)


def _score_with_saved_models(
    rows: DataFrame, counts_df: DataFrame, folder: str
) -> DataFrame:
    """Score the tickers in ``counts_df``, salting rows into bounded chunks and replicating the model to each chunk."""
    trees_df = _read(rows.sparkSession, folder, "trees")
    rows, trees_df = (lookup_join(df, counts_df, ["ticker"]) for df in (rows, trees_df))
    n_chunks = F.ceil(F.col("ticker_rows") / max_group_rows(rows.sparkSession))
    salted_df = rows.withColumn("chunk", F.pmod(F.xxhash64("ts"), n_chunks))
    replicated_df = trees_df.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1))
    )
    return _cogroup(salted_df, replicated_df, "ticker", "chunk").applyInArrow(
        _score_chunk, f"ticker STRING, {_SCORE_SCHEMA}"
    )


def _score_chunk(rows: pa.Table, trees: pa.Table) -> pa.Table:
    scores = pa.nulls(len(rows), pa.float64())
    if len(rows) and len(trees):
        mean, scale, nodes, sample_size = _deserialize_model(trees)
        x = (columns_to_matrix(rows.select(FEATURE_COLUMNS).columns) - mean) / scale
        scores = pa.array(
            Forest(nodes, sample_size).scores(x), mask=np.isnan(x).any(axis=1)
        )
    # Timestamps arrive tagged with the session time zone but must be returned as UTC.
    ts = rows["ts"].cast(pa.timestamp("us", "UTC"))
    passthrough = rows.select(["ticker", "close", "ticker_rows"])
    return passthrough.add_column(1, "ts", ts).append_column("anomaly_score", scores)


def _cogroup(left: DataFrame, right: DataFrame, *keys: str):
    """Cogroup with a fixed partition count, since the compute per byte is far higher than AQE coalescing assumes."""
    n_partitions = shuffle_partitions(left.sparkSession)
    # Both sides share lineage, so re-alias every column to avoid ambiguous references.
    left, right = (
        df.toDF(*df.columns).repartition(n_partitions, *keys).groupBy(*keys)
        for df in (left, right)
    )
    return left.cogroup(right)


def _serialize_model(nodes: Nodes, scaler: pa.Table) -> pa.Table:
    """Serialize to one row per tree, with sorted nodes. Depths are derived from node numbers and are not stored."""
    order = np.lexsort((nodes["node_no"], nodes["tree_id"]))
    offsets = np.append(0, np.bincount(nodes["tree_id"]).cumsum())
    trees = scaler.select(["ticker", "mean", "scale"]).take(
        np.zeros(len(offsets) - 1, int)
    )
    for name, dtype in _NODE_DTYPES.items():
        values = pa.array(nodes[name][order].astype(dtype), from_pandas=True)
        trees = trees.append_column(name, pa.ListArray.from_arrays(offsets, values))
    return trees.append_column("tree_id", pa.array(range(len(trees)), pa.int32()))


def _deserialize_model(trees: pa.Table) -> tuple[list[float], list[float], Nodes, int]:
    """Return the scaler's mean and scale, the nodes, and the sample size (the size of any root node)."""
    nodes = {name: pc.list_flatten(trees[name]).to_numpy() for name in _NODE_DTYPES}
    nodes["tree_id"] = np.repeat(
        trees["tree_id"].to_numpy(), pc.list_value_length(trees["node_no"]).to_numpy()
    )
    nodes["depth"] = np.frexp(nodes["node_no"])[1] - 1
    return (
        trees["mean"][0].as_py(),
        trees["scale"][0].as_py(),
        nodes,
        int(nodes["size"][0]),
    )
