"""Apply a fitted model to DataFrames. The model is broadcast, so scoring requires no shuffle."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.model.forest import Forest, Nodes
from tapewatch.model.scaler import Scaler
from tapewatch.schemas import FEATURE_COLUMNS

ANOMALY, NORMAL = -1, 1

# Maximum number of nodes to hold in memory and broadcast (about 48 MB). The default forest has at most 51,100.
MAX_NODES = 1_000_000


class TaskModel:
    """Executor-side wrapper for a broadcast model. Builds the forest lazily on the first batch."""

    def __init__(self, broadcast_params: Broadcast):
        self._parts = broadcast_params

    @cached_property
    def forest(self) -> Forest:
        return Forest(self._parts.value["nodes"], self._parts.value["sample_size"])

    def scale(self, x: np.ndarray) -> np.ndarray:
        return (x - self._parts.value["mean"]) / self._parts.value["scale"]


def columns_to_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns into a NumPy matrix, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


@dataclass(frozen=True, eq=False)
class Scorer:
    """A scaler and a forest whose split thresholds are in scaled units."""

    scaler: Scaler
    nodes: Nodes
    sample_size: int

    @property
    def n_trees(self) -> int:
        return int((self.nodes["node_no"] == 1).sum())

    @cached_property
    def in_tasks(self) -> TaskModel:
        """The model for use inside a UDF, broadcast once and reused across calls."""
        params = {
            "nodes": self.nodes,
            "sample_size": self.sample_size,
            **self.scaler._asdict(),
        }
        return TaskModel(SparkSession.active().sparkContext.broadcast(params))

    def score(self, features: Sequence[Column | str] = FEATURE_COLUMNS) -> Column:
        """Score five unscaled features in [-1, 0), or return null if any is missing. Lower is more anomalous."""
        return self._score_rows(*features)

    def score_each(self, instances: Column) -> Column:
        """Score an array of unscaled feature vectors with no missing values. A null array returns null."""
        model = self.in_tasks
        n_features = len(FEATURE_COLUMNS)

        @F.arrow_udf("array<double>")
        def instance_scores(batch: pa.Array) -> pa.Array:
            x = (
                batch.flatten()
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, n_features)
            )
            end_offsets = batch.value_lengths().fill_null(0).to_numpy().cumsum()
            scores = model.forest.scores(model.scale(x))
            return pa.ListArray.from_arrays(
                np.append(0, end_offsets), scores, mask=batch.is_null()
            )

        return instance_scores.asNondeterministic()(instances)

    @cached_property
    def _score_rows(self) -> Callable[..., Column]:
        model = self.in_tasks

        @F.arrow_udf("double")
        def anomaly_score(*features: pa.Array) -> pa.Array:
            x = model.scale(columns_to_matrix(features))
            return pa.array(model.forest.scores(x), mask=np.isnan(x).any(axis=1))

        # The UDF is deterministic. It is marked otherwise only to stop the optimizer from duplicating it in filters.
        return anomaly_score.asNondeterministic()


@dataclass(frozen=True)
class Detector:
    """A scorer and the decision threshold, ``score_offset``, below which rows are flagged as anomalies."""

    scorer: Scorer
    score_offset: float
    contamination: float
    bar_interval: str

    def flags(self, score: Column) -> Column:
        """Return whether the score is strictly below the offset. Null scores are not flagged."""
        return F.coalesce(score < self.score_offset, F.lit(False))

    def predicts(self, score: Column) -> Column:
        return prediction(score, F.lit(self.score_offset))

    def label(self, scored_df: DataFrame) -> DataFrame:
        """Add ``anomaly`` and ``is_anomaly`` based on the ``anomaly_score`` column."""
        score = F.col("anomaly_score")
        return scored_df.withColumns(
            {"anomaly": self.predicts(score), "is_anomaly": self.flags(score)}
        )

    def detect(self, features_df: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, ``anomaly`` and ``is_anomaly`` to a batch or streaming DataFrame of features."""
        return self.label(features_df.withColumn("anomaly_score", self.scorer.score()))


def prediction(score: Column, offset: Column) -> Column:
    """Return -1 if the score is strictly below the offset, null if the score is null, and 1 otherwise."""
    return F.when(score < offset, ANOMALY).when(score.isNotNull(), NORMAL)
