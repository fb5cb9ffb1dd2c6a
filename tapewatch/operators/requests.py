"""Scoring requests: ``{"instances": [[close, rolling_avg_close, volatility, pct_change, volume_zscore]]}``.

A request stays one row from body to response, so none of these steps shuffles and all work on streams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.numbers import finite
from tapewatch.model.detector import ANOMALY, Detector
from tapewatch.operators.strict_json import (
    with_non_inlined_column,
    is_number,
    with_parsed_json,
)
from tapewatch.schemas import FEATURE_COLUMNS

OK, BAD_REQUEST, FAILED = 200, 400, 500
SCORE_PLACES = 4

# Error message returned to the caller for each ``verdict`` other than ``ok``.
ERRORS = {
    "unreadable": "The body is not a JSON object",
    "no_instances": "No instances provided",
    "not_nested": "instances must be a list of lists",
    "wrong_width": f"Every instance must have {len(FEATURE_COLUMNS)} values",
    "not_number": "Every value must be a finite number",
}


def check_requests(requests: DataFrame) -> DataFrame:
    """Validate requests, adding ``verdict``, HTTP ``status`` and, for valid requests only, the parsed ``instances``."""
    body = F.col("body")
    instances = F.col("_request.instances")
    typed_df = with_parsed_json(
        requests, "_request", body, "STRUCT<instances ARRAY<ARRAY<DOUBLE>>>"
    )
    parsed_df = with_non_inlined_column(
        typed_df, "instances", F.when(_is_scorable(instances), instances)
    )
    is_invalid = F.col("instances").isNull()
    # Only invalid requests incur a second parse, as a variant, to determine the rejection reason.
    variant_df = with_parsed_json(
        parsed_df, "_request", F.when(is_invalid, body), "STRUCT<instances VARIANT>"
    )
    validated_df = with_non_inlined_column(
        variant_df,
        "verdict",
        F.when(is_invalid, _request_rejection_reason(F.col("_request"))).otherwise(
            "ok"
        ),
    )
    status = F.when(F.col("verdict") == "ok", OK).when(
        F.col("verdict") == "no_instances", BAD_REQUEST
    )
    return validated_df.withColumn("status", status.otherwise(FAILED)).drop("_request")


def with_scores(validated_df: DataFrame, detector: Detector) -> DataFrame:
    """Add ``scores``, one per instance, and ``anomalies_detected``. Both are null for an invalid request."""
    scored_df = validated_df.withColumn(
        "scores", detector.scorer.score_each(F.col("instances"))
    )
    return scored_df.withColumn(
        "anomalies_detected",
        F.array_size(F.filter("scores", detector.flags)).cast("long"),
    )


def responses(scored_df: DataFrame, detector: Detector) -> DataFrame:
    """Build one response per request, containing either its predictions and counts or an error."""

    def build_prediction(score: Column, index: Column) -> Column:
        raw_prediction = detector.predicts(score)
        return F.struct(
            index.alias("instance"),
            _prediction_label(raw_prediction).alias("prediction"),
            F.bround(score, SCORE_PLACES).alias("anomaly_score"),
            raw_prediction.alias("raw_prediction"),
        )

    error_map = F.create_map(
        *(F.lit(text) for entry in ERRORS.items() for text in entry)
    )
    return scored_df.select(
        "request_id",
        "status",
        F.try_element_at(error_map, F.col("verdict")).alias("error"),
        F.transform("scores", build_prediction).alias("predictions"),
        F.array_size("scores").cast("long").alias("total_instances"),
        "anomalies_detected",
    )


def predictions(scored_df: DataFrame, detector: Detector) -> DataFrame:
    """Explode valid requests to one row per instance, with its features and unrounded score."""
    instances = scored_df.select(
        "request_id",
        "received_at",
        F.posexplode(F.arrays_zip("instances", "scores")).alias("instance", "pair"),
    )
    raw_prediction = detector.predicts(F.col("pair.scores"))
    return instances.select(
        "request_id",
        "received_at",
        "instance",
        *(
            F.col("pair.instances")[index].alias(name)
            for index, name in enumerate(FEATURE_COLUMNS)
        ),
        F.col("pair.scores").alias("anomaly_score"),
        raw_prediction.alias("raw_prediction"),
        _prediction_label(raw_prediction).alias("prediction"),
    )


def _prediction_label(raw_prediction: Column) -> Column:
    return F.when(raw_prediction == ANOMALY, "anomaly").otherwise("normal")


def _is_scorable(instances: Column) -> Column:
    def is_valid_instance(instance: Column) -> Column:
        return (F.size(instance) == len(FEATURE_COLUMNS)) & F.forall(
            instance, lambda value: finite(value).isNotNull()
        )

    return (F.size(instances) > 0) & F.forall(instances, is_valid_instance)


def _request_rejection_reason(request: Column) -> Column:
    instances = request["instances"]
    is_empty = (
        instances.isNull()
        | F.to_json(instances).isin("null", "false", "[]", "{}", '""')
        | (is_number(instances) & (instances.try_cast("double") == 0))
    )
    nested_array = F.try_variant_get(instances, "$", "ARRAY<ARRAY<VARIANT>>")
    return (
        F.when(request.isNull(), "unreadable")
        .when(is_empty, "no_instances")
        .when(nested_array.isNull() | F.exists(nested_array, F.isnull), "not_nested")
        .when(
            F.exists(
                nested_array, lambda instance: F.size(instance) != len(FEATURE_COLUMNS)
            ),
            "wrong_width",
        )
        .otherwise("not_number")
    )
