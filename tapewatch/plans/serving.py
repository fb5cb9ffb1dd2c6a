"""Process scoring requests in batch and monitor the scoring service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.numbers import percentage
from tapewatch.functions.times import HOUR, floor_time
from tapewatch.model.detector import Detector
from tapewatch.model.store import load_model
from tapewatch.operators.requests import (
    BAD_REQUEST,
    FAILED,
    OK,
    check_requests,
    responses,
    with_scores,
)
from tapewatch.sources.json_records import read_records, write_records
from tapewatch.sources.tables import read_payloads
from tapewatch.sources.workspace import new_scratch_path


def write_responses(
    requests: DataFrame, detector: Detector, output_dir: str
) -> DataFrame:
    """Write one JSON response or error per request to ``responses`` under ``output_dir`` and return them."""
    responses_df = responses(with_scores(check_requests(requests), detector), detector)
    write_records(responses_df, f"{output_dir}/responses")
    return read_records(
        requests.sparkSession, f"{output_dir}/responses", responses_df.schema
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation result, status code and instance count."""
    validated = check_requests(read_payloads(spark, data_dir, "scoring_requests"))
    instance_count = F.array_size("instances").cast("long").alias("total_instances")
    return validated.select("request_id", "verdict", "status", instance_count)


def score_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every stored request with the saved model. An invalid request does not fail the batch."""
    requests = read_payloads(spark, data_dir, "scoring_requests")
    return write_responses(
        requests,
        load_model(spark, data_dir),
        output or new_scratch_path(spark, "responses"),
    )


def request_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request, status and instance counts, anomaly rate and mean score by hour."""
    validated = check_requests(read_payloads(spark, data_dir, "scoring_requests"))
    requests = with_scores(validated, load_model(spark, data_dir)).select(
        floor_time("received_at", HOUR).alias("hour_start"),
        "status",
        F.zeroifnull(F.array_size("scores")).alias("instances"),
        F.zeroifnull("anomalies_detected").alias("anomalies"),
        F.aggregate("scores", F.lit(0.0), lambda acc, score: acc + score).alias(
            "score_sum"
        ),
    )
    instance_count = F.sum("instances")
    anomaly_count = F.sum("anomalies")
    return requests.groupBy("hour_start").agg(
        F.count("*").alias("requests"),
        *(
            F.count_if(F.col("status") == status).alias(f"status_{status}")
            for status in (OK, BAD_REQUEST, FAILED)
        ),
        instance_count.alias("instances"),
        anomaly_count.alias("anomalies"),
        percentage(anomaly_count, instance_count).alias("anomaly_rate"),
        F.try_divide(F.sum("score_sum"), instance_count).alias("mean_score"),
    )
