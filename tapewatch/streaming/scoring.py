"""Streaming jobs that score bars, quotes and requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.functions.times import DAY, HOUR
from tapewatch.model.detector import Detector
from tapewatch.model.store import load_model
from tapewatch.operators.bars import clean_prices
from tapewatch.operators.quotes import decode_valid_quotes
from tapewatch.operators.refresh import FeatureTable
from tapewatch.operators.requests import OK, check_requests, predictions, with_scores
from tapewatch.schemas import REQUEST_SCHEMA, ROLLING_FIELDS, PREDICTION_FIELDS
from tapewatch.sources.keyed_table import KeyedTable, by_date, by_hour
from tapewatch.sources.tables import (
    repartition_stream_if_needed,
    stream_table,
    table_path,
)
from tapewatch.sources.topic import stored_topic
from tapewatch.sources.workspace import materialize, new_scratch_path
from tapewatch.streaming.runner import RunConfig

_SCORED_FIELDS = f"close DOUBLE, volume BIGINT, {ROLLING_FIELDS}, {PREDICTION_FIELDS}"
_PREDICTION_SCHEMA = (
    f"request_id BIGINT, received_at TIMESTAMP, instance INT, close DOUBLE, {ROLLING_FIELDS}, "
    "anomaly_score DOUBLE, raw_prediction INT, prediction STRING"
)


def scored_bar_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = f"ticker STRING, ts TIMESTAMP, {_SCORED_FIELDS}, fetched_at TIMESTAMP"
    return KeyedTable(
        spark, path, schema, ("ticker", "ts"), by_date("ts"), sorted_by=("ticker", "ts")
    )


def scored_quote_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = f"ticker STRING, event_time TIMESTAMP, {_SCORED_FIELDS}, message_id BIGINT"
    key = ("ticker", "event_time")
    return KeyedTable(spark, path, schema, key, by_hour("event_time"), sorted_by=key)


def quote_feature_table(
    spark: SparkSession, path: str, detector: Detector
) -> FeatureTable:
    """Return the feature table at ``path``, which scores quotes on refresh.

    Quotes arrive once a minute, so the lookback is one hour.
    """
    return FeatureTable(
        scored_quote_table(spark, path), "message_id", HOUR, detector.detect
    )


def prediction_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{base_dir}/predictions",
        _PREDICTION_SCHEMA,
        ("request_id", "instance"),
        by_date("received_at"),
    )


def failed_request_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    schema = f"{REQUEST_SCHEMA}, verdict STRING, status INT"
    return KeyedTable(
        spark, f"{base_dir}/quarantine", schema, ("request_id",), by_date("received_at")
    )


def start_bar_scoring(
    bar_versions: DataFrame, detector: Detector, sink: str, run: RunConfig
) -> StreamingQuery:
    """Maintain one scored row per bar in the table at ``sink``, rescoring bars that follow a late or corrected one."""
    feature_table = FeatureTable(
        scored_bar_table(bar_versions.sparkSession, sink),
        "fetched_at",
        7 * DAY,
        detector.detect,
    )
    return run.each_batch(
        clean_prices(bar_versions).select(*feature_table.inputs),
        lambda batch_df, _: feature_table.refresh(batch_df),
    )


def start_quote_scoring(
    messages: DataFrame, detector: Detector, sink: str, run: RunConfig
) -> StreamingQuery:
    """Maintain one scored row per ticker and event time in the table at ``sink``, keeping the highest message id."""
    feature_table = quote_feature_table(messages.sparkSession, sink, detector)
    quotes = decode_valid_quotes(messages).select(*feature_table.inputs)
    return run.each_batch(
        quotes, lambda batch_df, _: feature_table.refresh(materialize(batch_df))
    )


def start_request_scoring(
    requests: DataFrame, detector: Detector, sink: str, run: RunConfig
) -> StreamingQuery:
    """Append one row per instance to ``predictions`` and failed requests to ``quarantine`` under ``sink``."""
    spark = requests.sparkSession
    is_failed = F.col("status") != OK
    scored_requests = with_scores(check_requests(requests), detector).withColumn(
        "body", F.when(is_failed, F.col("body"))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(batch_df)
        prediction_table(spark, sink).insert_new(predictions(batch_df, detector))
        failed_request_table(spark, sink).insert_new(batch_df.filter(is_failed))

    return run.each_batch(scored_requests, write_batch)


def stream_score_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score hourly bars incrementally, instead of reprocessing five days of data every hour."""
    output_dir = output or new_scratch_path(spark, "scored-bars")
    bar_versions = stream_table(spark, data_dir, "hourly_bars")
    sink = f"{output_dir}/bars"
    start_bar_scoring(
        bar_versions,
        load_model(spark, data_dir),
        sink,
        RunConfig(f"{output_dir}/checkpoint"),
    ).awaitTermination()
    return scored_bar_table(spark, sink).read().drop("fetched_at", "date")


def stream_score_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode quotes as they arrive, compute rolling features and flag anomalies with the saved model."""
    output_dir = output or new_scratch_path(spark, "scored-quotes")
    run = RunConfig(f"{output_dir}/checkpoint")
    sink = f"{output_dir}/quotes"
    messages = stored_topic(data_dir).subscribe(spark, run.checkpoint)
    start_quote_scoring(
        messages, load_model(spark, data_dir), sink, run
    ).awaitTermination()
    return scored_quote_table(spark, sink).read().drop("message_id", "hour")


def stream_score_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the request stream and return the prediction log, one row per instance."""
    output_dir = output or new_scratch_path(spark, "predictions")
    requests = repartition_stream_if_needed(
        stream_table(spark, data_dir, "scoring_requests"),
        table_path(data_dir, "scoring_requests"),
    )
    start_request_scoring(
        requests,
        load_model(spark, data_dir),
        output_dir,
        RunConfig(f"{output_dir}/checkpoint"),
    ).awaitTermination()
    return prediction_table(spark, output_dir).read().drop("received_at", "date")
