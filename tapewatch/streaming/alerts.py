"""Publish an alert whenever a ticker on the live quote topic becomes anomalous."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.functions.times import MINUTE, iso_text, shift
from tapewatch.model.detector import Detector
from tapewatch.model.store import load_model
from tapewatch.operators.joins import lookup_join
from tapewatch.operators.quotes import decode_valid_quotes
from tapewatch.operators.refresh import FeatureTable
from tapewatch.operators.series import SeriesSpec
from tapewatch.sources.keyed_table import KeyedTable, by_date
from tapewatch.sources.topic import FolderTopic, StartingOffset, Topic, stored_topic
from tapewatch.sources.workspace import materialize, new_scratch_path
from tapewatch.streaming.runner import RunConfig
from tapewatch.streaming.scoring import quote_feature_table

ALERT_COOLDOWN = 5 * MINUTE

_ALERT_SCHEMA = "ticker STRING, event_time TIMESTAMP, message_id BIGINT, close DOUBLE, anomaly_score DOUBLE, message STRING"


def sent_alert_table(spark: SparkSession, run: RunConfig) -> KeyedTable:
    """Return the table of published alerts, stored under the job's checkpoint folder."""
    return KeyedTable(
        spark,
        f"{run.checkpoint}/sent_alerts",
        _ALERT_SCHEMA,
        ("ticker", "event_time"),
        by_date("event_time"),
    )


def start_quote_alerts(
    spark: SparkSession,
    source: Topic,
    destination: Topic,
    detector: Detector,
    run: RunConfig,
    start: StartingOffset = "earliest",
) -> StreamingQuery:
    """Publish a JSON alert for each anomalous quote whose ticker had no other anomaly in the previous five minutes.

    Scored quotes are stored under the checkpoint folder, so features and the cooldown carry across batches and
    restarts, and late quotes are evaluated in event-time order. Delivery is at-least-once: an alert is recorded only
    after it is published, so it is duplicated only if the job fails between those two steps.
    """
    scores = quote_feature_table(spark, f"{run.checkpoint}/scored_quotes", detector)
    sent_alerts = sent_alert_table(spark, run)

    def publish_alerts(batch_df: DataFrame, _: int) -> None:
        quotes = materialize(batch_df, spark)
        scores.refresh(quotes)
        alerts = materialize(_find_alerts_since(scores, scores.first_times(quotes)))
        if sent_alerts.exists():
            alerts = materialize(
                sent_alerts.with_stored(alerts).filter("stored IS NULL").drop("stored")
            )
        if not alerts.isEmpty():
            destination.publish(alerts)
            sent_alerts.insert_new(alerts)

    return run.each_batch(
        decode_valid_quotes(source.subscribe(spark, run.checkpoint, start)).select(
            *scores.inputs
        ),
        publish_alerts,
    )


def stream_quote_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish alerts from the quote stream to the ``topic`` folder and return them."""
    output_dir = output or new_scratch_path(spark, "quote-alerts")
    run = RunConfig(f"{output_dir}/checkpoint")
    destination = FolderTopic(f"{output_dir}/topic")
    start_quote_alerts(
        spark, stored_topic(data_dir), destination, load_model(spark, data_dir), run
    ).awaitTermination()
    return sent_alert_table(spark, run).read().drop("date")


def _find_alerts_since(scores: FeatureTable, start_times: DataFrame) -> DataFrame:
    """Find alerts among stored quotes at or after each ticker's ``since`` time, which a batch may have rescored."""
    event_time = F.col("event_time")
    anomalies = scores.history(
        start_times.withColumn("since", shift("since", -ALERT_COOLDOWN))
    ).filter("is_anomaly")
    anomalies = materialize(
        anomalies.select("ticker", event_time, "message_id", "close", "anomaly_score")
    )
    series = SeriesSpec.measure(anomalies, order=("event_time",))
    with_previous = series.with_columns(
        anomalies, lambda window: {"previous": F.lag(event_time).over(window)}, 1
    )
    cooldown_elapsed = F.col("previous").isNull() | (
        F.col("previous") < shift(event_time, -ALERT_COOLDOWN)
    )
    alerts = lookup_join(
        with_previous.filter(cooldown_elapsed), start_times, ["ticker"]
    ).filter(event_time >= F.col("since"))
    message = F.to_json(
        F.struct(
            "ticker", iso_text(event_time).alias("timestamp"), "close", "anomaly_score"
        )
    )
    return alerts.select(*anomalies.columns, message.alias("message"))
