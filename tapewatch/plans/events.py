"""Evaluate the model's anomaly flags against a calendar of known events that is not used in training."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.functions.numbers import percentage
from tapewatch.functions.times import utc_date
from tapewatch.model.detector import Detector
from tapewatch.model.store import load_model
from tapewatch.operators.events import (
    explode_event_days,
    scope,
    get_invalid_events,
    get_valid_events,
    with_event_calendar,
)
from tapewatch.operators.features import bar_features
from tapewatch.operators.joins import lookup_join
from tapewatch.sources.tables import read_table, overwrite_table
from tapewatch.sources.workspace import materialize, new_scratch_path

SCORE_DECIMALS = 9

# Scores lie in [-1, 0). At nine decimals, this gives at most about 32,000 buckets and as many distinct scores in each.
_SCORE_BLOCKS = 1 << 15


@dataclass(frozen=True)
class EventReview:
    """Evaluation of scored bars against an event ``calendar``.

    An event *covers* its ticker's bars on its UTC dates. A market-wide event covers all bars on those dates.
    """

    scored: DataFrame
    calendar: DataFrame

    def by_event(self) -> DataFrame:
        """Return each valid event with anomaly statistics for the bars it covers.

        An event is ``detected`` if it has an anomaly and its anomaly rate is at least twice the baseline: the rate for
        the same ticker, or for the market, over all other days.
        """
        totals = self._days.groupBy("scope").agg(
            F.sum("bars").alias("bars"), F.sum("flagged").alias("flagged")
        )
        events = lookup_join(
            self._events.select("*", scope()), totals, ["scope"], "left"
        )
        event_rate = percentage("anomalies", "scored_bars")
        baseline_rate = percentage(
            F.col("flagged") - F.col("anomalies"), F.col("bars") - F.col("scored_bars")
        )
        joined = events.join(self._during_events, "event_id", "left").fillna(
            0, ["scored_bars", "anomalies"]
        )
        return joined.select(
            *self.calendar.columns,
            *self._during_events.columns[1:],
            event_rate.alias("anomaly_rate"),
            baseline_rate.alias("usual_rate"),
            (
                (F.col("anomalies") > 0)
                & (event_rate >= 2 * F.zeroifnull(baseline_rate))
            ).alias("detected"),
        )

    def by_kind(self) -> DataFrame:
        """Count events with an anomaly per event kind, and compare the kind's distinct bars with non-event bars.

        ``quiet_rate`` is the anomaly rate of the bars that no event covers. ``auc`` is the probability that a covered
        bar scores lower than a non-event bar, with ties counting as half.
        """
        group_key = F.struct("kind").alias("group")
        event_counts = (
            self._events.join(self._during_events, "event_id", "left")
            .groupBy(group_key)
            .agg(
                F.count("*").alias("events"),
                F.count("scored_bars").alias("events_with_bars"),
                F.count_if(F.col("anomalies") > 0).alias("events_detected"),
            )
        )
        score_counts = materialize(
            self._grouped_bars().groupBy("group", "score").agg(*_bar_count_aggregates())
        )
        non_event_totals = (
            score_counts.filter("group IS NULL")
            .agg(F.sum("bars"), F.sum("flagged"))
            .first()
        )
        non_event_count, non_event_anomalies = (
            F.lit(float(count or 0)) for count in non_event_totals
        )
        kind_stats = (
            _with_negatives_above(score_counts)
            .filter("group IS NOT NULL")
            .groupBy("group")
            .agg(
                F.sum("bars").alias("bars"),
                F.sum("flagged").alias("anomalies"),
                F.try_divide(
                    F.sum(F.col("bars") * F.col("quiet_above")),
                    F.sum("bars") * non_event_count,
                ).alias("auc"),
            )
        )
        return (
            event_counts.join(kind_stats, "group", "left")
            .fillna(0, ["bars", "anomalies"])
            .select(
                "group.kind",
                *event_counts.columns[1:],
                "bars",
                "anomalies",
                percentage("anomalies", "bars").alias("anomaly_rate"),
                percentage(non_event_anomalies, non_event_count).alias("quiet_rate"),
                "auc",
            )
        )

    def unexplained(self) -> DataFrame:
        """Return the anomalous bars that no event covers, each with the last event that ended before it."""
        columns = ("ticker", "ts", "close", "anomaly_score")
        flagged = self.scored.filter("is_anomaly").select(
            *columns, utc_date("ts").alias("date")
        )
        return (
            with_event_calendar(flagged, self._events)
            .filter("NOT running")
            .select(*columns, "last_event_id", "days_since")
        )

    def set_aside(self, output_dir: str) -> DataFrame:
        """Write invalid events and their rejection reasons to the ``quarantine`` table under ``output_dir``."""
        return overwrite_table(
            get_invalid_events(self.calendar), f"{output_dir}/quarantine"
        )

    def save(self, output_dir: str) -> dict[str, DataFrame]:
        """Overwrite the quarantine table and every view, and return the views by name."""
        self.set_aside(output_dir)
        views = (self.by_event, self.by_kind, self.unexplained)
        return {
            view.__name__: overwrite_table(view(), f"{output_dir}/{view.__name__}")
            for view in views
        }

    @cached_property
    def _events(self) -> DataFrame:
        return get_valid_events(self.calendar)

    @cached_property
    def _bars(self) -> DataFrame:
        scored = self.scored.dropna(subset="anomaly_score")
        return materialize(
            scored.select(
                "ticker", utc_date("ts").alias("date"), "anomaly_score", "is_anomaly"
            )
        )

    @cached_property
    def _days(self) -> DataFrame:
        """Daily aggregates per ticker and for the whole market."""
        daily = self._bars.groupingSets(
            [["ticker", "date"], ["date"]], "ticker", "date"
        )
        daily = daily.agg(
            *_bar_count_aggregates(), F.min("anomaly_score").alias("lowest_score")
        )
        return materialize(daily.select(scope(), "*").drop("ticker"))

    @cached_property
    def _event_days(self) -> DataFrame:
        return explode_event_days(self._events, self._bars)

    @cached_property
    def _during_events(self) -> DataFrame:
        daily = lookup_join(
            self._event_days.select("event_id", scope(), "date"),
            self._days,
            ["scope", "date"],
        )
        return daily.groupBy("event_id").agg(
            F.sum("bars").alias("scored_bars"),
            F.sum("flagged").alias("anomalies"),
            F.min(F.when(F.col("flagged") > 0, F.col("date"))).alias("first_flagged"),
            F.min("lowest_score").alias("lowest_score"),
        )

    def _grouped_bars(self) -> DataFrame:
        """Return one row per bar and covering event kind (``group``). Non-event bars appear once, with a null group."""
        bars = self._bars.withColumn("score", F.round("anomaly_score", SCORE_DECIMALS))
        coverage = materialize(
            self._event_days.select(
                F.struct("kind").alias("group"), "ticker", "date"
            ).distinct()
        )
        market_coverage = coverage.filter("ticker IS NULL").drop("ticker")
        ticker_only = lookup_join(
            coverage.filter("ticker IS NOT NULL"),
            market_coverage,
            ["group", "date"],
            "left_anti",
        )
        joined = lookup_join(bars, ticker_only, ["ticker", "date"], "left")
        market_days = market_coverage.select(
            "date", F.lit(True).alias("market_day")
        ).distinct()
        joined = lookup_join(joined, market_days, ["date"], "left").filter(
            "group IS NOT NULL OR market_day IS NULL"
        )
        return joined.drop("market_day").unionByName(
            lookup_join(bars, market_coverage, ["date"])
        )


def review_events(
    versions: DataFrame, detector: Detector, calendar: DataFrame
) -> EventReview:
    """Score the full history of a versioned bar table for evaluation against an event calendar."""
    return EventReview(detector.detect(bar_features(versions)), calendar)


def match_known_market_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model's anomaly rate during each valid event with its rate on other days."""
    return _run_default_review(spark, data_dir).by_event()


def evaluate_event_detection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the saved model's detection counts and AUC per event kind, and quarantine invalid events."""
    review = _run_default_review(spark, data_dir)
    review.set_aside(output or new_scratch_path(spark, "events"))
    return review.by_kind()


def unexplained_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalies that no known event covers, each with the most recent prior event."""
    return _run_default_review(spark, data_dir).unexplained()


def _run_default_review(spark: SparkSession, data_dir: str) -> EventReview:
    versions, calendar = (
        read_table(spark, data_dir, name) for name in ("daily_bars", "market_events")
    )
    return review_events(versions, load_model(spark, data_dir), calendar)


def _bar_count_aggregates() -> list[Column]:
    return [F.count("*").alias("bars"), F.count_if("is_anomaly").alias("flagged")]


def _with_negatives_above(counts: DataFrame) -> DataFrame:
    """Add ``quiet_above``: the number of non-event bars scoring above the row's ``score``, plus half of the ties.

    The cumulative sum is computed per score bucket, then offset by the total of all higher buckets.
    """
    non_event_count = F.when(F.col("group").isNull(), F.col("bars")).otherwise(0)
    counts = counts.withColumns(
        {"quiet": non_event_count, "block": F.floor(F.col("score") * _SCORE_BLOCKS)}
    )
    bucket_totals = counts.groupBy("block").agg(F.sum("quiet").alias("quiet"))
    bucket_offset = F.sum("quiet").over(Window.orderBy(F.desc("block"))) - F.col(
        "quiet"
    )
    counts = lookup_join(
        counts,
        materialize(bucket_totals.select("block", bucket_offset.alias("higher"))),
        ["block"],
    )
    bucket_window = Window.partitionBy("block").orderBy(F.desc("score"))
    ties = F.sum("quiet").over(
        bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return counts.withColumn(
        "quiet_above", F.col("higher") + F.sum("quiet").over(bucket_window) - ties / 2
    )
