"""Datasets for the per-ticker dashboard, computed for all tickers at once."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tapewatch.functions.numbers import percentage
from tapewatch.functions.text import format_fixed, money, format_percent
from tapewatch.functions.times import period_start, utc_date
from tapewatch.model.detector import Detector
from tapewatch.model.inspection import feature_contributions
from tapewatch.model.store import load_model
from tapewatch.operators.bars import (
    Tickers,
    filter_tickers,
    filter_lookback,
    get_max_timestamp,
)
from tapewatch.operators.features import (
    WARMUP_ROWS,
    bar_features,
    select_close_versions,
    lenient,
    with_features,
)
from tapewatch.operators.quantiles import summarize_with_quantile
from tapewatch.operators.series import SeriesSpec
from tapewatch.schemas import ROLLING_FEATURE_COLUMNS, PREDICTION_COLUMNS
from tapewatch.sources.tables import read_table, overwrite_table

SELECTABLE_PERIODS = ("1mo", "3mo", "6mo", "1y", "2y")
DEFAULT_PERIOD = "6mo"
THRESHOLD_LINE_QUANTILE = 0.05

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Analysis:
    """Scored daily ``bars`` and their dashboard views. ``longest`` is an upper bound on the bar count per ticker."""

    bars: DataFrame
    longest: int
    updated_at: datetime

    @property
    def updated_text(self) -> str:
        return self.updated_at.strftime("%Y-%m-%d %H:%M:%S")

    def save(self, output_dir: str) -> dict[str, DataFrame]:
        """Score once, write the bars and every view as tables for a front end, and return the views by name."""
        persisted = replace(self, bars=overwrite_table(self.bars, f"{output_dir}/bars"))
        views = {
            "snapshot": persisted.snapshot().withColumn(
                "last_updated", F.lit(self.updated_text)
            ),
            "chart_points": persisted.chart_points(),
            "threshold_lines": persisted.threshold_lines(),
            "flagged": persisted.flagged_table(),
        }
        return {
            name: overwrite_table(view, f"{output_dir}/{name}")
            for name, view in views.items()
        }

    def snapshot(self) -> DataFrame:
        """Return each ticker's summary metrics, as numbers and as display text."""
        metrics = self.bars.groupBy("ticker").agg(
            F.max("ts").alias("last_ts"),
            F.max_by("close", "ts").alias("close"),
            (F.max_by("pct_change", "ts") * 100).alias("change_percent"),
            F.max_by("rolling_avg_close", "ts").alias("rolling_avg_close"),
            F.max_by("volatility", "ts").alias("volatility"),
            *anomaly_aggregates(),
        )
        return metrics.withColumns(
            {
                "price_text": money("close"),
                "change_text": format_percent("change_percent", 2),
                "avg_text": money("rolling_avg_close"),
                "volatility_text": money("volatility"),
                "rate_text": format_percent("anomaly_rate", 1, "% of period"),
            }
        )

    def chart_points(self) -> DataFrame:
        """Return the three price chart series and the anomaly score series in long format."""
        series = {
            "Normal": F.when(~F.col("is_anomaly"), F.col("close")),
            "Anomaly": F.when(F.col("is_anomaly"), F.col("close")),
            "5-day Rolling Avg": F.col("rolling_avg_close"),
            "Anomaly Score": F.col("anomaly_score"),
        }
        id_columns = ["ticker", "ts", "date"]
        wide = self.bars.select(
            *id_columns, *(value.alias(name) for name, value in series.items())
        )
        return wide.unpivot(id_columns, None, "series", "value").filter(
            F.col("value").isNotNull()
        )

    def threshold_lines(self) -> DataFrame:
        """Return each score chart's threshold line: the 5% quantile of its scores, not the model's threshold."""
        scored_count = F.count("anomaly_score").alias("scored_bars")
        return _with_threshold_line(self.bars, ["ticker"], [scored_count], self.longest)

    def flagged_table(self) -> DataFrame:
        """Return the anomalous bars, formatted for display."""
        return self.bars.filter("is_anomaly").select(
            "ticker",
            "ts",
            "date",
            money("close").alias("close_price"),
            money("rolling_avg_close").alias("avg_5d"),
            money("volatility").alias("volatility"),
            format_fixed("anomaly_score", 4).alias("anomaly_score"),
        )


def anomaly_aggregates() -> list[Column]:
    """Return aggregate expressions for the anomaly count and its percentage of all rows."""
    anomaly_count = F.count_if("is_anomaly")
    return [
        anomaly_count.alias("anomalies"),
        percentage(anomaly_count, F.count("*")).alias("anomaly_rate"),
    ]


def compute_period_features(
    versions: DataFrame, tickers: Tickers = None, period: str = DEFAULT_PERIOD
) -> tuple[DataFrame, SeriesSpec]:
    """Compute lenient features from the bars within ``period`` and return them with their series spec.

    Earlier history is excluded, so a period's first days score differently than they do in a longer period.
    """
    if period not in SELECTABLE_PERIODS:
        raise ValueError(
            f"Unknown period {period!r}; choose one of {', '.join(SELECTABLE_PERIODS)}"
        )
    period_bars = filter_tickers(filter_lookback(versions, period), tickers)
    series = SeriesSpec.measure(period_bars)
    return bar_features(period_bars, lenient, series), series


def analyze(
    versions: DataFrame,
    detector: Detector,
    tickers: Tickers = None,
    period: str = DEFAULT_PERIOD,
) -> Analysis:
    """Score the daily bars of the given tickers (all by default) over one of the ``SELECTABLE_PERIODS``."""
    features, series = compute_period_features(versions, tickers, period)
    bars = detector.detect(features).select(
        "ticker",
        "ts",
        utc_date("ts").alias("date"),
        "close",
        "volume",
        *ROLLING_FEATURE_COLUMNS,
        *PREDICTION_COLUMNS,
    )
    return Analysis(bars, series.longest, datetime.now(UTC))


def ticker_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six months of daily bars for each ticker, with features, scores and anomaly flags."""
    return _run_default_analysis(spark, data_dir).bars


def ticker_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's price, change, anomaly count and rate, rolling average and volatility."""
    analysis = _run_default_analysis(spark, data_dir)
    log.info("Last updated: %s", analysis.updated_text)
    return analysis.snapshot()


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for each ticker's price and score charts."""
    return _run_default_analysis(spark, data_dir).chart_points()


def score_threshold_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold line for each ticker's score chart."""
    return _run_default_analysis(spark, data_dir).threshold_lines()


def flagged_anomaly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's anomalies from the last six months, formatted for display."""
    return _run_default_analysis(spark, data_dir).flagged_table()


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the isolation forest's feature contributions for each anomaly in the last six months."""
    detector = load_model(spark, data_dir)
    bars = analyze(read_table(spark, data_dir, "daily_bars"), detector).bars
    return feature_contributions(bars.filter("is_anomaly"), detector.scorer)


def analysis_all_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bar and anomaly counts and the threshold line per ticker and selectable period in a single scan."""
    versions = read_table(spark, data_dir, "daily_bars")
    max_ts = get_max_timestamp(versions)
    lookback_bars = filter_lookback(versions, SELECTABLE_PERIODS[-1], max_ts)
    series = SeriesSpec.measure(lookback_bars)
    periods = F.array(
        *(
            F.when(F.col("ts") > period_start(max_ts, name), name)
            for name in SELECTABLE_PERIODS
        )
    )
    current = series.current(select_close_versions(lookback_bars), "fetched_at").drop(
        "fetched_at"
    )
    bars = current.withColumn("period", F.explode(periods)).dropna(subset="period")
    scored = load_model(spark, data_dir).detect(
        with_features(bars, lenient, series.within("period"))
    )
    aggregates = [F.count("*").alias("bars"), *anomaly_aggregates()]
    return _with_threshold_line(
        scored, ["ticker", "period"], aggregates, series.longest
    )


def lookback_cut_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ticker's first 19 bars of the six-month period with and without the earlier history."""
    versions = read_table(spark, data_dir, "daily_bars")
    detector = load_model(spark, data_dir)
    start = period_start(get_max_timestamp(versions), DEFAULT_PERIOD)
    in_period = F.col("ts") > start

    def build_comparison_features(window: WindowSpec) -> dict[str, Column]:
        # Lenient features ignore nulls, so nulling earlier values is equivalent to filtering out those rows.
        truncated = lenient(
            window, *(F.when(in_period, F.col(name)) for name in ("close", "volume"))
        )
        warmed_up = F.lag(in_period, WARMUP_ROWS, False).over(window)
        return (
            lenient(window)
            | {f"cut_{name}": value for name, value in truncated.items()}
            | {"frame_fits": warmed_up}
        )

    warmup = bar_features(versions, build_comparison_features).filter(
        in_period & ~F.col("frame_fits")
    )
    cut_score = detector.scorer.score(
        ["close", *(f"cut_{name}" for name in ROLLING_FEATURE_COLUMNS)]
    )
    scored = warmup.select(
        "ticker",
        "ts",
        cut_score.alias("cut_score"),
        detector.scorer.score().alias("full_score"),
    )
    cut_flag, full_flag = (
        detector.flags(F.col(name)) for name in ("cut_score", "full_score")
    )
    return scored.withColumns(
        {
            "cut_flag": cut_flag,
            "full_flag": full_flag,
            "flag_changed": cut_flag != full_flag,
        }
    )


def _run_default_analysis(spark: SparkSession, data_dir: str) -> Analysis:
    return analyze(
        read_table(spark, data_dir, "daily_bars"), load_model(spark, data_dir)
    )


def _with_threshold_line(
    scored: DataFrame, keys: Sequence[str], aggs: Sequence[Column], max_rows: int
) -> DataFrame:
    predictions = scored.select(*keys, "anomaly_score", "is_anomaly")
    return summarize_with_quantile(
        predictions,
        keys,
        aggs,
        "anomaly_score",
        THRESHOLD_LINE_QUANTILE,
        "threshold_line",
        largest_group=max_rows,
    )
