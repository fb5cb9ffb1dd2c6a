"""Analyze the anomalies flagged by the saved model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tapewatch.functions.numbers import relative_change, sample_stddev
from tapewatch.functions.times import HOUR, MINUTE, utc_date
from tapewatch.model.store import load_model
from tapewatch.operators.features import (
    bar_features,
    is_spike,
    previous_non_null,
    lenient,
    trade_bar_features,
)
from tapewatch.operators.quantiles import summarize_with_quantile
from tapewatch.operators.series import SeriesSpec
from tapewatch.operators.trades import with_trade_summary
from tapewatch.plans.dashboard import anomaly_aggregates
from tapewatch.plans.hourly import compute_recent_features
from tapewatch.sources.tables import read_table

TOP_N = 10
DEVIATION_THRESHOLD = 0.05
FORWARD_HORIZONS = (1, 5, 20)


def load_scored_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SeriesSpec]:
    """Return all current daily bars with lenient features and the saved model's predictions, plus their series spec."""
    versions_df = read_table(spark, data_dir, "daily_bars")
    series = SeriesSpec.measure(versions_df)
    return (
        load_model(spark, data_dir).detect(bar_features(versions_df, lenient, series)),
        series,
    )


def find_anomaly_episodes(scored_df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Find runs of consecutive flagged bars by grouping on the last preceding unflagged bar (gaps and islands)."""
    is_normal = ~F.col("is_anomaly")

    def build_run_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "last_calm": previous_non_null(F.when(is_normal, F.col("ts")), window),
            "previous": previous_non_null("close", window),
        }

    bars_df = series.reusable(
        scored_df.select("ticker", "ts", "close", "anomaly_score", "is_anomaly")
    )
    flagged_df = series.with_columns(
        bars_df, build_run_columns, 0, anchors=[is_normal, F.col("close").isNotNull()]
    ).filter(~is_normal)
    runs_df = flagged_df.groupBy("ticker", "last_calm").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("bars"),
        F.min("anomaly_score").alias("lowest_score"),
        relative_change(F.max_by("close", "ts"), F.min_by("previous", "ts")).alias(
            "price_change"
        ),
    )
    return runs_df.drop("last_calm")


def summarize_forward_returns(
    scored_df: DataFrame, series: SeriesSpec, horizons: Sequence[int] = FORWARD_HORIZONS
) -> DataFrame:
    """Summarize returns over ``horizons`` bars, grouped by horizon and the starting bar's anomaly flag."""

    def build_trailing_returns(window: WindowSpec) -> dict[str, Column]:
        returns = (
            F.struct(
                F.lit(horizon).alias("horizon"),
                F.lag("is_anomaly", horizon).over(window).alias("is_anomaly"),
                relative_change("close", F.lag("close", horizon).over(window)).alias(
                    "move"
                ),
            )
            for horizon in horizons
        )
        return {"moves": F.array(*returns)}

    bars_df = series.reusable(scored_df.select("ticker", "ts", "close", "is_anomaly"))
    returns_df = series.with_columns(
        bars_df, build_trailing_returns, max(horizons)
    ).select(F.inline("moves"))
    return (
        returns_df.dropna(subset="move")
        .groupBy("horizon", "is_anomaly")
        .agg(
            F.count("*").alias("bars"),
            F.avg("move").alias("mean_return"),
            F.avg(F.abs("move")).alias("mean_abs_return"),
            sample_stddev("move").alias("std_return"),
        )
    )


def find_deviation_runs(scored_df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Find runs of two or more bars whose close deviates over 5% from its rolling average in the same direction.

    Each run is keyed by the last preceding bar that did not exceed the threshold in that direction.
    """
    deviation = relative_change("close", "rolling_avg_close")
    side = F.col("side")
    deviation_sign = (
        F.when(F.round(F.abs(deviation), 9) > DEVIATION_THRESHOLD, F.signum(deviation))
        .otherwise(0)
        .cast("int")
    )

    def build_run_columns(window: WindowSpec) -> dict[str, Column]:
        last_not_above, last_not_below = (
            previous_non_null(F.when(side != sign, F.col("ts")), window)
            for sign in (1, -1)
        )
        return {
            "last_other": F.when(side == 1, last_not_above).otherwise(last_not_below)
        }

    bars_df = scored_df.select(
        "ticker",
        "ts",
        "is_anomaly",
        deviation.alias("deviation"),
        deviation_sign.alias("side"),
    )
    deviating_df = series.with_columns(
        series.reusable(bars_df), build_run_columns, 0, anchors=[side != 1, side != -1]
    ).filter(side != 0)
    runs_df = deviating_df.groupBy("ticker", "side", "last_other").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("bars"),
        F.when(side == 1, "above").otherwise("below").alias("direction"),
        (side * F.max(F.abs("deviation"))).alias("peak_deviation"),
        F.count_if("is_anomaly").alias("anomalies"),
        F.min(F.when(F.col("is_anomaly"), F.col("ts"))).alias("first_flag_ts"),
    )
    return runs_df.filter("bars > 1").drop("side", "last_other")


def score_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and flag the full daily history with the saved model."""
    return load_scored_history(spark, data_dir)[0]


def top_anomalies_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's ten most anomalous days. Scores tied to nine decimal places are ranked by timestamp."""
    rank_window = Window.partitionBy("ticker").orderBy(
        F.round("anomaly_score", 9), "ts"
    )
    flagged_df = score_daily_history(spark, data_dir).filter("is_anomaly")
    return (
        flagged_df.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= TOP_N)
        .select(
            "ticker",
            "place",
            "ts",
            "close",
            "pct_change",
            "volume_zscore",
            "anomaly_score",
        )
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive flagged days into episodes, such as a multi-day sell-off."""
    return find_anomaly_episodes(*load_scored_history(spark, data_dir))


def price_deviation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large multi-day price deviations from the rolling average and count the anomalies in each."""
    return find_deviation_runs(*load_scored_history(spark, data_dir))


def anomaly_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 1-, 5- and 20-day forward returns of flagged and normal days."""
    return summarize_forward_returns(*load_scored_history(spark, data_dir))


def market_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged symbols per day to distinguish market-wide events from single-symbol ones."""
    scored_df, series = load_scored_history(spark, data_dir)
    bars_df = scored_df.dropna(subset="anomaly_score").select(
        utc_date("ts").alias("date"), "pct_change", "is_anomaly"
    )
    aggregates = [
        F.count("*").alias("scored_bars"),
        *anomaly_aggregates(),
        F.count_if(F.col("is_anomaly") & (F.col("pct_change") < 0)).alias("falling"),
        F.count_if(F.col("is_anomaly") & (F.col("pct_change") > 0)).alias("rising"),
    ]
    daily_df = summarize_with_quantile(
        bars_df, ["date"], aggregates, "pct_change", 0.5, "median_change", series.rows
    )
    # The unpartitioned window is safe because there is only one row per date.
    return daily_df.withColumn(
        "day_rank", F.rank().over(Window.orderBy(F.desc("anomalies")))
    )


def volume_spike_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when the price reversed on a volume spike, along with the model's anomaly flag."""
    versions_df = read_table(spark, data_dir, "daily_bars")
    change = F.col("pct_change")
    series = SeriesSpec.measure(versions_df)
    features_df = series.reusable(bar_features(versions_df, lenient, series))
    daily_df = series.with_columns(
        features_df, lambda window: {"previous_change": F.lag(change).over(window)}, 1
    )
    reversals_df = daily_df.filter(
        is_spike(F.col("volume_zscore"))
        & (F.signum(change) * F.signum("previous_change") < 0)
    )
    direction = F.when(change > 0, "up").otherwise("down").alias("direction")
    scored_df = load_model(spark, data_dir).detect(reversals_df)
    return scored_df.select(
        "ticker",
        "ts",
        "close",
        "previous_change",
        change,
        "volume_zscore",
        direction,
        "is_anomaly",
    )


def tick_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample raw trades to minute bars, score them with the saved model and count anomalies per symbol and day."""
    features_df = trade_bar_features(
        read_table(spark, data_dir, "trade_ticks"), MINUTE, lenient
    )
    scored_df = load_model(spark, data_dir).detect(features_df)
    return scored_df.groupBy("ticker", utc_date("ts").alias("date")).agg(
        F.count("*").alias("bars"),
        *anomaly_aggregates(),
        F.min("anomaly_score").alias("lowest_score"),
        F.avg("anomaly_score").alias("mean_score"),
    )


def anomaly_trade_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the underlying trades for each anomaly in the hourly report."""
    scored_df = load_model(spark, data_dir).detect(
        compute_recent_features(read_table(spark, data_dir, "hourly_bars"))
    )
    flagged_df = scored_df.filter("is_anomaly").select("ticker", "ts", "anomaly_score")
    return with_trade_summary(
        flagged_df, read_table(spark, data_dir, "trade_ticks"), HOUR
    )
