"""Anomaly model training and backtesting."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.times import MINUTE, add_months, period_start
from tapewatch.model.per_ticker import detect_per_ticker, train_per_ticker
from tapewatch.model.scaler import fit_scaler
from tapewatch.model.store import (
    load_model,
    require_different_folders,
    save_model,
    save_scaler,
)
from tapewatch.model.training import (
    ForestSettings,
    fit_scorers,
    fit_seeded_scorers,
    train,
)
from tapewatch.operators.bars import (
    Tickers,
    filter_tickers,
    filter_lookback,
    get_max_timestamp,
    union_all,
)
from tapewatch.operators.features import (
    WARMUP_ROWS,
    bar_features,
    is_complete,
    strict,
    trade_bar_features,
)
from tapewatch.operators.joins import lookup_join
from tapewatch.operators.quantiles import group_quantiles
from tapewatch.operators.series import SeriesSpec
from tapewatch.plans.hourly import compute_recent_features
from tapewatch.schemas import FEATURE_COLUMNS
from tapewatch.sources.tables import read_table
from tapewatch.sources.workspace import materialize, new_scratch_path

TRAINING_PERIOD = "2y"

_BACKTEST_SCHEMA = (
    "ticker STRING, ts TIMESTAMP, month_start DATE, close DOUBLE, training_rows BIGINT, score_offset DOUBLE, "
    "anomaly_score DOUBLE, is_anomaly BOOLEAN"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingReport:
    rows_read: int
    tickers: int
    rows_kept: int
    anomalies: int

    def __str__(self) -> str:
        return (
            f"Read {self.rows_read} rows of {self.tickers} tickers and kept {self.rows_kept} for training; "
            f"flagged {self.anomalies} anomalies ({self.anomalies / self.rows_kept:.1%})"
        )


def training_rows(bar_versions: DataFrame, period: str = TRAINING_PERIOD) -> DataFrame:
    """Compute strict features using only the deduplicated bars in the last ``period``, and drop incomplete rows."""
    return bar_features(filter_lookback(bar_versions, period), strict).filter(
        is_complete()
    )


def train_and_save(
    bar_versions: DataFrame,
    model_dir: str,
    bar_interval: str = "1d",
    period: str = TRAINING_PERIOD,
    settings: ForestSettings = ForestSettings(),
    tickers: Tickers = None,
) -> tuple[DataFrame, TrainingReport]:
    """Train on a raw bar table and overwrite the model in ``model_dir``. Return the labelled rows and a report."""
    recent_bars = filter_tickers(filter_lookback(bar_versions, period), tickers)
    series = SeriesSpec.measure(recent_bars)
    detector, labelled = train(
        bar_features(recent_bars, strict, series).filter(is_complete()),
        bar_interval,
        settings,
    )
    save_model(bar_versions.sparkSession, detector, model_dir)
    report = TrainingReport(
        series.rows,
        series.keys,
        *labelled.agg(F.count("*"), F.count_if("is_anomaly")).first(),
    )
    log.info("%s. Saved the model to %s", report, model_dir)
    return labelled, report


def run_walk_forward_backtest(
    bar_versions: DataFrame,
    months: int = 6,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score each of the last calendar ``months`` with a model trained on the two years before that month."""
    spark, ts = bar_versions.sparkSession, F.col("ts")
    last_month_start = get_max_timestamp(bar_versions).replace(
        day=1, hour=0, minute=0, second=0, microsecond=0
    )
    month_starts = [
        add_months(last_month_start, -months_ago) for months_ago in range(months)
    ]
    features = materialize(
        bar_features(bar_versions, strict).filter(is_complete()).drop("volume")
    )
    lookback_dfs = [
        features.filter(ts >= period_start(start, TRAINING_PERIOD))
        for start in month_starts
    ]
    monthly_models = fit_scorers(
        [df.filter(ts < start) for df, start in zip(lookback_dfs, month_starts)],
        [settings.seed],
        settings,
    )
    empty_df = spark.createDataFrame([], _BACKTEST_SCHEMA)
    if not monthly_models:
        return empty_df

    def score_month(month_idx: int) -> DataFrame:
        """Score one month's training and test rows. Training rows need only a score, to compute the threshold."""
        start, (training_count, scorers) = (
            month_starts[month_idx],
            monthly_models[month_idx],
        )
        return (
            lookback_dfs[month_idx]
            .filter(ts < add_months(start, 1))
            .select(
                F.lit(start.date()).alias("month_start"),
                F.when(ts >= start, F.struct("ticker", "ts", "close")).alias("tested"),
                F.lit(training_count).cast("long").alias("training_rows"),
                scorers[settings.seed].score().alias("anomaly_score"),
            )
        )

    scored = materialize(union_all(map(score_month, monthly_models)))
    train_df = scored.filter(F.col("tested").isNull())
    offsets = group_quantiles(
        train_df,
        ["month_start"],
        "anomaly_score",
        settings.contamination,
        "score_offset",
    )
    test_df = lookup_join(
        scored.filter(F.col("tested").isNotNull()),
        materialize(offsets),
        ["month_start"],
    )
    is_anomaly = (F.col("anomaly_score") < F.col("score_offset")).alias("is_anomaly")
    return test_df.select("*", "tested.*", is_anomaly).select(*empty_df.columns)


def count_flags_across_seeds(
    features: DataFrame,
    num_models: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train ``num_models`` forests with consecutive seeds and count how many flag each complete feature row."""
    features = materialize(features)
    scorers = fit_seeded_scorers(
        features, range(settings.seed, settings.seed + num_models), settings
    )
    scores = F.array(*(scorer.score() for scorer in scorers.values()))
    scored = materialize(
        features.select("ticker", "ts", "close", scores.alias("scores"))
    )
    exploded_scores = scored.select(F.posexplode("scores").alias("model", "score"))
    offsets = group_quantiles(
        exploded_scores, ["model"], "score", settings.contamination, "offset"
    ).collect()
    model_scores = [F.col("scores")[model_idx] for model_idx in range(num_models)]
    min_score = F.array_min("scores")
    max_score = F.array_max("scores")
    return scored.select(
        "ticker",
        "ts",
        "close",
        sum(
            (model_scores[model_idx] < offset).cast("int")
            for model_idx, offset in offsets
        ).alias("votes"),
        min_score.alias("lowest_score"),
        (
            min_score + sum(score - min_score for score in model_scores) / num_models
        ).alias("mean_score"),
        max_score.alias("highest_score"),
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training matrix: two years of complete daily feature rows, raw and standardized."""
    train_df = materialize(
        training_rows(read_table(spark, data_dir, "daily_bars")).drop("volume")
    )
    scaler, _ = fit_scaler(train_df)
    return train_df.withColumns(
        {f"scaled_{name}": scaled for name, scaled in scaler.scaled().items()}
    )


def training_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per ticker, the rows fetched, dropped at each preprocessing stage and used for training."""
    raw_bars = filter_lookback(
        read_table(spark, data_dir, "daily_bars"), TRAINING_PERIOD
    )
    bar_count = F.count("*")
    complete_count = F.count_if(is_complete())
    warmup_count = F.least(bar_count, F.lit(WARMUP_ROWS))
    stage_counts = (
        bar_features(raw_bars, strict)
        .groupBy("ticker")
        .agg(
            bar_count.alias("bars"),
            warmup_count.alias("warmup_bars"),
            (bar_count - warmup_count - complete_count).alias("incomplete_bars"),
            complete_count.alias("training_rows"),
        )
    )
    return (
        raw_bars.groupBy("ticker")
        .agg(F.count("*").alias("fetched_rows"))
        .join(stage_counts, "ticker")
    )


def fit_feature_scaler(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the scaler on the training rows of all tickers and save it using the model directory layout."""
    scaler, row_count = fit_scaler(
        training_rows(read_table(spark, data_dir, "daily_bars"))
    )
    if not row_count:
        raise ValueError("There are no rows with all features to fit a scaler on")
    scaler_df = save_scaler(spark, scaler, output or new_scratch_path(spark, "scaler"))
    return scaler_df.withColumns(
        {
            "feature_idx": F.col("feature_idx").cast("int"),
            "training_rows": F.lit(row_count).cast("long"),
        }
    )


def fit_isolation_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the isolation forest on the daily training rows, save the model for scoring, and return its nodes."""
    model_dir = output or new_scratch_path(spark, "model")
    train_df = training_rows(read_table(spark, data_dir, "daily_bars"))
    save_model(spark, train(train_df.drop("volume"), "1d").detector, model_dir)
    return read_table(spark, model_dir, "model_nodes")


def train_anomaly_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the model on two years of daily bars, and return the labelled training rows."""
    labelled, _ = train_and_save(
        read_table(spark, data_dir, "daily_bars"),
        output or new_scratch_path(spark, "model"),
    )
    return labelled.drop("is_anomaly")


def train_per_ticker_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save one model per ticker, so that a high price level alone is not flagged as an anomaly."""
    train_df = training_rows(read_table(spark, data_dir, "daily_bars"))
    return train_per_ticker(
        train_df, output or new_scratch_path(spark, "ticker-models"), "1d"
    )


def per_ticker_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the last month of daily bars with per-ticker models trained on the two years before that month."""
    bar_versions = read_table(spark, data_dir, "daily_bars")
    model_dir = output or new_scratch_path(spark, "ticker-models")
    is_holdout = F.col("ts") > period_start(get_max_timestamp(bar_versions), "1mo")
    train_per_ticker(training_rows(bar_versions.filter(~is_holdout)), model_dir, "1d")
    return detect_per_ticker(bar_features(bar_versions).filter(is_holdout), model_dir)


def train_intraday_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model on minute bars built from trades, to score intraday data at the same granularity."""
    features = trade_bar_features(
        read_table(spark, data_dir, "trade_ticks"), MINUTE, strict
    ).filter(is_complete())
    detector, labelled = train(features.select("ticker", "ts", *FEATURE_COLUMNS), "1m")
    save_model(spark, detector, output or new_scratch_path(spark, "intraday-model"))
    return labelled.drop("is_anomaly")


def walk_forward_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining: score six months of daily bars with models trained only on earlier data."""
    return run_walk_forward_backtest(read_table(spark, data_dir, "daily_bars"))


def retrain_and_compare(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a candidate model and compare its predictions to the saved model's on the last five days of hourly bars."""
    candidate_dir = output or new_scratch_path(spark, "candidate-model")
    require_different_folders(spark, data_dir, candidate_dir)
    train_and_save(read_table(spark, data_dir, "daily_bars"), candidate_dir)
    saved_model = load_model(spark, data_dir)
    new_model = load_model(spark, candidate_dir)
    hourly_features = compute_recent_features(
        read_table(spark, data_dir, "hourly_bars")
    ).dropna(subset="close")
    scored = hourly_features.withColumns(
        {
            "saved_score": saved_model.scorer.score(),
            "new_score": new_model.scorer.score(),
        }
    )
    saved_flag = saved_model.flags(F.col("saved_score"))
    new_flag = new_model.flags(F.col("new_score"))
    return scored.select(
        "ticker",
        "ts",
        "saved_score",
        saved_flag.alias("saved_flag"),
        "new_score",
        F.lit(new_model.score_offset).alias("new_offset"),
        new_flag.alias("new_flag"),
        (saved_flag != new_flag).alias("flag_changed"),
    )


def flag_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure flag stability by counting how many of five differently seeded models flag each daily bar."""
    return count_flags_across_seeds(
        training_rows(read_table(spark, data_dir, "daily_bars")).drop("volume")
    )
