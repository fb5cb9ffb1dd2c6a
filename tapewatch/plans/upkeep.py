"""Model maintenance: threshold recalibration, drift monitoring and export."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.functions.numbers import population_stddev
from tapewatch.functions.times import utc_date
from tapewatch.model.forest import EULER_GAMMA
from tapewatch.model.inspection import evaluate_convergence, count_node_visits
from tapewatch.model.store import (
    copy_model,
    load_model,
    load_scaler,
    read_model_tables,
    save_model,
)
from tapewatch.model.training import ForestSettings
from tapewatch.operators.features import bar_features
from tapewatch.operators.joins import lookup_join
from tapewatch.operators.quantiles import SKETCH_ACCURACY, materialize_with_quantile
from tapewatch.plans.dashboard import compute_period_features
from tapewatch.plans.training import training_rows
from tapewatch.schemas import FEATURE_COLUMNS
from tapewatch.sources.tables import read_table
from tapewatch.sources.workspace import new_scratch_path

TARGET_CONTAMINATION = ForestSettings.contamination


def calibrate_threshold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a model copy recalibrated to flag 5% of the current training rows, and count flags before and after."""
    detector = load_model(spark, data_dir)
    train_df = training_rows(read_table(spark, data_dir, "daily_bars"))
    scores, offset = materialize_with_quantile(
        train_df.select(detector.scorer.score().alias("score")),
        "score",
        TARGET_CONTAMINATION,
    )
    if offset is not None:
        recalibrated = replace(
            detector, score_offset=offset, contamination=TARGET_CONTAMINATION
        )
        save_model(
            spark, recalibrated, output or new_scratch_path(spark, "recalibrated-model")
        )
    new_offset = F.lit(offset).cast("double")
    return scores.agg(
        F.count("score").alias("scored_rows"),
        new_offset.alias("new_offset"),
        F.count_if(detector.flags(F.col("score"))).alias("flagged_before"),
        F.count_if(F.col("score") < new_offset).alias("flagged_after"),
    )


def calibrate_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the threshold that would flag 5% of the minute bars, in one pass and without materializing scores."""
    score = load_model(spark, data_dir).scorer.score()
    scores = bar_features(read_table(spark, data_dir, "minute_bars")).select(
        score.alias("score")
    )
    return scores.agg(
        F.count("score").alias("scored_rows"),
        F.percentile_approx("score", TARGET_CONTAMINATION, SKETCH_ACCURACY).alias(
            "new_offset"
        ),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics of the scaled hourly features. The training baseline is mean 0 and stddev 1."""
    scaler = load_scaler(spark, data_dir)
    hourly_features = bar_features(read_table(spark, data_dir, "hourly_bars")).dropna(
        subset="close"
    )
    scaled = hourly_features.withColumns({"date": utc_date("ts"), **scaler.scaled()})
    return (
        scaled.unpivot("date", list(FEATURE_COLUMNS), "feature", "value")
        .groupBy("date", "feature")
        .agg(
            F.count("*").alias("bars"),
            F.avg("value").alias("scaled_mean"),
            population_stddev("value").alias("scaled_std"),
            F.min("value").alias("scaled_min"),
            F.max("value").alias("scaled_max"),
        )
    )


def forest_node_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraction of current training rows that reach each tree node with the fraction at fit time."""
    scorer = load_model(spark, data_dir).scorer
    visit_counts = count_node_visits(
        training_rows(read_table(spark, data_dir, "daily_bars")), scorer
    )
    nodes = read_table(spark, data_dir, "model_nodes").join(
        visit_counts, ["tree_id", "node_no"], "left"
    )
    root_visits = F.max("reached").over(Window.partitionBy("tree_id"))
    return nodes.fillna(0, "reached").select(
        "tree_id",
        "node_no",
        "depth",
        "reached",
        F.try_divide("reached", root_visits).alias("observed_share"),
        (F.col("size") / scorer.sample_size).alias("fitted_share"),
    )


def forest_size_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how scores and flags on six months of daily bars converge as saved trees are added ten at a time."""
    features, _ = compute_period_features(read_table(spark, data_dir, "daily_bars"))
    return evaluate_convergence(
        features.dropna(subset="close"), load_model(spark, data_dir)
    )


def model_export_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the saved model to one directory, reload it, and return its nodes with unscaled split thresholds."""
    export_dir = output or new_scratch_path(spark, "exported-model")
    copy_model(spark, data_dir, export_dir)
    scaler, nodes, meta = read_model_tables(spark, export_dir).values()
    size = F.col("size")
    is_internal = F.col("feature_idx").isNotNull() & F.col("threshold").isNotNull()
    average_path_length = F.when(
        size > 2, 2 * (F.ln(size - 1) + EULER_GAMMA) - 2 * (size - 1) / size
    ).otherwise(size - 1)
    return lookup_join(nodes, scaler, ["feature_idx"], "left").select(
        "tree_id",
        "node_no",
        "depth",
        "size",
        F.when(is_internal, F.col("feature")).alias("feature"),
        (F.col("mean") + F.col("scale") * F.col("threshold")).alias("raw_threshold"),
        F.when(~is_internal, F.col("depth") + average_path_length).alias("path_length"),
        meta.select("score_offset").scalar().alias("score_offset"),
    )
