import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapewatch import schemas
from tapewatch.functions.times import DAY, period_start
from tapewatch.model.per_ticker import (
    detect_per_ticker,
    load_ticker_model,
    train_per_ticker,
)
from tapewatch.model.store import ModelError, load_model
from tapewatch.model.training import (
    ForestSettings,
    sample_training_pool,
    pool_size,
    train,
)
from tapewatch.operators.bars import get_max_timestamp
from tapewatch.operators.features import bar_features
from tapewatch.plans import shared_sql, training
from tapewatch.sources.tables import read_table
from tests import plain_forest
from tests.support import (
    TINY_LIMITS,
    as_pandas,
    assert_same_rows,
    at,
    bar,
    configured,
    create_dataframe,
    records,
    run_sql,
)

FEATURES = list(schemas.FEATURE_COLUMNS)
KEY = ["ticker", "ts"]
COMPLETE_ROW_SCHEMA = (
    f"ticker STRING, ts TIMESTAMP, close DOUBLE, {schemas.ROLLING_FIELDS}"
)


def mean_reference_score_error(
    scores: pd.Series, train_pdf: pd.DataFrame, scored_pdf: pd.DataFrame | None = None
) -> float:
    """Return the mean absolute error against scores from an independently trained reference forest."""
    x = None if scored_pdf is None else scored_pdf[FEATURES].to_numpy()
    return np.abs(
        scores
        - plain_forest.compute_reference_scores(train_pdf[FEATURES].to_numpy(), x)
    ).mean()


def labels(scores: pd.Series) -> list[int]:
    return np.where(scores < np.quantile(scores, 0.05), -1, 1).tolist()


def make_feature_rows(ticker: str, count: int) -> list[tuple]:
    return [
        (ticker, at("2024-01-01") + day * DAY, 1.0 + day, 1.0, 0.0, 0.0, 0.0)
        for day in range(count)
    ]


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    return training.train_anomaly_model(spark, data_dir, model_dir), model_dir


def test_training_labels_all_complete_rows_and_matches_reference_forest(
    trained, data_dir
):
    labelled_df, _ = trained
    assert_same_rows(
        labelled_df.drop("anomaly_score", "anomaly"),
        run_sql(shared_sql.TRAINING_ROWS, data_dir),
    )
    labelled_pdf = as_pandas(labelled_df)
    assert labelled_pdf.anomaly_score.between(-1, 0, inclusive="left").all()
    assert labelled_pdf.anomaly.tolist() == labels(labelled_pdf.anomaly_score)
    assert mean_reference_score_error(labelled_pdf.anomaly_score, labelled_pdf) < 0.02


def test_saved_model_reproduces_training_labels(spark, trained):
    labelled_df, model_dir = trained
    rescored_df = (
        load_model(spark, model_dir)
        .detect(labelled_df.drop("anomaly_score", "anomaly"))
        .drop("is_anomaly")
    )
    assert_same_rows(rescored_df, labelled_df, exact=True)


def test_training_does_not_depend_on_row_order_or_partitioning(
    spark, trained, data_dir, tmp_path
):
    shuffled_df = (
        read_table(spark, data_dir, "daily_bars")
        .repartition(5, "volume")
        .sortWithinPartitions("open")
    )
    with configured(spark, TINY_LIMITS | {"spark.sql.shuffle.partitions": "40"}):
        labelled_df, _ = training.train_and_save(shuffled_df, str(tmp_path))
    assert_same_rows(labelled_df.drop("is_anomaly"), trained[0], exact=True)


def test_retraining_flags_five_percent_of_rows_and_overwrites_model(
    spark, trained, tmp_path
):
    rng = np.random.default_rng(8)
    model_dir = str(tmp_path)
    bars = [
        bar(ticker, at("2023-01-02") + day * DAY, close, int(rng.integers(900, 1100)))
        for ticker in "ABC"
        for day, close in enumerate((280 + rng.normal(0, 1, 501).cumsum()).tolist())
    ]
    versions_df = create_dataframe(spark, bars, schemas.BAR_SCHEMA)
    training.train_and_save(
        versions_df, model_dir, settings=ForestSettings(n_trees=130, sample_size=64)
    )
    assert load_model(spark, model_dir).scorer.n_trees == 130
    _, report = training.train_and_save(versions_df, model_dir)
    assert report == training.TrainingReport(
        rows_read=1503, tickers=3, rows_kept=1446, anomalies=73
    )
    assert "5.0%" in str(report)

    detector = load_model(spark, model_dir)
    test_rows = [
        ("calm", at("2025-01-01"), 281.2, 281.2, 1.0, 0.001, 0.5),
        ("crash", at("2025-01-01"), 150.0, 280.0, 25.0, -0.15, 4.2),
    ]
    assert detector.scorer.n_trees == 100
    assert [
        row["is_anomaly"]
        for row in records(
            detector.detect(create_dataframe(spark, test_rows, COMPLETE_ROW_SCHEMA))
        )
    ] == [False, True]


def test_training_requires_at_least_two_rows(spark):
    detector, labelled_df = train(
        create_dataframe(spark, make_feature_rows("A", 2), COMPLETE_ROW_SCHEMA), "1d"
    )
    assert detector.scorer.sample_size == 2
    assert [(row.anomaly_score, row.anomaly) for row in labelled_df.collect()] == [
        (-0.5, 1)
    ] * 2
    with pytest.raises(ValueError, match="at least 2 rows"):
        train(
            create_dataframe(spark, make_feature_rows("A", 1), COMPLETE_ROW_SCHEMA),
            "1d",
        )


def test_jobs_without_training_rows(spark, empty_dir):
    with pytest.raises(ValueError, match="no rows"):
        training.fit_feature_scaler(spark, empty_dir)
    assert training.walk_forward_detection(spark, empty_dir).isEmpty()
    assert training.train_per_ticker_models(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "settings",
    [{"n_trees": 0}, {"sample_size": 1}, {"contamination": 0}, {"n_trees": 10**5}],
)
def test_invalid_forest_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        ForestSettings(**settings)


def test_training_pool_is_bounded_and_uniformly_sampled(spark):
    df = spark.range(600_000).select(
        F.lit("A").alias("ticker"), F.timestamp_seconds("id").alias("ts"), "id"
    )
    pool_df = sample_training_pool(
        df, F.lit(600_000), n_trees=25, sample_size=256, salt=F.lit(42)
    )
    bucket_counts = [
        count
        for _, count in pool_df.groupBy(F.floor(F.col("id") / 100_000))
        .count()
        .collect()
    ]
    assert bucket_counts == pytest.approx([1280] * 6, rel=0.12)


def test_exported_forest_is_complete_and_loadable(spark, small_dir, tmp_path):
    trees = plain_forest.trees_from_node_rows(
        records(training.fit_isolation_forest(spark, small_dir, str(tmp_path)))
    )
    assert load_model(spark, str(tmp_path)).scorer.n_trees == len(trees) == 100
    assert len({tree[1] for tree in trees}) == 100
    for tree in trees:
        assert tree[1][0] == 256 and max(tree) < 512
        for node, (size, feature, threshold) in tree.items():
            assert (feature is None) == (threshold is None) == (2 * node not in tree)
            assert feature is None or size == tree[2 * node][0] + tree[2 * node + 1][0]
    train_pdf = as_pandas(training.training_matrix(spark, small_dir))
    assert (
        mean_reference_score_error(
            plain_forest.scores(
                trees, train_pdf[[f"scaled_{name}" for name in FEATURES]].to_numpy()
            ),
            train_pdf,
        )
        < 0.02
    )


def test_each_ticker_gets_its_own_loadable_model(spark, small_dir, tmp_path):
    train_df = training.training_rows(read_table(spark, small_dir, "daily_bars")).drop(
        "volume"
    )
    train_df = train_df.unionByName(
        create_dataframe(
            spark,
            [*make_feature_rows("single", 1), *make_feature_rows("a/b c", 3)],
            COMPLETE_ROW_SCHEMA,
        )
    )
    labelled_df = train_per_ticker(train_df, f"{tmp_path}/all", "1d")
    by_ticker = dict(
        list(
            as_pandas(labelled_df)
            .merge(as_pandas(train_df), on=[*KEY, "close"])
            .groupby("ticker")
        )
    )
    assert sum(map(len, by_ticker.values())) == train_df.count()
    assert by_ticker.pop("single")[["anomaly_score", "anomaly"]].isna().all(axis=None)
    for ticker_pdf in by_ticker.values():
        assert (ticker_pdf.training_rows == len(ticker_pdf)).all()
        assert ticker_pdf.anomaly.tolist() == labels(ticker_pdf.anomaly_score)
        assert mean_reference_score_error(ticker_pdf.anomaly_score, ticker_pdf) < 0.03

    ticker = max(by_ticker, key=lambda name: len(by_ticker[name]))
    ticker_df = train_df.where(F.col("ticker") == ticker)
    expected = labelled_df.where(F.col("ticker") == ticker)
    prediction_cols = [*KEY, "anomaly_score", "anomaly"]
    assert_same_rows(
        load_ticker_model(spark, f"{tmp_path}/all", ticker).detect(ticker_df)[
            prediction_cols
        ],
        expected[prediction_cols],
        exact=True,
    )
    with configured(spark, TINY_LIMITS):
        assert_same_rows(
            train_per_ticker(ticker_df, f"{tmp_path}/alone", "1d"), expected, exact=True
        )
    with pytest.raises(ModelError, match="no model for 'single'"):
        load_ticker_model(spark, f"{tmp_path}/all", "single")


def test_trees_are_stored_one_per_row_and_score_history_larger_than_pool(
    spark, tmp_path
):
    settings = ForestSettings(n_trees=4)
    train_df = create_dataframe(
        spark,
        [
            *make_feature_rows("long", pool_size(4, 256) + 1),
            *make_feature_rows("short", 300),
        ],
        COMPLETE_ROW_SCHEMA,
    )
    labelled_df = train_per_ticker(train_df, str(tmp_path), "1d", settings).drop(
        "training_rows"
    )
    assert labelled_df.dropna().count() == train_df.count()
    assert_same_rows(
        detect_per_ticker(train_df, str(tmp_path)), labelled_df, exact=True
    )
    trees = spark.read.parquet(f"{tmp_path}/fitted/part=trees").collect()
    assert len(trees) == 8 and max(len(tree.node_no) for tree in trees) < 512


def test_holdout_month_does_not_leak_into_training(spark, small_dir, tmp_path):
    versions_df = read_table(spark, small_dir, "daily_bars")
    is_holdout = F.col("ts") > period_start(get_max_timestamp(versions_df), "1mo")
    perturbed_df = versions_df.withColumn(
        "close", F.col("close") * F.when(is_holdout, 3).otherwise(1)
    )
    perturbed_df.write.parquet(f"{tmp_path}/altered/daily_bars.parquet")
    scored_pdf = as_pandas(
        training.per_ticker_holdout(spark, small_dir, f"{tmp_path}/first")
    )
    training.per_ticker_holdout(spark, f"{tmp_path}/altered", f"{tmp_path}/second")
    assert_same_rows(
        *(
            spark.read.parquet(f"{tmp_path}/{run}/fitted/part=scores")
            for run in ("first", "second")
        )
    )

    train_pdf = as_pandas(training.training_rows(versions_df.where(~is_holdout)))
    for ticker, ticker_pdf in (
        scored_pdf.dropna()
        .merge(as_pandas(bar_features(versions_df)), on=[*KEY, "close"])
        .groupby("ticker")
    ):
        assert (
            mean_reference_score_error(
                ticker_pdf.anomaly_score,
                train_pdf[train_pdf.ticker == ticker],
                ticker_pdf,
            )
            < 0.03
        )


def test_holdout_rows_are_scored_by_matching_ticker_model(spark, small_dir, tmp_path):
    scored_df = training.per_ticker_holdout(spark, small_dir, str(tmp_path))
    holdout_pdf = run_sql(shared_sql.current_closes("daily_bars", "1 month"), small_dir)
    assert_same_rows(scored_df[[*KEY, "close"]], holdout_pdf[[*KEY, "close"]])
    ticker = as_pandas(scored_df).dropna().ticker.min()
    features_df = bar_features(read_table(spark, small_dir, "daily_bars")).join(
        scored_df[KEY], KEY
    )
    expected = (
        load_ticker_model(spark, str(tmp_path), ticker)
        .detect(features_df)
        .select(*scored_df.columns)
    )
    assert_same_rows(
        *(df.where(F.col("ticker") == ticker) for df in (scored_df, expected)),
        exact=True,
    )

    day = at("2025-04-01")
    edge_cases = [
        (ticker, day, 1e5, 1.0, 1e4, 9.0, 4.2),
        (ticker, day + DAY, None, 1.0, 0.0, 0.0, 0.0),
        *make_feature_rows("new", 1),
    ]
    predictions = records(
        detect_per_ticker(
            create_dataframe(spark, edge_cases, COMPLETE_ROW_SCHEMA), str(tmp_path)
        ),
        "ts",
    )
    assert [row["anomaly"] for row in predictions] == [None, -1, None]


def test_intraday_model_is_trained_on_minute_bars(spark, small_dir, tmp_path):
    labelled_df = training.train_intraday_model(spark, small_dir, str(tmp_path))
    expected = run_sql(
        shared_sql.complete_feature_rows(shared_sql.trade_bars("minute")), small_dir
    )
    assert_same_rows(labelled_df[KEY + FEATURES], expected[KEY + FEATURES])
    labelled_pdf = as_pandas(labelled_df)
    saved_model = load_model(spark, str(tmp_path))
    assert saved_model.bar_interval == "1m"
    assert (
        (labelled_pdf.anomaly == -1)
        == (labelled_pdf.anomaly_score < saved_model.score_offset)
    ).all()
    assert (labelled_pdf.anomaly == -1).sum() == pytest.approx(
        0.05 * len(labelled_pdf), abs=0.001 * len(labelled_pdf) + 1
    )
    assert mean_reference_score_error(labelled_pdf.anomaly_score, labelled_pdf) < 0.02


def test_backtest_scores_each_month_without_lookahead(spark, small_dir):
    backtest_df = training.walk_forward_detection(spark, small_dir)
    history_pdf = run_sql(
        shared_sql.complete_feature_rows(shared_sql.current_closes("daily_bars")),
        small_dir,
    )
    backtest_pdf = as_pandas(backtest_df).merge(history_pdf, on=[*KEY, "close"])
    first_month = (history_pdf.ts.max().to_period("M") - 5).start_time
    assert (
        len(backtest_pdf)
        == backtest_df.count()
        == (history_pdf.ts >= first_month).sum()
    )
    for month, month_pdf in backtest_pdf.groupby("month_start"):
        start = pd.Timestamp(month)
        train_pdf = history_pdf[
            (history_pdf.ts >= start - pd.DateOffset(years=2))
            & (history_pdf.ts < start)
        ]
        assert (month_pdf.ts.dt.to_period("M") == start.to_period("M")).all() and (
            month_pdf.training_rows == len(train_pdf)
        ).all()
        (offset,) = month_pdf.score_offset.unique()
        assert offset == pytest.approx(
            np.quantile(
                plain_forest.compute_reference_scores(train_pdf[FEATURES].to_numpy()),
                0.05,
            ),
            abs=0.025,
        )
        assert (month_pdf.is_anomaly == (month_pdf.anomaly_score < offset)).all()
        assert (
            mean_reference_score_error(month_pdf.anomaly_score, train_pdf, month_pdf)
            < 0.03
        )

    is_future = (
        F.col("ts")
        >= (first_month + pd.DateOffset(months=3, days=10))
        .tz_localize("UTC")
        .to_pydatetime()
    )
    perturbed_df = read_table(spark, small_dir, "daily_bars").withColumn(
        "close", F.col("close") * F.when(is_future, 3).otherwise(1)
    )
    assert_same_rows(
        training.run_walk_forward_backtest(perturbed_df).where(~is_future),
        backtest_df.where(~is_future),
        exact=True,
    )


def test_retrained_model_is_compared_with_saved_model(spark, trained, data_dir):
    hourly_scores_pdf = run_sql(shared_sql.SCORED_FIVE_DAYS, data_dir).dropna(
        subset="close"
    )
    comparison_pdf = as_pandas(training.retrain_and_compare(spark, data_dir)).merge(
        hourly_scores_pdf, on=KEY, how="outer"
    )
    assert comparison_pdf.saved_score.tolist() == pytest.approx(
        comparison_pdf.anomaly_score.tolist()
    )
    assert (comparison_pdf.saved_flag == comparison_pdf.is_anomaly).all()
    assert (
        comparison_pdf.new_offset == load_model(spark, trained[1]).score_offset
    ).all()
    assert (
        comparison_pdf.new_flag
        == (comparison_pdf.new_score < comparison_pdf.new_offset)
    ).all()
    assert (
        comparison_pdf.flag_changed
        == (comparison_pdf.new_flag != comparison_pdf.saved_flag)
    ).all()
    assert (
        mean_reference_score_error(
            comparison_pdf.new_score, as_pandas(trained[0]), comparison_pdf
        )
        < 0.02
    )


def test_flag_stability_aggregates_five_seeds_per_row(spark, trained, data_dir):
    baseline_pdf = as_pandas(trained[0])
    stability_pdf = as_pandas(training.flag_stability(spark, data_dir)).merge(
        baseline_pdf, on=[*KEY, "close"]
    )
    assert len(stability_pdf) == len(baseline_pdf)
    assert stability_pdf.votes.sum() == 5 * math.ceil(0.05 * (len(stability_pdf) - 1))
    assert (
        set(stability_pdf.votes) == set(range(6))
        and (stability_pdf.votes[stability_pdf.anomaly == -1] > 0).all()
    )
    assert stability_pdf.mean_score.between(
        stability_pdf.lowest_score, stability_pdf.highest_score, inclusive="neither"
    ).all()
    assert stability_pdf.anomaly_score.between(
        stability_pdf.lowest_score, stability_pdf.highest_score
    ).all()
    assert mean_reference_score_error(stability_pdf.mean_score, stability_pdf) < 0.02
