import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapewatch import schemas
from tapewatch.functions.times import DAY
from tapewatch.operators.features import (
    bar_features,
    is_complete,
    lenient,
    strict,
    with_features,
)
from tapewatch.operators.series import MAX_SEGMENTS, SegmentBoundaries, SeriesSpec
from tapewatch.sources.workspace import materialize
from tests.support import (
    TINY_LIMITS,
    assert_same_rows,
    at,
    bar,
    configured,
    create_dataframe,
    records,
)

START = at("2024-01-01")
ROWS = "ticker STRING, ts BIGINT, close DOUBLE, volume BIGINT"


def make_daily_bars(ticker: str, closes: list, volumes: list) -> list[tuple]:
    return [
        bar(ticker, START + day * DAY, close, volume)
        for day, (close, volume) in enumerate(zip(closes, volumes))
    ]


def make_edge_case_series() -> list[tuple]:
    """One long series with holes, flat stretches, zeros and a very long run of missing closes, and short ones."""
    rng, rows = np.random.default_rng(5), []
    for ticker, length in {"LONG": 900, "long": 30, "": 19, "ONE": 1}.items():
        for ts in range(length):
            close = rng.integers(0, 40) / 4
            volume = int(rng.integers(-1, 1000))
            if 100 <= ts < 140:
                close, volume = 2.5, 0
            close = None if rng.random() < 0.05 or 300 <= ts < 500 else close
            rows.append((ticker, ts, close, None if rng.random() < 0.02 else volume))
    return [rows[position] for position in rng.permutation(len(rows))]


def compute_reference_features(rows: list[tuple], rule) -> pd.DataFrame:
    """Compute the expected features by evaluating each window frame independently."""
    expected = []
    for ticker in {row[0] for row in rows}:
        series, previous_close = (
            sorted((row for row in rows if row[0] == ticker), key=lambda row: row[1]),
            None,
        )
        for position, (_, ts, close, volume) in enumerate(series):
            closes = [
                row[2]
                for row in series[max(0, position - 4) : position + 1]
                if row[2] is not None
            ]
            volumes = [
                row[3]
                for row in series[max(0, position - 19) : position + 1]
                if row[3] is not None
            ]
            mean = np.mean(closes) if closes else None
            stddev = np.std(closes, ddof=1) if len(set(closes)) > 1 else 0.0
            has_zscore = volume is not None and len(set(volumes)) > 1
            zscore = (
                (volume - np.mean(volumes)) / np.std(volumes, ddof=1)
                if has_zscore
                else None
            )
            filled_close = previous_close if close is None else close
            change = filled_close / previous_close - 1 if previous_close else None
            if rule is strict:
                price_features = (mean, stddev) if len(closes) == 5 else (None, None)
                features = (
                    *price_features,
                    change,
                    zscore if len(volumes) == 20 else None,
                )
            else:
                features = (mean, stddev, change or 0.0, zscore or 0.0)
            expected.append((ticker, ts, close, volume, *features))
            previous_close = filled_close
    columns = ["ticker", "ts", "close", "volume", *schemas.ROLLING_FEATURE_COLUMNS]
    return pd.DataFrame(expected, columns=columns).astype({"volume": "Int64"})


def test_lenient_features_match_worked_example(spark):
    bars = make_daily_bars(
        "A",
        [100.0, 102.0, 101.0, 105.0, 107.0, 80.0],
        [1000, 1000, 1300, 900, 1100, 5000],
    )
    rows = records(
        bar_features(create_dataframe(spark, bars, schemas.BAR_SCHEMA)), "ts"
    )
    assert [
        [round(row[name], 6) for name in schemas.ROLLING_FEATURE_COLUMNS]
        for row in rows
    ] == [
        [100.0, 0.0, 0.0, 0.0],
        [101.0, 1.414214, 0.02, 0.0],
        [101.0, 1.0, -0.009804, 1.154701],
        [102.0, 2.160247, 0.039604, -0.866025],
        [103.0, 2.915476, 0.019048, 0.263752],
        [99.0, 10.885771, -0.252336, 2.034022],
    ]


def test_is_complete_selects_valid_training_rows(spark):
    closes = [10.0 + day for day in range(30)]
    volumes = list(range(30))
    bars = [
        *make_daily_bars("19 bars", closes[:19], volumes),
        *make_daily_bars("20 bars", closes[:20], volumes),
        *make_daily_bars("flat volume", closes, [7] * 30),
        *make_daily_bars("flat close", [5.0] * 30, volumes),
        *make_daily_bars("zero close", [*closes[:22], 0.0, *closes[23:]], volumes),
        *make_daily_bars(
            "missing close", [*closes[:22], math.nan, *closes[23:]], volumes
        ),
    ]
    complete_counts_df = (
        bar_features(create_dataframe(spark, bars, schemas.BAR_SCHEMA), strict)
        .where(is_complete())
        .groupBy("ticker")
        .count()
    )
    assert dict(complete_counts_df.collect()) == {
        "20 bars": 1,
        "flat close": 11,
        "zero close": 10,
        "missing close": 6,
    }


def test_deduplication_keeps_latest_version_even_with_nulls(spark):
    versions = [
        bar("A", START, 1.0, 10),
        bar("A", START, None, None, fetch=2),
        bar("A", START, 3.0, 30, fetch=1),
    ] * 2
    (row,) = records(
        bar_features(create_dataframe(spark, versions, schemas.BAR_SCHEMA))
    )
    assert (
        row["close"],
        row["volume"],
        row["rolling_avg_close"],
        row["volatility"],
    ) == (None, None, None, 0.0)


@pytest.mark.parametrize("rule", [strict, lenient])
def test_features_match_reference(spark, either_plan, rule):
    df = create_dataframe(spark, make_edge_case_series(), ROWS)
    series = SeriesSpec.measure(df)
    assert series.is_split == (either_plan == "spread")
    assert_same_rows(
        with_features(df, rule, series),
        compute_reference_features(make_edge_case_series(), rule),
    )


@pytest.mark.parametrize(
    "starts",
    [
        {"LONG": [50, 120, 305, 600]},
        {"LONG": [50, 120, 420, 600]},
        {
            "LONG": [-5, 0, 1, 2, 3, 10, 25, 310, 311, 350, 420, 499, 500, 899, 2000],
            "ONE": [0],
            "ABSENT": [4],
        },
    ],
    ids=["enough near every cut", "no close near one cut", "empty and short segments"],
)
def test_features_are_independent_of_segment_boundaries(spark, starts):
    """Each row also has a stale version with a close, which must not leak into later segments or lookback windows."""
    versions = [
        version
        for row in make_edge_case_series()
        for version in ((*row, 2), (*row[:2], 77.0, 7, 1), (*row, 2))
    ]
    df = create_dataframe(spark, versions, f"{ROWS}, version INT")
    boundaries = [
        (ticker, [{"start": {"ts": ts}, "near": {"ts": ts - 30}} for ts in start_times])
        for ticker, start_times in starts.items()
    ]
    boundaries_df = create_dataframe(
        spark,
        boundaries,
        "ticker STRING, _cuts ARRAY<STRUCT<start STRUCT<ts BIGINT>, near STRUCT<ts BIGINT>>>",
    )
    unsplit_spec = SeriesSpec.measure(df)
    split_spec = replace(
        unsplit_spec,
        cuts=SegmentBoundaries(
            boundaries_df,
            ("ticker",),
            sum(map(len, starts.values())),
            len(starts["LONG"]),
        ),
    )
    actual = with_features(df, lenient, split_spec, "version")
    assert_same_rows(
        actual, with_features(df, lenient, unsplit_spec, "version"), exact=True
    )
    assert_same_rows(
        actual.drop("version"),
        compute_reference_features(make_edge_case_series(), lenient),
    )


def test_hot_key_is_split_even_with_identical_timestamps(spark):
    ticker = F.when(F.col("id") % 3 == 0, "HOT").otherwise(
        (F.col("id") % 200).cast("string")
    )
    df = spark.range(30_000).select(ticker.alias("ticker"), F.lit(0).alias("ts"), "id")
    with configured(spark, TINY_LIMITS):
        series = SeriesSpec.measure(df, order=("ts", "id"))
    numbered_df = series.with_columns(
        df, lambda window: {"place": F.row_number().over(window)}, lookback=19
    )
    count, max_window_size = numbered_df.agg(F.count("*"), F.max("place")).first()
    assert (series.longest, count) == (10_000, 30_000)
    assert max_window_size < 2_000
    assert [row.ticker for row in series.cuts.table.collect()] == ["HOT"]
    assert not series.many_versions


def test_segment_lookup_plans_and_runs_with_max_segments(spark):
    start_times = F.sequence(F.lit(900 - 100 * MAX_SEGMENTS), F.lit(800), F.lit(100))
    starts = F.transform(start_times, lambda ts: F.struct(ts.cast("long").alias("ts")))
    boundaries = F.transform(
        starts, lambda start: F.struct(start.alias("start"), start.alias("near"))
    )
    boundaries_df = materialize(
        spark.range(1).select(F.lit("LONG").alias("ticker"), boundaries.alias("_cuts"))
    )
    series = SeriesSpec(
        cuts=SegmentBoundaries(boundaries_df, ("ticker",), MAX_SEGMENTS, MAX_SEGMENTS)
    )
    assert_same_rows(
        with_features(
            create_dataframe(spark, make_edge_case_series(), ROWS), lenient, series
        ),
        compute_reference_features(make_edge_case_series(), lenient),
    )


def test_detects_heavily_duplicated_row(spark):
    df = spark.range(3000).select(
        F.lit("A").alias("ticker"), F.greatest("id", F.lit(1000)).alias("ts")
    )
    with configured(spark, TINY_LIMITS):
        assert SeriesSpec.measure(df).many_versions


def test_running_totals_carry_across_segments(spark, either_plan):
    df = create_dataframe(spark, make_edge_case_series(), ROWS)
    cumulative_window = Window.partitionBy("ticker").orderBy("ts")
    expected = df.withColumns(
        {
            "close": F.max("close").over(cumulative_window),
            "volume": F.sum("volume").over(cumulative_window),
        }
    )
    assert_same_rows(
        SeriesSpec.measure(df).running(df, {"close": F.max, "volume": F.sum}),
        expected,
        exact=True,
    )
