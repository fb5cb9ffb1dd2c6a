import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tapewatch import schemas
from tapewatch.functions.times import DAY, HOUR, MINUTE, in_time_buckets
from tapewatch.operators.bars import (
    bar_rejection_reason,
    filter_tickers,
    filter_lookback,
)
from tapewatch.operators.joins import lookup_join
from tapewatch.operators.quantiles import group_quantiles, quantile
from tapewatch.operators.trades import resample, with_trade_summary, clean_trades
from tapewatch.sources.vendor import normalize_bars, read_vendor_csv
from tests.support import assert_same_rows, at, bar, create_dataframe, records

RNG = np.random.default_rng(11)
SAMPLES = {
    "normal": RNG.normal(size=3001).tolist(),
    "far outlier": [*RNG.normal(size=500).tolist(), 1e300, -1e12],
    "ties": [0.0] * 900 + RNG.integers(-3, 4, 300).astype(float).tolist(),
    "two values": [1.0] * 50 + [2.0] * 50,
    "constant": [4.5] * 100,
    "few": [-0.7, -0.5, -0.45, -0.42, -0.4],
    "one": [3.0],
}


@pytest.mark.parametrize("q", [0.05, 0.5, 1.0])
def test_group_quantiles_are_exact(spark, either_plan, q):
    rows = [
        (name, value) for name, sample in SAMPLES.items() for value in [*sample, None]
    ]
    df = create_dataframe(spark, [*rows, ("none", None)], "name STRING, value DOUBLE")
    actual = dict(group_quantiles(df, ["name"], "value", q, "quantile").collect())
    assert actual == pytest.approx(
        {name: np.quantile(sample, q) for name, sample in SAMPLES.items()}, rel=1e-12
    )


@pytest.mark.parametrize("name", ["normal", "far outlier", "two values", "one"])
def test_global_quantile_is_exact(spark, either_plan, name):
    df = create_dataframe(
        spark, [(value,) for value in [*SAMPLES[name], None]], "value DOUBLE"
    )
    assert quantile(df, "value", 0.5) == pytest.approx(
        np.quantile(SAMPLES[name], 0.5), rel=1e-12
    )


def test_quantile_handles_all_null_input_and_infinities(spark, either_plan):
    assert (
        quantile(create_dataframe(spark, [(None,)], "value DOUBLE"), "value", 0.05)
        is None
    )
    values = [-math.inf, *map(float, range(99)), math.inf]
    assert (
        quantile(
            create_dataframe(spark, [(value,) for value in values], "value DOUBLE"),
            "value",
            0.5,
        )
        == 49
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_plan, how):
    keys = ["hot"] * 300 + [f"cold {i % 40}" for i in range(200)] + [None] * 150
    skewed_df = create_dataframe(
        spark, [(key, i) for i, key in enumerate(keys)], "key STRING, number INT"
    )
    lookup_df = create_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("cold 3", 3), ("unused", 4), (None, 5)],
        "key STRING, found INT",
    )
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, ["key"], how),
    )


def test_lookback_excludes_its_start_and_includes_its_end(spark):
    end = at("2025-03-14T19:30")
    bars = create_dataframe(
        spark,
        [bar("A", end - days * DAY, 1.0, days) for days in range(8)],
        schemas.BAR_SCHEMA,
    )
    assert sorted(row.volume for row in filter_lookback(bars, "5d").collect()) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert sorted(
        row.volume for row in filter_lookback(bars, "1d", as_of=end - 2 * DAY).collect()
    ) == [2]


def test_ticker_filter_requires_exact_match(spark):
    bars = create_dataframe(
        spark, [(ticker,) for ticker in ("A", "a", " A", "AB")], "ticker STRING"
    )
    watchlist = create_dataframe(
        spark, [("A",), ("A",), (None,), ("Z",)], "ticker STRING"
    )
    for tickers in (["A"], "A", watchlist):
        assert [row.ticker for row in filter_tickers(bars, tickers).collect()] == ["A"]


def test_resample_selects_open_and_close_by_timestamp_then_trade_id(spark):
    start = at("2025-03-10T13:30")
    trades = [
        (9, "A", start, 10.0, 1),
        (8, "A", start, 11.0, None),
        (1, "A", start + MINUTE / 2, 0.0, 4),
        (1, "A", start + MINUTE / 2, 0.0, 4),
        (2, "A", start + MINUTE / 2, 12.0, 8),
        (3, "A", start + MINUTE / 2, math.nan, 16),
        (4, "A", start + MINUTE, 13.0, None),
    ]
    bars = records(
        resample(
            clean_trades(create_dataframe(spark, trades, schemas.TRADE_SCHEMA)), MINUTE
        ),
        "ts",
    )
    assert [tuple(row.values()) for row in bars] == [
        ("A", start, 11.0, 12.0, 0.0, 12.0, 13, 4),
        ("A", start + MINUTE, 13.0, 13.0, 13.0, 13.0, 0, 1),
    ]


def test_bar_rejection_reason_is_first_failed_check(spark):
    cases = {
        (1.0, 2.0, 1.0, None, None): "no_close",
        (1.0, 2.0, 1.0, 0.0, None): "close_not_positive",
        (1.0, 1.0, 2.0, 1.5, None): "no_volume",
        (1.0, 2.0, 1.0, 1.5, -1): "negative_volume",
        (None, 1.0, 2.0, 1.5, 1): "bad_range",
        (3.0, 2.0, None, 1.5, 1): "bad_range",
        (None, None, None, 1.5, 0): None,
    }
    actual = (
        create_dataframe(spark, list(cases), schemas.OHLCV_FIELDS)
        .withColumn("reason", bar_rejection_reason())
        .collect()
    )
    assert {tuple(row)[:-1]: row.reason for row in actual} == cases


@pytest.mark.parametrize("minutes", [[], [5], [9, 3, 4, 700], range(0, 900, 3)])
def test_time_bucket_filter_matches_requested_buckets_or_bounded_superset(
    spark, minutes
):
    df = spark.range(1000).selectExpr("id", "timestamp(60 * id + 59) AS ts")
    matched = {
        row.id
        for row in df.filter(
            in_time_buckets("ts", [60_000_000 * minute for minute in minutes], MINUTE)
        ).collect()
    }
    assert (
        matched == set(minutes)
        or len(minutes) > 100
        and set(minutes) < matched < set(range(max(minutes) + 1))
    )


def test_vendor_csv_is_normalized_to_bar_schema(spark, tmp_path):
    # Synthetic vendor export.
    export = "Date,Close,Volume,Dividends\n2025-01-10 09:30:00-05:00,1.5,12.9,0\n2025-01-13,,7,0\n"
    (tmp_path / "export.csv").write_text(export)
    bars = read_vendor_csv(spark, str(tmp_path), ticker="A")
    assert bars.dtypes == create_dataframe(spark, [], schemas.BAR_SCHEMA).dtypes
    assert [
        (row["ticker"], row["ts"], row["open"], row["close"], row["volume"])
        for row in records(bars, "ts")
    ] == [
        ("A", at("2025-01-10T14:30"), None, 1.5, 12),
        ("A", at("2025-01-13"), None, None, 7),
    ]


def test_invalid_exports_raise_errors(spark):
    export = create_dataframe(
        spark, [("2025-01-13", "n/a", "7")], "Date STRING, Close STRING, Volume STRING"
    )
    with pytest.raises(ValueError, match="ticker"):
        normalize_bars(export)
    with pytest.raises(PySparkException, match="Unreadable close: n/a"):
        normalize_bars(export, "A").collect()


def test_trade_summary_for_overlapping_bars_matches_range_join(spark, either_plan):
    rng = np.random.default_rng(12)
    start = at("2025-03-10T13:00")
    bars = create_dataframe(
        spark,
        [("A", start + minute * MINUTE) for minute in range(0, 200, 3)],
        "ticker STRING, ts TIMESTAMP",
    )
    trades = [
        (
            n,
            "A",
            start + int(rng.integers(240)) * MINUTE,
            rng.random(),
            int(rng.integers(9)),
        )
        for n in range(900)
    ]
    expected = []
    for row in records(bars, "ts"):
        bar_trades = [
            trade for trade in trades if row["ts"] <= trade[2] < row["ts"] + HOUR
        ]
        prices = [trade[3] for trade in bar_trades]
        largest_trade = min(bar_trades, key=lambda trade: (-trade[4], trade[0]))
        expected.append(
            (
                *row.values(),
                len(bar_trades),
                sum(trade[4] for trade in bar_trades),
                min(prices),
                max(prices),
                largest_trade[0],
            )
        )
    actual = with_trade_summary(
        bars, create_dataframe(spark, trades + trades[:50], schemas.TRADE_SCHEMA), HOUR
    )
    assert [tuple(row.values()) for row in records(actual, "ts")] == expected
