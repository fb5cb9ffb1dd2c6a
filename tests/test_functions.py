import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapewatch.functions import numbers, text, times
from tests.support import at, evaluate_expression, create_dataframe


def test_parse_time_accepts_only_valid_iso_timestamps(spark):
    # Synthetic timestamps, most of them deliberately malformed.
    cases = {
        "2024-01-02T10:00:00": at("2024-01-02T10:00:00"),
        "2024-01-02T10:00:00.5": at("2024-01-02T10:00:00.500"),
        "2024-01-02T10:00:00.123456Z": at("2024-01-02T10:00:00.123456"),
        "2024-01-02 09:30:00-05:00": at("2024-01-02T14:30:00"),
        "2024-01-02T00:10:00.25+05:30": at("2024-01-01T18:40:00.250"),
        "2024-01-02T23:00:00+23:00": at("2024-01-02T00:00:00"),
        "2025-03-09T02:30:00": at("2025-03-09T02:30:00"),
        "2024-02-29 00:00:00": at("2024-02-29"),
        "2023-02-29 00:00:00": None,
        "2024-01-02T24:00:00": None,
        "2024-01-02T10:00:60": None,
        "2024-01-02T10:00:00.1234567": None,
        "2024-01-02T10:00:00+0530": None,
        "2024-01-02T10:00:00+05:60": None,
        "2024-01-02T10:00:00\n": None,
        " 2024-01-02T10:00:00": None,
        "0000-01-02T10:00:00": None,
        "2024-01-02": None,
        "bad": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, list(cases), "STRING", times.parse_time) == list(
        cases.values()
    )


def test_dates_time_buckets_and_formatting_use_utc(spark):
    # The second timestamp's wall-clock time falls in a DST gap in the session time zone.
    timestamps = [
        at("2025-03-14T00:10:59.5"),
        at("2025-03-09T02:30:00"),
        at("1969-12-31T23:59:59.999999"),
    ]
    assert evaluate_expression(spark, timestamps, "TIMESTAMP", times.utc_date) == [
        ts.date() for ts in timestamps
    ]
    assert evaluate_expression(spark, timestamps, "TIMESTAMP", times.iso_text) == [
        f"{ts:%Y-%m-%dT%H:%M:%S.%f}" for ts in timestamps
    ]
    assert evaluate_expression(
        spark, [*timestamps, None], "TIMESTAMP", times.offset_text
    ) == [
        *(f"{ts:%Y-%m-%d %H:%M:%S}+00:00" for ts in timestamps),
        None,
    ]
    bucket_starts = evaluate_expression(
        spark,
        timestamps,
        "TIMESTAMP",
        lambda ts: times.floor_time(ts, times.HOUR, 30 * times.MINUTE),
    )
    assert bucket_starts == [
        at("2025-03-13T23:30"),
        at("2025-03-09T02:30"),
        at("1969-12-31T23:30"),
    ]


@pytest.mark.parametrize(
    ("as_of", "period", "start"),
    [
        ("2025-03-14T04:00", "5d", "2025-03-09T04:00"),
        ("2025-03-31T04:00", "1mo", "2025-02-28T04:00"),
        ("2025-03-31T04:00", "6mo", "2024-09-30T04:00"),
        ("2024-02-29T05:00", "2y", "2022-02-28T05:00"),
    ],
)
def test_period_start_uses_calendar_arithmetic(as_of, period, start):
    assert times.period_start(at(as_of), period) == at(start)


def test_rejects_unknown_period():
    with pytest.raises(ValueError, match="Unknown period"):
        times.period_start(at("2025-01-01"), "7w")


def test_fixed_point_formatting_rounds_exact_binary_value(spark):
    rng = np.random.default_rng(1)
    values = [
        2.675,
        0.125,
        0.375,
        0.005,
        -0.001,
        0.0,
        1234567.5,
        *(rng.integers(-(10**7), 10**7, 3000) / 1000),
    ]
    assert evaluate_expression(spark, values, "DOUBLE", text.money) == [
        f"${value:.2f}" for value in values
    ]
    assert evaluate_expression(
        spark, [6.25, None], "DOUBLE", lambda value: text.format_percent(value, 1)
    ) == ["6.2%", None]


def test_plain_decimal_returns_shortest_round_trip_string(spark):
    rng = np.random.default_rng(2)
    magnitudes = 10.0 ** rng.uniform(-12, 15, 4000)
    prices = [round(magnitude, 4) for magnitude in magnitudes.tolist()]
    values = [
        12.0,
        0.0007,
        -0.00001,
        0.0,
        1e7,
        2e23,
        1e23,
        2.0**-24,
        5e-324,
        *prices,
        *magnitudes.tolist(),
    ]
    decimal_strings = (format(Decimal(repr(value)), "f") for value in values)
    expected = [
        digits if "." in digits else f"{digits}.0" for digits in decimal_strings
    ]
    assert evaluate_expression(
        spark, [*values, None], "DOUBLE", text.plain_decimal
    ) == [*expected, None]


def test_non_finite_values_become_null(spark):
    values = [1.5, 0.0, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, values, "DOUBLE", numbers.finite) == [
        1.5,
        0.0,
        None,
        None,
        None,
        None,
    ]


def test_stddev_of_constant_values_is_exactly_zero_across_partitions(spark):
    df = create_dataframe(
        spark,
        [("same", 0.1)] * 37 + [("single", 0.1), ("none", None)],
        "kind STRING, value DOUBLE",
    )
    stddev_df = (
        df.repartition(7).groupBy("kind").agg(numbers.sample_stddev(F.col("value")))
    )
    assert dict(stddev_df.collect()) == {"same": 0.0, "single": None, "none": None}
