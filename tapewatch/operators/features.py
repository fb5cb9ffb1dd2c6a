"""The model's rolling features. Window frames are row-based and end at the current row.

=================  ==================================================================
rolling_avg_close  mean of the last 5 closes
volatility         sample standard deviation of the last 5 closes
pct_change         close divided by the previous non-null close, minus 1
volume_zscore      volume in sample standard deviations from the mean of the last 20
=================  ==================================================================

Training uses the ``strict`` rule so that it learns from complete frames only. Scoring uses the ``lenient``
rule so that every bar with a close gets a score.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapewatch.functions.numbers import relative_change
from tapewatch.operators.bars import clean_prices
from tapewatch.operators.series import SeriesSpec
from tapewatch.operators.trades import resample_trade_reports, resample, clean_trades
from tapewatch.schemas import FEATURE_COLUMNS
from tapewatch.sources.workspace import materialize

PRICE_FRAME = 5
VOLUME_FRAME = 20
WARMUP_ROWS = VOLUME_FRAME - 1
SPIKE_ZSCORE = 2

FeatureRule = Callable[[WindowSpec], dict[str, Column]]


def strict(window: WindowSpec) -> dict[str, Column]:
    """Null unless the whole frame has values. For the change, a missing close repeats the last known one."""
    price_window = trailing_window(window, PRICE_FRAME)
    volume_window = trailing_window(window, VOLUME_FRAME)
    has_all_prices = F.count("close").over(price_window) == PRICE_FRAME
    has_all_volumes = F.count("volume").over(volume_window) == VOLUME_FRAME
    prev_close = previous_non_null("close", window)
    return {
        "rolling_avg_close": F.when(has_all_prices, F.avg("close").over(price_window)),
        "volatility": F.when(has_all_prices, F.stddev_samp("close").over(price_window)),
        "pct_change": relative_change(F.coalesce("close", prev_close), prev_close),
        "volume_zscore": F.when(has_all_volumes, _zscore("volume", volume_window)),
    }


def lenient(
    window: WindowSpec, close: Column | str = "close", volume: Column | str = "volume"
) -> dict[str, Column]:
    """Build features that allow partial frames. Volatility, change and z-score default to 0 where undefined."""
    price_window = trailing_window(window, PRICE_FRAME)
    zero = F.lit(0.0)
    return {
        "rolling_avg_close": F.avg(close).over(price_window),
        "volatility": F.coalesce(F.stddev_samp(close).over(price_window), zero),
        "pct_change": F.coalesce(
            relative_change(close, previous_non_null(close, window)), zero
        ),
        "volume_zscore": F.coalesce(
            _zscore(volume, trailing_window(window, VOLUME_FRAME)), zero
        ),
    }


def trailing_window(window: WindowSpec, n_rows: int) -> WindowSpec:
    return window.rowsBetween(1 - n_rows, Window.currentRow)


def previous_non_null(column: Column | str, window: WindowSpec) -> Column:
    """Return the last non-null value before the current row."""
    return F.last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def with_features(
    df: DataFrame,
    rule: FeatureRule = lenient,
    series: SeriesSpec | None = None,
    version: str | None = None,
) -> DataFrame:
    """Add features computed from ``close`` and ``volume``, by default per ticker and ordered by ``ts``.

    If the input can contain duplicates, pass a ``version`` column; the row with the highest version is kept.
    """
    series = series or SeriesSpec.measure(df)
    return series.with_columns(
        df, rule, WARMUP_ROWS, [F.col("close").isNotNull()], version
    )


def select_close_versions(versions: DataFrame) -> DataFrame:
    """Select the feature input columns from a raw bar table, with cleaned close prices."""
    return clean_prices(
        versions.select("ticker", "ts", "close", "volume", "fetched_at")
    )


def bar_features(
    versions: DataFrame, rule: FeatureRule = lenient, series: SeriesSpec | None = None
) -> DataFrame:
    """Compute features from the latest version of each bar in a raw bar table."""
    return with_features(
        select_close_versions(versions), rule, series, version="fetched_at"
    ).drop("fetched_at")


def trade_bar_features(
    reports: DataFrame, step: timedelta, rule: FeatureRule = lenient
) -> DataFrame:
    """Resample trade reports into bars of length ``step`` and compute their features. Trades are shuffled once."""
    series = SeriesSpec.count(reports)
    columns = ("ticker", "ts", "close", "volume")
    if series.has_hot_key:
        # A hot key in the trades is rarely still hot after resampling, so measure skew again on the bars.
        return with_features(
            materialize(resample_trade_reports(reports, step).select(*columns)), rule
        )
    return with_features(
        resample(clean_trades(series.by_key(reports)), step).select(*columns),
        rule,
        series,
    )


def is_spike(zscore: Column) -> Column:
    """Check whether a z-score exceeds the spike threshold, rounding to ignore floating-point error at the boundary."""
    return F.round(zscore, 9) > SPIKE_ZSCORE


def is_complete() -> Column:
    """Check whether all of the model's feature columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURE_COLUMNS))


def _zscore(column: Column | str, window: WindowSpec) -> Column:
    column = F.col(column) if isinstance(column, str) else column
    return F.try_divide(
        column - F.avg(column).over(window), F.stddev_samp(column).over(window)
    )
