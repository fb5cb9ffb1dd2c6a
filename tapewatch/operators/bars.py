"""Filtering, cleaning, deduplication and resampling of price bars."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.numbers import finite
from tapewatch.functions.times import EPOCH, floor_time, from_micros, period_start
from tapewatch.operators.joins import lookup_join
from tapewatch.schemas import OHLCV_COLUMNS, PRICE_COLUMNS

Tickers = Collection[str] | DataFrame | None


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_col``, including its null values.

    Tied rows must be exact duplicates. Uses an aggregation instead of a window so that hot keys are
    partially aggregated before the shuffle.
    """
    latest_values = [
        F.max_by(name, version_col).alias(name)
        for name in df.columns
        if name not in (*keys, version_col)
    ]
    return (
        df.groupBy(*keys)
        .agg(F.max(version_col).alias(version_col), *latest_values)
        .select(*df.columns)
    )


def clean_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return bars.withColumns(
        {name: finite(F.col(name)) for name in PRICE_COLUMNS if name in bars.columns}
    )


def current_bars(versions: DataFrame) -> DataFrame:
    """Return the most recently fetched version of every bar, with cleaned prices."""
    return clean_prices(latest_per_key(versions, ("ticker", "ts"), "fetched_at"))


def get_latest_bars(versions: DataFrame) -> DataFrame:
    """Return the current version of each ticker's latest bar, with cleaned prices. Supports streaming input."""
    latest_bar = F.max_by(F.struct("ts", *OHLCV_COLUMNS), F.struct("ts", "fetched_at"))
    return clean_prices(
        versions.groupBy("ticker")
        .agg(latest_bar.alias("bar"))
        .select("ticker", "bar.*")
    )


def get_max_timestamp(df: DataFrame, column: str = "ts") -> datetime:
    """Return the maximum timestamp in a column, or the epoch if there are no rows."""
    max_micros = df.agg(F.unix_micros(F.max(column))).first()[0]
    return EPOCH if max_micros is None else from_micros(max_micros)


def filter_lookback(
    bars: DataFrame, period: str, as_of: datetime | None = None
) -> DataFrame:
    """Filter to the ``period`` ending at ``as_of``, which defaults to the latest timestamp across all tickers.

    The bounds are literals, which allows predicate pushdown. Apply this before filtering tickers so that
    they all share the same period.
    """
    as_of = as_of or get_max_timestamp(bars)
    return bars.filter(
        (F.col("ts") > period_start(as_of, period)) & (F.col("ts") <= as_of)
    )


def filter_tickers(df: DataFrame, tickers: Tickers) -> DataFrame:
    """Filter to the given tickers: a collection, a DataFrame with a ``ticker`` column, or None for all."""
    if tickers is None:
        return df
    if isinstance(tickers, DataFrame):
        return lookup_join(
            df, tickers.select("ticker").distinct(), ["ticker"], "left_semi"
        )
    return df.filter(
        F.col("ticker").isin([tickers] if isinstance(tickers, str) else list(tickers))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_intervals(
    bars: Mapping[str, DataFrame],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform`` to each bar table, tag it with its ``bar_interval`` and union the results."""
    return union_all(
        transform(df).select(F.lit(interval).alias("bar_interval"), "*")
        for interval, df in bars.items()
    )


def resample_bars(
    bars: DataFrame,
    step: timedelta,
    *extra_aggs: Column,
    offset: timedelta = timedelta(0)
) -> DataFrame:
    """Resample bars to a longer interval, ignoring nulls. ``extra_aggs`` are additional aggregate expressions."""
    bucketed_df = bars.withColumns(
        {"_start": F.col("ts"), "ts": floor_time("ts", step, offset)}
    )
    return bucketed_df.groupBy("ticker", "ts").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("_start"))).alias(
            "open"
        ),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("_start"))).alias(
            "close"
        ),
        F.sum("volume").alias("volume"),
        *extra_aggs,
    )


def bar_rejection_reason() -> Column:
    """Return the first rejection reason for a bar that would distort the features, or null for a valid bar."""
    high, low = F.col("high"), F.col("low")
    is_out_of_range = (F.greatest("open", "close") > high) | (
        F.least("open", "close") < low
    )
    return (
        F.when(F.col("close").isNull(), "no_close")
        .when(F.col("close") <= 0, "close_not_positive")
        .when(F.col("volume").isNull(), "no_volume")
        .when(F.col("volume") < 0, "negative_volume")
        .when((high < low) | is_out_of_range, "bad_range")
    )
