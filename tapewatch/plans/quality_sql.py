"""DuckDB reference queries for ``quality``."""

from tapewatch.plans.bars_sql import UNION_BAR_HISTORY
from tapewatch.plans.shared_sql import bar_versions, current_bars

VALIDATE_BARS = f"""
SELECT bar_interval, ticker, ts, close, volume,
    CASE WHEN close IS NULL THEN 'no_close' WHEN close <= 0 THEN 'close_not_positive'
        WHEN volume IS NULL THEN 'no_volume' WHEN volume < 0 THEN 'negative_volume'
        WHEN high < low OR open > high OR close > high OR open < low OR close < low THEN 'bad_range' END AS reason
FROM ({UNION_BAR_HISTORY}) WHERE reason IS NOT NULL"""

TICKER_COVERAGE = f"""
SELECT ticker, bool_or(listed IS NOT NULL) AS watched, count(*) FILTER (bar_interval = '1m') AS minute_count,
    count(*) FILTER (bar_interval = '1h') AS hourly_count, count(*) FILTER (bar_interval = '1d') AS daily_count,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM ({UNION_BAR_HISTORY})
    FULL JOIN (SELECT DISTINCT ticker, true AS listed FROM watchlist WHERE ticker IS NOT NULL) USING (ticker)
GROUP BY ticker"""

MISSING_TRADING_DAYS = f"""
WITH days AS (SELECT DISTINCT ticker, ts::DATE AS date FROM ({bar_versions("daily_bars")})),
steps AS (SELECT ticker, date AS last_seen, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_seen FROM days)
SELECT steps.*, count(*) AS missed_days
FROM steps JOIN (SELECT DISTINCT date FROM days) ON date > last_seen AND date < next_seen GROUP BY ALL"""

RECONCILE_HOURLY_DAILY = f"""
WITH hourly AS (
    SELECT ticker, ts::DATE AS date, count(*) AS hourly_count,
        last(close ORDER BY ts) FILTER (close IS NOT NULL) AS hourly_close, sum(volume)::BIGINT AS hourly_volume
    FROM ({current_bars("hourly_bars")}) GROUP BY ALL),
daily AS (
    SELECT ticker, ts::DATE AS date, last(close ORDER BY ts) AS daily_close, last(volume ORDER BY ts) AS daily_volume
    FROM ({current_bars("daily_bars")}) GROUP BY ALL)
SELECT *, hourly_close / nullif(daily_close, 0) AS close_ratio, hourly_volume / nullif(daily_volume, 0) AS volume_ratio
FROM hourly LEFT JOIN daily USING (ticker, date)"""
