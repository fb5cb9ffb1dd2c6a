"""DuckDB SQL equivalents of the ``bars`` jobs."""

from tapewatch.plans.shared_sql import (
    LAST_BATCH_CUTOFF,
    QUOTES,
    bar_versions,
    current_bars,
    trade_bars,
)

RESAMPLE_TICKS = f"""
SELECT '1m' AS bar_interval, * FROM ({trade_bars("minute")})
UNION ALL SELECT '1h', * FROM ({trade_bars("hour")})
UNION ALL SELECT '1d', * FROM ({trade_bars("day")})"""

ROLLUP_MINUTE_BARS = f"""
SELECT ticker, start AS ts, first(open ORDER BY b.ts) FILTER (open IS NOT NULL) AS open, max(high) AS high,
    min(low) AS low, last(close ORDER BY b.ts) FILTER (close IS NOT NULL) AS close, sum(volume)::BIGINT AS volume,
    count(*) AS minute_count
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, ts, INTERVAL 30 MINUTE) AS start FROM ({current_bars("minute_bars")})) b
GROUP BY ticker, start"""

QUOTES_TO_MINUTE_BARS = f"""
SELECT ticker, date_trunc('minute', event_time) AS ts, open, high, low, close, volume,
    count(*) OVER (PARTITION BY ticker, ts) AS quotes
FROM ({QUOTES}) WHERE close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY event_time DESC, message_id DESC) = 1"""

WATCHLIST_BAR_HISTORY = f"""
SELECT ticker, ts, ts::DATE AS date, close, volume FROM ({current_bars("daily_bars", "6 months")})
WHERE ticker IN (SELECT ticker FROM watchlist)"""

UNION_BAR_HISTORY = f"""
SELECT bar_interval, ticker, ts, ts::DATE AS date, open, high, low, close, volume FROM (
    SELECT '1m' AS bar_interval, * FROM ({current_bars("minute_bars")})
    UNION ALL SELECT '1h', * FROM ({current_bars("hourly_bars")})
    UNION ALL SELECT '1d', * FROM ({current_bars("daily_bars")}))"""

DAILY_BARS_UPSERT = f"""
SELECT * EXCLUDE (first_fetch),
    CASE WHEN first_fetch > {LAST_BATCH_CUTOFF} THEN 'inserted' WHEN fetched_at > {LAST_BATCH_CUTOFF} THEN 'updated'
        ELSE 'kept' END AS outcome
FROM ({current_bars("daily_bars")})
    JOIN (SELECT ticker, ts, min(fetched_at) AS first_fetch FROM ({bar_versions("daily_bars")}) GROUP BY ALL)
    USING (ticker, ts)"""
