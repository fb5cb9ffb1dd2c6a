"""DuckDB SQL equivalents of the ``feed`` queries, excluding the approximate ones."""

from tapewatch.plans.shared_sql import (
    DISTINCT_QUOTES,
    MESSAGES,
    QUOTES,
    current_closes,
    deviation,
)

DECODE_QUOTES = f"SELECT * EXCLUDE (arrived_at) FROM ({QUOTES})"

_TIMED_QUOTES = f"""
SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    max(event_time) OVER (
        ORDER BY date_trunc('minute', arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ) AS progress
FROM ({QUOTES})"""

WINDOW_STATS_AFTER_LATE_DROP = f"""
SELECT ticker, window_start, count(*) FILTER (NOT late) AS kept, count(*) FILTER (late) AS dropped,
    avg(live) AS live_avg_close, {deviation("live")} AS live_volatility,
    avg(close) AS full_avg_close, {deviation("close")} AS full_volatility
FROM (
    SELECT *, coalesce(window_start + INTERVAL 5 MINUTE <= progress - INTERVAL 2 MINUTE, false) AS late,
        if(late, NULL, close) AS live
    FROM ({_TIMED_QUOTES}))
GROUP BY ticker, window_start"""

WATERMARK_LOSS_SWEEP = f"""
WITH timed AS MATERIALIZED ({_TIMED_QUOTES})
SELECT *, 100 * dropped / nullif(quotes, 0) AS dropped_percent FROM (
    SELECT delay_minutes, (SELECT count(*) FROM timed) AS quotes, count(ticker) AS dropped,
        count(DISTINCT (ticker, window_start)) FILTER (ticker IS NOT NULL) AS windows_affected
    FROM (SELECT unnest([0, 1, 2, 5, 10, 30]) AS delay_minutes)
        LEFT JOIN timed ON window_start + INTERVAL 5 MINUTE <= progress - to_minutes(delay_minutes)
    GROUP BY delay_minutes)"""

QUOTE_FEED_HEALTH = f"""
SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS messages,
    count(*) FILTER (reason = 'unreadable') AS unreadable, count(*) FILTER (reason = 'no_ticker') AS no_ticker,
    count(*) FILTER (reason = 'bad_time') AS bad_time, count(*) FILTER (reason IS NULL) AS valid,
    count(*) FILTER (reason IS NULL AND close IS NULL) AS no_close,
    count(*) FILTER (reason IS NULL AND sending > 1) AS resent
FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY arrived_at, message_id) AS sending FROM ({MESSAGES}))
GROUP BY hour_start"""

STALE_QUOTE_RUNS = f"""
SELECT ticker, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS quotes, close, volume
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY event_time)
        - row_number() OVER (PARTITION BY ticker, open, high, low, close, volume ORDER BY event_time) AS run
    FROM ({DISTINCT_QUOTES}))
GROUP BY ticker, open, high, low, close, volume, run HAVING count(*) > 1"""

QUOTE_FEED_GAPS = f"""
SELECT ticker, lag(event_time) OVER (PARTITION BY ticker, event_time::DATE ORDER BY event_time) AS gap_start,
    event_time AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM ({DISTINCT_QUOTES}) QUALIFY gap_seconds > 120"""

QUOTE_CHANGE_SINCE_CLOSE = f"""
SELECT message_id, quote.ticker, event_time, quote.close, bar.ts AS previous_ts, bar.close AS previous_close,
    (quote.close / nullif(bar.close, 0) - 1) * 100 AS change_percent
FROM ({QUOTES}) quote ASOF LEFT JOIN (SELECT * FROM ({current_closes("daily_bars")}) WHERE close IS NOT NULL) bar
    ON quote.ticker = bar.ticker AND event_time::DATE::TIMESTAMP > bar.ts"""
