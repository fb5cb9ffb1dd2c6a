"""DuckDB SQL equivalents of the final results of ``windows``."""

from tapewatch.plans.shared_sql import QUOTES, deviation

STREAM_SLIDING_STATS = f"""
SELECT ticker, window_start, window_start + INTERVAL 5 MINUTE AS window_end, avg(close) AS rolling_avg_close,
    {deviation("close")} AS volatility, count(*) AS quotes
FROM (SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start FROM ({QUOTES}))
GROUP BY ticker, window_start"""

STREAM_WINDOW_STATS = f"SELECT * EXCLUDE (quotes) FROM ({STREAM_SLIDING_STATS}) WHERE minute(window_start) % 5 = 0"

STREAM_CLOSED_WINDOWS = f"""
SELECT * FROM ({STREAM_WINDOW_STATS})
WHERE window_end <= (SELECT max(event_time) - INTERVAL 2 MINUTE FROM ({QUOTES}))"""
