"""DuckDB reference queries for ``hourly``."""

from tapewatch.plans.shared_sql import (
    SCORED_FIVE_DAYS,
    current_closes,
    lenient_features,
    scored,
    utc,
)

_DATETIME = "strftime(ts, '%Y-%m-%d %H:%M:%S+00:00') AS datetime"

HOURLY_FETCH_RECORDS = f"SELECT {_DATETIME}, close, volume, ticker FROM ({current_closes('hourly_bars', '5 days')})"

HOURLY_DETECT_ANOMALIES = SCORED_FIVE_DAYS

REPORT_WITHOUT_RUN_TIME = f"""
WITH bars AS MATERIALIZED ({SCORED_FIVE_DAYS})
SELECT * FROM (
    SELECT count(*) AS total_data_points, count(*) FILTER (is_anomaly) AS anomalies_detected,
        round_even(10000 * anomalies_detected / nullif(total_data_points, 0), 0) / 100 AS anomaly_rate
    FROM bars)
LEFT JOIN (SELECT ticker, {_DATETIME}, close, anomaly_score FROM bars WHERE is_anomaly) ON true"""

_ALL_RUN_BARS = f"""
SELECT * FROM (SELECT DISTINCT date_trunc('hour', {utc("ts")}) + INTERVAL 1 HOUR AS run_ts FROM hourly_bars)
JOIN ({current_closes("hourly_bars")}) ON ts < run_ts AND ts > run_ts - INTERVAL 5 DAY"""

HOURLY_RUN_HISTORY = f"""
SELECT run_ts, count(*) AS total_data_points, count(*) FILTER (is_anomaly) AS anomalies_detected,
    count(DISTINCT ticker) FILTER (is_anomaly) AS tickers_flagged,
    anomalies_detected / total_data_points * 100 AS anomaly_rate
FROM ({scored(lenient_features(_ALL_RUN_BARS, key="run_ts, ticker"))}) GROUP BY run_ts"""

_TWO_RUN_BARS = f"""
SELECT * FROM (SELECT unnest([{utc("max(ts)")} - INTERVAL 3 DAY, {utc("max(ts)")}]) AS as_of FROM hourly_bars)
JOIN ({current_closes("hourly_bars")}) ON ts <= as_of AND ts > as_of - INTERVAL 5 DAY"""

HOURLY_RESULTS_UPSERT = f"""
SELECT ticker, ts, as_of, close, anomaly_score, is_anomaly,
    min(as_of) FILTER (is_anomaly) OVER (PARTITION BY ticker, ts) AS alerted_as_of
FROM ({scored(lenient_features(_TWO_RUN_BARS, key="as_of, ticker"))})
QUALIFY as_of = max(as_of) OVER (PARTITION BY ticker, ts)"""
