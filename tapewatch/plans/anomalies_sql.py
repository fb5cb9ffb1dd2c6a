"""DuckDB SQL equivalents of the ``anomalies`` jobs."""

from tapewatch.plans.shared_sql import (
    ANOMALY_COUNTS,
    SCORED_FIVE_DAYS,
    SCORED_HISTORY,
    TRADES,
    deviation,
    lenient_features,
    scored,
    trade_bars,
)

SCORE_DAILY_HISTORY = SCORED_HISTORY

TOP_ANOMALIES_PER_TICKER = f"""
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY round(anomaly_score, 9), ts)::INT AS place, ts, close,
    pct_change, volume_zscore, anomaly_score
FROM ({SCORED_HISTORY}) WHERE is_anomaly QUALIFY place <= 10"""

ANOMALY_EPISODES = f"""
SELECT ticker, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS bars, min(anomaly_score) AS lowest_score,
    last(close ORDER BY ts) / nullif(first(previous ORDER BY ts), 0) - 1 AS price_change
FROM (
    SELECT *, lag(close IGNORE NULLS) OVER series AS previous, count(*) FILTER (NOT is_anomaly) OVER series AS episode
    FROM ({SCORED_HISTORY}) WINDOW series AS (PARTITION BY ticker ORDER BY ts))
WHERE is_anomaly GROUP BY ticker, episode"""

ANOMALY_FORWARD_RETURNS = f"""
WITH ahead AS (
    SELECT is_anomaly, close,
        [lead(close, 1) OVER series, lead(close, 5) OVER series, lead(close, 20) OVER series] AS later
    FROM ({SCORED_HISTORY}) WINDOW series AS (PARTITION BY ticker ORDER BY ts))
SELECT horizon, is_anomaly, count(*) AS bars, avg(change) AS mean_return, avg(abs(change)) AS mean_abs_return,
    {deviation("change")} AS std_return
FROM (SELECT unnest([1, 5, 20]) AS horizon, is_anomaly, unnest(later) / nullif(close, 0) - 1 AS change FROM ahead)
WHERE change IS NOT NULL GROUP BY horizon, is_anomaly"""

MARKET_ANOMALY_DAYS = f"""
SELECT *, rank() OVER (ORDER BY anomalies DESC)::INT AS day_rank FROM (
    SELECT ts::DATE AS date, count(*) AS scored_bars, {ANOMALY_COUNTS},
        count(*) FILTER (is_anomaly AND pct_change < 0) AS falling,
        count(*) FILTER (is_anomaly AND pct_change > 0) AS rising, median(pct_change) AS median_change
    FROM ({SCORED_HISTORY}) WHERE anomaly_score IS NOT NULL GROUP BY date)"""

VOLUME_SPIKE_REVERSALS = f"""
SELECT ticker, ts, close, lag(pct_change) OVER (PARTITION BY ticker ORDER BY ts) AS previous_change, pct_change,
    volume_zscore, if(pct_change > 0, 'up', 'down') AS direction, is_anomaly
FROM ({SCORED_HISTORY}) QUALIFY round(volume_zscore, 9) > 2 AND sign(pct_change) * sign(previous_change) < 0"""

TICK_ANOMALY_SUMMARY = f"""
SELECT ticker, ts::DATE AS date, count(*) AS bars, {ANOMALY_COUNTS}, min(anomaly_score) AS lowest_score,
    avg(anomaly_score) AS mean_score
FROM ({scored(lenient_features(trade_bars("minute")))}) GROUP BY ticker, date"""

ANOMALY_TRADE_DRILLDOWN = f"""
SELECT bar.ticker, bar.ts, anomaly_score, count(trade_id) AS trades,
    coalesce(sum(trade.volume), 0)::BIGINT AS trade_volume, min(price) AS low_price, max(price) AS high_price,
    first(trade_id ORDER BY trade.volume DESC, trade_id) FILTER (trade.volume IS NOT NULL) AS largest_trade_id
FROM ({SCORED_FIVE_DAYS}) bar LEFT JOIN ({TRADES}) trade
    ON trade.ticker = bar.ticker AND trade.ts >= bar.ts AND trade.ts < bar.ts + INTERVAL 1 HOUR
WHERE is_anomaly GROUP BY bar.ticker, bar.ts, anomaly_score"""

PRICE_DEVIATION_RUNS = f"""
WITH sided AS (
    SELECT *, close / nullif(rolling_avg_close, 0) - 1 AS deviation,
        if(round(abs(deviation), 9) > 0.05, if(deviation > 0, 'above', 'below'), NULL) AS direction
    FROM ({SCORED_HISTORY}))
SELECT ticker, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS bars, direction,
    arg_max(deviation, abs(deviation)) AS peak_deviation, count(*) FILTER (is_anomaly) AS anomalies,
    min(ts) FILTER (is_anomaly) AS first_flag_ts
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts)
        - row_number() OVER (PARTITION BY ticker, direction ORDER BY ts) AS run
    FROM sided)
WHERE direction IS NOT NULL GROUP BY ticker, direction, run HAVING bars > 1"""
