"""DuckDB SQL equivalents of the ``dashboard`` queries."""

from tapewatch.plans.shared_sql import (
    ANOMALY_COUNTS,
    SCORED_HISTORY,
    SCORED_SIX_MONTHS,
    current_closes,
    forest_traversal_ctes,
    lenient_features,
    scored,
)

TICKER_ANALYSIS = f"SELECT ticker, ts, ts::DATE AS date, * EXCLUDE (ticker, ts) FROM ({SCORED_SIX_MONTHS})"

TICKER_SNAPSHOT = f"""
SELECT *, printf('$%.2f', close) AS price_text, printf('%.2f%%', change_percent) AS change_text,
    printf('$%.2f', rolling_avg_close) AS avg_text, printf('$%.2f', volatility) AS volatility_text,
    printf('%.1f%% of period', anomaly_rate) AS rate_text
FROM (
    SELECT ticker, max(ts) AS last_ts, last(close ORDER BY ts) AS close,
        last(pct_change ORDER BY ts) * 100 AS change_percent, last(rolling_avg_close ORDER BY ts) AS rolling_avg_close,
        last(volatility ORDER BY ts) AS volatility, {ANOMALY_COUNTS}
    FROM ({SCORED_SIX_MONTHS}) GROUP BY ticker)"""

CHART_SERIES = f"""
WITH bars AS MATERIALIZED ({TICKER_ANALYSIS})
SELECT * FROM (
    SELECT ticker, ts, date, if(is_anomaly, 'Anomaly', 'Normal') AS series, close AS value FROM bars
    UNION ALL SELECT ticker, ts, date, '5-day Rolling Avg', rolling_avg_close FROM bars
    UNION ALL SELECT ticker, ts, date, 'Anomaly Score', anomaly_score FROM bars)
WHERE value IS NOT NULL"""

SCORE_THRESHOLD_LINE = f"""
SELECT ticker, count(anomaly_score) AS scored_bars, quantile_cont(anomaly_score, 0.05) AS threshold_line
FROM ({SCORED_SIX_MONTHS}) GROUP BY ticker"""

FLAGGED_ANOMALY_TABLE = f"""
SELECT ticker, ts, date, printf('$%.2f', close) AS close_price, printf('$%.2f', rolling_avg_close) AS avg_5d,
    printf('$%.2f', volatility) AS volatility, printf('%.4f', anomaly_score) AS anomaly_score
FROM ({TICKER_ANALYSIS}) WHERE is_anomaly"""

EXPLAIN_ANOMALIES = f"""{forest_traversal_ctes(f"SELECT * FROM ({SCORED_SIX_MONTHS}) WHERE is_anomaly")},
tests AS (
    SELECT parent.row_no, parent.feature_idx, count(*) AS splits, sum(log2(parent.size / child.size)) AS halvings
    FROM visited parent JOIN visited child
        ON child.row_no = parent.row_no AND child.tree_id = parent.tree_id AND child.node_no // 2 = parent.node_no
    GROUP BY ALL)
SELECT ticker, ts, feature, scaled_value, coalesce(splits, 0) AS splits,
    coalesce(halvings, 0) / (SELECT n_trees FROM model_meta) AS isolation
FROM (SELECT row_no, unnest(x) AS scaled_value, unnest(range(5)) AS feature_idx FROM scaled)
    JOIN numbered USING (row_no) JOIN model_scaler USING (feature_idx) LEFT JOIN tests USING (row_no, feature_idx)"""

_PERIODS = {
    "1mo": "1 month",
    "3mo": "3 months",
    "6mo": "6 months",
    "1y": "1 year",
    "2y": "2 years",
}
_ALL_PERIOD_BARS = " UNION ALL ".join(
    f"SELECT '{name}' AS period, * FROM ({current_closes('daily_bars', span)})"
    for name, span in _PERIODS.items()
)

ANALYSIS_ALL_PERIODS = f"""
SELECT ticker, period, count(*) AS bars, {ANOMALY_COUNTS}, quantile_cont(anomaly_score, 0.05) AS threshold_line
FROM ({scored(lenient_features(_ALL_PERIOD_BARS, key="period, ticker"))}) GROUP BY ticker, period"""

LOOKBACK_CUT_EFFECT = f"""
SELECT ticker, ts, cut.anomaly_score AS cut_score, whole.anomaly_score AS full_score, cut.is_anomaly AS cut_flag,
    whole.is_anomaly AS full_flag, cut.is_anomaly <> whole.is_anomaly AS flag_changed
FROM ({SCORED_SIX_MONTHS}) cut JOIN ({SCORED_HISTORY}) whole USING (ticker, ts)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts) <= 19"""
