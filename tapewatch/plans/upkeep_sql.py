"""DuckDB SQL equivalents of the ``upkeep`` plans that produce exact results."""

from tapewatch.plans.shared_sql import (
    SCORE_OFFSET,
    SIX_MONTH_FEATURES,
    TRAINING_ROWS,
    current_closes,
    expected_depth,
    forest_traversal_ctes,
    lenient_features,
    score_of,
    scored,
)

CALIBRATE_THRESHOLD = f"""
SELECT count(*) AS scored_rows, max(line) AS new_offset, count(*) FILTER (is_anomaly) AS flagged_before,
    count(*) FILTER (anomaly_score < line) AS flagged_after
FROM (SELECT *, quantile_cont(anomaly_score, 0.05) OVER () AS line FROM ({scored(TRAINING_ROWS)}))"""

FEATURE_DRIFT = f"""
SELECT date, feature, count(*) AS bars, avg(x) AS scaled_mean, if(min(x) < max(x), stddev_pop(x), 0) AS scaled_std,
    min(x) AS scaled_min, max(x) AS scaled_max
FROM (
    SELECT ts::DATE AS date, feature, (value - mean) / scale AS x
    FROM (SELECT * FROM ({lenient_features(current_closes("hourly_bars"))}) WHERE close IS NOT NULL)
        UNPIVOT (value FOR feature IN (close, rolling_avg_close, volatility, pct_change, volume_zscore))
        JOIN model_scaler USING (feature))
GROUP BY date, feature"""

FOREST_NODE_TRAFFIC = f"""{forest_traversal_ctes(TRAINING_ROWS)}
SELECT tree_id, node_no, depth, coalesce(visits, 0) AS reached,
    coalesce(visits, 0) / (SELECT nullif(count(*), 0) FROM numbered) AS observed_share,
    size / (SELECT sample_size FROM model_meta) AS fitted_share
FROM model_nodes LEFT JOIN (SELECT tree_id, node_no, count(*) AS visits FROM visited GROUP BY ALL)
    USING (tree_id, node_no)"""

FOREST_SIZE_CONVERGENCE = f"""{forest_traversal_ctes(SIX_MONTH_FEATURES)},
stages AS (
    SELECT tree_id, row_number() OVER (ORDER BY tree_id)::INT AS trees FROM model_nodes WHERE node_no = 1
    QUALIFY trees % 10 = 0 OR trees = count(*) OVER ()),
staged AS (
    SELECT row_no, tree_id, {score_of("avg(path) OVER (PARTITION BY row_no ORDER BY tree_id)")} AS score FROM paths)
SELECT trees, count(*) FILTER (score < {SCORE_OFFSET}) AS anomalies,
    count(*) FILTER ((score < {SCORE_OFFSET}) <> (whole < {SCORE_OFFSET})) AS flags_changed,
    avg(abs(score - whole)) AS mean_gap, max(abs(score - whole)) AS max_gap
FROM stages LEFT JOIN (SELECT *, arg_max(score, tree_id) OVER (PARTITION BY row_no) AS whole FROM staged)
    USING (tree_id)
GROUP BY trees"""

MODEL_EXPORT_RELOAD = f"""
SELECT tree_id, node_no, depth, size, feature, mean + scale * threshold AS raw_threshold,
    if(feature IS NULL, depth + {expected_depth("size")}, NULL) AS path_length, {SCORE_OFFSET} AS score_offset
FROM model_nodes node
    LEFT JOIN model_scaler scaler ON node.feature_idx = scaler.feature_idx AND threshold IS NOT NULL"""
