"""DuckDB reference queries for ``serving``."""

from tapewatch.plans.shared_sql import json_field, json_number, scored, utc

_REQUESTS = f"""
SELECT request_id, {utc("received_at")} AS received_at, elements, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
    WHEN coalesce(given::VARCHAR, 'null') IN ('null', 'false', '[]', '{{}}', '""') OR {json_number("given")} = 0
        THEN 'no_instances'
    WHEN json_type(given) <> 'ARRAY' OR list_bool_or([json_type(e) IS DISTINCT FROM 'ARRAY' FOR e IN elements])
        THEN 'not_nested'
    WHEN list_bool_or([json_array_length(e) <> 5 FOR e IN elements]) THEN 'wrong_width'
    WHEN list_bool_or([{json_number("v")} IS NULL FOR v IN json_extract(given, '$[*][*]')]) THEN 'not_number'
    ELSE 'ok' END AS verdict,
    CASE verdict WHEN 'ok' THEN 200 WHEN 'no_instances' THEN 400 ELSE 500 END AS status
FROM (
    SELECT *, try_cast(body AS JSON) AS doc, {json_field("doc", "instances")} AS given,
        json_extract(given, '$[*]') AS elements
    FROM scoring_requests)"""

SCORED_INSTANCES = scored(f"""
SELECT request_id, (position - 1)::INT AS instance, v[1] AS close, v[2] AS rolling_avg_close, v[3] AS volatility,
    v[4] AS pct_change, v[5] AS volume_zscore
FROM (
    SELECT request_id, unnest(elements)::DOUBLE[] AS v, generate_subscripts(elements, 1) AS position
    FROM ({_REQUESTS}) WHERE verdict = 'ok')""")

VALIDATE_REQUESTS = f"""
SELECT request_id, verdict, status, if(verdict = 'ok', len(elements), NULL) AS total_instances FROM ({_REQUESTS})"""

SCORE_REQUESTS = f"""
SELECT request_id, status,
    CASE verdict WHEN 'unreadable' THEN 'The body is not a JSON object'
        WHEN 'no_instances' THEN 'No instances provided' WHEN 'not_nested' THEN 'instances must be a list of lists'
        WHEN 'wrong_width' THEN 'Every instance must have 5 values'
        WHEN 'not_number' THEN 'Every value must be a finite number' END AS error,
    predictions, total_instances, anomalies_detected
FROM ({_REQUESTS}) LEFT JOIN (
    SELECT request_id,
        list({{instance: instance, prediction: if(is_anomaly, 'anomaly', 'normal'),
            anomaly_score: round(anomaly_score, 4), raw_prediction: anomaly}} ORDER BY instance) AS predictions,
        count(*) AS total_instances, count(*) FILTER (is_anomaly) AS anomalies_detected
    FROM ({SCORED_INSTANCES}) GROUP BY request_id) USING (request_id)"""

REQUEST_TRAFFIC_SUMMARY = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(DISTINCT request_id) AS requests,
    count(DISTINCT request_id) FILTER (status = 200) AS status_200,
    count(DISTINCT request_id) FILTER (status = 400) AS status_400,
    count(DISTINCT request_id) FILTER (status = 500) AS status_500,
    count(instance) AS instances, count(*) FILTER (is_anomaly) AS anomalies,
    anomalies / nullif(instances, 0) * 100 AS anomaly_rate, avg(anomaly_score) AS mean_score
FROM ({_REQUESTS}) LEFT JOIN ({SCORED_INSTANCES}) USING (request_id) GROUP BY hour_start"""
