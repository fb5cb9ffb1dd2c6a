"""DuckDB reference queries for ``records``."""

from tapewatch.plans.shared_sql import (
    json_field,
    json_string,
    lenient_features,
    parse_timestamp,
    scored,
)


def _is_numeric_or_null(name: str) -> str:
    value = json_field("record", name)
    return rf"""(coalesce(json_type({value}), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
        OR regexp_full_match({json_string(value)}, '-?\d+(\.\d+)?'))"""


def _parse_double(name: str) -> str:
    value = f"try_cast(json_extract_string(record, '$.{name}') AS DOUBLE)"
    return f"if(isfinite({value}), {value}, NULL) AS {name}"


_FILES = "SELECT file_id, try_cast(body AS JSON) AS doc FROM record_files"

_RECORDS = f"""
SELECT file_id, (position - 1)::INT AS record_no, {json_string(json_field("record", "ticker"))} AS ticker,
    {parse_timestamp(json_string(json_field("record", "datetime")))} AS ts, {_parse_double("close")}, {_parse_double("volume")},
    json_type(record) = 'OBJECT' AS is_object,
    coalesce(ticker <> '' AND ts IS NOT NULL AND {_is_numeric_or_null("close")} AND {_is_numeric_or_null("volume")}, false) AS good
FROM (
    SELECT file_id, unnest(elements) AS record, generate_subscripts(elements, 1) AS position
    FROM (SELECT file_id, json_extract(doc, '$[*]') AS elements FROM ({_FILES})))"""

VALIDATE_RECORD_FILES = f"""
WITH readable AS (
    SELECT file_id, count(record_no) AS records, count(*) FILTER (NOT good) AS bad_records,
        min(record_no) FILTER (NOT good) AS first_bad
    FROM ({_FILES}) LEFT JOIN ({_RECORDS}) USING (file_id)
    WHERE json_type(doc) = 'ARRAY' GROUP BY file_id HAVING count(record_no) = count(*) FILTER (is_object))
SELECT file_id,
    CASE WHEN records IS NULL THEN 'unreadable' WHEN records = 0 THEN 'empty' WHEN bad_records > 0 THEN 'bad_record'
        ELSE 'ok' END AS status,
    records, bad_records, first_bad
FROM record_files LEFT JOIN readable USING (file_id)"""

RECORD_FILE_FEATURES = lenient_features(
    f"""SELECT * EXCLUDE (is_object, good) FROM ({_RECORDS})
    WHERE file_id IN (SELECT file_id FROM ({VALIDATE_RECORD_FILES}) WHERE status = 'ok')""",
    key="file_id, ticker",
    order="ts, record_no",
)

RECORD_FILE_REPORTS = f"""
SELECT file_id, status, if(status IN ('ok', 'empty'), records, NULL) AS total_data_points,
    if(total_data_points IS NULL, NULL, count(record_no) OVER (PARTITION BY file_id)) AS anomalies_detected,
    round_even(10000 * anomalies_detected / nullif(total_data_points, 0), 0) / 100 AS anomaly_rate,
    record_no, ticker, strftime(ts, '%Y-%m-%d %H:%M:%S+00:00') AS datetime, close, anomaly_score
FROM ({VALIDATE_RECORD_FILES})
    LEFT JOIN (SELECT * FROM ({scored(RECORD_FILE_FEATURES)}) WHERE is_anomaly) USING (file_id)"""
