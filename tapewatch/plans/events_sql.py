"""DuckDB SQL equivalents of the ``events`` queries."""

from tapewatch.plans.shared_sql import SCORED_HISTORY

_BARS_AND_EVENTS = f"""
WITH bars AS MATERIALIZED (SELECT *, ts::DATE AS date FROM ({SCORED_HISTORY}) WHERE anomaly_score IS NOT NULL),
usable AS (
    SELECT * REPLACE (coalesce(end_date, start_date) AS end_date) FROM market_events
    WHERE start_date <= coalesce(end_date, start_date)),
applying AS MATERIALIZED (
    SELECT event_id, kind, end_date, bars.*, date BETWEEN start_date AND end_date AS covers
    FROM usable JOIN bars ON coalesce(usable.ticker = bars.ticker, true))"""

MATCH_KNOWN_MARKET_EVENTS = f"""{_BARS_AND_EVENTS}
SELECT *, anomalies > 0 AND anomaly_rate >= 2 * coalesce(usual_rate, 0) AS detected FROM (
    SELECT event_id, event, usable.kind, usable.ticker, start_date, usable.end_date,
        count(*) FILTER (covers) AS scored_bars, count(*) FILTER (covers AND is_anomaly) AS anomalies,
        min(date) FILTER (covers AND is_anomaly) AS first_flagged, min(anomaly_score) FILTER (covers) AS lowest_score,
        anomalies / nullif(scored_bars, 0) * 100 AS anomaly_rate,
        avg(is_anomaly::INT) FILTER (NOT covers) * 100 AS usual_rate
    FROM usable LEFT JOIN applying USING (event_id) GROUP BY 1, 2, 3, 4, 5, 6)"""

EVALUATE_EVENT_DETECTION = f"""{_BARS_AND_EVENTS},
covering AS (SELECT * FROM applying WHERE covers),
covered AS MATERIALIZED (SELECT DISTINCT kind, ticker, ts, round(anomaly_score, 9) AS score FROM covering),
quiet AS MATERIALIZED (
    SELECT is_anomaly, round(anomaly_score, 9) AS score FROM bars ANTI JOIN covering USING (ticker, ts)),
pairs AS (SELECT kind, avg((sign(quiet.score - covered.score) + 1) / 2) AS auc FROM covered, quiet GROUP BY kind)
SELECT usable.kind, count(DISTINCT usable.event_id) AS events, count(DISTINCT covering.event_id) AS events_with_bars,
    count(DISTINCT covering.event_id) FILTER (is_anomaly) AS events_detected,
    count(DISTINCT (covering.ticker, ts)) FILTER (covers) AS bars,
    count(DISTINCT (covering.ticker, ts)) FILTER (is_anomaly) AS anomalies,
    anomalies / nullif(bars, 0) * 100 AS anomaly_rate, (SELECT avg(is_anomaly::INT) * 100 FROM quiet) AS quiet_rate,
    any_value(auc) AS auc
FROM usable LEFT JOIN covering ON covering.event_id = usable.event_id
    LEFT JOIN pairs ON pairs.kind IS NOT DISTINCT FROM usable.kind
GROUP BY usable.kind"""

UNEXPLAINED_ANOMALIES = f"""{_BARS_AND_EVENTS}
SELECT ticker, ts, bars.close, bars.anomaly_score,
    first(event_id ORDER BY end_date DESC, event_id) FILTER (end_date < bars.date) AS last_event_id,
    min(bars.date - end_date) FILTER (end_date < bars.date)::INT AS days_since
FROM bars LEFT JOIN applying USING (ticker, ts) WHERE bars.is_anomaly
GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (covers) = 0"""
