"""DuckDB SQL equivalent of the final result of ``alerts``."""

from tapewatch.plans.shared_sql import DISTINCT_QUOTES, lenient_features, scored

ALERTS_WITHOUT_MESSAGE = f"""
SELECT ticker, event_time, message_id, close, anomaly_score
FROM ({scored(lenient_features(DISTINCT_QUOTES, order="event_time"))}) WHERE is_anomaly
QUALIFY count(*) OVER (PARTITION BY ticker ORDER BY event_time RANGE INTERVAL 5 MINUTE PRECEDING) = 1"""
