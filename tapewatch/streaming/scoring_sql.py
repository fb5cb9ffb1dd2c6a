"""DuckDB SQL equivalents of the final results of ``scoring``."""

from tapewatch.plans.serving_sql import SCORED_INSTANCES
from tapewatch.plans.shared_sql import (
    DISTINCT_QUOTES,
    current_closes,
    lenient_features,
    scored,
)

STREAM_SCORE_BARS = scored(lenient_features(current_closes("hourly_bars")))

STREAM_SCORE_QUOTES = scored(
    lenient_features(
        f"SELECT ticker, event_time, close, volume FROM ({DISTINCT_QUOTES})",
        order="event_time",
    )
)

STREAM_SCORE_REQUESTS = f"""
SELECT * EXCLUDE (anomaly, is_anomaly), anomaly AS raw_prediction, if(is_anomaly, 'anomaly', 'normal') AS prediction
FROM ({SCORED_INSTANCES})"""
