"""DuckDB SQL equivalents of the ``features`` queries."""

from tapewatch.plans.shared_sql import (
    LAST_BATCH_CUTOFF,
    TRADES,
    current_closes,
    current_bars,
    lenient_features,
    strict_features,
    trade_bars,
)

DAILY_FEATURES_STRICT = strict_features(current_closes("daily_bars"))

DAILY_FEATURES_LENIENT = lenient_features(current_closes("daily_bars"))

TICK_FEATURES = lenient_features(
    f"SELECT trade_id, ticker, ts, price AS close, volume FROM ({TRADES})",
    order="ts, trade_id",
)

UNUSUAL_VOLUME_HOURS = f"""
SELECT ticker, ts, close, volume, volume_zscore FROM ({lenient_features(trade_bars("hour"))})
WHERE round(abs(volume_zscore), 9) > 2"""

INCREMENTAL_FEATURE_REFRESH = f"""
SELECT * EXCLUDE (open, high, low, fetched_at), fetched_at > {LAST_BATCH_CUTOFF} AS delivered
FROM ({lenient_features(current_bars("daily_bars"))})
QUALIFY max(fetched_at) OVER (PARTITION BY ticker ORDER BY ts ROWS 19 PRECEDING) > {LAST_BATCH_CUTOFF}"""
