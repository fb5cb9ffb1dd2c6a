"""Explicit schemas as Spark DDL strings. This library never infers a schema from data."""

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")

# Model input features. The order matches ``feature_idx`` and the values in a scoring request.
FEATURE_COLUMNS = (
    "close",
    "rolling_avg_close",
    "volatility",
    "pct_change",
    "volume_zscore",
)
ROLLING_FEATURE_COLUMNS = FEATURE_COLUMNS[1:]
PREDICTION_COLUMNS = ("anomaly_score", "anomaly", "is_anomaly")

OHLCV_FIELDS = "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
ROLLING_FIELDS = ", ".join(f"{name} DOUBLE" for name in ROLLING_FEATURE_COLUMNS)
PREDICTION_FIELDS = "anomaly_score DOUBLE, anomaly INT, is_anomaly BOOLEAN"

QUOTE_SCHEMA = f"ticker STRING, timestamp STRING, {OHLCV_FIELDS}"
MESSAGE_SCHEMA = "message_id BIGINT, arrived_at TIMESTAMP, value BINARY"
BAR_SCHEMA = f"ticker STRING, ts TIMESTAMP, {OHLCV_FIELDS}, fetched_at TIMESTAMP"
TRADE_SCHEMA = (
    "trade_id BIGINT, ticker STRING, ts TIMESTAMP, price DOUBLE, volume BIGINT"
)
REQUEST_SCHEMA = "request_id BIGINT, received_at TIMESTAMP, body STRING"

TABLE_SCHEMAS = {
    "trade_ticks": TRADE_SCHEMA,
    "quote_messages": MESSAGE_SCHEMA,
    "minute_bars": BAR_SCHEMA,
    "hourly_bars": BAR_SCHEMA,
    "daily_bars": BAR_SCHEMA,
    "record_files": "file_id BIGINT, written_at TIMESTAMP, body STRING",
    "scoring_requests": REQUEST_SCHEMA,
    "watchlist": "ticker STRING, added_at TIMESTAMP",
    "market_events": "event_id BIGINT, event STRING, kind STRING, ticker STRING, start_date DATE, end_date DATE",
    "vendor_exports": "export_id BIGINT, exported_at TIMESTAMP, ticker STRING, bar_interval STRING, body STRING",
    "model_scaler": "feature_idx BIGINT, feature STRING, mean DOUBLE, scale DOUBLE",
    "model_nodes": "tree_id BIGINT, node_no INT, depth INT, size INT, feature_idx BIGINT, threshold DOUBLE",
    "model_meta": (
        "bar_interval STRING, n_trees INT, sample_size INT, contamination DOUBLE, score_offset DOUBLE"
    ),
}

BAR_TABLES = {"1m": "minute_bars", "1h": "hourly_bars", "1d": "daily_bars"}
