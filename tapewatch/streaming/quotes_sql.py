"""DuckDB SQL equivalents of the final results of ``quotes``."""

from tapewatch.plans.shared_sql import QUOTES

REPLAY_QUOTE_LOG = rf"""
SELECT message_id, printf('[%s] %s | Close: %s | Volume: %s', "timestamp", ticker,
    coalesce(regexp_replace(close::VARCHAR::DECIMAL(38, 22)::VARCHAR, '(\.\d+?)0*$', '\1'), 'None'),
    coalesce(volume::VARCHAR, 'None')) AS line
FROM ({QUOTES})"""

STREAM_QUOTE_ARCHIVE = f"""
SELECT DISTINCT ticker, event_time, event_time::DATE AS date, open, high, low, close, volume FROM ({QUOTES})"""

STREAM_LATEST_QUOTES = f"""
SELECT ticker, message_id, event_time, open, high, low, close, volume, count(*) OVER (PARTITION BY ticker) AS quotes
FROM ({QUOTES}) QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY event_time DESC, message_id DESC) = 1"""
