"""DuckDB reference queries for ``publishing``, excluding the quotes' JSON payload and send time."""

from tapewatch.plans.shared_sql import ROUNDED_PRICES, current_bars

NEWEST_WATCHED_QUOTES = f"""
SELECT ticker, ts AS bar_ts, {ROUNDED_PRICES}, volume FROM ({current_bars("minute_bars", "1 day")})
WHERE ticker IN (SELECT ticker FROM watchlist) QUALIFY ts = max(ts) OVER (PARTITION BY ticker)"""

BACKFILLED_QUOTES = f"""
SELECT ticker, ts AS bar_ts, strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp", {ROUNDED_PRICES}, volume
FROM ({current_bars("minute_bars")})"""
