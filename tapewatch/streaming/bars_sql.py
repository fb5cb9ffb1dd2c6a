"""DuckDB SQL equivalents of the final results of ``bars``. The publish timestamp of quotes is omitted."""

from tapewatch.plans.shared_sql import ROUNDED_PRICES, current_bars, trade_bars

STREAM_TICKS_TO_BARS = trade_bars("minute")

LAST_PUBLISHED_QUOTES = f"""
SELECT ticker, ts AS bar_ts, {ROUNDED_PRICES}, volume FROM ({current_bars("minute_bars")})
QUALIFY ts = max(ts) OVER (PARTITION BY ticker)"""
