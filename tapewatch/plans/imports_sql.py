"""DuckDB reference query for ``imports``."""

from tapewatch.plans.shared_sql import parse_timestamp, utc


def _cell(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def _parse_double(text: str) -> str:
    return rf"""if(regexp_full_match({text}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
        AND isfinite(try_cast({text} AS DOUBLE)), try_cast({text} AS DOUBLE), NULL)"""


_LINES = r"""
SELECT * EXCLUDE (rows), rows[1] AS header, unnest(rows) AS cells, generate_subscripts(rows, 1) AS line_no FROM (
    SELECT * EXCLUDE (body), [
        [regexp_replace(cell, '^"(.*)"$', '\1') FOR cell IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)]
        FOR line IN regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') IF line <> ''] AS rows
    FROM vendor_exports WHERE ticker <> '')"""

_MIDNIGHT = utc("timezone('America/New_York', try_cast(time AS DATE)::TIMESTAMP)")

IMPORT_VENDOR_BARS = rf"""
SELECT bar_interval, ticker,
    if(regexp_full_match(time, '\d{{4}}-\d\d-\d\d'), {_MIDNIGHT}, {parse_timestamp("time")}) AS ts,
    {_parse_double(_cell("Open"))} AS open, {_parse_double(_cell("High"))} AS high, {_parse_double(_cell("Low"))} AS low,
    {_parse_double(_cell("Close"))} AS close,
    if({_parse_double("shares")} IS NULL, NULL, try_cast(trunc(try_cast(shares AS DECIMAL(38, 18))) AS BIGINT)) AS volume,
    export_id
FROM (SELECT *, coalesce({_cell("Date")}, {_cell("Datetime")}) AS time, {_cell("Volume")} AS shares FROM ({_LINES}))
WHERE list_has_all(header, ['Open', 'High', 'Low', 'Close', 'Volume']) AND len(cells) = len(header) AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bar_interval, ticker, ts ORDER BY exported_at DESC, export_id DESC, line_no DESC) = 1"""
