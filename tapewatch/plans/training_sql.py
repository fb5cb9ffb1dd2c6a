"""DuckDB SQL equivalents of the ``training`` plans that involve no random sampling."""

from tapewatch.plans.shared_sql import TRAINING_ROWS, bar_versions
from tapewatch.schemas import FEATURE_COLUMNS

_SCALED = ", ".join(
    f"if(min({f}) OVER () < max({f}) OVER (), ({f} - avg({f}) OVER ()) / stddev_pop({f}) OVER (), 0) AS scaled_{f}"
    for f in FEATURE_COLUMNS
)

TRAINING_MATRIX = f"SELECT * EXCLUDE (volume), {_SCALED} FROM ({TRAINING_ROWS})"

TRAINING_STAGE_COUNTS = f"""
SELECT ticker, fetched_rows, bars, least(bars, 19) AS warmup_bars,
    bars - warmup_bars - coalesce(kept, 0) AS incomplete_bars, coalesce(kept, 0) AS training_rows
FROM (
    SELECT ticker, count(*) AS fetched_rows, count(DISTINCT ts) AS bars
    FROM ({bar_versions("daily_bars", "2 years")}) GROUP BY ticker)
LEFT JOIN (SELECT ticker, count(*) AS kept FROM ({TRAINING_ROWS}) GROUP BY ticker) USING (ticker)"""

FIT_FEATURE_SCALER = f"""
SELECT list_position({list(FEATURE_COLUMNS)}, feature) - 1 AS feature_idx, feature, avg(value) AS mean,
    if(min(value) < max(value), stddev_pop(value), 1) AS scale, count(*) AS training_rows
FROM ({TRAINING_ROWS}) UNPIVOT (value FOR feature IN ({", ".join(FEATURE_COLUMNS)})) GROUP BY feature"""
