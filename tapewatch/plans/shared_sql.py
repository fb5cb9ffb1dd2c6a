"""Shared SQL fragments for the ``*_sql`` modules, which define the jobs' expected results in plain DuckDB SQL.

The tests compare job output against these reference queries, which are written for clarity and share no code with
the jobs. They read the standard tables by name and return timezone-naive UTC timestamps.
"""


def utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def bar_versions(table: str, lookback: str | None = None) -> str:
    """Build a query for a bar table's rows, optionally limited to a ``lookback`` such as ``'6 months'``."""
    prices = ", ".join(
        f"if(isfinite({p}), {p}, NULL) AS {p}" for p in ("open", "high", "low", "close")
    )
    where_clause = (
        f"WHERE {utc('ts')} > (SELECT {utc('max(ts)')} - INTERVAL '{lookback}' FROM {table})"
        if lookback
        else ""
    )
    return f"SELECT ticker, {utc('ts')} AS ts, {prices}, volume, {utc('fetched_at')} AS fetched_at FROM {table} {where_clause}"


def current_bars(table: str, lookback: str | None = None) -> str:
    return f"""
SELECT * FROM ({bar_versions(table, lookback)})
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at DESC) = 1"""


def current_closes(table: str, lookback: str | None = None) -> str:
    return f"SELECT ticker, ts, close, volume FROM ({current_bars(table, lookback)})"


def _window_clause(key: str, order: str) -> str:
    window_spec = f"PARTITION BY {key} ORDER BY {order}"
    return f"""
WINDOW last5 AS ({window_spec} ROWS 4 PRECEDING), last20 AS ({window_spec} ROWS 19 PRECEDING),
    earlier AS ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


_VOLATILITY = "if(min(close) OVER last5 < max(close) OVER last5, stddev_samp(close) OVER last5, 0)"
_PREVIOUS_CLOSE = "last_value(close IGNORE NULLS) OVER earlier"
_ZSCORE = """if(min(volume) OVER last20 < max(volume) OVER last20,
        (volume - avg(volume) OVER last20) / stddev_samp(volume) OVER last20, NULL)"""


def lenient_features(source_sql: str, key: str = "ticker", order: str = "ts") -> str:
    return f"""
SELECT *, avg(close) OVER last5 AS rolling_avg_close, {_VOLATILITY} AS volatility,
    coalesce(close / nullif({_PREVIOUS_CLOSE}, 0) - 1, 0) AS pct_change, coalesce({_ZSCORE}, 0) AS volume_zscore
FROM ({source_sql}) {_window_clause(key, order)}"""


def strict_features(source_sql: str) -> str:
    return f"""
SELECT *, if(count(close) OVER last5 = 5, avg(close) OVER last5, NULL) AS rolling_avg_close,
    if(count(close) OVER last5 = 5, {_VOLATILITY}, NULL) AS volatility,
    coalesce(close, {_PREVIOUS_CLOSE}) / nullif({_PREVIOUS_CLOSE}, 0) - 1 AS pct_change,
    if(count(volume) OVER last20 = 20, {_ZSCORE}, NULL) AS volume_zscore
FROM ({source_sql}) {_window_clause("ticker", "ts")}"""


def complete_feature_rows(source_sql: str) -> str:
    return f"SELECT * FROM ({strict_features(source_sql)}) WHERE volatility + pct_change + volume_zscore IS NOT NULL"


def expected_depth(n: str) -> str:
    return f"if({n} > 2, 2 * (ln(greatest({n} - 1, 1)) + 0.5772156649) - 2 * ({n} - 1) / {n}, {n} - 1)"


def score_of(mean_path_length: str) -> str:
    return f"-pow(2, -{mean_path_length} / (SELECT {expected_depth('sample_size')} FROM model_meta))"


def forest_traversal_ctes(features_sql: str) -> str:
    """Build CTEs for the input rows (``numbered``), traversed nodes (``visited``) and path lengths (``paths``)."""
    return f"""
WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ({features_sql})),
scaled AS (
    SELECT row_no, list((value - mean) / scale ORDER BY feature_idx) AS x
    FROM (SELECT * FROM numbered WHERE close IS NOT NULL)
        UNPIVOT (value FOR feature IN (close, rolling_avg_close, volatility, pct_change, volume_zscore))
        JOIN model_scaler USING (feature)
    GROUP BY row_no),
visited AS (
    SELECT row_no, x, node.* FROM scaled JOIN model_nodes node ON node.node_no = 1
    UNION ALL
    SELECT row_no, x, node.* FROM visited parent JOIN model_nodes node ON node.tree_id = parent.tree_id
        AND node.node_no = 2 * parent.node_no + (x[parent.feature_idx + 1] > parent.threshold)::INT),
paths AS (
    SELECT row_no, tree_id, depth + {expected_depth("size")} AS path
    FROM visited WHERE feature_idx IS NULL OR threshold IS NULL)"""


SCORE_OFFSET = "(SELECT score_offset FROM model_meta)"


def scored(features_sql: str) -> str:
    return f"""{forest_traversal_ctes(features_sql)}
SELECT * EXCLUDE (row_no), 1 - 2 * (anomaly_score < {SCORE_OFFSET})::INT AS anomaly,
    coalesce(anomaly_score < {SCORE_OFFSET}, false) AS is_anomaly
FROM numbered
    LEFT JOIN (SELECT row_no, {score_of("avg(path ORDER BY tree_id)")} AS anomaly_score FROM paths GROUP BY row_no)
    USING (row_no)"""


def deviation(value: str) -> str:
    return f"if(count({value}) > 1 AND min({value}) = max({value}), 0, stddev_samp({value}))"


def parse_timestamp(text: str) -> str:
    return rf"""CASE
    WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?')
    THEN make_timestamp(epoch_us(
        try_cast({text} || if(regexp_matches({text}, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ))) END"""


def json_string(value: str) -> str:
    return (
        f"if(json_type({value}) = 'VARCHAR', json_extract_string({value}, '$'), NULL)"
    )


def json_number(value: str) -> str:
    number = f"try_cast({value} AS DOUBLE)"
    return f"if(json_type({value}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite({number}), {number}, NULL)"


def json_field(document: str, name: str) -> str:
    return f"json_extract({document}, '$.{name}')"


MESSAGES = f"""
SELECT *, CASE WHEN NOT readable THEN 'unreadable' WHEN coalesce(ticker, '') = '' THEN 'no_ticker'
    WHEN event_time IS NULL THEN 'bad_time' END AS reason
FROM (
    SELECT message_id, {utc("arrived_at")} AS arrived_at, value, coalesce(json_type(doc) = 'OBJECT', false) AS readable,
        {json_string(json_field("doc", "ticker"))} AS ticker, {json_string(json_field("doc", "timestamp"))} AS "timestamp",
        {parse_timestamp(json_string(json_field("doc", "timestamp")))} AS event_time,
        {json_number(json_field("doc", "open"))} AS open, {json_number(json_field("doc", "high"))} AS high,
        {json_number(json_field("doc", "low"))} AS low, {json_number(json_field("doc", "close"))} AS close,
        if(json_type(doc, '$.volume') LIKE '%BIGINT', try_cast({json_field("doc", "volume")} AS BIGINT), NULL) AS volume
    FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS doc FROM quote_messages))"""

QUOTES = (
    f"SELECT * EXCLUDE (value, readable, reason) FROM ({MESSAGES}) WHERE reason IS NULL"
)

DISTINCT_QUOTES = f"""
SELECT * FROM ({QUOTES}) QUALIFY row_number() OVER (PARTITION BY ticker, event_time ORDER BY message_id DESC) = 1"""

TRADES = f"SELECT DISTINCT trade_id, ticker, {utc('ts')} AS ts, price, volume FROM trade_ticks WHERE isfinite(price)"


def trade_bars(unit: str) -> str:
    return f"""
SELECT ticker, start AS ts, first(price ORDER BY t.ts, trade_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY t.ts, trade_id) AS close, coalesce(sum(volume), 0)::BIGINT AS volume, count(*) AS trades
FROM (SELECT *, date_trunc('{unit}', ts)::TIMESTAMP AS start FROM ({TRADES})) t GROUP BY ticker, start"""


ROUNDED_PRICES = ", ".join(
    f"round_even({p} * 10000, 0) / 10000 AS {p}"
    for p in ("open", "high", "low", "close")
)
ANOMALY_COUNTS = "count(*) FILTER (is_anomaly) AS anomalies, anomalies / count(*) * 100 AS anomaly_rate"
LAST_BATCH_CUTOFF = (
    f"(SELECT {utc('max(fetched_at)')} - INTERVAL 5 DAY FROM daily_bars)"
)

TRAINING_ROWS = complete_feature_rows(current_closes("daily_bars", "2 years"))
SCORED_HISTORY = scored(lenient_features(current_closes("daily_bars")))
SIX_MONTH_FEATURES = lenient_features(current_closes("daily_bars", "6 months"))
SCORED_SIX_MONTHS = scored(SIX_MONTH_FEATURES)
SCORED_FIVE_DAYS = scored(lenient_features(current_closes("hourly_bars", "5 days")))
