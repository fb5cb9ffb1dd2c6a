"""Helpers for building small inputs and comparing results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewatch import schemas, settings

# Thresholds low enough that small test data triggers the plans for hot keys and large lookup tables.
TINY_LIMITS = {settings.MAX_GROUP_ROWS: "20", settings.MAX_BROADCAST_BYTES: "0"}


@contextmanager
def configured(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(
    sql: str, data_dir: str, tables: Iterable[str] = schemas.TABLE_SCHEMAS
) -> pd.DataFrame:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return as_pandas(connection.sql(sql).to_arrow_table())


def as_pandas(data: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert to pandas, normalizing timestamps to naive UTC, integers to nullable Int64 and lists to strings."""
    if isinstance(data, pd.DataFrame):
        data = pa.Table.from_pandas(data, preserve_index=False)
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {}
    for field, column in zip(table.schema, table.columns):
        if pa.types.is_timestamp(field.type):
            column = column.cast(pa.timestamp("us"))
        elif pa.types.is_integer(field.type):
            column = column.cast(pa.int64())
        elif pa.types.is_list(field.type):
            column = pa.array(map(repr, column.to_pylist()), pa.string())
        elif pa.types.is_floating(field.type):
            assert True not in column.is_nan().to_pylist(), f"{field.name} holds NaN"
        columns[field.name] = column
    return pa.table(columns).to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)


def assert_same_rows(
    actual: DataFrame | pd.DataFrame,
    expected: DataFrame | pd.DataFrame,
    exact: bool = False,
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a tolerance unless ``exact`` is set."""
    actual, expected = as_pandas(actual), as_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    sort_columns = sorted(
        actual.columns, key=lambda name: actual[name].dtype.kind == "f"
    )
    actual, expected = (
        df.sort_values(sort_columns, ignore_index=True) for df in (actual, expected)
    )
    for name in actual.columns:
        tolerance = (
            {}
            if exact or actual[name].dtype.kind != "f"
            else {"rtol": 1e-9, "atol": 1e-11}
        )
        pd.testing.assert_series_equal(
            actual[name],
            expected[name],
            check_dtype=False,
            check_exact=not tolerance,
            obj=name,
            **tolerance,
        )


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def bar(
    ticker: str, ts: datetime, close: float | None, volume: int | None, fetch: int = 0
) -> tuple:
    """Build a bar row with all OHLC prices set to ``close``. A higher ``fetch`` means a later version."""
    return (
        ticker,
        ts,
        close,
        close,
        close,
        close,
        volume,
        at("2030-01-01") + timedelta(minutes=fetch),
    )


def evaluate_expression(
    spark: SparkSession,
    values: Sequence,
    data_type: str,
    expression: Callable[[Column], Column],
) -> list:
    """Evaluate a column expression for each value. It runs on the executors, as it would for a stored table."""
    df = create_dataframe(
        spark, list(enumerate(values)), f"position INT, value {data_type}"
    ).repartition(1)
    results = df.select(
        "position", expression(F.col("value")).alias("result")
    ).toArrow()
    return results.sort_by("position")["result"].to_pylist()


def records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect sorted rows as dictionaries with timezone-aware timestamps."""
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_columns or df.columns[:1]])
        .to_pylist()
    )
