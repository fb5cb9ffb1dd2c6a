import os
from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tapewatch import schemas
from tapewatch.model.detector import Detector
from tapewatch.model.store import load_model
from tapewatch.session import build_session
from tests.support import TINY_LIMITS, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local Spark session. The time zone is deliberately not UTC, since results must not depend on it."""
    session = build_session(
        "tapewatch-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["direct", "spread"])
def either_plan(request, spark) -> Iterator[str]:
    """Run a test once with the default plans and once with the plans for skewed keys and large lookups."""
    with configured(spark, TINY_LIMITS if request.param == "spread" else {}):
        yield request.param


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def detector(spark, small_dir) -> Detector:
    return load_model(spark, small_dir)


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    """Write the small tables, shuffled, with extra nulls and infinities, pruned trees and a heavily duplicated row."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in schemas.TABLE_SCHEMAS:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        table = table.group_by(table.column_names, use_threads=False).aggregate([])
        for position, column in enumerate(table.column_names):
            if column in (
                *schemas.OHLCV_COLUMNS,
                "price",
                "threshold",
                "value",
                "body",
            ):
                values = pc.if_else(rng.random(len(table)) < 0.01, None, table[column])
                if column in (*schemas.PRICE_COLUMNS, "price"):
                    values = pc.if_else(rng.random(len(table)) < 0.005, np.inf, values)
                table = table.set_column(position, column, values)
        row_indices = np.arange(len(table))
        if "ts" in table.column_names:
            row_indices = np.append(
                row_indices, np.full(len(table) // 2, rng.integers(len(table)))
            )
        pq.write_table(
            table.take(rng.permutation(row_indices)), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Write a dataset that contains the saved model and otherwise empty tables."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in schemas.TABLE_SCHEMAS:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        pq.write_table(
            table if name.startswith("model_") else table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def rough_detector(spark, rough_dir) -> Detector:
    return load_model(spark, rough_dir)
