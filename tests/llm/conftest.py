import os
from collections.abc import Callable, Iterator

import hypothesis
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tapewatch.llm.bpe import BytePairCoder
from tapewatch.llm.tables import TABLE_SCHEMAS, load_multilingual_coder
from tapewatch.sources.workspace import materialize
from tests.llm.samples import edge_case_rows, with_clashing_columns
from tests.support import configured, create_dataframe

hypothesis.settings.register_profile(
    "repeatable", deadline=None, derandomize=True, database=None, max_examples=200
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a dataset with enough labels to measure a classifier's accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Return edge-case documents with extra columns whose names collide with the operators' own columns."""
    return materialize(
        with_clashing_columns(
            create_dataframe(
                spark, edge_case_rows(), TABLE_SCHEMAS["documents"]
            ).repartition(2)
        )
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return materialize(create_dataframe(spark, [], TABLE_SCHEMAS["documents"]))


@pytest.fixture(scope="session")
def coder() -> BytePairCoder:
    return load_multilingual_coder()


@pytest.fixture
def stored_plans(spark, monkeypatch, capsys) -> Iterator[Callable[[], str]]:
    """Yield a function that returns the query plans of the DataFrames written so far.

    Automatic broadcast joins are disabled to simulate large tables.
    """
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda self, df: df.explain("formatted") or original_init(self, df),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda: capsys.readouterr().out
