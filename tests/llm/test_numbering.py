from pyspark.sql import DataFrame

from tapewatch.llm import numbering
from tapewatch.sources.workspace import materialize
from tests.support import as_pandas, configured


def test_numbers_duplicate_rows_in_order_without_partition_skew(spark, monkeypatch):
    materialized_dfs = []

    def materialize_and_capture(df: DataFrame) -> DataFrame:
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(numbering, "materialize", materialize_and_capture)
    input_df = spark.range(4000).selectExpr(
        "id % 10 = 0 AS small", "if(id % 7 = 0, id - 2000, 0) AS value"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = as_pandas(
            numbering.with_row_number(input_df, ["small"], ["value"])
        ).sort_values("place")
    assert len(actual) == 4000
    for _, group in actual.groupby("small"):
        assert (
            group.place.tolist() == list(range(len(group)))
            and group.value.is_monotonic_increasing
        )
    assert as_pandas(materialized_dfs[1]).task.value_counts().max() < 1000
