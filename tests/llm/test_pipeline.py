from collections import Counter

from pyspark.sql import DataFrame

import corpus_pipeline
from tapewatch.llm.tables import TABLE_SCHEMAS
from tapewatch.sources.workspace import materialize
from tests.llm import plain
from tests.llm.samples import (
    mutate_words,
    listed,
    edge_case_rows,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)
from tests.support import create_dataframe


def collect_stage_outputs(docs_df: DataFrame) -> list[list[dict]]:
    outputs, columns = [], docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(docs_df.sparkSession, docs_df, ""))
        outputs.append(listed(docs_df))
    return outputs


def test_each_stage_processes_previous_stage_output(spark, coder):
    clean = {doc_id: prose(doc_id, 200) for doc_id in range(100, 140)}
    passage = prose(99, 60)
    # Inject synthetic low-quality text, a near duplicate, an exact duplicate, and two documents that share a passage.
    injected = {
        200: prose(200).upper(),
        201: mutate_words(clean[100], 1, 2),
        202: clean[101],
    }
    injected |= {203: f"{prose(203)}<{passage}>", 204: f"[{passage}]{prose(204)}"}
    rows = [
        (n, text, "en", ("web", "books")[n % 2], len(text))
        for n, text in (clean | injected).items()
    ]
    docs_df = materialize(
        with_clashing_columns(
            create_dataframe(
                spark, [*rows, *edge_case_rows()], TABLE_SCHEMAS["documents"]
            )
        )
    )
    filtered, deduplicated, stripped, mixed, encoded = collect_stage_outputs(docs_df)

    def count_ids(stage_rows: list[dict]) -> Counter:
        return Counter(row["doc_id"] for row in stage_rows)

    assert set(count_ids(listed(docs_df)) - count_ids(filtered)) == {
        1,
        2,
        3,
        4,
        12,
        200,
        2**63 - 1,
    }
    assert count_ids(filtered) - count_ids(deduplicated) == {5: 2, 6: 1, 201: 1, 202: 1}
    texts = {row["doc_id"]: row["text"] for row in stripped}
    assert count_ids(stripped) == count_ids(deduplicated) and all(
        row["n_chars"] == len(row["text"]) for row in stripped
    )
    assert texts == texts | clean | {203: f"{prose(203)}<>", 204: f"[]{prose(204)}"}
    assert count_ids(mixed) != count_ids(stripped) and {
        row["text"] for row in mixed
    } <= {row["text"] for row in stripped}
    reference = plain.build_tiktoken_encoding(coder)
    assert Counter(reference.decode(row["token_ids"]) for row in encoded) == Counter(
        row["text"] for row in mixed
    )
    assert count_ids(encoded) == count_ids(mixed) and preserves_clashing_columns(
        encoded, ["token_ids"]
    )


def test_pipeline_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
