"""Tests for the quality rules. The low-quality texts are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.llm import quality_rules
from tapewatch.llm.quality_rules import DivergenceRules, jensen_shannon
from tapewatch.llm.tables import TABLE_SCHEMAS
from tapewatch.sources.workspace import materialize
from tests.llm import plain
from tests.llm.samples import (
    documents,
    listed,
    edge_case_rows,
    preserves_clashing_columns,
    prose,
)
from tests.support import evaluate_expression, create_dataframe, records


def test_jensen_shannon_is_zero_for_equal_and_one_for_disjoint_distributions(spark):
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    histograms = [[9, 0, 0], [0, 1, 2], [4, 4, 0], None]
    distances = evaluate_expression(
        spark,
        histograms,
        "ARRAY<INT>",
        lambda counts: jensen_shannon(counts, F.lit([2, 0, 0])),
    )
    assert distances == [
        0,
        pytest.approx(1),
        pytest.approx(partial_overlap_distance),
        None,
    ]


def test_base_metrics_match_reference_implementation(spark):
    rng = random.Random(8)
    unique_words = [f"w{index}" for index in range(70)]
    texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "b\t", "é|", "\r\n", "🙂<"], k=n))
        for n in range(0, 240, 2)
    ]
    texts += [" ".join(unique_words[:count]) for count in (7, 8, 19, 20)]
    texts += [
        " ".join(unique_words[:repeat_offset] + unique_words[:9])
        for repeat_offset in (50, 51)
    ]
    rows = records(DivergenceRules().assess(documents(spark, texts)))
    assert [
        row
        for row, text in zip(rows, texts, strict=True)
        if row | plain.compute_base_metrics(text) != row
    ] == []
    assert [row["base_failed"] for row in rows[-6:]] == [
        True,
        True,
        True,
        False,
        True,
        False,
    ]
    assert not any(row["kept"] and row["base_failed"] for row in rows)


def test_keeps_multilingual_prose_and_drops_low_quality_text_without_udfs(
    spark, either_plan, monkeypatch, capsys
):
    def explain_and_materialize(df: DataFrame) -> DataFrame:
        df.explain()
        return materialize(df)

    clean = [
        (prose(seed, 20 + 9 * seed, lang), lang)
        for lang in ("en", "de")
        for seed in range(40)
    ]
    clean += [
        (prose(50, 300, "de"), "en"),
        (prose(51, 300, "de"), None),
        (prose(52, 300, "fi"), "fi"),
    ]
    menu = " | ".join(word for word in prose(53, 300).split() if len(word) > 5)
    low_quality = [
        menu,
        prose(54).upper(),
        prose(55).replace(" ", "$$$ "),
        " ".join(map(str, range(5000, 5100))),
    ]
    labelled = [
        *clean,
        *((text, "en") for text in low_quality),
        *[(menu, "en"), (prose(56, 400).upper(), "de")] * 60,
    ]
    docs_df = create_dataframe(
        spark,
        [(n, text, lang, "web", 0) for n, (text, lang) in enumerate(labelled)],
        TABLE_SCHEMAS["documents"],
    )
    monkeypatch.setattr(quality_rules, "materialize", explain_and_materialize)
    filtered_df = explain_and_materialize(
        DivergenceRules().filter(materialize(docs_df))
    )
    assert [row["doc_id"] for row in records(filtered_df)] == list(range(len(clean)))
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_builds_per_language_references_at_high_cardinality(spark):
    def make_text(doc_id: int, filler: str) -> str:
        return " ".join(f"{filler} longword{doc_id}x{index}" for index in range(20))

    languages = [f"{index:04}" for index in range(1200)]
    labelled = [(lang, lang) for lang in languages for _ in range(2)] + [
        (lang, "123456") for lang in languages
    ]
    rows = [
        (doc_id, make_text(doc_id, filler), lang, "web", 0)
        for doc_id, (lang, filler) in enumerate(labelled)
    ]
    actual = records(
        DivergenceRules(min_reference_texts=1).assess(
            create_dataframe(spark, rows, TABLE_SCHEMAS["documents"])
        )
    )
    assert [row["kept"] for row in actual] == [
        lang == filler for lang, filler in labelled
    ]


def test_distances_are_null_below_minimum_text_length(spark):
    texts = [
        " ".join("ABCDEFGHIJKLMNOPQRSTUV"),
        prose(0, 24),
        *map(prose, range(1, 20)),
    ]
    rows = records(DivergenceRules().assess(documents(spark, texts)))[:3]
    actual = [
        (row["char_distance"] is None, row["word_distance"] is None, row["kept"])
        for row in rows
    ]
    assert actual == [(True, True, True), (False, True, True), (False, False, True)]


def test_edge_case_rows_fall_back_to_base_rules_without_references(odd_docs, no_docs):
    filtered_df = DivergenceRules().filter(odd_docs)
    rows = listed(filtered_df)
    assert filtered_df.columns == odd_docs.columns and preserves_clashing_columns(rows)
    expected = [
        text
        for _, text, *_ in edge_case_rows()
        if not plain.compute_base_metrics(text)["base_failed"]
    ]
    assert sorted(row["text"] for row in rows) == sorted(expected)
    assert DivergenceRules().filter(no_docs).isEmpty()
