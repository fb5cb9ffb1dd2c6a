"""Tests for the quality classifier. The low-quality texts and labels are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tapewatch.llm.discriminant import (
    STATISTICS,
    QualityClassifier,
    compute_document_statistics,
)
from tests.llm.samples import (
    documents,
    listed,
    edge_case_rows,
    preserves_clashing_columns,
    prose,
)
from tests.support import create_dataframe, records

EXAMPLE_SCHEMA = "text STRING, label INT"
CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: f"{text.split()[1]} " * 80,
)


def make_labeled_examples(seeds: range) -> list[tuple]:
    texts = {seed: prose(seed, 30 + seed % 200) for seed in seeds}
    return [
        (CORRUPTIONS[seed % 3](text), 0) if seed % 5 == 0 else (text, 1)
        for seed, text in texts.items()
    ]


@pytest.fixture(scope="module")
def classifier(spark) -> QualityClassifier:
    return QualityClassifier.fit(
        create_dataframe(
            spark,
            [*make_labeled_examples(range(300)), ("a", None), ("b", 2)],
            EXAMPLE_SCHEMA,
        ).repartition(4)
    )


def test_statistics_are_normalized_by_text_length():
    stats, null_stats = compute_document_statistics(
        pa.array(["Go 2, go 2,\nnever#", None])
    )
    ratios = dict(zip(STATISTICS[:-1], np.sin(stats[:-1]) ** 2))
    byte_counts = {
        "capitals": 1,
        "digits": 2,
        "line_ends": 1,
        "white_space": 3,
        "sentence_marks": 2,
        "symbols": 1,
    }
    word_counts = {
        "short_words": 4,
        "repeated_words": 2,
        "commonest_word": 1,
        "repeated_pairs": 1,
    }
    expected = {name: n / 18 for name, n in byte_counts.items()} | {
        name: n / 5 for name, n in word_counts.items()
    }
    assert ratios == pytest.approx(expected)
    assert stats[-1] == pytest.approx(np.log(6)) and not null_stats.any()


def test_classifies_held_out_examples_correctly(spark, classifier):
    rows = listed(
        classifier.score(
            create_dataframe(
                spark, make_labeled_examples(range(300, 600)), EXAMPLE_SCHEMA
            )
        )
    )
    assert all((row["score"] >= 0.3) == row["label"] for row in rows)


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    texts = [prose(seed, 40 + seed % 9) for seed in range(200)]
    labels = (np.arange(200) % 9 > 2).astype(int)
    model = QualityClassifier.fit(
        create_dataframe(
            spark, list(zip(texts, labels.tolist())), EXAMPLE_SCHEMA
        ).repartition(3),
        0.3,
        0.2,
    )
    features = compute_document_statistics(pa.array(texts))
    class_samples = [features[labels == label] for label in (0, 1)]
    pooled_cov = sum(
        np.cov(samples.T, bias=True) * len(samples) / 200 for samples in class_samples
    )
    densities = []
    for samples in class_samples:
        blended_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        centred = features - samples.mean(axis=0)
        covariance = 0.8 * blended_cov + np.diag(0.2 * np.diag(blended_cov) + 1e-4)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    scores = [row["score"] for row in records(model.score(documents(spark, texts)))]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-6)


def test_scores_edge_case_rows(classifier, odd_docs, no_docs):
    rows = listed(classifier.score(odd_docs))
    assert len(rows) == len(edge_case_rows()) and preserves_clashing_columns(
        rows, ["score"]
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert len({row["score"] for row in rows if not row["text"]}) == 1
    assert classifier.score(no_docs).isEmpty()


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([("a", 1)] * 2, 0.75), ([(None, 0), ("", 1)], 0.5)]
)
def test_uninformative_training_data_yields_class_prior(spark, rows, score):
    scored_df = QualityClassifier.fit(
        create_dataframe(spark, rows, EXAMPLE_SCHEMA)
    ).score(documents(spark, [prose(1), None]))
    assert [row["score"] for row in listed(scored_df)] == pytest.approx([score] * 2)
