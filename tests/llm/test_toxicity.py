"""Tests for toxicity classification. All toxic words and labels are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapewatch.llm import convnet, toxicity
from tapewatch.llm.convnet import ConvNet, HashedTexts, Training
from tapewatch.llm.toxicity import LanguageThresholds, ToxicityClassifier
from tests.llm.samples import (
    documents,
    listed,
    edge_case_rows,
    preserves_clashing_columns,
    prose,
)
from tests.support import create_dataframe, records

INSULTS = ("blargh", "Zorfling!", "zorfish", "zorfed,", "zorfer")
EXAMPLE_SCHEMA = "text STRING, label INT"
SCORED_SCHEMA = "lang STRING, score DOUBLE, label INT"
SHORT_TRAINING = Training(steps=150)


def make_text_with_word(seed: int, word: str, num_words: int = 60) -> str:
    words = prose(seed, num_words).split()
    words.insert(random.Random(seed).randrange(num_words + 1), word)
    return " ".join(words)


def make_labeled_examples(seeds: range) -> list[tuple]:
    return [
        (
            (make_text_with_word(seed, INSULTS[seed % 5]), 1)
            if seed % 4 == 0
            else (prose(seed, 61), 0)
        )
        for seed in seeds
    ]


def hash_texts(texts: list[str]) -> HashedTexts:
    return HashedTexts.of(pa.array(texts))


@pytest.fixture(scope="module")
def classifier(spark) -> ToxicityClassifier:
    rows = [*make_labeled_examples(range(400)), (None, 0), ("blargh", None), ("the", 7)]
    return ToxicityClassifier.fit(
        create_dataframe(spark, rows, EXAMPLE_SCHEMA), training=SHORT_TRAINING
    )


def test_classifies_held_out_texts_and_unseen_inflections(spark, classifier):
    held_out = [
        *make_labeled_examples(range(400, 600)),
        (make_text_with_word(1, "zorfers"), 1),
        (prose(2, 50_000) + " BLARGH", 1),
    ]
    rows = listed(classifier.score(create_dataframe(spark, held_out, EXAMPLE_SCHEMA)))
    assert [
        row["text"][-40:] for row in rows if (row["score"] >= 0.3) != row["label"]
    ] == []


def test_wider_filters_learn_word_order():
    def make_bigram_dataset(seeds: range) -> tuple[HashedTexts, np.ndarray]:
        texts = [
            make_text_with_word(seed, "go away" if seed % 2 else "away go", 6)
            for seed in seeds
        ]
        return hash_texts(texts), np.array(seeds) % 2

    (texts, labels), (held_out, expected) = make_bigram_dataset(
        range(600)
    ), make_bigram_dataset(range(600, 800))
    net = ConvNet.train(texts.split(), labels)
    assert ((net.logits(held_out) > 0) == expected).mean() > 0.95


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    batch = hash_texts([prose(1, 9), "", "one"])
    labels = np.array([1, 0, 1])
    net = ConvNet.train([], labels[:0])
    net.embeddings, net.filters = net.embeddings.astype(float), net.filters.astype(
        float
    )
    used_indices = np.unique(batch.rows)[:-1]
    net.embeddings[used_indices] = rng.normal(
        0, 0.3, (len(used_indices), convnet.DIMENSIONS)
    )
    net.biases, net.weights = rng.normal(0, 0.3, (2, len(net.filters)))
    dense_grads, row_indices, row_grads = net.gradients(batch, labels)
    embedding_grads = np.zeros_like(net.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)

    def compute_loss() -> float:
        return np.logaddexp(0, (1 - 2 * labels) * net.logits(batch)).mean()

    parameters = [
        net.filters,
        net.biases,
        net.weights,
        net.intercept,
        net.embeddings[:-1],
    ]
    for parameter, gradient in zip(parameters, [*dense_grads, embedding_grads[:-1]]):
        max_grad_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        parameter[max_grad_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[max_grad_index], rel=0.02
        )
        parameter[max_grad_index] -= 1e-3


def test_logits_are_independent_of_batching_and_chunk_size(classifier, monkeypatch):
    texts = ["", "blargh", "", prose(1), make_text_with_word(2, "zorfish"), "x"]
    unbatched_logits = [classifier.net.logits(hash_texts([text]))[0] for text in texts]
    monkeypatch.setattr(convnet, "_WORDS_AT_ONCE", 7)
    assert classifier.net.logits(hash_texts(texts)) == pytest.approx(
        unbatched_logits, abs=1e-4
    )


def test_scores_and_flags_edge_case_rows(spark, classifier, odd_docs, no_docs):
    thresholds = LanguageThresholds.calibrate(
        create_dataframe(spark, [], SCORED_SCHEMA)
    )
    rows = listed(thresholds.flag(classifier.score(odd_docs)))
    assert len(rows) == len(edge_case_rows()) and preserves_clashing_columns(
        rows, ["score", "threshold"]
    )
    assert all(0 <= row["score"] <= 1 and row["threshold"] == 0.5 for row in rows)
    assert len({row["score"] for row in rows if not row["text"]}) == 1
    assert thresholds.flag(classifier.score(no_docs)).isEmpty()


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([("a", 0), ("b", 0), ("b", 0)], 0.25)]
)
def test_score_is_constant_for_empty_or_single_class_training_data(spark, rows, score):
    scored_df = ToxicityClassifier.fit(
        create_dataframe(spark, rows, EXAMPLE_SCHEMA)
    ).score(documents(spark, ["a", None]))
    assert [row["score"] for row in listed(scored_df)] == pytest.approx([score] * 2)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = create_dataframe(
        spark, make_labeled_examples(range(400)) * 2, EXAMPLE_SCHEMA
    ).withColumn("key", F.xxhash64("text"))
    sample, sampling_rates = toxicity._bounded_sample(df, max_rows=50, max_bytes=10**6)
    assert sampling_rates == [50 / 300, 50 / 100] and len(sample) == 100
    assert toxicity._bounded_sample(df.repartition(5), 50, 10**6)[0] == sample
    assert (
        7000
        < sum(toxicity._bounded_sample(df, 50, 4000)[0]["bytes"].to_pylist())
        <= 8000
    )


def test_calibrates_thresholds_per_language(spark):
    scores = {
        "de": (0.105, 0.205),
        "en": (0.705, 0.905),
        "fr": (0.1, 0.9),
        None: (0.01, 0.03),
    }
    rows = [
        (lang, score, label)
        for lang, class_scores in scores.items()
        for label, score in enumerate(class_scores)
    ] * 20
    rows += [("fi", 0.99, 1), ("en", None, 1), ("en", 0.2, None)]
    thresholds = LanguageThresholds.calibrate(
        create_dataframe(spark, rows, SCORED_SCHEMA)
    )
    docs = create_dataframe(
        spark, list(enumerate([*scores, "fi"])), "doc_id INT, lang STRING"
    ).withColumn("score", F.lit(0.3))
    actual = [
        (row["threshold"], row["flagged"]) for row in records(thresholds.flag(docs))
    ]
    assert actual == [
        (0.2, True),
        (0.71, False),
        (0.5, False),
        (0.2, True),
        (0.2, True),
    ]
