"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) of document statistics.

Each class is modelled as a Gaussian over transformed text statistics. Its covariance is shrunk towards the pooled
covariance and towards its diagonal, which keeps it invertible with few examples. Fitting aggregates moments over all
examples in Spark.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.arrays import (
    find_run_offsets,
    flatten_bytes,
    list_array,
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sigmoid,
)
from tapewatch.llm.columns import limit_arrow_batch_bytes, text_udf
from tapewatch.llm.words import WHITE_SPACE, Words

BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_ends": b"\n",
    "white_space": WHITE_SPACE.replace(b"\n", b""),
    "sentence_marks": b".,",
    "symbols": string.punctuation.encode().translate(None, b".,"),
}
STATISTICS = (
    *BYTE_CLASSES,
    "short_words",
    "repeated_words",
    "commonest_word",
    "repeated_pairs",
    "length",
)

_SHORT_WORD_BYTES = 3
_MIN_VARIANCE = 1e-4


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text.

    Ratios use the variance-stabilising arcsine square root transform, and the word count is log-transformed.
    """
    (data, offsets), words = flatten_bytes(texts), Words.of(texts)
    n_words = np.diff(words.offsets)
    hashes = words.hashes()
    text_ids = offsets_to_segment_ids(words.offsets)
    n_short = np.diff(
        lengths_to_offsets(words.lengths <= _SHORT_WORD_BYTES)[words.offsets]
    )
    bigram_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
    word_repeats, max_repeats = _count_repeats(hashes, text_ids, len(texts))
    bigram_repeats, _ = _count_repeats(
        splitmix64(splitmix64(hashes[bigram_starts]) + hashes[bigram_starts + 1]),
        text_ids[bigram_starts],
        len(texts),
    )

    byte_ratios = (
        _count_byte_classes(data, offsets) / np.maximum(np.diff(offsets), 1)[:, None]
    )
    word_ratios = (
        np.column_stack([n_short, word_repeats, max_repeats, bigram_repeats])
        / np.maximum(n_words, 1)[:, None]
    )
    return np.column_stack(
        [np.arcsin(np.sqrt(np.hstack([byte_ratios, word_ratios]))), np.log1p(n_words)]
    )


def statistics_column(text: Column | str) -> Column:
    """Return a text's ``STATISTICS`` as an array column that can be stored and joined instead of the text."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return list_array(
            compute_document_statistics(texts).ravel(),
            np.arange(len(texts) + 1) * len(STATISTICS),
        )

    return text_udf(compute_statistics, "ARRAY<DOUBLE>")(text)


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian, weighted by the class prior.

    ``whitening`` is the inverse of the covariance's Cholesky factor. ``constant`` is the log prior minus half the
    log-determinant of the covariance.
    """

    mean: np.ndarray
    whitening: np.ndarray
    constant: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square(
            np.einsum("ij,nj->ni", self.whitening, features - self.mean)
        ).sum(axis=1)
        return self.constant - mahalanobis / 2


@dataclass(frozen=True)
class QualityClassifier:
    """Scores texts by the difference between two classes' log densities. Scores depend only on the text.

    The ``text`` column is not required if ``statistics`` names a column precomputed with ``statistics_column``.
    """

    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        pooling: float = 0.75,
        shrinkage: float = 0.1,
        statistics: str | None = None,
    ) -> "QualityClassifier":
        """Fit on all rows of ``text`` and ``label``, where 1 means good quality and 0 means poor.

        ``pooling`` shrinks each class's covariance towards the pooled covariance, and ``shrinkage`` towards its
        diagonal. Other labels, including null, are ignored; null text is treated as empty, and duplicate rows all
        count. If either class is missing, every text scores the smoothed positive rate (0.5 with no examples).
        """
        examples = (
            limit_arrow_batch_bytes(examples)
            .withColumn("label", F.col("label").cast("int"))
            .filter("label IN (0, 1)")
        )
        examples = examples.select(
            "label", _resolve_statistics_column(statistics).alias("statistics")
        )
        sums = (
            examples.mapInArrow(_partial_moments, "cell BIGINT, value DOUBLE")
            .groupBy("cell")
            .agg(F.sum("value"))
        )
        moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
        for flat_index, value in sums.collect():
            moments.flat[flat_index] = value
        return cls.from_moments(moments, pooling, shrinkage)

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityClassifier":
        """Build a classifier from ``moments``, the per-label sums of the outer products of ``[1, *statistics]``."""
        counts = moments[:, 0, 0]
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            return cls(
                *(
                    Gaussian.of(
                        np.zeros(len(STATISTICS)), np.eye(len(STATISTICS)), prior
                    )
                    for prior in priors
                )
            )
        means = moments[:, 0, 1:] / counts[:, None]
        covariances = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        covariances = (1 - pooling) * covariances + pooling * np.average(
            covariances, axis=0, weights=counts
        )
        identity = np.eye(len(STATISTICS))
        covariances = (1 - shrinkage) * covariances + (
            shrinkage * covariances + _MIN_VARIANCE
        ) * identity
        return cls(*map(Gaussian.of, means, covariances, priors))

    def score(self, docs: DataFrame, statistics: str | None = None) -> DataFrame:
        """Add ``score``, the probability that the whole text is good quality. Null and empty texts score the same."""
        good, poor = self.good, self.poor

        @F.arrow_udf("DOUBLE")
        def score_quality(feature_vectors: pa.Array) -> pa.Array:
            features = _to_feature_matrix(feature_vectors)
            return pa.array(
                sigmoid(good.log_density(features) - poor.log_density(features))
            )

        return limit_arrow_batch_bytes(docs).withColumn(
            "score", score_quality(_resolve_statistics_column(statistics))
        )


def _resolve_statistics_column(statistics: str | None) -> Column:
    return F.col(statistics) if statistics else statistics_column("text")


def _to_feature_matrix(feature_vectors: pa.Array) -> np.ndarray:
    return feature_vectors.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _count_byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    membership = np.array(
        [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)],
        np.float64,
    )
    histograms = np.bincount(
        256 * offsets_to_segment_ids(offsets) + data, minlength=256 * (len(offsets) - 1)
    )
    return histograms.reshape(-1, 256) @ membership


def _count_repeats(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeated hashes per text, excluding first occurrences: in total and for the most frequent hash."""
    total_repeats, max_repeats = np.zeros((2, n_texts), np.int64)
    if len(hashes):
        id_bits = n_texts.bit_length()
        run_offsets = find_run_offsets(
            np.sort(text_ids.astype(np.uint64) << (64 - id_bits) | hashes >> id_bits)
        )
        np.add.at(total_repeats, text_ids[run_offsets[:-1]], np.diff(run_offsets) - 1)
        np.maximum.at(max_repeats, text_ids[run_offsets[:-1]], np.diff(run_offsets) - 1)
    return total_repeats, max_repeats


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in batches:
        labels = batch["label"].to_numpy()
        features = np.column_stack(
            [np.ones(len(labels)), _to_feature_matrix(batch["statistics"])]
        )
        for label in (0, 1):
            moments[label] += features[labels == label].T @ features[labels == label]
    yield pa.record_batch({"cell": np.arange(moments.size), "value": moments.ravel()})
