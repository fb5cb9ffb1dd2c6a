"""Toxicity scoring with a convolutional classifier, and per-language threshold calibration."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.arrays import byte_lengths, sigmoid, slice_by_size
from tapewatch.llm.columns import (
    limit_arrow_batch_bytes,
    join_nested,
    nest_columns,
    or_empty,
    text_udf,
    unnest_columns,
)
from tapewatch.llm.convnet import ConvNet, HashedTexts, Training
from tapewatch.operators.joins import lookup_join
from tapewatch.sources.workspace import materialize

_THRESHOLD_STEPS = 100
_NEUTRAL_PROBABILITY = 0.5


@dataclass(frozen=True)
class ToxicityClassifier:
    """Scores texts of any length without truncation. A score depends only on the text."""

    net: ConvNet

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        max_rows_per_label: int = 10_000,
        max_bytes_per_label: int = 12 * 1024 * 1024,
        training: Training = Training(),
        labels: DataFrame | None = None,
    ) -> "ToxicityClassifier":
        """Train on rows of ``text`` and ``label``, where 1 is toxic and 0 is non-toxic.

        Training runs in a single process on a hash-based sample of untruncated texts, capped by
        ``max_rows_per_label`` and ``max_bytes_per_label``. Other labels, including null, are ignored. Null texts are
        treated as empty and rows are deduplicated. If either label is absent, all texts get the same score.

        Alternatively, pass documents as ``examples_df`` and a table of ``doc_id`` and ``label`` as ``labels``.
        Only text hashes and byte lengths are joined to that table, regardless of its size.
        """
        text = or_empty("text")
        label_source_col = "label" if labels is None else "doc_id"
        examples_df = examples_df.select(
            text.alias("text"), label_source_col, F.xxhash64(text).alias("key")
        )
        sample, sampling_rates = _bounded_sample(
            examples_df, max_rows_per_label, max_bytes_per_label, labels
        )
        texts = sample["text"].combine_chunks()
        hashed = [
            doc
            for batch in slice_by_size(byte_lengths(texts))
            for doc in HashedTexts.of(texts[batch]).split()
        ]
        net = ConvNet.train(hashed, sample["label"].to_numpy(), training)
        if all(sampling_rates):
            # Correct the log-odds for the bias from sampling the two labels at different rates.
            net.intercept += math.log(sampling_rates[0] / sampling_rates[1])
        return cls(net)

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is toxic. Null and empty texts get the same score."""
        broadcast_params = docs_df.sparkSession.sparkContext.broadcast(vars(self.net))

        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(ConvNet(**broadcast_params.value).logits(HashedTexts.of(texts)))
            )

        return limit_arrow_batch_bytes(docs_df).withColumn(
            "score", text_udf(toxicity, "DOUBLE")("text")
        )


@dataclass(frozen=True)
class LanguageThresholds:
    """A ``threshold`` for each ``language`` that has enough examples, and a ``default`` for all others."""

    by_language: DataFrame
    default: float

    @classmethod
    def calibrate(
        cls, examples_df: DataFrame, min_toxic: int = 20
    ) -> "LanguageThresholds":
        """Find the thresholds, in steps of 0.01, that maximize F1 over all rows of ``lang``, ``score`` and ``label``.

        Ties go to the threshold closest to 0.5. The default is calibrated across all languages and applies when the
        language is null or has fewer than ``min_toxic`` toxic rows. It is 0.5 if the total is below ``min_toxic``.
        """
        toxic, step = F.col("toxic"), F.col("step")
        valid_df = examples_df.filter("label IN (0, 1) AND score BETWEEN 0 AND 1")
        binned_df = valid_df.select(
            or_empty("lang").alias("lang"),
            F.floor(F.col("score") * _THRESHOLD_STEPS),
            "label",
        )
        counts_df = (
            binned_df.toDF("lang", "bin", "label")
            .groupBy("lang", "bin", "label")
            .count()
        )
        counts_df = counts_df.withColumn(
            "language", F.explode(F.array("lang", F.lit(None)))
        )
        counts_df = counts_df.withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        flagged_count = F.when(F.col("bin") >= step, F.col("count")).otherwise(0)
        metrics_df = counts_df.groupBy("language", "step").agg(
            F.sum(F.col("label") * F.col("count")).alias("toxic"),
            F.sum(flagged_count).alias("flagged"),
            F.sum(F.col("label") * flagged_count).alias("caught"),
        )
        threshold = step / _THRESHOLD_STEPS
        sort_key = F.struct(
            2 * F.col("caught") / (toxic + F.col("flagged")),
            -F.abs(threshold - _NEUTRAL_PROBABILITY),
            step,
        )
        best_thresholds = metrics_df.filter(toxic >= max(min_toxic, 1)).groupBy(
            "language"
        )
        best_thresholds = materialize(
            best_thresholds.agg(F.max_by(threshold, sort_key).alias("threshold"))
        )
        default_row = best_thresholds.filter("language IS NULL").first()
        return cls(
            best_thresholds.filter("language != ''"),
            default_row.threshold if default_row else _NEUTRAL_PROBABILITY,
        )

    def flag(self, scored_df: DataFrame) -> DataFrame:
        """Add the ``threshold`` for each row's ``lang``, and ``flagged``, which is true if ``score >= threshold``."""
        joined_df = join_nested(
            nest_columns(scored_df, language=or_empty("lang")),
            self.by_language,
            ["language"],
        )
        threshold = F.coalesce("threshold", F.lit(self.default))
        output_cols = {
            "threshold": threshold,
            "flagged": F.col("row.score") >= threshold,
        }
        return unnest_columns(joined_df.withColumns(output_cols), list(output_cols))


def _bounded_sample(
    examples_df: DataFrame,
    max_rows: int,
    max_bytes: int,
    labels: DataFrame | None = None,
) -> tuple[pa.Table, list[float]]:
    """Return the distinct examples with the lowest hash keys within the limits, and each label's sampling rate.

    Sampling runs without the text column. Texts are then fetched by broadcasting at most ``max_rows`` keys per label.
    """
    examples_df = examples_df.withColumn("bytes", F.octet_length("text"))
    sizes_df = (
        examples_df
        if labels is None
        else lookup_join(examples_df.drop("text"), labels, ["doc_id"])
    )
    sizes_df = materialize(
        sizes_df.select(F.col("label").cast("int"), "key", "bytes")
        .filter("label IN (0, 1)")
        .distinct()
    )
    label_counts = dict(sizes_df.groupBy("label").count().collect())
    sampled_keys = []
    sampling_rates = []
    for label in (0, 1):
        is_eligible = (F.col("label") == label) & (F.col("bytes") <= max_bytes // 4)
        candidates = (
            sizes_df.filter(is_eligible).orderBy("key").limit(max_rows).toArrow()
        )
        n_sampled = int(
            np.searchsorted(
                np.cumsum(candidates["bytes"].to_numpy()), max_bytes, side="right"
            )
        )
        sampling_rates.append(n_sampled / label_counts.get(label, 1))
        sampled_keys.append(candidates[:n_sampled])
    keys_df = F.broadcast(
        examples_df.sparkSession.createDataFrame(
            pa.concat_tables(sampled_keys), sizes_df.schema
        )
    )
    sample = (
        examples_df.select("text", "key", "bytes")
        .join(keys_df, ["key", "bytes"])
        .distinct()
        .toArrow()
    )
    return (
        sample.sort_by([("key", "ascending"), ("label", "ascending")]),
        sampling_rates,
    )
