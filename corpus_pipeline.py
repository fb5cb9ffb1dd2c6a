"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage consumes the full output of the previous one and is materialized as Parquet before the next starts. All
stages except the last preserve the input columns. See each operator's docstring for how it handles null ids,
languages and sources, duplicate rows, extra columns and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm.jobs import STANDARD_MIXTURE
from tapewatch.llm.near_duplicates import NearDuplicateDetector
from tapewatch.llm.quality_rules import DivergenceRules
from tapewatch.llm.repeats import RepeatedPassageDetector
from tapewatch.llm.tables import load_multilingual_coder, read_corpus_table
from tapewatch.session import build_session
from tapewatch.sources.workspace import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or diverge from typical prose in their language."""
    return DivergenceRules().filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the smallest id in each cluster.

    Rows with no words are retained.
    """
    return NearDuplicateDetector(shingle_words=5, threshold=0.8).drop(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 200 bytes, drop documents left empty, and recompute ``n_chars``."""
    return (
        RepeatedPassageDetector(min_bytes=200)
        .remove(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to each source's target word share. Rows with no words are dropped."""
    return STANDARD_MIXTURE.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids`` and their count, ``n_tokens``. Null text produces no tokens."""
    return (
        load_multilingual_coder()
        .encode(docs)
        .withColumn("n_tokens", F.size("token_ids").cast("long"))
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument("data", help="folder with documents.parquet")
    parser.add_argument("output", help="new Parquet table for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
