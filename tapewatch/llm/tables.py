"""Schemas and loaders for the corpus tables and tokenizer vocabulary used by the jobs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tapewatch.llm.bpe import BytePairCoder
from tapewatch.sources.tables import table_path

# Columns stored with narrower numeric types are widened on read.
TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_multilingual_coder(tokenizer_dir: str | None = None) -> BytePairCoder:
    """Load the multilingual BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BytePairCoder.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
