"""Exact deduplication, so that near-duplicate and repeated-passage detection process each text only once."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch import settings
from tapewatch.llm.columns import digest, limit_arrow_batch_bytes, or_empty
from tapewatch.operators.joins import lookup_join
from tapewatch.sources.workspace import materialize


def get_distinct_texts(
    docs: DataFrame, summarize: Callable[[str], Column]
) -> DataFrame:
    """Materialize one row per distinct text, without shuffling or storing the texts themselves.

    Each row has the text's ``digest``, a unique ``node`` id, its size ``n_bytes``, its document count ``copies``, its
    smallest document id ``first_id``, and the fields of the struct returned by ``summarize``.
    """
    summaries = limit_arrow_batch_bytes(docs).select(
        "doc_id",
        digest("text").alias("digest"),
        F.octet_length(or_empty("text")).cast("long").alias("n_bytes"),
        summarize("text").alias("summary"),
    )
    texts = summaries.groupBy("digest", "n_bytes").agg(
        F.count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
        F.first("summary").alias("summary"),
    )
    node_id = F.monotonically_increasing_id().alias("node")
    return materialize(
        texts.select("digest", node_id, "n_bytes", "copies", "first_id", "summary.*")
    )


def drop_hot_key_duplicates(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``digest``, deduplicating hot keys so the result is safe to shuffle by digest.

    ``texts`` is the output of ``get_distinct_texts``. A text with more than ``max_group_rows`` copies is reduced to a
    single row, the one matching its ``first_id``.
    """
    hashed_docs = docs.select("doc_id", "text", digest("text").alias("digest"))
    hot_keys = texts.filter(
        F.col("copies") > settings.max_group_rows(docs.sparkSession)
    ).select("digest", "first_id")
    if hot_keys.isEmpty():
        return hashed_docs
    hot_keys = materialize(hot_keys)
    deduplicated = (
        lookup_join(hashed_docs, hot_keys, ["digest"])
        .filter("doc_id <=> first_id")
        .select(hashed_docs.columns)
        .distinct()
    )
    return deduplicated.unionByName(
        lookup_join(hashed_docs, hot_keys, ["digest"], "left_anti")
    )
