"""Jobs that run each corpus operator on a full standard table and report one row per document or search result."""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewatch.llm.arrays import to_record_batches
from tapewatch.llm.chat import ChatFormatter, ChatTemplate
from tapewatch.llm.columns import limit_arrow_batch_bytes, or_empty
from tapewatch.llm.discriminant import QualityClassifier, statistics_column
from tapewatch.llm.mixing import Mixture
from tapewatch.llm.near_duplicates import NearDuplicateDetector
from tapewatch.llm.quality_rules import DivergenceRules
from tapewatch.llm.repeats import RepeatedPassageDetector
from tapewatch.llm.search import TopKSearch
from tapewatch.llm.sharding import HashTree
from tapewatch.llm.tables import load_multilingual_coder, read_corpus_table
from tapewatch.llm.toxicity import LanguageThresholds, ToxicityClassifier
from tapewatch.llm.words import word_count
from tapewatch.operators.joins import lookup_join
from tapewatch.sources.workspace import materialize

STANDARD_MIXTURE = Mixture(weights=(5, 2, 1), total=1.0, max_copies=3)
DECISION_SCORE = 0.3
SHARDS = 8
QUERY_STRIDE = 20
QUANTIZATION_STEPS = 64

_CONVERSATION_REPORT_SCHEMA = "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT"


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard mixture and report the words ``taken`` per document, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    allocations = STANDARD_MIXTURE.allocate(sizes, size=F.col("size"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, reporting its token count and digests of the token ids and decoded bytes."""
    tokenizer = load_multilingual_coder()
    encoded = tokenizer.encode(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return tokenizer.decode(encoded).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", "token_ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three of four folds, then score every document's toxicity and flag it using per-language thresholds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    train_labels = _read_distinct_labels(spark, data_dir, "toxic").where(~is_held_out)
    classifier = ToxicityClassifier.fit(docs, labels=train_labels)
    scored = materialize(classifier.score(docs).select("doc_id", "lang", "score"))
    thresholds = LanguageThresholds.calibrate(
        lookup_join(scored, train_labels, ["doc_id"])
    )
    return thresholds.flag(scored).select(
        *_prediction_columns(is_held_out), "threshold", "flagged"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four of five folds, then score every document's quality. Texts are read once and never shuffled."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    train_labels = _read_distinct_labels(spark, data_dir, "quality").where(~is_held_out)
    features = materialize(
        limit_arrow_batch_bytes(docs).select(
            "doc_id", statistics_column("text").alias("statistics")
        )
    )
    classifier = QualityClassifier.fit(
        lookup_join(features, train_labels, ["doc_id"]), statistics="statistics"
    )
    return classifier.score(features, "statistics").select(
        *_prediction_columns(is_held_out)
    )


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format and re-parse each conversation, reporting digests of its parsed turns and of the text in its loss spans.

    Only conversations that span multiple sections are shuffled a second time, to colocate their sections.
    """
    formatter = ChatFormatter()
    schema = StructType.fromDDL(_CONVERSATION_REPORT_SCHEMA)
    template = formatter.template
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (part for batch in batches for part in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        reports = (
            {"conv_id": conv_id, **_compute_conversation_digests(parts, template)}
            for conv_id, parts in conversations
        )
        return to_record_batches(reports, arrow_schema, size=lambda report: 256)

    multi_section_keys = materialize(
        turns.where(formatter.section() != 0)
        .select(F.struct("conv_id").alias("key"))
        .distinct()
    )
    keyed = turns.select(
        "conv_id", "turn", "role", "text", F.struct("conv_id").alias("key")
    )
    single_section, multi_section = (
        formatter.format(lookup_join(keyed, multi_section_keys, ["key"], how))
        for how in ("left_anti", "left_semi")
    )
    multi_section = multi_section.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return single_section.mapInArrow(audit_partition, schema).unionByName(
        multi_section.mapInArrow(audit_partition, schema)
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its near-duplicate component, using a Jaccard threshold of 0.85 on 3-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        NearDuplicateDetector(shingle_words=3, threshold=0.85).label(docs).drop("text")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth vector by inner product of the integer-quantized embeddings."""

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < math.inf,
            F.floor(QUANTIZATION_STEPS * component.cast("double")),
        )

    vectors = read_corpus_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", F.transform("embedding", quantize))
    return TopKSearch(k=20).search(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot (2 regions x 2 racks x 2 shards), and its shard after adding a ninth."""
    content = or_empty("text").cast("binary")
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    scaled_out_shard = HashTree.even(SHARDS + 1).shard_of(F.col("doc_id"))
    assignments = HashTree.even(SHARDS).assign(
        materialize(manifest), tie_break=["size", "text_crc32"]
    )
    return assignments.withColumn("grown_shard", scaled_out_shard)


def strip_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each text is covered by repeated 200-byte substrings, and a digest of the remaining bytes."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(or_empty("text")).cast("long")
    return (
        RepeatedPassageDetector(min_bytes=200)
        .mark(docs)
        .select(
            "doc_id",
            n_bytes.alias("n_bytes"),
            (n_bytes - F.length("kept_bytes")).alias("n_removed"),
            F.size("repeated_spans").cast("long").alias("n_spans"),
            F.sha2("kept_bytes", 256).alias("kept_sha256"),
        )
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base metrics, its divergence from its language's references, and whether it is kept."""
    return DivergenceRules().assess(read_corpus_table(spark, data_dir, "documents"))


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _read_distinct_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read non-null labels, deduplicated to avoid join fan-out when an id is repeated in both tables."""
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )
    return materialize(labels.dropna().distinct())


def _prediction_columns(is_held_out: Column) -> list[Column | str]:
    predicted = (F.col("score") >= DECISION_SCORE).cast("int")
    return [
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _compute_conversation_digests(
    parts: Iterable[dict], template: ChatTemplate
) -> dict:
    """Compute counts and digests incrementally. Digests cover the whole conversation, so ``parts`` must be in order."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        transcript = part["transcript"]
        counts["formatted_chars"] += len(transcript)
        for role, text in template.parse(transcript):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            text = template.unescape(transcript[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
