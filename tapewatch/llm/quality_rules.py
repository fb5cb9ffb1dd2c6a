"""Document quality filtering by distribution divergence, in pure Spark SQL.

A document that passes the base length and repetition rules is profiled with two histograms: its character classes,
and the frequency of its language's most common words. Prose has nearly the same histograms regardless of topic, while
navigation menus, symbol-heavy text and all-caps text do not. Each histogram is compared with its language's reference
distribution by Jensen-Shannon distance. The reference is the corpus median, which is robust to low-quality outliers.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.llm.columns import (
    digest,
    join_nested,
    let,
    nest_columns,
    or_empty,
    unnest_columns,
)
from tapewatch.llm.words import WORD_PATTERN, words_of
from tapewatch.operators.joins import lookup_join
from tapewatch.sources.workspace import materialize

SYMBOLS = r"[#*$%&|<>]"
# Non-uppercase letters, uppercase letters, digits, sentence punctuation and symbols. Any other character in a word
# falls into a sixth class, and whitespace into a seventh.
CHARACTER_CLASSES = (
    r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    r"\p{L}",
    r"\p{N}",
    r"""[.,;:'"()\-]""",
    SYMBOLS,
)
# Inclusive upper rank of each common-word bin. All other words go into one extra bin.
COMMON_WORD_BINS = (2, 4, 8, 16, 32)
# Function words are short in every language; a long word with a high document frequency comes from boilerplate.
COMMON_WORD_CHARS = 5
REPEAT_WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_BINS = {"characters": len(CHARACTER_CLASSES) + 2, "words": len(COMMON_WORD_BINS) + 1}
_SHARE_STEPS = 2000
_MAJOR_LANGUAGES = 8
_VOCABULARIES = "ARRAY<STRUCT<lang: STRING, common: ARRAY<STRING>>>"


@dataclass(frozen=True)
class DivergenceRules:
    """Rejects documents that fail the base rules or diverge too far from their language's reference distributions.

    The base rules require ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated 8-word
    windows. Distances range from 0 to 1. They apply only to texts with at least ``min_compared_chars`` characters or
    ``min_compared_words`` words, and their limits are widened to allow for sampling noise at that text length. Either
    distance alone may reach its limit; combined, the squared distance-to-limit ratios must sum to at most 1.

    A document is compared with the language whose common words it matches best: its own ``lang`` or one of the eight
    largest, so a wrong or null ``lang`` is tolerated. Every language with at least ``min_reference_texts`` texts gets
    its own references, with no cap on the number of languages. Rarer languages skip the word comparison, and only the
    base rules apply if there is no reference. Each distinct text counts once towards a reference, and duplicate rows
    get the same result. Null and empty texts fail the base rules.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.35
    max_word_distance: float = 0.33
    min_compared_chars: int = 100
    min_compared_words: int = 25
    min_reference_texts: int = 10

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``MEASURES``, ``base_failed``, ``kept``, ``char_distance`` and ``word_distance``.

        A distance is null where it does not apply. Other columns of ``docs`` are dropped.
        """
        result_cols = "base_failed", "kept", "char_distance", "word_distance"
        return self._judged(docs).select("doc_id", *MEASURES, *result_cols)

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that pass the rules, unchanged."""
        rejected = materialize(
            self._judged(docs).filter("NOT kept").select("lang", "digest").distinct()
        )
        nested = nest_columns(docs, lang=or_empty("lang"), digest=digest("text"))
        return unnest_columns(
            join_nested(nested, rejected, ["lang", "digest"], "left_anti")
        )

    def _judged(self, docs: DataFrame) -> DataFrame:
        docs = docs.select(
            "doc_id", or_empty("lang").alias("lang"), or_empty("text").alias("text")
        )
        n_words = F.col("n_words")
        n_chars = _array_sum(F.col("characters"))
        base_failed = (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        vocabularies = materialize(
            _build_vocabularies(docs).filter(
                F.col("documents") >= self.min_reference_texts
            )
        )
        profiles = materialize(_profile_documents(docs, vocabularies)).withColumn(
            "base_failed", base_failed
        )

        references = materialize(self._references(profiles.filter(~base_failed)))
        char_distance = F.when(
            n_chars >= self.min_compared_chars,
            jensen_shannon("characters", "usual_characters"),
        )
        is_comparable = (n_words >= self.min_compared_words) & ~F.col("rare_language")
        word_distance = F.when(is_comparable, jensen_shannon("words", "usual_words"))
        scored = lookup_join(profiles, references, ["language"], "left")
        scored = scored.withColumns(
            {"char_distance": char_distance, "word_distance": word_distance}
        )
        outlier_score = _distance_to_limit_ratio(
            F.col("char_distance"), self.max_char_distance, "characters"
        )
        outlier_score += _distance_to_limit_ratio(
            F.col("word_distance"), self.max_word_distance, "words"
        )
        return scored.withColumn("kept", ~base_failed & (outlier_score <= 1))

    def _references(self, profiles: DataFrame) -> DataFrame:
        """Compute each bin's median relative frequency per language. Rounding bounds the distinct values in memory."""
        freqs = (
            F.transform(
                _normalize_counts(name), lambda freq: F.round(freq * _SHARE_STEPS)
            ).alias(name)
            for name in _BINS
        )
        medians = (
            F.array(*(F.median(F.col(name)[i]) for i in range(n_bins))).alias(
                f"usual_{name}"
            )
            for name, n_bins in _BINS.items()
        )
        distinct_texts = profiles.select("language", "digest", *freqs).distinct()
        references = distinct_texts.groupBy("language").agg(
            F.count("*").alias("texts"), *medians
        )
        return references.filter(F.col("texts") >= self.min_reference_texts)


def jensen_shannon(histogram: Column | str, reference: Column | str) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two unnormalized histograms, or null if either is null."""

    def bin_divergence(p: Column, q: Column) -> Column:
        terms = (
            F.when(prob > 0, prob * F.log2(2 * prob / (p + q))).otherwise(0.0)
            for prob in (p, q)
        )
        return sum(terms) / 2

    return F.sqrt(
        F.abs(
            _array_sum(
                F.zip_with(
                    _normalize_counts(histogram),
                    _normalize_counts(reference),
                    bin_divergence,
                )
            )
        )
    )


def _distance_to_limit_ratio(
    distance: Column, limit: float, histogram_col: str
) -> Column:
    """Divide the squared distance by the squared limit, widened by the expected sampling noise for the sample size."""
    noise = F.try_divide(
        F.lit((_BINS[histogram_col] - 1) / (8 * math.log(2))), _array_sum(histogram_col)
    )
    return F.zeroifnull(distance * distance / (limit**2 + noise))


def _build_vocabularies(docs: DataFrame) -> DataFrame:
    """Return each language's ``common`` words by descending document frequency, and the top word's document count.

    Documents are deduplicated on their list of short words, so copies of one page cannot dominate a vocabulary.
    """
    short_words = F.regexp_extract_all(
        "text", F.lit(rf"(?<!\S)\S{{1,{COMMON_WORD_CHARS}}}+(?!\S)"), 0
    )
    word_lists = docs.filter("lang != ''").select(
        "lang", F.array_join(F.array_distinct(short_words), " ").alias("list")
    )
    words = (
        word_lists.distinct()
        .select("lang", F.explode_outer(F.split("list", " ")).alias("word"))
        .filter("word != ''")
    )
    doc_freqs = words.groupBy("lang", "word").agg(F.count("*").alias("documents"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("documents"), "word")
    )
    top_words = doc_freqs.withColumn("rank", rank).filter(
        F.col("rank") <= COMMON_WORD_BINS[-1]
    )
    words_by_rank = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_words.groupBy("lang").agg(
        words_by_rank.alias("common"), F.max("documents").alias("documents")
    )


def _profile_documents(docs: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Compute each document's metrics and histograms with row-level expressions.

    The few major-language vocabularies are inlined in the query plan; the one for the document's ``lang`` is joined.
    """
    major_vocabs = dict(
        vocabularies.orderBy(F.desc("documents"), "lang")
        .select("lang", "common")
        .take(_MAJOR_LANGUAGES)
    )
    tokens = F.col("tokens")
    major_words = sorted({word for common in major_vocabs.values() for word in common})
    extra_words = F.filter("common", lambda word: ~word.isin(major_words))
    vocab_lookup = vocabularies.select(
        "lang",
        F.struct("lang", "common").alias("own"),
        extra_words.alias("further_words"),
    )
    tokenized = lookup_join(
        docs, vocab_lookup, ["lang"], "left", salt_by=["doc_id"]
    ).withColumn("tokens", words_of("text"))
    vocab_tokens = F.filter(
        tokens,
        lambda word: word.isin(major_words) | F.array_contains("further_words", word),
    )
    tokenized = tokenized.withColumn("listed", vocab_tokens).withColumn(
        "fit", _select_best_vocabulary(F.col("listed"), F.col("own"), major_vocabs)
    )
    profiles = tokenized.withColumns(
        {
            "digest": digest("text"),
            "language": F.col("fit.lang"),
            "n_words": F.size(tokens),
            "n_dup_lines": _count_duplicate_lines(F.col("text")),
            "n_repeat_words": _count_repeated_words(tokens),
            "classes": _count_character_classes(
                F.array_join(tokens, ""), CHARACTER_CLASSES
            ),
            "words": _count_common_words(
                F.col("listed"), F.col("fit.common"), F.size(tokens)
            ),
        }
    )
    word_chars = _array_sum("classes").cast("int")
    derived_cols = {
        "rare_language": (F.col("lang") != "") & F.col("own").isNull(),
        "word_chars": word_chars,
        "n_symbols": F.col("classes")[CHARACTER_CLASSES.index(SYMBOLS)],
        "characters": F.concat("classes", F.array(F.length("text") - word_chars)),
    }
    measure_cols = (F.col(name).cast("long") for name in MEASURES)
    language_cols = "lang", "language", "rare_language"
    return profiles.withColumns(derived_cols).select(
        "doc_id", *language_cols, "digest", *measure_cols, *_BINS
    )


def _select_best_vocabulary(
    words: Column, doc_vocab: Column, major_vocabs: Mapping[str, list[str]]
) -> Column:
    """Return the vocabulary matching the most distinct words, or null if there are no candidates.

    Ties go to ``doc_vocab``, then to ``major_vocabs`` in order.
    """
    entries = [
        {"lang": lang, "common": common} for lang, common in major_vocabs.items()
    ]
    candidates = F.concat(
        F.array_compact(F.array(doc_vocab)),
        F.from_json(F.lit(json.dumps(entries)), _VOCABULARIES),
    )

    def select_best(distinct_words: Column) -> Column:
        def score_candidate(entry: Column, index: Column) -> Column:
            return F.struct(
                F.size(F.array_intersect(entry["common"], distinct_words)),
                -index,
                entry.alias("entry"),
            )

        return F.array_max(F.transform(candidates, score_candidate))["entry"]

    return let(F.array_distinct(words), select_best)


def _count_character_classes(characters: Column, classes: Sequence[str]) -> Column:
    """Count characters per class, plus the unmatched remainder, by removing each class in turn, largest first."""

    def lengths(remaining: Column, classes: Sequence[str]) -> Column:
        if not classes:
            return F.array(F.length(remaining))
        pattern, *others = classes
        return let(
            remaining,
            lambda text: F.concat(
                lengths(text, ()),
                lengths(F.regexp_replace(text, f"{pattern}+", ""), others),
            ),
        )

    return let(
        lengths(characters, classes),
        lambda sizes: _zip_with_offset(sizes, 1, lambda a, b: a - F.zeroifnull(b)),
    )


def _count_common_words(words: Column, common: Column, n_words: Column) -> Column:
    def build_histogram(ranks: Column) -> Column:
        def count_in_range(low: int, high: int) -> Column:
            return F.size(F.filter(ranks, lambda rank: (rank > low) & (rank <= high)))

        bin_counts = (
            count_in_range(low, high) for low, high in pairwise((0, *COMMON_WORD_BINS))
        )
        return F.array(*bin_counts, n_words - F.size(ranks))

    ranks = let(
        common,
        lambda vocab: F.transform(words, lambda word: F.array_position(vocab, word)),
    )
    return let(F.filter(ranks, lambda rank: rank > 0), build_histogram)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated window. Windows are compared by 64-bit hashes built by prefix doubling."""

    def double_window(hashes: Column, width: int) -> Column:
        return let(
            hashes,
            lambda halves: _zip_with_offset(
                halves, width, lambda a, b: F.xxhash64(a, b)
            ),
        )

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        return _array_sum(
            _zip_with_offset(
                starts,
                1,
                lambda start, next_start: F.least(
                    next_start - start, F.lit(REPEAT_WINDOW)
                ),
            )
        )

    def count_repeated(hashes: Column) -> Column:
        windows = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_repeats,
            let(let(F.sort_array(windows), find_repeat_starts), count_covered),
        ).otherwise(0)

    hashes = reduce(
        double_window,
        (1 << power for power in range(REPEAT_WINDOW.bit_length() - 1)),
        words,
    )
    return let(
        F.slice(hashes, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))),
        count_repeated,
    )


def _zip_with_offset(
    values: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the one ``offset`` positions later, or with null past the end of the array."""
    return F.zip_with(values, F.slice(values, offset + 1, F.size(values)), combine)


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column | str) -> Column:
    return let(
        _array_sum(counts),
        lambda total: F.transform(counts, lambda count: F.try_divide(count, total)),
    )
