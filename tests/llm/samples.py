"""Sample inputs for the corpus tests. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm.tables import TABLE_SCHEMAS
from tests.support import create_dataframe

FUNCTION_WORDS = {
    "en": "the of and to a in is that it for was on with as by at".split(),
    "de": "der die und den von zu das mit sich des auf für ist im dem ein".split(),
    "fi": "ja on ei se että oli hän mutta kun niin tai jos ne kuin myös nyt".split(),
}

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    *(
        "row",
        "digest",
        "node",
        "spans",
        "cut",
        "rest",
        "component",
        "kept",
        "alone",
        "size",
        "copies",
        "target",
    ),
    *(
        "stratum",
        "draw",
        "block",
        "shard",
        "slot",
        "order",
        "count",
        "task",
        "score",
        "language",
        "words",
        "_salt",
    ),
    *("token_ids", "decoded", "threshold", "priority", "with.dot"),
)


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    """Generate sentences that mix random words with the function words of ``lang``."""
    rng = random.Random(seed)
    function_words = FUNCTION_WORDS[lang]

    def generate_word() -> str:
        if rng.random() < 0.4:
            return rng.choices(
                function_words, [1 / rank for rank in range(1, len(function_words) + 1)]
            )[0]
        return "".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(4, 9)))

    sentences = (
        " ".join(generate_word() for _ in range(min(12, words - start)))
        for start in range(0, words, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def mutate_words(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return documents covering nulls in every column, empty and very long texts, and duplicate rows and ids."""
    rows = [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \t\n\v\f\r", None, None),
        (4, "one", "en", "web"),
        *[(5, prose(5), "en", "web")] * 3,
        (6, prose(5), None, "books"),
        (None, prose(7), "en", None),
        (None, prose(8), "", ""),
        (9, prose(9), "de", "books"),
        (9, prose(10), "de", "books"),
        (-(2**63), prose(11, 60_000), "en", "books"),
        (2**63 - 1, "x" * 100_000, "en", "web"),
        (
            12,
            "市場 ÉCOLE école\u00a0café\u2003\x00 🙂🙂 it's\x1c 12,5 \u0085 \r\n\n  end  ",
            "zh",
            "wéb",
        ),
    ]
    return [(*row, row[1] and len(row[1]) or None) for row in rows]


def documents(
    spark: SparkSession, texts: Sequence[str | None], lang: str = "en"
) -> DataFrame:
    """Create a multi-partition documents DataFrame, using each index in ``texts`` as the document id."""
    rows = [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_dataframe(spark, rows, TABLE_SCHEMAS["documents"]).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = (F.lit("mine").alias(name) for name in CLASHING_NAMES)
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("key"), F.lit(1)).alias("metadata")
    )


def preserves_clashing_columns(
    rows: list[dict], output_columns: Sequence[str] = ()
) -> bool:
    """Return whether all clashing columns other than ``output_columns`` are unchanged."""
    return all(
        row[name] == "mine"
        for row in rows
        for name in CLASHING_NAMES
        if name not in output_columns
    )


def listed(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
