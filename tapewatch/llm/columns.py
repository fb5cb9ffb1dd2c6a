"""Column expressions and row handling that the operators share."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch import settings
from tapewatch.llm.arrays import byte_lengths, slice_by_size
from tapewatch.operators.joins import lookup_join

_UNIFORM_BITS = 52


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even where the body uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def uniform(*keys: Column | str) -> Column:
    """A pseudo-random number strictly between 0 and 1 that depends on the keys alone."""
    return (
        F.shiftrightunsigned(F.xxhash64(*keys), 64 - _UNIFORM_BITS) + 0.5
    ) / 2.0**_UNIFORM_BITS


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def digest(text: Column | str) -> Column:
    """The SHA-256 of a text, which stands for it wherever the text itself need not travel."""
    return F.unhex(F.sha2(or_empty(text), 256))


def nest_columns(docs: DataFrame, **working: Column) -> DataFrame:
    """Move the caller's columns into a struct ``row``, where no working column can clash with them."""
    return docs.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working.items())
    )


def unnest_columns(nested: DataFrame, results: Sequence[str] = ()) -> DataFrame:
    """The caller's columns again, followed by the ``results``, which replace columns of the same name."""
    own = [
        name
        for name in nested.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return nested.select(*(F.col("row")[name].alias(name) for name in own), *results)


def join_nested(
    nested: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join nested documents to a lookup of any size, spreading a hot key by ``doc_id``."""
    return lookup_join(nested, lookup, on, how, salt_by=["row.doc_id"])


def limit_arrow_batch_bytes(rows: DataFrame) -> DataFrame:
    """Bound the session's Arrow batches by bytes, unless its owner has: ten thousand texts can be very large."""
    settings.set_defaults(
        rows.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)},
    )
    return rows


def text_udf(
    kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """A column function that runs a vectorized ``kernel`` on cache-sized slices of whole texts."""

    def sliced(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[rows]) for rows in slice_by_size(byte_lengths(texts))]
        )

    sliced.__name__ = kernel.__name__
    return F.arrow_udf(sliced, result_type)
