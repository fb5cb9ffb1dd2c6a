"""A strict ``from_json`` wrapper for message validation.

The built-in ignores content after the first value, accepts single quotes and coerces any token to a
string. This module requires exactly one JSON value. The only extensions are the unquoted ``NaN``,
``Infinity`` and ``-Infinity`` that Python producers emit.

Keys, strings and numbers may have any length. The only limit is nesting deeper than 1,000 levels, which would
overflow the parser's stack. Behavior for duplicate keys is unspecified.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_TOKEN_LENGTH = str(2**31 - 1)
_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "mismatch",
    "maxNumLen": _MAX_TOKEN_LENGTH,
    "maxStringLen": _MAX_TOKEN_LENGTH,
}
_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
_LONG_KEY_CHARS = 25_000
_LONG_KEY = rf'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}}){{{_LONG_KEY_CHARS},}}+"(?=\s*+:)'
_NONSTANDARD_INFINITY = r"INF|\+Infinity"
_NON_STRING_PREFIX = r"^([-0-9\[{]|true|false|NaN|Infinity)"


def with_parsed_json(
    df: DataFrame,
    name: str,
    text: Column,
    data_type: str,
    null_on_mismatch: bool = False,
) -> DataFrame:
    """Add ``text`` parsed as ``data_type``; null unless it is one complete JSON value of that type in UTF-8.

    With ``null_on_mismatch`` a field of the wrong type becomes null and the rest of its object is kept.
    """
    # Wrap the text in an envelope that ends with its checksum. The parser only reaches the checksum with a
    # single value in the array if the text is not truncated and has no trailing content.
    checksum = F.hash(text)
    envelope = F.concat(
        F.lit('{"values":['),
        _blank_long_keys(text),
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        envelope, f"values ARRAY<{data_type}>, seal INT, mismatch STRING", _OPTIONS
    )
    outside_strings = F.regexp_replace(text, _STRING_TOKEN, "")
    has_nonstandard_inf = (
        text.contains("INF") | text.contains("+Inf")
    ) & outside_strings.rlike(_NONSTANDARD_INFINITY)

    result = F.col(name)
    is_valid = (
        (result["seal"] == checksum)
        & (F.size(result["values"]) == 1)
        & F.is_valid_utf8(text)
        & ~has_nonstandard_inf
    )
    if not null_on_mismatch:
        is_valid &= result["mismatch"].isNull()
    return with_non_inlined_column(
        with_non_inlined_column(df, name, parsed),
        name,
        F.when(is_valid, F.get(result["values"], 0)),
    )


def with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but stop the optimizer from inlining an expensive expression into every filter on it."""
    return df.withColumn(name, F.explode_outer(F.array(value)))


def string_value(variant: Column) -> Column:
    """Return the value of a JSON string, or null for any other JSON type."""
    text = variant.cast("string")
    # The type check is slow, and only needed for text that another type could have produced.
    return F.when(
        ~text.rlike(_NON_STRING_PREFIX) | (F.schema_of_variant(variant) == "STRING"),
        text,
    )


def is_number(variant: Column) -> Column:
    return F.schema_of_variant(variant).rlike("^(BIGINT|DOUBLE|DECIMAL)")


def _blank_long_keys(text: Column) -> Column:
    """Replace well-formed keys that exceed the parser's limit with empty keys. No schema field has such a name."""
    long_key_pattern = rf'\G((?:[^"]++|(?!{_LONG_KEY}){_STRING_TOKEN})*+){_LONG_KEY}'
    blanked = F.regexp_replace(text, long_key_pattern, '$1""')
    return F.when(F.octet_length(text) > 2 * _LONG_KEY_CHARS, blanked).otherwise(text)
