"""Column expressions that format numbers for display. Null inputs return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_SIGNIFICANT_DIGITS = 17


def format_fixed(value: Column | str, decimals: int) -> Column:
    """Format a number with fixed decimal places and no thousands separator.

    The exact binary value is rounded half to even, so 2.675 becomes ``2.67``.
    """
    return F.translate(F.format_number(value, decimals), ",", "")


def money(value: Column | str) -> Column:
    return F.concat(F.lit("$"), format_fixed(value, 2))


def format_percent(value: Column | str, decimals: int, suffix: str = "%") -> Column:
    return F.concat(format_fixed(value, decimals), F.lit(suffix))


def plain_decimal(value: Column) -> Column:
    """Format a finite ``value`` as the shortest round-trip decimal without an exponent, e.g. ``12.0``, ``0.0007``."""
    text = value.cast("string")
    sign = F.when(value < 0, "-").otherwise("")
    decimal_text = F.transform(
        F.array(_format_shortest_scientific(F.abs(value))), _scientific_to_decimal
    )[0]
    return F.when(text.contains("E"), F.concat(sign, decimal_text)).otherwise(text)


def _format_shortest_scientific(magnitude: Column) -> Column:
    """Return the shortest scientific notation that round-trips to ``magnitude``.

    Tries each precision because the default formatting before Java 19 sometimes emits an extra digit.
    """
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(_MAX_SIGNIFICANT_DIGITS - 1)),
        lambda decimals: F.printf(F.format_string("%%.%de", decimals), magnitude),
    )
    return F.get(
        F.filter(
            candidates, lambda candidate: candidate.try_cast("double") == magnitude
        ),
        0,
    )


def _scientific_to_decimal(scientific: Column) -> Column:
    digits = F.translate(F.substring_index(scientific, "e", 1), ".", "")
    n_int_digits = F.substring_index(scientific, "e", -1).try_cast("int") + 1
    return (
        F.when(
            n_int_digits <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -n_int_digits), digits),
        )
        .when(
            n_int_digits >= F.length(digits),
            F.concat(F.rpad(digits, n_int_digits, "0"), F.lit(".0")),
        )
        .otherwise(
            F.concat(
                F.left(digits, n_int_digits),
                F.lit("."),
                F.substr(digits, n_int_digits + 1),
            )
        )
    )
