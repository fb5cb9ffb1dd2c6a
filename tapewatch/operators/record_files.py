"""Validation of stored hand-off files: JSON arrays of ``{"datetime", "close", "volume", "ticker"}`` records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.numbers import finite
from tapewatch.functions.times import parse_time
from tapewatch.operators.strict_json import (
    with_non_inlined_column,
    is_number,
    string_value,
    with_parsed_json,
)

REJECTED_STATUSES = ("unreadable", "bad_record")

_FILE_SCHEMA = (
    "ARRAY<STRUCT<datetime STRING, close VARIANT, volume VARIANT, ticker VARIANT>>"
)
_NUMERIC_FIELDS = ("close", "volume")
_DECIMAL_PATTERN = r"^-?\d+(\.\d+)?\z"


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's ``status``, its record counts and the typed records as ``parsed``.

    The status is ``unreadable`` (not a complete JSON array of objects), ``empty``, ``bad_record`` or ``ok``.
    A record is valid if it has a ticker and a parseable timestamp, and its numeric fields are numbers, decimal
    strings or null. The ``body`` is kept for rejected files only.
    """
    records = F.col("parsed")
    valid_flags = F.col("parsed.good")
    parsed_df = with_parsed_json(files, "parsed", F.col("body"), _FILE_SCHEMA)
    typed_records = F.when(
        ~F.exists(records, F.isnull),
        F.transform(F.transform(records, _decode_record), _judged),
    )
    counted_df = with_non_inlined_column(
        parsed_df, "parsed", typed_records
    ).withColumns(
        {
            "records": F.array_size("parsed").cast("long"),
            "bad_records": F.array_size(F.array_remove(valid_flags, True)).cast("long"),
            "first_bad": (F.nullifzero(F.array_position(valid_flags, False)) - 1).cast(
                "int"
            ),
        }
    )
    status = (
        F.when(F.col("records").isNull(), "unreadable")
        .when(F.col("records") == 0, "empty")
        .when(F.col("bad_records") > 0, "bad_record")
        .otherwise("ok")
    )
    return counted_df.withColumns(
        {
            "status": status,
            "body": F.when(status.isin(*REJECTED_STATUSES), F.col("body")),
        }
    )


def get_rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return the files to quarantine, with their original body and validation status."""
    rejected_df = validated_df.filter(F.col("status").isin(*REJECTED_STATUSES))
    return rejected_df.select("file_id", "written_at", "body", "status")


def get_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Explode valid files to one row per record, numbered by position within the file."""
    records = validated_df.filter(F.col("status") == "ok").select(
        "file_id", F.posexplode("parsed").alias("record_no", "record")
    )
    return records.select("file_id", "record_no", "record.*").drop("good")


def _decode_record(record: Column) -> Column:
    """Decode a record's fields in a separate pass, since Spark re-evaluates an expression on each use in a lambda."""
    return F.struct(
        string_value(record["ticker"]).alias("ticker"),
        parse_time(record["datetime"]).alias("ts"),
        *(record[name].alias(name) for name in _NUMERIC_FIELDS),
        *(
            record[name].cast("string").alias(f"{name}_text")
            for name in _NUMERIC_FIELDS
        ),
    )


def _judged(record: Column) -> Column:
    is_valid = (record["ticker"] != "") & record["ts"].isNotNull()
    for name in _NUMERIC_FIELDS:
        text = record[f"{name}_text"]
        is_valid &= (
            text.isNull() | text.rlike(_DECIMAL_PATTERN) | is_number(record[name])
        )
    return F.struct(
        record["ticker"].alias("ticker"),
        record["ts"].alias("ts"),
        *(
            finite(record[f"{name}_text"].try_cast("double")).alias(name)
            for name in _NUMERIC_FIELDS
        ),
        F.coalesce(is_valid, F.lit(False)).alias("good"),
    )
