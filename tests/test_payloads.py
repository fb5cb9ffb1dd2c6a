"""Test JSON validation against Python's parser. All payloads are synthetic, and many are deliberately malformed."""

import json
import random
import re
import sys
from datetime import UTC, datetime

import pytest

from tapewatch import schemas
from tapewatch.operators.quotes import decode_messages
from tapewatch.operators.record_files import (
    get_accepted_records,
    validate_files,
    get_rejected_files,
)
from tapewatch.operators.requests import check_requests
from tests.support import at, create_dataframe, records

NOW = at("2025-03-14")
UNREADABLE = object()

EDGE_CASE_VALUES = [
    *(
        "null",
        "true",
        "false",
        "0",
        "-0",
        "0.0",
        "17",
        "-2.5",
        "1e2",
        "1E-7",
        "1e999",
        "12.0",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "0.1234567890123456789012345678901234567890123",
    ),
    *(
        "NaN",
        "Infinity",
        "-Infinity",
        "+Infinity",
        "-INF",
        "nan",
        "01",
        "+1",
        ".5",
        "1.",
        "0x1",
    ),
    *(
        '""',
        '" "',
        '"12.5"',
        '"-3"',
        '"1e3"',
        '"1,200"',
        '" 7"',
        '"NaN"',
        '"null"',
        '"true"',
        '"[]"',
        '"INFY"',
    ),
    *('"\\u00e9\\n\\"x\\\\"', '"é市場"', '"bad \\x escape"', '"raw\ttab"', "'single'"),
    *(
        "[]",
        "{}",
        "[1]",
        '{"a": [1, {"b": null}]}',
        "[1,]",
        "[1,,2]",
        '{"a" 1}',
        '"2025-01-10 09:30:00-05:00"',
    ),
    *("1." + "5" * 1200, "9" * 1200, "-0." + "0" * 60_000 + "1"),
]
LONG_KEYS = [
    "k" * 60_000,
    '\\"🙂\\u00e9' * 30_000,
    "k" * 60_000 + "\\x",
    "k" * 60_000 + "\t",
]


def generate_payload_variants(template: str, valid_values: list[str]) -> list[str]:
    """Return a valid payload plus variants with edge-case values, wrappers, truncation and random corruption."""
    baseline = template % tuple(valid_values)
    payloads = [baseline, f" \n{baseline}\t", *EDGE_CASE_VALUES, "", " "]
    payloads += [
        template % (*valid_values[:i], edge_case, *valid_values[i + 1 :])
        for i in range(len(valid_values))
        for edge_case in EDGE_CASE_VALUES
    ]
    payloads += [
        baseline + suffix
        for suffix in (
            " x",
            ",",
            "}",
            "]",
            baseline,
            f",{baseline}",
            "\n1",
            ',"a":1',
            "/**/",
            "\0",
        )
    ]
    payloads += [
        f"[{baseline}]",
        f"\ufeff{baseline}",
        baseline.upper(),
        baseline.replace('"', "'"),
        json.dumps(baseline),
    ]
    payloads += [
        baseline.replace('"note"', f'"{key}": ["{key}"], "{key}2"') for key in LONG_KEYS
    ]
    payloads += [baseline[:length] for length in range(len(baseline))]
    rng = random.Random(3)
    for _ in range(3000):
        position = rng.randrange(len(baseline))
        payloads.append(
            baseline[:position]
            + rng.choice(["", *'{}[]",:\\ -.e0'])
            + baseline[position + rng.randrange(3) :]
        )
    return payloads


def load(payload: str | bytes | None):
    try:
        return json.loads(payload.decode() if isinstance(payload, bytes) else payload)
    except (ValueError, TypeError):
        return UNREADABLE


def to_finite_float(value) -> float | None:
    return (
        float(value)
        if type(value) in (int, float) and abs(value) <= sys.float_info.max
        else None
    )


def parse_timestamp(value) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
    if not isinstance(value, str) or not re.fullmatch(pattern, value):
        return None
    try:
        parsed = datetime.fromisoformat(value)
    except ValueError:
        return None
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def has_ticker(record: dict) -> bool:
    return isinstance(record.get("ticker"), str) and record["ticker"] != ""


def expected_quote(value: bytes | None) -> dict:
    quote = load(value)
    if not isinstance(quote, dict):
        return {"reason": "unreadable"}
    if not has_ticker(quote):
        return {"reason": "no_ticker"}
    if not parse_timestamp(quote.get("timestamp")):
        return {"reason": "bad_time"}
    volume = quote.get("volume")
    return {
        "reason": None,
        "ticker": quote["ticker"],
        "timestamp": quote["timestamp"],
        "event_time": parse_timestamp(quote["timestamp"]),
        **{name: to_finite_float(quote.get(name)) for name in schemas.PRICE_COLUMNS},
        "volume": (
            volume if type(volume) is int and -(2**63) <= volume < 2**63 else None
        ),
    }


def expected_validation_status(body: str | None) -> str:
    request = load(body)
    if not isinstance(request, dict):
        return "unreadable"
    instances = request.get("instances")
    if not instances:
        return "no_instances"
    if not isinstance(instances, list) or not all(
        isinstance(instance, list) for instance in instances
    ):
        return "not_nested"
    if any(len(instance) != 5 for instance in instances):
        return "wrong_width"
    return (
        "ok"
        if all(
            to_finite_float(x) is not None for instance in instances for x in instance
        )
        else "not_number"
    )


def is_valid_record(record: dict) -> bool:
    def is_numeric_or_null(value) -> bool:
        is_decimal_text = isinstance(value, str) and re.fullmatch(
            r"-?\d+(\.\d+)?", value
        )
        return value is None or type(value) in (int, float) or bool(is_decimal_text)

    has_valid_numbers = is_numeric_or_null(record.get("close")) and is_numeric_or_null(
        record.get("volume")
    )
    return (
        has_ticker(record)
        and parse_timestamp(record.get("datetime")) is not None
        and has_valid_numbers
    )


def expected_file_summary(body: str | None) -> tuple:
    rows = load(body)
    if not isinstance(rows, list) or not all(isinstance(row, dict) for row in rows):
        return "unreadable", None, None, None
    invalid_positions = [
        position for position, row in enumerate(rows) if not is_valid_record(row)
    ]
    return (
        "bad_record" if invalid_positions else "ok" if rows else "empty",
        len(rows),
        len(invalid_positions),
        min(invalid_positions, default=None),
    )


def test_message_decoding_matches_python_reference(spark):
    template = '{"ticker": %s, "timestamp": %s, "open": %s, "high": 2, "low": 1, "close": %s, "note": %s, "volume": %s}'
    payloads = generate_payload_variants(
        template, ['"ABC"', '"2025-03-13T13:30:02.191767"', "1.25", "1.5", '"x"', "800"]
    )
    baseline = payloads[0].encode()
    values = [
        *(payload.encode() for payload in payloads),
        None,
        baseline.replace(b"x", b"\xff"),
        payloads[0].encode("utf-16"),
    ]
    messages = create_dataframe(
        spark,
        [(message_id, NOW, value) for message_id, value in enumerate(values)],
        schemas.MESSAGE_SCHEMA,
    )
    decoded = records(decode_messages(messages.repartition(4)))
    mismatches = [
        (value, row)
        for value, row in zip(values, decoded, strict=True)
        if row | expected_quote(value) != row
    ]
    assert mismatches == []


def test_request_validation_matches_python_reference(spark):
    payloads = generate_payload_variants(
        '{"instances": [[1.5, 2, %s, -0.01, 3e-2], %s], "note": %s}',
        ["0.5", "[1, 2, 3, 4, 5]", '"x"'],
    )
    bodies = [
        *payloads,
        *(
            f'{{"instances": {edge_case}}}'
            for edge_case in [*EDGE_CASE_VALUES, "[[]]", "[[[1, 2, 3, 4, 5]]]"]
        ),
        None,
    ]
    requests = create_dataframe(
        spark,
        [(request_id, NOW, body) for request_id, body in enumerate(bodies)],
        schemas.REQUEST_SCHEMA,
    )
    validated = records(check_requests(requests.repartition(4)))
    assert [
        (row["body"], row["verdict"])
        for row in validated
        if row["verdict"] != expected_validation_status(row["body"])
    ] == []
    for body, row in zip(bodies, validated, strict=True):
        assert row["status"] == {"ok": 200, "no_instances": 400}.get(
            row["verdict"], 500
        )
        is_valid = row["verdict"] == "ok"
        assert row["instances"] == (
            [list(map(float, instance)) for instance in load(body)["instances"]]
            if is_valid
            else None
        )


@pytest.fixture(scope="module")
def checked_files(spark):
    valid_record = '{"datetime": "2025-01-10 09:30:00-05:00", "close": 1.5, "volume": 7, "ticker": "A"}'
    template = f'[{valid_record}, {{"datetime": %s, "close": %s, "volume": %s, "ticker": %s, "note": %s}}, %s]'
    bodies = [
        *generate_payload_variants(
            template,
            ['"2025-01-10T10:30:00"', '"2.25"', "9", '"B"', '"x"', valid_record],
        ),
        None,
    ]
    files = create_dataframe(
        spark,
        [(file_id, NOW, body) for file_id, body in enumerate(bodies)],
        schemas.TABLE_SCHEMAS["record_files"],
    )
    return bodies, validate_files(files.repartition(4))


def test_file_validation_matches_python_reference(checked_files):
    bodies, validated = checked_files
    actual = [
        tuple(row.values())[1:]
        for row in records(
            validated["file_id", "status", "records", "bad_records", "first_bad"]
        )
    ]
    assert [
        (body, row)
        for body, row in zip(bodies, actual, strict=True)
        if row != expected_file_summary(body)
    ] == []


def test_valid_files_yield_records_and_rejected_files_are_unchanged(checked_files):
    bodies, validated = checked_files
    statuses = [expected_file_summary(body)[0] for body in bodies]

    def parse_number(value) -> float | None:
        return to_finite_float(float(value) if isinstance(value, str) else value)

    assert [
        tuple(row.values())
        for row in records(get_accepted_records(validated), "file_id", "record_no")
    ] == [
        (
            file_id,
            position,
            row["ticker"],
            parse_timestamp(row["datetime"]),
            parse_number(row.get("close")),
            parse_number(row.get("volume")),
        )
        for file_id, body in enumerate(bodies)
        if statuses[file_id] == "ok"
        for position, row in enumerate(load(body))
    ]
    assert [
        (row["body"], row["status"]) for row in records(get_rejected_files(validated))
    ] == [
        (body, status)
        for body, status in zip(bodies, statuses)
        if status in ("unreadable", "bad_record")
    ]
