"""Tests for vendor export ingestion. All exports are synthetic, and many are deliberately malformed."""

from tapewatch import schemas
from tapewatch.cli import main
from tapewatch.functions.times import DAY
from tapewatch.operators.bars import current_bars
from tapewatch.operators.vendor_exports import parse_exports
from tapewatch.plans.imports import import_exports, rejected_export_table
from tests.support import at, create_dataframe, records

HEADER = "Date,Open,High,Low,Close,Volume"


def exports(spark, *rows: tuple):
    """Build a DataFrame of daily exports from (export ID, export day offset, ticker, body) tuples."""
    rows = [
        (export_id, at("2025-03-01") + day * DAY, ticker, "1d", body)
        for export_id, day, ticker, body in rows
    ]
    return create_dataframe(spark, rows, schemas.TABLE_SCHEMAS["vendor_exports"])


def make_closes_csv(*closes: float) -> str:
    return "\n".join([HEADER, *(f"2025-01-10,,,,{close}," for close in closes)])


def test_each_file_is_parsed_using_its_own_header(spark):
    body = '\ufeff\r\n"Volume",Note,Close,Low,High,Open,Datetime\r\n\r\n"12,400","a "", b","4",3,2,1,2025-07-10\r\n'
    body += "7,,NaN,+1,1e999,-2.5e-1,2025-01-10 09:30:00-05:00"
    rows = records(parse_exports(exports(spark, (1, 0, "A", body))), "line_no")
    assert [
        [row[name] for name in ("ts", *schemas.OHLCV_COLUMNS, "reason")] for row in rows
    ] == [
        [at("2025-07-10T04:00"), 1.0, 2.0, 3.0, 4.0, None, None],
        [at("2025-01-10T14:30"), -0.25, None, None, None, 7, None],
    ]


def test_volumes_are_truncated_without_precision_loss(spark):
    volumes = {
        "12.9": 12,
        "-12.9": -12,
        "1.25e3": 1250,
        "0." + "9" * 30: 0,
        "1e-999999": 0,
        "07": None,
        "1e19": None,
    }
    volumes |= {
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.5": -(2**63),
        str(2**63): None,
        "9" * 400: None,
        "inf": None,
    }
    body = "\n".join([HEADER, *(f"2025-01-10,,,,,{text}" for text in volumes)])
    rows = records(parse_exports(exports(spark, (1, 0, "A", body))), "line_no")
    assert [row["volume"] for row in rows] == list(volumes.values())


def test_malformed_input_is_quarantined_unchanged_without_duplicates(spark, tmp_path):
    bad_lines = {
        "2025-02-30,1,1,1,1,1": "bad_time",
        HEADER: "bad_time",
        "2025-01-13,1,1": "wrong_field_count",
    }
    bad_files = [
        ("A", None),
        ("A", ""),
        ("A", HEADER.lower()),
        (None, make_closes_csv(1)),
        ("", make_closes_csv(1)),
    ]
    files = [
        ("A", "\n".join([make_closes_csv(5), *bad_lines])),
        ("A", HEADER),
        *bad_files,
    ]
    for _ in range(2):
        bars = import_exports(
            exports(spark, *((n, 0, *file) for n, file in enumerate(files))),
            str(tmp_path),
        )
    assert [(row["ts"], row["close"]) for row in records(bars)] == [
        (at("2025-01-10T05:00"), 5.0)
    ]
    rejected = records(
        rejected_export_table(spark, str(tmp_path)).read(), "export_id", "line_no"
    )
    expected = [
        *bad_lines.items(),
        *((body, "no_header" if ticker else "no_ticker") for ticker, body in bad_files),
    ]
    assert [(row["text"], row["reason"]) for row in rejected] == expected


def test_imports_upsert_latest_export_in_standard_bar_schema(spark, tmp_path):
    batches = [
        (
            [
                (1, 5, "A", make_closes_csv(1)),
                (2, 5, "A", make_closes_csv(2, 3)),
                (9, 4, "A", make_closes_csv(4)),
            ],
            (3.0, 2),
        ),
        ([(10, 1, "A", make_closes_csv(5))], (3.0, 2)),
        ([(0, 6, "A", make_closes_csv("null"))], (None, 0)),
    ]
    for rows, expected in batches:
        stored = import_exports(exports(spark, *rows), str(tmp_path))
        assert [(row.close, row.export_id) for row in stored.collect()] == [expected]
    bar_versions = spark.read.schema(schemas.BAR_SCHEMA).parquet(
        f"{tmp_path}/bars/interval=1d"
    )
    assert [row.close for row in current_bars(bar_versions).collect()] == [None]


def test_cli_imports_csv_under_given_ticker(spark, tmp_path):
    (tmp_path / "a.csv").write_text(make_closes_csv(1.5))
    main(
        [
            "import-exports",
            "--csv",
            f"{tmp_path}/a.csv",
            "ABC",
            "1d",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert [
        (row.ticker, row.close)
        for row in spark.read.parquet(f"{tmp_path}/out/bars").collect()
    ] == [("ABC", 1.5)]
