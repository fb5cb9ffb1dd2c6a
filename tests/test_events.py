"""Tests for matching anomalies against a market event calendar. All events are synthetic."""

from datetime import date

import pytest

from tapewatch import schemas
from tapewatch.plans.events import EventReview
from tests.support import at, create_dataframe

FLAGGED = {("A", 3), ("A", 7), ("B", 7)}


def make_event_review(spark, events: list[tuple]) -> EventReview:
    """Build an EventReview from (kind, ticker, start day, end day) event tuples.

    The scored bars cover two tickers over ten days, with scores decreasing each day.
    """
    scored_rows = [
        (
            ticker,
            at(f"2025-01-{day:02}T05:00"),
            1.0,
            -day / 16,
            (ticker, day) in FLAGGED,
        )
        for ticker in "AB"
        for day in range(1, 11)
    ]
    scored_df = create_dataframe(
        spark,
        scored_rows,
        "ticker STRING, ts TIMESTAMP, close DOUBLE, anomaly_score DOUBLE, is_anomaly BOOLEAN",
    )
    event_rows = [
        (
            event_id,
            kind,
            kind,
            ticker,
            *(
                date(2025, 1, day) if isinstance(day, int) else day
                for day in date_range
            ),
        )
        for event_id, (kind, ticker, *date_range) in enumerate(events)
    ]
    return EventReview(
        scored_df,
        create_dataframe(spark, event_rows, schemas.TABLE_SCHEMAS["market_events"]),
    )


def test_events_match_anomalies_by_ticker_or_market_wide(spark):
    events = [
        ("crash", None, 7, None),
        ("earnings", "A", 2, 3),
        ("rumour", "B", 2, 3),
        ("unlisted", "Z", 2, 3),
    ]
    assert {
        row.event: tuple(row)[6:]
        for row in make_event_review(spark, events).by_event().collect()
    } == {
        "crash": (2, 2, date(2025, 1, 7), -7 / 16, 100.0, 1 / 18 * 100, True),
        "earnings": (2, 1, date(2025, 1, 3), -3 / 16, 50.0, 12.5, True),
        "rumour": (2, 0, None, -3 / 16, 0.0, 12.5, False),
        "unlisted": (0, 0, None, None, None, None, False),
    }


def test_by_kind_deduplicates_bars_and_gives_ties_half_weight(spark, either_plan):
    events = [
        ("news", None, 7, 7),
        ("news", "A", 6, 7),
        ("news", "A", 6, 7),
        (None, "", 1, 9),
        ("void", "A", 5, 4),
    ]
    assert {
        row.kind: tuple(row)[1:]
        for row in make_event_review(spark, events).by_kind().collect()
    } == {
        "news": pytest.approx(
            (3, 3, 3, 3, 2, 200 / 3, 100 / 17, (11 + 11 + 10.5) / (3 * 17))
        ),
        None: pytest.approx((1, 0, 0, 0, 0, None, 100 / 17, None)),
    }


def test_unbounded_event_leaves_no_baseline_bars_or_unexplained_anomalies(spark):
    review = make_event_review(spark, [("era", None, date.min, date.max)])
    assert tuple(review.by_kind().first()) == ("era", 1, 1, 1, 20, 3, 15.0, None, None)
    assert review.unexplained().isEmpty()


def test_unexplained_anomaly_references_most_recently_ended_event(spark):
    events = [
        ("old", "A", 4, 4),
        ("tie", None, 4, 5),
        ("tie", "A", 5, 5),
        ("runs", "B", 1, 8),
        ("short", "B", 6, 6),
    ]
    rows = make_event_review(spark, events).unexplained().orderBy("ts").collect()
    assert [(row.ticker, row.last_event_id, row.days_since) for row in rows] == [
        ("A", None, None),
        ("A", 1, 2),
    ]


def test_invalid_events_are_quarantined_with_reason(spark, tmp_path):
    quarantined_df = make_event_review(
        spark, [("a", "A", None, 3), ("b", "A", 5, 4), ("c", "A", 5, None)]
    ).set_aside(str(tmp_path))
    assert dict(quarantined_df["kind", "reason"].collect()) == {
        "a": "no_start",
        "b": "ends_before_start",
    }
