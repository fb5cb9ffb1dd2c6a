"""Time arithmetic, parsing and formatting, always in UTC."""

import calendar
from collections.abc import Collection
from datetime import UTC, datetime, timedelta
from functools import reduce
from heapq import nlargest
from itertools import batched, chain, pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Lookback periods as (calendar months, days).
PERIODS = {
    "1d": (0, 1),
    "5d": (0, 5),
    "1mo": (1, 0),
    "3mo": (3, 0),
    "6mo": (6, 0),
    "1y": (12, 0),
    "2y": (24, 0),
}

_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"
_MAX_GAPS = 60


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def add_months(dt: datetime, months: int) -> datetime:
    """Add calendar months, clamping the day to the end of the target month."""
    year, month = divmod(dt.year * 12 + dt.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return dt.replace(year=year, month=month + 1, day=min(dt.day, last_day))


def period_start(as_of: datetime, period: str) -> datetime:
    """Return the start of the lookback period ending at ``as_of``."""
    if period not in PERIODS:
        raise ValueError(
            f"Unknown period {period!r}; choose one of {', '.join(PERIODS)}"
        )
    months, days = PERIODS[period]
    return add_months(as_of.astimezone(UTC), -months) - days * DAY


def shift(ts: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to ``ts``. Adding an interval instead would apply the session time zone's DST rules."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def floor_time(
    ts: Column | str, step: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Floor ``ts`` to the start of its time bucket. Buckets are ``step`` wide and aligned to epoch + ``offset``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        micros - F.pmod(micros - to_micros(offset), F.lit(to_micros(step)))
    )


def in_time_buckets(ts: str, starts: Collection[int], step: timedelta) -> Column:
    """Build a pushdown predicate matching the ``step``-wide buckets at ``starts`` (epoch microseconds).

    If there are more than ``_MAX_GAPS`` gaps between buckets, the predicate also matches the shortest gaps.
    """
    starts, step_micros = sorted(starts), to_micros(step)
    gaps = [
        (prev + step_micros, curr)
        for prev, curr in pairwise(starts)
        if curr > prev + step_micros
    ]
    largest_gaps = sorted(nlargest(_MAX_GAPS, gaps, key=lambda gap: gap[1] - gap[0]))
    edges = [
        *starts[:1],
        *chain.from_iterable(largest_gaps),
        *(last + step_micros for last in starts[-1:]),
    ]
    bounds = batched((F.timestamp_micros(F.lit(edge)) for edge in edges), 2)
    return reduce(
        or_,
        ((F.col(ts) >= start) & (F.col(ts) < end) for start, end in bounds),
        F.lit(False),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / DAY.total_seconds()).cast("int")
    )


def utc_month(ts: Column | str) -> Column:
    return F.trunc(utc_date(ts), "month")


def iso_text(ts: Column | str) -> Column:
    """``2025-03-14T13:30:00.000000``, the form in which quotes and reports are stamped."""
    datetime_text = F.replace(
        F.substring_index(_format_utc_datetime(ts), ".", 1), F.lit(" "), F.lit("T")
    )
    fraction = F.lpad(
        F.pmod(F.unix_micros(ts), F.lit(to_micros(SECOND))).cast("string"), 6, "0"
    )
    return F.concat(datetime_text, F.lit("."), fraction)


def offset_text(ts: Column | str, keep_fraction: bool = False) -> Column:
    """Format ``ts`` as ``2025-03-14 13:30:00+00:00``, the format used for bar timestamps in records."""
    return F.concat(
        _format_utc_datetime(ts if keep_fraction else floor_time(ts, SECOND)),
        F.lit("+00:00"),
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp with optional fractional seconds and offset (default UTC). Other input returns null."""
    sign = F.substring(text, -6, 1)
    offset_minutes = F.substring(text, -5, 2).try_cast("long") * 60 + F.substring(
        text, -2, 2
    ).try_cast("long")
    offset_micros = F.when(sign == "-", -offset_minutes).otherwise(
        offset_minutes
    ) * to_micros(MINUTE)
    adjusted_micros = (
        _ntz_to_utc_micros(F.left(text, F.length(text) - 6)) - offset_micros
    )
    micros = F.when(sign.isin("+", "-"), adjusted_micros).otherwise(
        _ntz_to_utc_micros(text)
    )
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), F.timestamp_micros(micros))


def _ntz_to_utc_micros(ntz_text: Column) -> Column:
    elapsed = ntz_text.try_cast("timestamp_ntz") - F.expr(_EPOCH_NTZ)
    return F.call_function("div", elapsed, F.expr(_MICROSECOND))


def _format_utc_datetime(ts: Column | str) -> Column:
    """Format ``ts`` in UTC, with fractional seconds only if nonzero.

    Avoids ``date_format``, which uses the session time zone.
    """
    elapsed = F.unix_micros(ts) * F.expr(_MICROSECOND)
    return (F.expr(_EPOCH_NTZ) + elapsed).cast("string")
