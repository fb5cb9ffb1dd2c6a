"""Operators for the manually maintained calendar of market events.

An event has an ``event_id`` and a ``kind``, and runs from ``start_date`` to ``end_date``, inclusive. It applies only
to its exact ``ticker``, or to the whole market if the ticker is null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.operators.joins import lookup_join
from tapewatch.sources.workspace import materialize


def get_valid_events(events: DataFrame) -> DataFrame:
    """Return events that have a start date and do not end before it. A null end date defaults to the start date."""
    return events.filter(_event_rejection_reason().isNull()).withColumn(
        "end_date", F.coalesce("end_date", "start_date")
    )


def get_invalid_events(events: DataFrame) -> DataFrame:
    """Return events that fail validation, unchanged, with the rejection ``reason``."""
    return events.withColumn("reason", _event_rejection_reason()).dropna(
        subset="reason"
    )


def scope() -> Column:
    """Return a null-safe join key on ticker. Null struct fields compare equal, so market-wide rows also match."""
    return F.struct("ticker").alias("scope")


def explode_event_days(events: DataFrame, dates: DataFrame) -> DataFrame:
    """Explode valid events to one row per ``date``, clipped to the date range of ``dates``."""
    min_day, max_day = dates.agg(
        *(F.zeroifnull(F.unix_date(agg_fn("date"))) for agg_fn in (F.min, F.max))
    ).first()
    start = F.greatest(F.unix_date("start_date"), F.lit(min_day))
    end = F.least(F.unix_date("end_date"), F.lit(max_day))
    exploded_df = events.withColumn(
        "date", F.explode(F.when(start <= end, F.sequence(start, end)))
    )
    return exploded_df.withColumn("date", F.date_from_unix_date("date"))


def with_event_calendar(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add event calendar columns to a DataFrame with ``ticker`` and ``date``.

    ``running`` flags whether a valid event is active. ``last_event_id`` is the most recently ended event (lowest ID
    on ties), which ended ``days_since`` days earlier. Rows are never joined directly to events. Instead, running
    maxima are computed over the days of each ticker and of the market, so task size is bounded by the number of days.
    """
    df = materialize(df.withColumn("day", F.unix_date("date")))
    keys_df = df.select(
        F.explode(F.array("ticker", F.lit(None))).alias("ticker"),
        "day",
        F.lit(True).alias("asked"),
    )
    end_day = F.unix_date("end_date")
    starts = events.select(
        "ticker", F.unix_date("start_date").alias("day"), end_day.alias("runs_until")
    )
    end_sort_key = F.struct(
        end_day.alias("day"), F.bitwise_not("event_id").alias("smallness")
    )
    ends = events.select(
        "ticker", (end_day + 1).alias("day"), end_sort_key.alias("ended")
    )

    timeline = keys_df.unionByName(starts, allowMissingColumns=True).unionByName(
        ends, allowMissingColumns=True
    )
    days = timeline.groupBy("ticker", "day").agg(
        *(F.max(col).alias(col) for col in ("asked", "runs_until", "ended"))
    )
    running_window = Window.partitionBy("ticker").orderBy("day")
    state = F.struct(
        *(F.max(col).over(running_window).alias(col) for col in ("runs_until", "ended"))
    )
    states = materialize(
        days.select("ticker", "day", "asked", state.alias("own"))
        .filter("asked")
        .drop("asked")
    )

    market_states = states.filter("ticker IS NULL").select(
        "day", F.col("own").alias("market")
    )
    joined_df = lookup_join(
        lookup_join(df, states, ["ticker", "day"]), market_states, ["day"]
    )
    last_event = F.greatest("own.ended", "market.ended")
    event_cols = {
        "running": F.coalesce(
            F.greatest("own.runs_until", "market.runs_until") >= F.col("day"),
            F.lit(False),
        ),
        "last_event_id": F.bitwise_not(last_event["smallness"]),
        "days_since": F.col("day") - last_event["day"],
    }
    return joined_df.withColumns(event_cols).drop("day", "own", "market")


def _event_rejection_reason() -> Column:
    start = F.col("start_date")
    return F.when(start.isNull(), "no_start").when(
        start > F.col("end_date"), "ends_before_start"
    )
