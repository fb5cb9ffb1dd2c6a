"""Skew-aware row windows over keyed time series.

A plain window sends each key to one task, so a symbol with a third of all trades would become a straggler.
``SeriesSpec`` profiles the keys first and uses a plain window if none is hot. Otherwise it splits the hot series
into segments at sampled boundaries and copies into each segment the few preceding rows that its window frames
need (the overlap rows). Both strategies produce the same result and shuffle the rows once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapewatch import settings
from tapewatch.operators.bars import latest_per_key
from tapewatch.sources.workspace import materialize

MAX_SEGMENTS = 1 << 17

_SEGMENTS_PER_PARTITION = 8
_SAMPLES_PER_SEGMENT = 32
_ROWS_NEAR_END = 1000


class SegmentBoundaries(NamedTuple):
    """Split points of the hot series, capped at roughly ``MAX_SEGMENTS`` because they are broadcast.

    ``table`` has the ``key`` columns and a sorted array ``_cuts``. Each element holds the ``start`` of a segment
    and ``near``, a slightly earlier position that marks where the tail of the previous segment begins.
    """

    table: DataFrame
    key: tuple[str, ...]
    total: int
    most_per_key: int


@dataclass(frozen=True)
class SeriesSpec:
    """Describes one series per ``key``, sorted by ``order``. Key and order columns must be non-null.

    The counts describe the profiled DataFrame. ``many_versions`` indicates that a single row has so many
    duplicates or versions that they must be deduplicated before any shuffle.
    """

    key: tuple[str, ...] = ("ticker",)
    order: tuple[str, ...] = ("ts",)
    rows: int = 0
    keys: int = 0
    longest: int = 0
    has_hot_key: bool = False
    many_versions: bool = False
    cuts: SegmentBoundaries | None = None

    @classmethod
    def count(
        cls,
        df: DataFrame,
        key: Sequence[str] = ("ticker",),
        order: Sequence[str] = ("ts",),
    ) -> Self:
        """Count rows per key without computing boundaries. Use ``measure`` to window a series with a hot key."""
        counts = (
            df.groupBy(*key)
            .count()
            .agg(F.sum("count"), F.count("*"), F.max("count"))
            .first()
        )
        total_rows, num_keys, max_key_rows = (count or 0 for count in counts)
        has_hot_key = max_key_rows > settings.hot_key_threshold(
            df.sparkSession, total_rows
        )
        return cls(
            tuple(key), tuple(order), total_rows, num_keys, max_key_rows, has_hot_key
        )

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        key: Sequence[str] = ("ticker",),
        order: Sequence[str] = ("ts",),
    ) -> Self:
        """Count rows per key and, if a key is hot, compute segment boundaries from a sample.

        Boundaries only affect load balancing, never results, so profile whatever is cheapest to scan and at least
        as large as the data to be windowed. This is usually the raw table, including duplicates and old versions.
        """
        series = cls.count(df, key, order)
        return series._with_cuts(df) if series.has_hot_key else series

    @property
    def is_split(self) -> bool:
        return self.cuts is not None

    def within(self, *columns: str) -> Self:
        """Return a copy of this spec with ``columns`` appended to the key."""
        return replace(self, key=(*self.key, *columns))

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive ``df`` if windowing will scan it twice."""
        return materialize(df) if self.is_split else df

    def by_key(self, df: DataFrame) -> DataFrame:
        """Repartition by key unless a key is hot, so later per-key aggregations and windows need no shuffle."""
        if self.has_hot_key:
            return df
        spark = df.sparkSession
        # Windows are compute-heavy per byte, so set the partition count explicitly to prevent AQE coalescing.
        target_partitions = max(
            spark.sparkContext.defaultParallelism,
            self.rows // settings.max_group_rows(spark),
        )
        return df.repartition(
            min(target_partitions, settings.shuffle_partitions(spark), self.keys or 1),
            *self.key,
        )

    def current(self, df: DataFrame, version: str) -> DataFrame:
        """Deduplicate on key and order, keeping the highest ``version``, and prepare the result for windowing."""
        if self.is_split or self.many_versions:
            return self.reusable(latest_per_key(df, (*self.key, *self.order), version))
        return self._last_versions(self.by_key(df), self.key, version)

    def with_columns(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        lookback: int,
        anchors: Sequence[Column] = (),
        version: str | None = None,
    ) -> DataFrame:
        """Add the columns that ``build_columns`` defines over the series' window.

        They may reference the current row, the ``lookback`` preceding rows and, at any distance, the last
        preceding row matching each condition in ``anchors``. Rows must be unique on key and order unless
        ``version`` is given, in which case they are first deduplicated as in ``current``, within the same shuffle.
        """
        if version and (self.many_versions or not self.is_split):
            df, version = self.current(df, version), None
        if not self.is_split:
            return df.withColumns(build_columns(self._window()))
        lookback = max(lookback, 1)
        overlap_df = self._lend(
            self._segment_ends(df, lookback, anchors, version), lookback, anchors
        )
        combined_df = _union_overlap_rows(self._place(df), overlap_df, df.columns)
        if version:
            combined_df = self._last_versions(
                combined_df, (*self.key, "_segment"), version
            )
        return _drop_overlap_rows(
            combined_df.withColumns(build_columns(self._window("_segment")))
        )

    def running(
        self, df: DataFrame, agg_funcs: Mapping[str, Callable[[str], Column]]
    ) -> DataFrame:
        """Replace each column in ``agg_funcs`` with its cumulative aggregate, which must be a sum, min or max."""

        def cumulative_columns(window: WindowSpec, frame_end: int) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {
                name: agg_func(name).over(frame) for name, agg_func in agg_funcs.items()
            }

        if not self.is_split:
            return df.withColumns(cumulative_columns(self._window(), 0))
        segmented_df = self._place(df)
        aggregates = (
            agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
        )
        totals_df = segmented_df.groupBy(*self.key, "_segment").agg(*aggregates)
        # One row carries the aggregate of all preceding segments. Its order columns are null, so it sorts first.
        carry_df = totals_df.withColumns(
            cumulative_columns(Window.partitionBy(*self.key).orderBy("_segment"), -1)
        )
        return _drop_overlap_rows(
            _union_overlap_rows(segmented_df, carry_df, df.columns).withColumns(
                cumulative_columns(self._window("_segment"), 0)
            )
        )

    def _window(self, *extra_keys: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.key, *extra_keys).orderBy(*self.order)

    def _last_versions(
        self, df: DataFrame, partition_cols: Sequence[str], version: str
    ) -> DataFrame:
        """Keep the latest version of each row, using the same sort that subsequent windows require."""
        window = Window.partitionBy(*partition_cols).orderBy(*self.order, version)
        next_position = F.struct(
            *(F.lead(name).over(window).alias(name) for name in self.order)
        )
        return (
            df.withColumn("_last", next_position != F.struct(*self.order))
            .filter("_last")
            .drop("_last")
        )

    def _with_cuts(self, df: DataFrame) -> Self:
        """Split each long series at every 32nd row of a sample of up to roughly 32 * ``MAX_SEGMENTS`` rows."""
        threshold = settings.hot_key_threshold(df.sparkSession, self.rows)
        segment_rows = max(
            threshold // _SEGMENTS_PER_PARTITION, self.rows // MAX_SEGMENTS
        )
        stride = max(1, segment_rows // _SAMPLES_PER_SEGMENT)
        samples_near_end = min(
            max(2, _ROWS_NEAR_END // stride), _SAMPLES_PER_SEGMENT - 1
        )
        sample_df = df.select(*self.key, *self.order).sample(1 / stride, seed=0)
        position = F.struct(*self.order)
        candidates_df = sample_df.select(
            *self.key,
            position.alias("start"),
            F.lag(position, samples_near_end).over(self._window()).alias("near"),
            (F.row_number().over(self._window()) % _SAMPLES_PER_SEGMENT == 0).alias(
                "is_cut"
            ),
            (
                F.count("*").over(Window.partitionBy(*self.key)) * stride
                > threshold / 2
            ).alias("is_long"),
        )
        boundaries_df = materialize(
            candidates_df.filter("is_cut AND is_long")
            .groupBy(*self.key, "start")
            .agg(
                F.min("near").alias("near"),
                (F.count("*") > 1).alias("_fills_a_segment"),
            )
            .groupBy(*self.key)
            .agg(
                F.sort_array(F.collect_list(F.struct("start", "near"))).alias("_cuts"),
                F.max("_fills_a_segment").alias("_many_versions"),
            )
        )
        total, max_per_key, many_versions = boundaries_df.agg(
            F.sum(F.size("_cuts")), F.max(F.size("_cuts")), F.max("_many_versions")
        ).first()
        boundaries = (
            SegmentBoundaries(
                boundaries_df.drop("_many_versions"), self.key, total, max_per_key
            )
            if total
            else None
        )
        return replace(self, many_versions=bool(many_versions), cuts=boundaries)

    def _place(self, df: DataFrame, hot_only: bool = False) -> DataFrame:
        """Assign each row a segment by binary search over its key's boundaries, unrolled to stay in codegen."""
        joined_df = df.join(
            F.broadcast(self.cuts.table),
            list(self.cuts.key),
            "inner" if hot_only else "left",
        )
        segmented_df = joined_df.withColumn("_segment", F.lit(0))
        segment = F.col("_segment")
        position = F.struct(*self.order)
        for bit in reversed(range(self.cuts.most_per_key.bit_length())):
            candidate = segment + (1 << bit)
            reaches_start = F.get("_cuts", candidate - 1)["start"] <= position
            segmented_df = segmented_df.withColumn(
                "_segment", F.when(reaches_start, candidate).otherwise(segment)
            )
        is_near_end = F.get("_cuts", segment)["near"] <= position
        segment_info = F.struct(
            segment,
            F.array_size("_cuts").alias("_last_segment"),
            is_near_end.alias("_near_end"),
        )
        # A generator blocks predicate pushdown into the search, where filters would triple in size at each step.
        # Use an outer generator because Spark does not infer additional filters from those.
        return segmented_df.select(*df.columns, F.inline_outer(F.array(segment_info)))

    def _segment_ends(
        self,
        df: DataFrame,
        lookback: int,
        anchors: Sequence[Column],
        version: str | None,
    ) -> DataFrame:
        """Return the trailing rows of each segment that later segments may need.

        Rows near the boundaries are searched first, which avoids sorting the table. Falls back to searching whole
        segments only if that finds too few, for example within a long run of null closes.
        """
        segmented_df = self._place(df, hot_only=True)
        segment_key = (*self.key, "_segment")

        def get_segment_tails(candidates_df: DataFrame) -> DataFrame:
            latest_df = (
                latest_per_key(candidates_df, (*segment_key, *self.order), version)
                if version
                else candidates_df
            )
            return get_trailing_rows(
                latest_df, segment_key, self.order, lookback, anchors
            )

        if self.key == self.cuts.key:
            tails_df = materialize(get_segment_tails(segmented_df.filter("_near_end")))
            checks = F.array(
                F.count("*") >= lookback,
                *(F.count_if(anchor) > 0 for anchor in anchors),
            )
            if (
                tails_df.groupBy(*segment_key)
                .agg(F.array_min(checks).alias("met"))
                .filter("met")
                .count()
                == self.cuts.total
            ):
                return tails_df
        return get_segment_tails(
            segmented_df.filter(F.col("_segment") < F.col("_last_segment"))
        )

    def _lend(
        self, tails_df: DataFrame, lookback: int, anchors: Sequence[Column]
    ) -> DataFrame:
        """Copy each row into later segments until ``lookback`` newer rows with the same anchor values supersede it."""
        superseded_in = F.lead("_segment", lookback).over(self._window(*anchors))
        return (
            tails_df.withColumn(
                "_last_segment", F.coalesce(superseded_in, "_last_segment")
            )
            .filter(F.col("_segment") < F.col("_last_segment"))
            .withColumn(
                "_segment",
                F.explode(F.sequence(F.col("_segment") + 1, "_last_segment")),
            )
        )


def get_trailing_rows(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    num_rows: int,
    anchors: Sequence[Column] = (),
) -> DataFrame:
    """Return the last ``num_rows`` rows for each combination of key and ``anchors`` values.

    The result includes each key's last ``num_rows`` rows and its last row matching each anchor. Spark also
    applies the limit before the shuffle, so each task shuffles only a few rows of a hot key.
    """
    newest_first = Window.partitionBy(*key, *anchors).orderBy(*map(F.desc, order))
    return (
        df.withColumn("_age", F.row_number().over(newest_first))
        .filter(F.col("_age") <= num_rows)
        .drop("_age")
    )


def _union_overlap_rows(
    segmented_df: DataFrame, overlap_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    combined_df = segmented_df.unionByName(
        overlap_df.withColumn("_lent", F.lit(True)), allowMissingColumns=True
    )
    return combined_df.select(*columns, "_segment", "_lent")


def _drop_overlap_rows(windowed_df: DataFrame) -> DataFrame:
    return windowed_df.filter(F.col("_lent").isNull()).drop("_segment", "_lent")
