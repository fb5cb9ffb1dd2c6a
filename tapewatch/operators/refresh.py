"""Incremental refresh of a stored table of lenient features, including late-arriving and corrected rows."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tapewatch.functions.times import to_micros
from tapewatch.operators.bars import latest_per_key
from tapewatch.operators.features import (
    VOLUME_FRAME,
    WARMUP_ROWS,
    lenient,
    trailing_window,
    with_features,
)
from tapewatch.operators.joins import lookup_join
from tapewatch.operators.series import SeriesSpec, get_trailing_rows
from tapewatch.sources.keyed_table import KeyedTable
from tapewatch.sources.workspace import materialize, scratch_scope

_MAX_PUSHDOWN_TICKERS = 500


@dataclass(frozen=True)
class FeatureTable:
    """A feature table keyed by ticker and time that always matches a full batch recompute over all ingested rows.

    The table also serves as state: its closes and volumes are the history for the next batch. Unlike per-key
    streaming state, it therefore accepts arbitrarily late rows and can split a hot ticker's backlog.

    Rows are deduplicated by key, keeping the highest ``version``. History is first read with a lookback of
    ``usual_reach`` from the batch's median per-ticker start time; older partitions are read only for tickers that
    need more. The table should be sorted by ticker so that this scan can skip the other tickers' rows.
    ``finish`` adds extra columns, such as scores. The table may also declare ``frame_version``, the
    highest version in each row's 20-row window frame.
    """

    table: KeyedTable
    version: str
    usual_reach: timedelta
    finish: Callable[[DataFrame], DataFrame] | None = None

    @property
    def _time(self) -> str:
        return self.table.partitioning.source

    @property
    def inputs(self) -> tuple[str, ...]:
        """The columns required in an input batch."""
        return ("ticker", self._time, "close", "volume", self.version)

    def refresh(self, batch_df: DataFrame) -> None:
        """Upsert a batch of rows with cleaned prices, updating only those rows and the stored rows that depend on them.

        ``batch_df`` is scanned several times. Replaying this batch or an earlier one is idempotent.
        """
        df = batch_df.select(*self.inputs)
        with scratch_scope():
            self.table.finish_pending()
            if self.table.exists():
                self._store(
                    self._affected(
                        df,
                        self.history(self.first_times(df)).select(
                            *self.inputs, "_before"
                        ),
                    )
                )
            else:
                self._store(self._features(df))

    def first_times(self, df: DataFrame) -> DataFrame:
        """Return each ticker's earliest timestamp in ``df`` as ``since``."""
        return materialize(df.groupBy("ticker").agg(F.min(self._time).alias("since")))

    def history(self, start_times: DataFrame) -> DataFrame:
        """Read each ticker's stored rows from ``since`` onward, plus preceding warm-up rows flagged as ``_before``."""
        partitioning = self.table.partitioning
        median_start = (
            start_times.agg(F.percentile_approx(F.unix_micros("since"), 0.5)).first()[0]
            or 0
        )
        lookback_start = F.timestamp_micros(
            F.lit(median_start - to_micros(self.usual_reach))
        )
        is_recent = F.col(partitioning.name) >= partitioning.of(lookback_start)
        history_df = materialize(self._from_times(start_times, is_recent))

        has_warmup = (F.count("*") >= WARMUP_ROWS) & (F.count("close") > 0)
        complete_tickers = (
            history_df.filter("_before")
            .groupBy("ticker")
            .agg(has_warmup.alias("enough"))
            .filter("enough")
        )
        incomplete_tickers = materialize(
            start_times.join(complete_tickers, "ticker", "left_anti")
        )
        symbols = [
            row.ticker
            for row in incomplete_tickers.select("ticker").take(
                _MAX_PUSHDOWN_TICKERS + 1
            )
        ]
        if not symbols:
            return history_df
        ticker_filter = (
            F.col("ticker").isin(symbols)
            if len(symbols) <= _MAX_PUSHDOWN_TICKERS
            else F.lit(True)
        )
        return history_df.unionByName(
            self._from_times(incomplete_tickers, ~is_recent & ticker_filter)
        )

    def _store(self, features: DataFrame) -> None:
        self.table.upsert(self.finish(features) if self.finish else features)

    def _features(
        self, df: DataFrame, **column_builders: Callable[[WindowSpec], Column]
    ) -> DataFrame:
        def build_features(window: WindowSpec) -> dict[str, Column]:
            frame_version = F.max(self.version).over(
                trailing_window(window, VOLUME_FRAME)
            )
            extra_cols = {
                name: builder(window) for name, builder in column_builders.items()
            }
            return lenient(window) | {"frame_version": frame_version} | extra_cols

        return with_features(
            df,
            build_features,
            SeriesSpec.measure(df, order=(self._time,)),
            self.version,
        )

    def _affected(self, batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Recompute features for the incoming rows and the stored rows whose lookback includes one of them."""

        def is_affected(window: WindowSpec) -> Column:
            # After a long run of null closes, pct_change depends on a row before the window frame.
            looks_past_frame = (
                F.count("close").over(window.rowsBetween(-WARMUP_ROWS, -1)) == 0
            )
            frame_has_new_row = F.max("_new").over(
                trailing_window(window, VOLUME_FRAME)
            )
            return ~F.col("_before") & (frame_has_new_row | looks_past_frame)

        # Treat a replayed row as new, since an interrupted write may have stored it without its dependent rows.
        new_df = latest_per_key(batch_df, self.table.key, self.version)
        existing_df = history_df.join(
            new_df, [*self.table.key, self.version], "left_anti"
        ).withColumn("_new", F.lit(False))
        combined_df = materialize(
            existing_df.unionByName(
                new_df.withColumns({"_before": F.lit(False), "_new": F.lit(True)})
            )
        )
        return self._features(combined_df, _affected=is_affected).filter("_affected")

    def _from_times(self, start_times: DataFrame, predicate: Column) -> DataFrame:
        stored_df = lookup_join(
            self.table.read(predicate, among=start_times.select("ticker")),
            start_times,
            ["ticker"],
        )
        stored_df = stored_df.select(
            *self.table.columns, (F.col(self._time) < F.col("since")).alias("_before")
        )
        anchors = [F.col("close").isNotNull()]
        warmup_df = get_trailing_rows(
            stored_df.filter("_before"), ["ticker"], [self._time], WARMUP_ROWS, anchors
        )
        return stored_df.filter("NOT _before").unionByName(warmup_df)
