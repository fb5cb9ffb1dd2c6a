"""Mix sources to target weights with Pareto order sampling (Rosén, "On sampling with probability proportional to
size", 1997).

If a source's target is 2.4 times its size, every document gets two guaranteed copies. The remaining 0.4 is sampled
without replacement: each document gets an inclusion probability and is ranked by the odds of a uniform draw divided by
the odds of that probability, and the lowest ranks are selected. The sample size is measured in the same unit as the
targets, so a source deviates from its target by at most half a document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapewatch.llm.columns import (
    digest,
    join_nested,
    nest_columns,
    uniform,
    unnest_columns,
)
from tapewatch.llm.numbering import with_row_number
from tapewatch.llm.words import word_count
from tapewatch.operators.joins import lookup_join
from tapewatch.sources.workspace import materialize

# Prefixes that turn a source into a non-null key that sorts by code point, with the null source last.
_NAMED, _UNNAMED = "0", "1"


@dataclass(frozen=True)
class Mixture:
    """Allocates a budget of ``total`` times the corpus size across sources, in proportion to ``weights``.

    ``weights`` is either a mapping by source, where missing sources get zero, or a sequence that is cycled over the
    sources in code point order. Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed to the other sources. Random draws depend only on ``seed``, id and size, so results are reproducible
    regardless of partitioning.

    Null is treated as a separate source and sorts last. Documents of size 0, such as null or empty texts, get no
    copies. Rows with tied ranks, such as duplicates, count separately: if the cutoff falls within a tie, only as many
    rows as fit in the sample are selected, ordered by text digest.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_copies: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.total < 0 or self.max_copies < 1:
            raise ValueError(
                "A mixture needs weights and a total that are not negative, and a copy at least"
            )

    def allocate(
        self,
        docs: DataFrame,
        size: Column | None = None,
        priority: Column | None = None,
    ) -> DataFrame:
        """Add ``size``, the source's ``source_size`` and ``target``, and the number of ``copies`` in the mixture.

        ``size`` defaults to the word count. Inclusion probabilities increase with ``priority``, for example a quality
        score. It defaults to ``log1p(size)``, which slightly favours full articles over fragments.
        """
        size = (
            word_count("text")
            if size is None
            else F.greatest(size.cast("long"), F.lit(0))
        )
        stratum = F.coalesce(F.concat(F.lit(_NAMED), "source"), F.lit(_UNNAMED))
        if priority is None:
            nested = nest_columns(docs, stratum=stratum, size=size).withColumn(
                "priority", F.log1p("size")
            )
        else:
            priority = F.greatest(
                F.nanvl(priority.cast("double"), F.lit(0.0)), F.lit(0.0)
            )
            nested = nest_columns(docs, stratum=stratum, size=size, priority=priority)
        nested = nested.withColumn(
            "draw", uniform(F.lit(self.seed), "row.doc_id", "size")
        )

        sampling_units = materialize(nested.drop("row"))
        plans = materialize(
            _build_sampling_plans(
                self._targets(_aggregate_source_stats(sampling_units))
            )
        )
        cutoffs = _cuts(lookup_join(sampling_units, plans, ["stratum"]))
        tie_break = [digest("row.text")] if "text" in docs.columns else []
        flagged = _with_sample_flag(
            nested, materialize(plans.join(cutoffs, "stratum", "left")), tie_break
        )
        extra_copy = F.zeroifnull(F.col("sampled").cast("int"))
        copies = (
            F.when(F.col("size") > 0, F.col("certain") + extra_copy)
            .otherwise(0)
            .cast("int")
        )
        return unnest_columns(
            flagged.withColumn("copies", copies),
            ["size", "source_size", "target", "copies"],
        )

    def mix(
        self,
        docs: DataFrame,
        size: Column | None = None,
        priority: Column | None = None,
    ) -> DataFrame:
        """Return the mixed corpus, emitting each row unchanged once per copy assigned by ``allocate``."""
        overrides = {
            name: value
            for name, value in (("size", size), ("priority", priority))
            if value is not None
        }
        nested = nest_columns(
            docs,
            **{name: F.col(name) for name in ("doc_id", "source", "text")},
            **overrides
        )
        allocated = self.allocate(nested, **{name: F.col(name) for name in overrides})
        return unnest_columns(
            allocated.select(
                "row", F.posexplode(F.array_repeat(F.lit(0), F.col("copies")))
            )
        )

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Compute targets by water-filling: each source gets the same level per unit of weight, up to its cap.

        Sources saturate in order of cap divided by weight. Assuming that all preceding sources are saturated gives a
        candidate level for each source, and the maximum is the actual level. The windows see only one row per source.
        """
        weight = F.col("weight")
        global_window = Window.partitionBy()
        cap = F.when(
            weight > 0, F.col("source_size") * float(self.max_copies)
        ).otherwise(0.0)
        saturation_window = Window.orderBy(F.try_divide(cap, weight), "stratum")
        remaining_budget = F.sum("source_size").over(global_window) * float(
            self.total
        ) - _exclusive_cumsum(cap, saturation_window)
        level = F.try_divide(
            remaining_budget,
            F.sum(weight).over(global_window)
            - _exclusive_cumsum(weight, saturation_window),
        )
        sources = sources.withColumn("weight", self._weight()).withColumn(
            "level", level
        )
        return sources.withColumn(
            "target", F.least(cap, F.max("level").over(global_window) * weight)
        )

    def _weight(self) -> Column:
        if isinstance(self.weights, Mapping):
            strata = F.lit(
                [
                    _UNNAMED if source is None else _NAMED + source
                    for source in self.weights
                ]
            )
            weight_by_stratum = F.map_from_arrays(
                strata, F.lit([float(weight) for weight in self.weights.values()])
            )
            return F.zeroifnull(F.try_element_at(weight_by_stratum, F.col("stratum")))
        source_index = F.row_number().over(Window.orderBy("stratum")) - 1
        return F.lit([float(weight) for weight in self.weights])[
            source_index % len(self.weights)
        ]


def _aggregate_source_stats(sampling_units: DataFrame) -> DataFrame:
    # Sum as decimal so that the result does not depend on row order.
    weighted_sum = F.sum(
        (F.col("priority") * F.col("size")).cast("DECIMAL(38, 9)")
    ).cast("double")
    return sampling_units.groupBy("stratum").agg(
        F.sum("size").alias("source_size"),
        F.try_divide(weighted_sum, F.sum("size")).alias("mean_priority"),
        F.max("priority").alias("top_priority"),
        F.ceil(F.sqrt(F.count("*"))).alias("blocks"),
    )


def _build_sampling_plans(sources: DataFrame) -> DataFrame:
    """Split each target into guaranteed copies (``certain``) and a fraction of the source to sample (``share``).

    Inclusion probabilities are proportional to priority, with the slope reduced just enough that none exceeds 1. They
    are centred on the size-weighted mean priority, so the expected sample size is exactly that fraction of the source.
    """
    sampling_rate = F.zeroifnull(F.try_divide("target", "source_size"))
    fraction = sampling_rate - F.floor(sampling_rate)
    mean_priority = F.col("mean_priority")
    max_above_mean = F.greatest(F.col("top_priority") - mean_priority, F.lit(0.0))
    slope = F.zeroifnull(
        F.least(
            F.try_divide(fraction, mean_priority),
            F.try_divide(1 - fraction, max_above_mean),
        )
    )
    plan_columns = (
        F.floor(sampling_rate).alias("certain"),
        fraction.alias("share"),
        slope.alias("slope"),
    )
    return sources.select(
        "stratum", "source_size", "target", "mean_priority", "blocks", *plan_columns
    )


def _pareto_rank() -> Column:
    """Return the Pareto ranking variable, or null if the document's inclusion probability is not positive."""
    draw = F.col("draw")
    inclusion_prob = F.least(
        F.col("share") + F.col("slope") * (F.col("priority") - F.col("mean_priority")),
        F.lit(1.0),
    )
    return F.when(
        inclusion_prob > 0, draw / (1 - draw) * (1 - inclusion_prob) / inclusion_prob
    )


def _cuts(sampling_units: DataFrame) -> DataFrame:
    """Find each source's cutoff rank (``cut``), where the cumulative size is closest to the target sample size.

    If only some of the rows tied at the cutoff fit in the sample, ``quota`` is the number to include.

    A source's n rows are aggregated into about sqrt(n) blocks by rank, and only the block containing the cutoff is
    sorted, so no task has to hold an entire source.
    """
    rank = F.col("rank")
    size = F.col("size")
    budget = F.col("wanted")
    ranked = sampling_units.withColumns(
        {"rank": _pareto_rank(), "wanted": F.col("share") * F.col("source_size")}
    ).dropna(subset="rank")
    ranked = ranked.withColumn("block", F.floor(F.col("blocks") * (1 - 1 / (1 + rank))))
    source_window = Window.partitionBy("stratum")

    blocks = ranked.groupBy("stratum", "block", "wanted").agg(
        F.sum(size).alias("size"), F.max(rank).alias("rank")
    )
    blocks = materialize(
        blocks.withColumn(
            "wanted", budget - _exclusive_cumsum(size, source_window.orderBy("block"))
        )
    )
    cutoff_blocks = blocks.filter((budget > 0) & (budget < size)).select(
        "stratum", "block", "wanted"
    )

    rank_groups = lookup_join(
        ranked.select("stratum", "block", "rank", "size"),
        cutoff_blocks,
        ["stratum", "block"],
    )
    rank_groups = rank_groups.groupBy("stratum", "wanted", "rank").agg(
        F.sum(size).alias("size"), F.count("*").alias("rows")
    )
    rank_groups = rank_groups.withColumn(
        "wanted", budget - _exclusive_cumsum(size, source_window.orderBy("rank"))
    )
    row_quota = F.round(F.try_divide(budget * F.col("rows"), size))
    rank_groups = rank_groups.filter(row_quota > 0).withColumn(
        "quota", F.when(row_quota < F.col("rows"), row_quota)
    )
    selected = blocks.filter(budget >= size).unionByName(
        rank_groups, allowMissingColumns=True
    )
    return selected.groupBy("stratum").agg(
        F.max(rank).alias("cut"), F.max("quota").alias("quota")
    )


def _with_sample_flag(
    nested: DataFrame, plans: DataFrame, tie_break: Sequence[Column]
) -> DataFrame:
    """Join each document to its source's sampling plan and add the ``sampled`` flag."""
    flagged = join_nested(nested, plans, ["stratum"]).withColumn(
        "sampled", _pareto_rank() <= F.col("cut")
    )
    if plans.filter("quota IS NOT NULL").isEmpty():
        return flagged
    needs_tie_break = F.col("quota").isNotNull() & _pareto_rank().eqNullSafe(
        F.col("cut")
    )
    numbered_ties = with_row_number(
        flagged.filter(needs_tie_break), ["stratum"], tie_break
    )
    return flagged.filter(~needs_tie_break).unionByName(
        numbered_ties.withColumn("sampled", F.expr("place < quota")).drop("place")
    )


def _exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
