"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame

from tapewatch.catalog import discover_standard_jobs
from tapewatch.functions.times import MINUTE
from tapewatch.operators.trades import resample_trade_reports
from tapewatch.sources.workspace import materialize
from tests.support import TINY_LIMITS, configured

JOBS = discover_standard_jobs()


@pytest.fixture
def plan_of(spark, rough_dir, capsys):
    def explain_job(job_name: str) -> tuple[list[str], str]:
        result: DataFrame = JOBS[job_name](spark, rough_dir)
        result.explain("formatted")
        plan_text = capsys.readouterr().out
        return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE), plan_text

    return explain_job


@pytest.mark.parametrize(
    "name", ["ticker_snapshot", "top_anomalies_per_ticker", "analysis_all_periods"]
)
def test_scores_are_computed_once_and_reduced_before_shuffle(plan_of, name):
    operators, _ = plan_of(name)
    assert [
        operators.count(operator)
        for operator in ("Scan", "Exchange", "ArrowEvalPython")
    ] == [1, 2, 1]
    assert re.search(
        r"ArrowEvalPython .*(Aggregate|WindowGroupLimit) Exchange", " ".join(operators)
    )


def test_deduplication_features_and_scoring_share_one_pruned_scan_and_one_shuffle(
    plan_of,
):
    operators, plan_text = plan_of("score_daily_history")
    assert [
        operators.count(operator)
        for operator in ("Scan", "Exchange", "ArrowEvalPython")
    ] == [1, 1, 1]
    assert (
        "struct<ticker:string,ts:timestamp,close:double,volume:bigint,fetched_at:timestamp>"
        in plan_text
    )


def test_trade_resampling_and_features_share_one_shuffle(plan_of):
    assert plan_of("unusual_volume_hours")[0].count("Exchange") == 1


@pytest.mark.parametrize(
    ("minutes", "shuffles"), [(1000, 1), (1, 2)], ids=["hot ticker", "hot bar"]
)
def test_skewed_ticker_is_shuffled_once_unless_a_single_bar_is_skewed(
    spark, capsys, minutes, shuffles
):
    columns = (
        "-id trade_id",
        "'A' ticker",
        f"timestamp(id % {minutes} * 60) ts",
        "1D price",
        "1L volume",
    )
    with configured(spark, TINY_LIMITS):
        bars = resample_trade_reports(
            materialize(spark.range(5000).selectExpr(*columns)), MINUTE
        )
    bars.explain()
    assert capsys.readouterr().out.count("Exchange") == shuffles
    assert [row.trades for row in bars.collect()] == [5000 // minutes] * minutes


def test_lookback_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(ts,", plan_of("ticker_analysis")[1]
    )


@pytest.mark.parametrize(
    "name", ["quotes_to_minute_bars", "quote_feed_health", "quote_feed_gaps"]
)
def test_messages_are_parsed_once_without_python_udfs(plan_of, name):
    operators, plan_text = plan_of(name)
    assert plan_text.count("from_json(") == 1
    assert not any(
        "Python" in operator or "Arrow" in operator for operator in operators
    )


def test_skewed_series_window_is_partitioned_by_segment(spark, plan_of):
    with configured(spark, TINY_LIMITS):
        operators, plan_text = plan_of("daily_features_lenient")
    assert re.search(r"hashpartitioning\(ticker#\d+, _segment#\d+, 8\)", plan_text)
    assert "SinglePartition" not in plan_text and not {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
    } & set(operators)
