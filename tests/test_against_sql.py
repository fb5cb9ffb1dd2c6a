"""Check that every job expressible in SQL matches its reference query in DuckDB."""

from importlib import import_module

import pytest

from tapewatch.catalog import discover_standard_jobs
from tests.support import TINY_LIMITS, assert_same_rows, configured, run_sql

JOBS = discover_standard_jobs()
SQL = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}

# One job for each usage pattern of segmented series, salted joins and quantile range narrowing.
JOBS_WITH_DISTRIBUTED_PLANS = [
    "analysis_all_periods",
    "anomaly_episodes",
    "anomaly_forward_returns",
    "anomaly_trade_drilldown",
    "calibrate_threshold",
    "daily_features_strict",
    "evaluate_event_detection",
    "hourly_run_history",
    "lookback_cut_effect",
    "missing_trading_days",
    "price_deviation_runs",
    "quote_change_since_close",
    "stale_quote_runs",
    "tick_anomaly_summary",
    "tick_features",
    "unexplained_anomalies",
    "volume_spike_reversals",
    "watchlist_bar_history",
    "window_stats_after_late_drop",
]

# Jobs that return rows for empty input, or that collect bounds or write tables as an intermediate step.
JOBS_WITH_EMPTY_CASES = [
    "anomaly_trade_drilldown",
    "calibrate_threshold",
    "daily_bars_upsert",
    "evaluate_event_detection",
    "forest_node_traffic",
    "forest_size_convergence",
    "hourly_results_upsert",
    "import_vendor_bars",
    "incremental_feature_refresh",
    "record_file_features",
    "record_file_reports",
    "score_requests",
    "stream_closed_windows",
    "stream_score_quotes",
    "stream_ticks_to_bars",
    "ticker_snapshot",
    "training_matrix",
    "validate_bars",
    "watermark_loss_sweep",
]


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_dirty_data(spark, rough_dir, name):
    expected = run_sql(SQL[name], rough_dir)
    assert len(expected) > 0
    assert_same_rows(JOBS[name](spark, rough_dir), expected)


@pytest.mark.parametrize("name", JOBS_WITH_DISTRIBUTED_PLANS)
def test_matches_sql_with_hot_key_plans(spark, rough_dir, name):
    with configured(spark, TINY_LIMITS):
        assert_same_rows(JOBS[name](spark, rough_dir), run_sql(SQL[name], rough_dir))


@pytest.mark.parametrize("name", JOBS_WITH_EMPTY_CASES)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(JOBS[name](spark, empty_dir), run_sql(SQL[name], empty_dir))


def test_assert_same_rows_detects_small_float_difference(rough_dir):
    expected = run_sql(SQL["daily_features_lenient"], rough_dir)
    with pytest.raises(AssertionError):
        assert_same_rows(
            expected.assign(volatility=expected.volatility * (1 + 1e-7)), expected
        )
