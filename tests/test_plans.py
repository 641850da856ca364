"""Plan shapes that matter at scale: no single-task windows over raw rows, no extra
shuffles, no Python UDFs."""

from __future__ import annotations

from tarmac.plans import flights, monitoring


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_attach_shuffles_each_side_once_on_the_request_id(spark, sf0001):
    plan = plan_text(monitoring.attach_late_labels(spark, sf0001))
    assert plan.count("Exchange hashpartitioning(request_id") == 2
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_rolling_accuracy_windows_only_over_per_task_counts(spark, sf0001):
    plan = plan_text(monitoring.rolling_batch_accuracy(spark, sf0001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_task" in line for line in windows)


def test_no_python_udfs_in_reports(spark, sf0001):
    for job in (
        flights.rate_by_route,
        flights.feed_parse_failures,
        monitoring.parse_requests,
        monitoring.flatten_metrics,
        monitoring.precision_recall_by_class,
    ):
        plan = plan_text(job(spark, sf0001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = plan_text(monitoring.orphan_labels(spark, sf0001))
    assert "Scan parquet" in plan
    plan = plan_text(flights.cancelled_by_directed_route(spark, sf0001))
    assert "PushedFilters: [IsNotNull(cancelled), EqualTo(cancelled,1.0)]" in plan


def test_a_filter_on_the_error_parses_no_request_again(spark, sf0001):
    """Filters copy the columns they use, so a request's text could be parsed once for each check of each field."""
    plan = monitoring.parse_requests(spark, sf0001).where("error IS NULL")._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("split(") <= 2
