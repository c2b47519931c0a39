"""Plan shape: no Python in the hot path, no cartesian products, filters and
column pruning reach the Parquet scan."""

import pytest

from tallyframe.plans import attendance, cleaning, epidemic, sales
from tests.conftest import scale_dir

JOBS = [
    sales.sales_by_year,
    sales.customer_report,
    sales.product_year_over_year,
    sales.category_share,
    sales.customer_segments,
    sales.fact_sales_validation,
    epidemic.cumulative_vaccinations,
    epidemic.daily_death_rate,
    epidemic.latest_vaccination_coverage,
    cleaning.fill_from_peers,
    cleaning.remove_duplicates,
    cleaning.fill_candidates,
    attendance.manager_reports,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian(spark, job):
    plan = _plan(job(spark, scale_dir("sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "PythonUDF"):
        assert bad not in plan


def test_sales_scan_prunes_and_pushes(spark):
    plan = _plan(sales.sales_by_year(spark, scale_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(order_date)]" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "shipping_date" not in scan and "price" not in scan


def test_single_location_filter_reaches_scan(spark):
    plan = _plan(epidemic.daily_death_rate(spark, scale_dir("sf0.01"), "Denvelkaka", "2024-01-01"))
    assert "EqualTo(location,Denvelkaka)" in plan
    assert "GreaterThanOrEqual(date," in plan


def test_running_vaccination_window_runs_on_days_not_rows(spark):
    plan = _plan(epidemic.cumulative_vaccinations(spark, scale_dir("sf0.01")))
    window_at = plan.index("Window [")
    assert "HashAggregate" in plan[window_at:] or "SortAggregate" in plan[window_at:]


def test_duplicate_removal_limits_each_group_before_the_shuffle(spark):
    plan = _plan(cleaning.remove_duplicates(spark, scale_dir("sf0.01")))
    partial = plan.index("WindowGroupLimit", plan.index("Exchange hashpartitioning"))
    assert "Partial" in plan[partial : plan.index("\n", partial)]


@pytest.mark.parametrize("job", [sales.running_sales, sales.category_share], ids=lambda j: j.__name__)
def test_unpartitioned_windows_run_over_aggregates(spark, job):
    plan = _plan(job(spark, scale_dir("sf0.01")))
    window_at = plan.index("Window [")
    below = plan[window_at:]
    assert "SinglePartition" in below
    assert below.index("HashAggregate") < below.index("FileScan")
