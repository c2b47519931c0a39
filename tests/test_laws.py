"""Laws the operators promise, checked on the test tables."""

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import attendance, cleaning, epidemic, sales
from tallyframe.plans.common import load
from tallyframe.sources import SchemaMismatch, read_table
from tests.conftest import scale_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


@pytest.fixture(scope="module")
def tables(spark):
    src = scale_dir("odd")
    return {t: load(spark, src, t) for t in [
        "fact_sales", "dim_products", "dim_customers", "epidemic_daily", "housing_sales",
        "intraday_attendance", "attendance_log",
    ]}


def test_cleaning_steps_are_idempotent(tables):
    h = tables["housing_sales"]
    once = cleaning.recode_values(h)
    assert _rows(cleaning.recode_values(once)) == _rows(once)
    kept = cleaning.remove_duplicates(h)
    assert _rows(cleaning.remove_duplicates(kept)) == _rows(kept)


def test_duplicates_split_the_input(tables):
    h = tables["housing_sales"]
    dup = cleaning.find_duplicates(h).drop("row_num")
    kept = cleaning.remove_duplicates(h)
    assert _rows(dup.unionByName(kept)) == _rows(h)


def test_running_total_ends_at_the_monthly_sum(tables):
    s = tables["fact_sales"]
    last = sales.running_sales(s).orderBy(F.desc("order_month")).first().cumulative_sales
    total = sales.monthly_sales_total(s).agg(F.sum("total_sales")).first()[0]
    assert last == total


def test_segments_count_every_customer(tables):
    seg = sales.customer_segments(tables["fact_sales"], tables["dim_customers"])
    assert seg.agg(F.sum("total_customer")).first()[0] == tables["dim_customers"].count()


def test_results_do_not_depend_on_partitioning(tables):
    s, c = tables["fact_sales"], tables["dim_customers"]
    one = sales.customer_report(s.coalesce(1), c, "2025-01-01")
    many = sales.customer_report(s.repartition(13), c.repartition(5), "2025-01-01")
    assert _rows(one) == _rows(many)
    d = tables["epidemic_daily"]
    assert _rows(epidemic.cumulative_vaccinations(d.coalesce(1))) == _rows(
        epidemic.cumulative_vaccinations(d.repartition(11))
    )


def test_summaries_add_up(tables):
    i, log = tables["intraday_attendance"], tables["attendance_log"]
    over = attendance.team_absence_summary(i).agg(F.sum("over_threshold")).first()[0]
    assert over == attendance.absence_over_threshold(i).count()
    queue = attendance.validation_queue_by_team(log).agg(F.sum("open_absences")).first()[0]
    assert queue == attendance.unvalidated_absences(log).count()
    d = tables["epidemic_daily"]
    daily = epidemic.continent_daily_new_cases(d).agg(F.sum("new_cases")).first()[0]
    assert daily == pytest.approx(epidemic.global_totals(d).first().total_cases)


def test_csv_export_reads_with_declared_schema(spark, store):
    src = scale_dir("sf0.01")
    raw = load(spark, src, "attendance_log")
    raw.write.option("header", "true").csv(f"{store}/log_csv")
    back = read_table(spark, f"{store}/log_csv", "attendance_log", file_format="csv")
    assert back.schema == raw.schema
    assert back.count() == raw.count()
    raw.drop("note").write.option("header", "true").csv(f"{store}/short_csv")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{store}/short_csv", "attendance_log", file_format="csv")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_customers_within_five_percent(spark, scale):
    from tallyframe.plans import sales as jobs

    src = scale_dir(scale)
    for approx, exact, key in [
        (jobs.sales_by_year_approx, jobs.sales_by_year, "order_year"),
        (jobs.sales_by_month_approx, jobs.sales_by_month, "order_month"),
    ]:
        want = {r[key]: r for r in exact(spark, src).collect()}
        got = {r[key]: r for r in approx(spark, src).collect()}
        assert got.keys() == want.keys()
        for k, row in got.items():
            assert row.total_sales == want[k].total_sales
            assert row.total_quantity == want[k].total_quantity
            assert abs(row.total_customer - want[k].total_customer) <= 0.05 * want[k].total_customer


def test_command_line_runner_writes_the_result(spark, store):
    from tallyframe import run

    out = f"{store}/by_year"
    run.main(["sales.sales_by_year", scale_dir("sf0.01"), out])
    assert spark.read.parquet(out).count() == load(spark, scale_dir("sf0.01"), "fact_sales").filter(
        "order_date IS NOT NULL"
    ).selectExpr("year(order_date)").distinct().count()
    with pytest.raises(SystemExit):
        run.resolve("nothing.here")
