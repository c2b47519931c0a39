"""Sales operators against expected-result SQL run by DuckDB over the same tables."""

import pytest

from tallyframe.operators import sales_sql as ref
from tallyframe.plans import sales as jobs
from tests.conftest import assert_same_rows, duck_columns, duck_rows, scale_dir

CASES = {
    "sales_by_year": (jobs.sales_by_year, ref.SALES_BY_YEAR_SQL, True),
    "sales_by_month": (jobs.sales_by_month, ref.SALES_BY_MONTH_SQL, True),
    "monthly_sales_total": (jobs.monthly_sales_total, ref.MONTHLY_SALES_TOTAL_SQL, True),
    "running_sales": (jobs.running_sales, ref.RUNNING_SALES_SQL, True),
    "running_sales_by_year": (jobs.running_sales_by_year, ref.RUNNING_SALES_BY_YEAR_SQL, False),
    "product_year_over_year": (
        jobs.product_year_over_year,
        ref.PRODUCT_YEAR_OVER_YEAR_SQL,
        False,
    ),
    "category_share": (jobs.category_share, ref.CATEGORY_SHARE_SQL, False),
    "product_cost_bands": (jobs.product_cost_bands, ref.PRODUCT_COST_BANDS_SQL, False),
    "cost_band_revenue": (jobs.cost_band_revenue, ref.COST_BAND_REVENUE_SQL, False),
    "category_sales_by_month": (
        jobs.category_sales_by_month,
        ref.CATEGORY_SALES_BY_MONTH_SQL,
        False,
    ),
    "category_year_over_year": (
        jobs.category_year_over_year,
        ref.CATEGORY_YEAR_OVER_YEAR_SQL,
        False,
    ),
    "customer_segments": (jobs.customer_segments, ref.CUSTOMER_SEGMENTS_SQL, False),
    "customer_report": (jobs.customer_report, ref.CUSTOMER_REPORT_SQL, False),
    "customer_report_history": (
        jobs.customer_report_history,
        ref.CUSTOMER_REPORT_HISTORY_SQL,
        False,
    ),
    "customer_cohort_retention": (
        jobs.customer_cohort_retention,
        ref.CUSTOMER_COHORT_RETENTION_SQL,
        False,
    ),
    "customer_tier_counts": (jobs.customer_tier_counts, ref.CUSTOMER_TIER_COUNTS_SQL, False),
    "age_group_sales": (jobs.age_group_sales, ref.AGE_GROUP_SALES_SQL, False),
    "country_sales_by_year": (jobs.country_sales_by_year, ref.COUNTRY_SALES_BY_YEAR_SQL, False),
    "fact_sales_validation": (jobs.fact_sales_validation, ref.FACT_SALES_VALIDATION_SQL, False),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, scale):
    job, sql, ordered = CASES[name]
    source = scale_dir(scale)
    result = job(spark, source)
    assert result.columns == duck_columns(sql, source)
    actual = result.collect()
    assert_same_rows(actual, duck_rows(sql, source), ordered=ordered)


def test_publish_stores_and_republishes(spark, store):
    from tallyframe.plans.sales_store import customer_report_publish

    source = scale_dir("sf0.01")
    expected = duck_rows(ref.CUSTOMER_REPORT_SQL, source)
    first = customer_report_publish(spark, source, name="t_report", table="t_report_stored", location=store)
    assert_same_rows(first.collect(), expected)
    customer_report_publish(spark, source, name="t_report", table="t_report_stored", location=store)
    assert_same_rows(spark.table("t_report").collect(), expected)


def test_refresh_stores_every_result(spark, store):
    from tallyframe.plans.sales_store import sales_reporting_refresh

    source = scale_dir("sf0.01")
    counts = {r.table_name: r.row_count for r in sales_reporting_refresh(spark, source, location=store).collect()}
    assert counts["sales_by_year"] == len(duck_rows(ref.SALES_BY_YEAR_SQL, source))
    assert counts["report_customers_stored"] == len(duck_rows(ref.CUSTOMER_REPORT_SQL, source))
    assert_same_rows(spark.table("category_share").collect(), duck_rows(ref.CATEGORY_SHARE_SQL, source))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_lines_are_cleaned_and_set_aside(spark, store, scale):
    from tallyframe.plans.sales_store import fact_sales_clean

    source = scale_dir(scale)
    names = dict(name="t_clean", rejects="t_set_aside", table="t_checked", location=store)
    expected = duck_rows(ref.FACT_SALES_CLEAN_SQL, source)
    for _ in range(2):  # a rerun replaces both
        cleaned = fact_sales_clean(spark, source, **names)
        assert cleaned.columns == duck_columns(ref.FACT_SALES_CLEAN_SQL, source)
        assert_same_rows(cleaned.collect(), expected)
        kept = spark.table("t_set_aside").drop("reasons").unionByName(cleaned)
        assert_same_rows(kept.collect(), duck_rows("SELECT DISTINCT * FROM fact_sales", source))
