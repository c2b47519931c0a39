"""Sales jobs: read the star schema from a source folder and run one analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import quality
from tallyframe.operators import sales as ops
from tallyframe.operators.sales_sql import REPORT_AS_OF
from tallyframe.plans.common import load


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "fact_sales")


def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, distinct customers and units per order year, newest first."""
    return ops.sales_by_year(_sales(spark, source_dir))


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, distinct customers and units per order month, newest first."""
    return ops.sales_by_month(_sales(spark, source_dir))


def monthly_sales_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per order month, newest first."""
    return ops.monthly_sales_total(_sales(spark, source_dir))


def running_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with its running total and expanding mean of monthly means."""
    return ops.running_sales(_sales(spark, source_dir))


def running_sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with running total and expanding mean, restarting each year."""
    return ops.running_sales_by_year(_sales(spark, source_dir))


def sales_by_year_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue and units with a sketch estimate of distinct customers."""
    return ops.sales_by_year_approx(_sales(spark, source_dir))


def sales_by_month_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and units with a sketch estimate of distinct customers."""
    return ops.sales_by_month_approx(_sales(spark, source_dir))


def product_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly product revenue against its name's mean year and the preceding row."""
    return ops.product_year_over_year(
        _sales(spark, source_dir), load(spark, source_dir, "dim_products")
    )


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's revenue and percent share of categorized revenue."""
    return ops.category_share(_sales(spark, source_dir), load(spark, source_dir, "dim_products"))


def category_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units per (order month, product category)."""
    return ops.category_sales_by_month(
        _sales(spark, source_dir), load(spark, source_dir, "dim_products")
    )


def category_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly category revenue against its mean year and previous year."""
    return ops.category_year_over_year(
        _sales(spark, source_dir), load(spark, source_dir, "dim_products")
    )


def product_cost_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of products per cost band, largest first."""
    return ops.product_cost_bands(load(spark, source_dir, "dim_products"))


def cost_band_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and selling products per product cost band."""
    return ops.cost_band_revenue(_sales(spark, source_dir), load(spark, source_dir, "dim_products"))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per VIP / Regular / NEW segment, smallest first."""
    return ops.customer_segments(
        _sales(spark, source_dir), load(spark, source_dir, "dim_customers")
    )


def customer_report(
    spark: SparkSession, source_dir: str, as_of: str = REPORT_AS_OF
) -> DataFrame:
    """Customer KPI report as of ``as_of`` (a fixed date keeps reruns comparable)."""
    return ops.customer_report(
        _sales(spark, source_dir), load(spark, source_dir, "dim_customers"), as_of
    )


def customer_report_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer report as of every month end of the sales history."""
    return ops.customer_report_history(
        _sales(spark, source_dir), load(spark, source_dir, "dim_customers")
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and spending by first order month and months since then."""
    return ops.customer_cohort_retention(_sales(spark, source_dir))


def customer_tier_counts(
    spark: SparkSession, source_dir: str, as_of: str = REPORT_AS_OF
) -> DataFrame:
    """Customers and revenue per tier of the customer report."""
    return ops.customer_tier_counts(customer_report(spark, source_dir, as_of))


def age_group_sales(spark: SparkSession, source_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Customers and revenue per age band of the customer report."""
    return ops.age_group_sales(customer_report(spark, source_dir, as_of))


def country_sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, distinct customers and units per (customer country, year)."""
    return ops.country_sales_by_year(
        _sales(spark, source_dir), load(spark, source_dir, "dim_customers")
    )


def fact_sales_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of undated, repeated and unmatched sales lines, one row per rule."""
    return quality.fact_sales_validation(
        _sales(spark, source_dir),
        load(spark, source_dir, "dim_products"),
        load(spark, source_dir, "dim_customers"),
    )
