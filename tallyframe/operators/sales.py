"""Sales analytics over a star schema: one fact table and two dimensions.

Every operator is built from Spark expressions and lazy, but for
``check_sales_lines`` and ``customer_report_history``, which count their
lines first. Facts are
aggregated before they meet a dimension wherever the answer allows it, so a
join sees one row per key instead of one per line, and no dimension is
broadcast unless adaptive execution measures it as small.

Integer semantics follow SQL Server's: means of whole-number amounts are
truncated toward zero, and month and year differences count calendar
boundaries crossed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import (
    band,
    compare_label,
    month_boundaries,
    month_start,
    percent_label,
    ratio_percent,
    trend_label,
    truncating_div,
    truncating_mean,
    year_boundaries,
)
from tallyframe.operators.rows import equal_rows_together

# Cost band edges of the product segmentation: (low, high, label), first match wins.
COST_BANDS = [(None, 100, "Below 100"), (100, 500, "100-500"), (500, 1000, "500-1000")]
COST_BAND_OTHERWISE = "Above 1000"

# Age bands of the customer report: (low, high, label), first match wins.
AGE_BANDS = [(None, 20, "Under 20"), (20, 29, "20-29"), (30, 39, "30-39"), (40, 49, "40-49")]
AGE_BAND_OTHERWISE = "Above 50"

# History length (months) and spending that make a customer VIP.
VIP_MIN_MONTHS = 12
VIP_MIN_SPEND = 5000


def dated_lines(sales: DataFrame) -> DataFrame:
    """Sales lines with an order date; every copy of a repeated line stays."""
    return sales.filter(F.col("order_date").isNotNull())


def _as_of(as_of: _dt.date | str | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date") if isinstance(as_of, str) else F.lit(as_of)


def _totals(*extra: Column) -> list[Column]:
    return [
        F.sum("sales_amount").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customer"),
        F.sum("quantity").alias("total_quantity"),
        *extra,
    ]


def sales_by_year(sales: DataFrame) -> DataFrame:
    """Revenue, distinct customers and units per calendar year, newest first."""
    return (
        dated_lines(sales)
        .groupBy(F.year("order_date").alias("order_year"))
        .agg(*_totals())
        .orderBy(F.desc("order_year"))
    )


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Revenue, distinct customers and units per calendar month, newest first."""
    return (
        dated_lines(sales)
        .groupBy(month_start(F.col("order_date")).alias("order_month"))
        .agg(*_totals())
        .orderBy(F.desc("order_month"))
    )


def monthly_sales_total(sales: DataFrame) -> DataFrame:
    """Revenue per calendar month, newest first."""
    return (
        dated_lines(sales)
        .groupBy(month_start(F.col("order_date")).alias("order_month"))
        .agg(F.sum("sales_amount").alias("total_sales"))
        .orderBy(F.desc("order_month"))
    )


# Size of the sketch that estimates distinct customers, as a power of two: a standard error of 1.6%.
SKETCH_BITS = 12


def _approx_totals() -> list[Column]:
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", SKETCH_BITS))
    return [
        F.sum("sales_amount").alias("total_sales"),
        F.coalesce(estimate, F.lit(0)).cast("bigint").alias("total_customer"),
        F.sum("quantity").alias("total_quantity"),
    ]


def sales_by_year_approx(sales: DataFrame) -> DataFrame:
    """As :func:`sales_by_year`, with a HyperLogLog estimate of distinct customers.

    The sketch is merged map-side, so no per-customer shuffle is needed, and
    its size keeps every row well inside a 5% error bound. Repeated keys never
    raise the estimate.
    """
    return (
        dated_lines(sales)
        .groupBy(F.year("order_date").alias("order_year"))
        .agg(*_approx_totals())
        .orderBy(F.desc("order_year"))
    )


def sales_by_month_approx(sales: DataFrame) -> DataFrame:
    """As :func:`sales_by_month`, with an approximate distinct customer count."""
    return (
        dated_lines(sales)
        .groupBy(month_start(F.col("order_date")).alias("order_month"))
        .agg(*_approx_totals())
        .orderBy(F.desc("order_month"))
    )


def _monthly_means(sales: DataFrame, *keys: Column) -> DataFrame:
    return (
        dated_lines(sales)
        .groupBy(*keys, month_start(F.col("order_date")).alias("order_month"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.count("sales_amount").alias("_lines"),
        )
        .withColumn("_mean", truncating_mean(F.col("total_sales"), F.col("_lines")))
    )


def _running(window: Window) -> list[Column]:
    return [
        F.sum("total_sales").over(window).alias("cumulative_sales"),
        truncating_mean(F.sum("_mean").over(window), F.count("_mean").over(window)).alias(
            "moving_average_sales"
        ),
    ]


def running_sales(sales: DataFrame) -> DataFrame:
    """Monthly revenue with a running total and an expanding mean of monthly means.

    Each month's mean amount per line is truncated, then averaged (unweighted,
    truncated) over all months so far; months without sales do not appear.
    The window has no partition key, which is safe only because it runs over
    one row per month after the aggregation.
    """
    monthly = _monthly_means(sales)
    window = Window.orderBy("order_month")
    return monthly.select("order_month", "total_sales", *_running(window)).orderBy("order_month")


def running_sales_by_year(sales: DataFrame) -> DataFrame:
    """As :func:`running_sales`, restarting at each calendar year."""
    monthly = _monthly_means(sales).withColumn("order_year", F.year("order_month"))
    window = Window.partitionBy("order_year").orderBy("order_month")
    return monthly.select("order_year", "order_month", "total_sales", *_running(window))


def _yearly_by_product(sales: DataFrame) -> DataFrame:
    return (
        dated_lines(sales)
        .groupBy("product_key", F.year("order_date").alias("order_year"))
        .agg(F.sum("sales_amount").alias("total_sale"))
    )


_COMPARISON_COLUMNS = [
    "total_sale",
    "average_sales",
    "diff_avg",
    "avg_change",
    "diff_year_change",
    "previous_year_change",
]


def _compare_years(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add mean-year and previous-row comparisons within ``group``."""
    whole = Window.partitionBy(group)
    ordered = whole.orderBy(*order)
    average = truncating_mean(F.sum("total_sale").over(whole), F.count("total_sale").over(whole))
    return (
        rows.withColumn("average_sales", average)
        .withColumn("diff_avg", F.col("total_sale") - F.col("average_sales"))
        .withColumn("avg_change", compare_label(F.col("diff_avg"), "above_avg", "below_avg", "=avg"))
        .withColumn(
            "diff_year_change", F.col("total_sale") - F.lag("total_sale").over(ordered)
        )
        .withColumn("previous_year_change", trend_label(F.col("diff_year_change")))
    )


def product_year_over_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly revenue per product against its name's mean year and the preceding row.

    Totals are keyed by the dimension's product key and name, so sales of
    unknown products form one row per year with NULL key and name. Windows
    partition by name only, as re-keyed versions of a product share a name;
    the preceding row is ordered by year, then key with NULL first.
    """
    dims = products.select(F.col("product_key").alias("_dim_key"), "product_name")
    yearly = (
        _yearly_by_product(sales)
        .join(dims, F.col("product_key") == F.col("_dim_key"), "left")
        .groupBy(F.col("_dim_key").alias("product_key"), "product_name", "order_year")
        .agg(F.sum("total_sale").alias("total_sale"))
    )
    order = [F.col("order_year").asc(), F.col("product_key").asc_nulls_first()]
    compared = _compare_years(yearly, "product_name", order).select(
        "product_key", "order_year", "product_name", *_COMPARISON_COLUMNS
    )
    return compared.orderBy(
        F.col("product_name").asc_nulls_first(),
        F.col("order_year"),
        F.col("product_key").asc_nulls_first(),
    )


def _product_totals(sales: DataFrame, *keys: Column) -> DataFrame:
    return (
        dated_lines(sales)
        .groupBy("product_key", *keys)
        .agg(
            F.sum("sales_amount").alias("_amount"),
            F.sum("quantity").alias("_quantity"),
        )
    )


def category_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue and its share of all categorized revenue, largest first.

    Sales of unknown products and products without dated sales are left out.
    The grand total is a window over one row per category.
    """
    per_category = (
        _product_totals(sales)
        .join(products.select("product_key", "category"), "product_key", "inner")
        .groupBy("category")
        .agg(F.sum("_amount").alias("total_sale"))
    )
    overall = F.sum("total_sale").over(Window.partitionBy())
    return (
        per_category.withColumn("overall_sale", overall)
        .withColumn("percentage", percent_label(F.col("total_sale"), F.col("overall_sale")))
        .orderBy(F.desc("total_sale"), F.col("category").asc_nulls_first())
    )


def category_sales_by_month(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per (calendar month, product category)."""
    return (
        _product_totals(sales, month_start(F.col("order_date")).alias("order_month"))
        .join(products.select("product_key", "category"), "product_key", "inner")
        .groupBy("order_month", "category")
        .agg(F.sum("_amount").alias("total_sales"), F.sum("_quantity").alias("total_quantity"))
    )


def category_year_over_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly revenue per category against its mean year and its previous year present."""
    yearly = (
        _yearly_by_product(sales)
        .join(products.select("product_key", "category"), "product_key", "inner")
        .groupBy("category", "order_year")
        .agg(F.sum("total_sale").alias("total_sale"))
    )
    compared = _compare_years(yearly, "category", [F.col("order_year")])
    return compared.select("category", "order_year", *_COMPARISON_COLUMNS).orderBy(
        F.col("category").asc_nulls_first(), "order_year"
    )


def cost_band(cost: Column) -> Column:
    """Cost band label; 500 is ``100-500``, 1000 is ``500-1000``, NULL is ``Above 1000``."""
    return band(cost, COST_BANDS, COST_BAND_OTHERWISE)


def product_cost_bands(products: DataFrame) -> DataFrame:
    """Number of products in each cost band, largest band first."""
    return (
        products.groupBy(cost_band(F.col("cost")).alias("cost_range"))
        .agg(F.count("product_key").alias("total_products"))
        .orderBy(F.desc("total_products"), "cost_range")
    )


def cost_band_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and selling products per cost band, over dated sales."""
    return (
        _product_totals(sales)
        .join(products.select("product_key", "cost"), "product_key", "inner")
        .groupBy(cost_band(F.col("cost")).alias("cost_range"))
        .agg(
            F.sum("_amount").alias("total_sales"),
            F.sum("_quantity").alias("total_quantity"),
            F.count("product_key").alias("total_products"),
        )
    )


def customer_tier(lifespan: Column, spend: Column, inclusive: bool, new_label: str) -> Column:
    """VIP / Regular / new tier from history length and spending.

    With ``inclusive`` a spend of exactly the threshold is Regular (the
    segmentation's rule); without it, such a customer falls to ``new_label``
    (the customer report's rule).
    """
    long_history = lifespan >= VIP_MIN_MONTHS
    regular = spend <= VIP_MIN_SPEND if inclusive else spend < VIP_MIN_SPEND
    return (
        F.when(long_history & (spend > VIP_MIN_SPEND), F.lit("VIP"))
        .when(long_history & regular, F.lit("Regular"))
        .otherwise(F.lit(new_label))
    )


def customer_segments(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Count customers in VIP, Regular and NEW segments, smallest segment first.

    Every customer of the dimension counts, with all its lines, dated or not;
    customers without sales are NEW. Lines are summed per customer before the
    join, so the join sees one row per customer.
    """
    spend = sales.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("_spend"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )
    segment = customer_tier(
        month_boundaries(F.col("_first"), F.col("_last")), F.col("_spend"), True, "NEW"
    )
    return (
        customers.select("customer_key")
        .join(spend, "customer_key", "left")
        .groupBy(segment.alias("customer_segment"))
        .agg(F.count("customer_key").alias("total_customer"))
        .orderBy("total_customer", "customer_segment")
    )


REPORT_COLUMNS = [
    "customer_key",
    "customer_id",
    "customer_name",
    "age",
    "age_categories",
    "customer_tier",
    "total_order",
    "total_sale",
    "total_quantity",
    "total_product",
    "last_order_date",
    "lifespan",
    "recency",
    "average_order_value",
    "average_monthly_spend",
]


def customer_metrics(sales: DataFrame) -> DataFrame:
    """Per-customer purchase aggregates over dated lines."""
    return dated_lines(sales).groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("total_order"),
        F.sum("sales_amount").alias("total_sale"),
        F.sum("quantity").alias("total_quantity"),
        F.count_distinct("product_key").alias("total_product"),
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("_first_order_date"),
    )


def _report_rows(rows: DataFrame, today: Column) -> DataFrame:
    """Derive the report columns from customers joined to their aggregates."""
    lifespan = month_boundaries(F.col("_first_order_date"), F.col("last_order_date"))
    name = F.concat_ws("", F.col("first_name"), F.lit(" "), F.col("last_name"))
    return (
        rows.withColumn("customer_name", name)
        .withColumn("age", year_boundaries(F.col("birthdate"), today))
        .withColumn("lifespan", lifespan)
        .withColumn("age_categories", band(F.col("age"), AGE_BANDS, AGE_BAND_OTHERWISE))
        .withColumn(
            "customer_tier", customer_tier(F.col("lifespan"), F.col("total_sale"), False, "New")
        )
        .withColumn("recency", month_boundaries(F.col("last_order_date"), today))
        .withColumn(
            "average_order_value",
            F.when(F.col("total_order") == 0, F.lit(0).cast("bigint")).otherwise(
                truncating_div(F.col("total_sale"), F.col("total_order"))
            ),
        )
        .withColumn(
            "average_monthly_spend",
            F.when(F.col("lifespan") == 0, F.col("total_sale")).otherwise(
                truncating_div(F.col("total_sale"), F.col("lifespan"))
            ),
        )
    )


_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "first_name", "last_name", "birthdate"]


def report_from_metrics(
    metrics: DataFrame, customers: DataFrame, as_of: _dt.date | str | Column | None = None
) -> DataFrame:
    """Join per-customer aggregates to the dimension and derive the report columns."""
    rows = customers.select(*_CUSTOMER_COLUMNS).join(metrics, "customer_key", "inner")
    return _report_rows(rows, _as_of(as_of)).select(*REPORT_COLUMNS)


def customer_report(
    sales: DataFrame, customers: DataFrame, as_of: _dt.date | str | Column | None = None
) -> DataFrame:
    """One row of purchase KPIs per customer with dated sales, as of ``as_of``.

    Lines are aggregated per customer first (partial aggregation map-side,
    then one shuffle on the customer key), and only then joined to the
    dimension, whose key is unique. ``as_of`` defaults to today; fix it for
    reproducible age and recency.
    """
    return report_from_metrics(customer_metrics(sales), customers, as_of)


# Lines that one task gets, about, when they are dealt out by customer.
LINES_PER_TASK = 125_000

# Lines of one customer that are dealt out together, at most: few enough to keep tasks even.
LINES_TOGETHER = LINES_PER_TASK // 25

_SUMS = ["total_order", "total_product", "total_sale", "total_quantity"]


def _active_months(dated: DataFrame) -> DataFrame:
    """Sums and dates per customer and active month, from lines dealt out by customer.

    An order or product counts in the month of its earliest line, so that
    distinct counts become running sums. Every step needs the lines of a
    customer together at most, so none of them is shuffled again.
    """

    def first_seen(column: str) -> Column:
        lines = Window.partitionBy("customer_key", column).orderBy("order_date")
        return F.when(F.col(column).isNotNull() & (F.row_number().over(lines) == 1), 1)

    return (
        dated.withColumn("total_order", first_seen("order_number"))
        .withColumn("total_product", first_seen("product_key"))
        .groupBy("customer_key", month_start(F.col("order_date")).alias("_month"))
        .agg(
            F.sum("total_order").alias("total_order"),
            F.sum("total_product").alias("total_product"),
            F.sum("sales_amount").alias("total_sale"),
            F.sum("quantity").alias("total_quantity"),
            F.max("order_date").alias("last_order_date"),
            F.min("order_date").alias("_first_order_date"),
        )
    )


def _active_months_of_large(dated: DataFrame) -> DataFrame:
    """As :func:`_active_months`, for customers with too many lines for one task.

    Lines are summed before each shuffle, and orders and products are found
    on their own, so that no task gets all lines of a customer.
    """
    month = month_start(F.col("order_date")).alias("_month")

    def first_seen(column: str, name: str) -> DataFrame:
        seen = dated.filter(F.col(column).isNotNull()).groupBy("customer_key", column)
        return (
            seen.agg(F.min("order_date").alias("order_date"))
            .groupBy("customer_key", month)
            .agg(F.count("*").alias(name))
        )

    activity = dated.groupBy("customer_key", month).agg(
        F.sum("sales_amount").alias("total_sale"),
        F.sum("quantity").alias("total_quantity"),
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("_first_order_date"),
    )
    return (
        activity.unionByName(first_seen("order_number", "total_order"), allowMissingColumns=True)
        .unionByName(first_seen("product_key", "total_product"), allowMissingColumns=True)
        .groupBy("customer_key", "_month")
        .agg(
            *[F.sum(c).alias(c) for c in _SUMS],
            F.max("last_order_date").alias("last_order_date"),
            F.min("_first_order_date").alias("_first_order_date"),
        )
    )


def customer_report_history(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer report as of each month end, from the first order month to the last.

    A customer appears from the month of its first dated line on. Lines are
    reduced to one row per customer and active month. Each of those rows holds
    until the customer's next active month and is repeated for the month ends
    between. No month is recomputed from lines. Lines are shuffled once, by
    customer, about ``LINES_PER_TASK`` to a task, but for those of customers
    with more than ``LINES_TOGETHER``. Lines are counted first.
    """
    dated = dated_lines(sales)
    lines = dated.groupBy("customer_key").agg(F.count("*").alias("_lines"))
    large = F.broadcast(lines.filter(F.col("_lines") > LINES_TOGETHER).select("customer_key"))
    latest = F.max(month_start(F.col("order_date")))
    count, last_month = dated.agg(F.count("*"), latest).first()
    tasks = max(sales.sparkSession.sparkContext.defaultParallelism, -(-count // LINES_PER_TASK))
    ordered = Window.partitionBy("customer_key").orderBy("_month")
    until = F.coalesce(F.add_months(F.lead("_month").over(ordered), -1), F.lit(last_month).cast("date"))

    def report(months: DataFrame) -> DataFrame:
        running = months.select(
            "customer_key",
            "_month",
            until.alias("_until"),
            *[F.coalesce(F.sum(c).over(ordered), F.lit(0)).alias(c) for c in _SUMS[:2]],
            *[F.sum(c).over(ordered).alias(c) for c in _SUMS[2:]],
            "last_order_date",
            F.min("_first_order_date").over(ordered).alias("_first_order_date"),
        )
        held = F.explode(F.sequence("_month", "_until", F.expr("interval 1 month"))).alias("_held")
        rows = (
            customers.select(*_CUSTOMER_COLUMNS)
            .join(running, "customer_key", "inner")
            .select("*", held)
            .withColumn("as_of", F.last_day("_held"))
        )
        return _report_rows(rows, F.col("as_of")).select("as_of", *REPORT_COLUMNS)

    most = dated.join(large, "customer_key", "left_anti").repartition(tasks, "customer_key")
    others = dated.join(large, "customer_key", "left_semi")
    return report(_active_months(most)).unionByName(report(_active_months_of_large(others)))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in later months, and what they spend.

    Lines are summed per customer and month first. Only those rows are
    shuffled by customer to attach the first month, so an account with very
    many lines costs one row per month.
    """
    monthly = (
        dated_lines(sales)
        .groupBy("customer_key", month_start(F.col("order_date")).alias("_month"))
        .agg(F.sum("sales_amount").alias("_amount"))
    )
    first = F.min("_month").over(Window.partitionBy("customer_key"))
    cohorts = (
        monthly.withColumn("cohort_month", first)
        .groupBy(
            "cohort_month",
            month_boundaries(F.col("cohort_month"), F.col("_month")).alias("months_since_first"),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("_amount").alias("total_sales"))
    )
    started = F.when(F.col("months_since_first") == 0, F.col("active_customers"))
    return cohorts.select(
        "cohort_month",
        "months_since_first",
        F.max(started).over(Window.partitionBy("cohort_month")).alias("cohort_customers"),
        "active_customers",
        ratio_percent(
            F.col("active_customers"), F.max(started).over(Window.partitionBy("cohort_month"))
        ).alias("retained_percentage"),
        "total_sales",
    )


# Reasons for which a sales line is set aside, by the key that its dimension lacks.
UNKNOWN_KEYS = {"product_key": "unknown_product", "customer_key": "unknown_customer"}


def check_sales_lines(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One copy of every sales line, with the ``reasons`` to set it aside (NULL for a good line).

    Lines equal in all columns are one line, NULL equal to NULL. The distinct
    keys of the lines are matched against the dimensions first; the lines then
    meet only the unknown keys, which are few, so a customer with a large share
    of the lines needs no join partner.
    """
    columns = sales.columns
    lines = equal_rows_together(sales).distinct()
    for (key, reason), known in zip(UNKNOWN_KEYS.items(), (products, customers)):
        unknown = (
            sales.select(key).distinct().join(known.select(key), key, "left_anti")
            .select(F.col(key).alias("_unknown"), F.lit(reason).alias(f"_{reason}"))
        )
        lines = lines.join(unknown, F.col(key).eqNullSafe(F.col("_unknown")), "left").drop("_unknown")
    found = F.array_compact(F.array(*(f"_{r}" for r in UNKNOWN_KEYS.values())))
    return lines.select(*columns, F.when(F.size(found) > 0, found).alias("reasons"))


def customer_tier_counts(report: DataFrame) -> DataFrame:
    """Customers and revenue per tier of a customer report."""
    return report.groupBy("customer_tier").agg(
        F.count("*").alias("total_customer"), F.sum("total_sale").alias("total_sale")
    )


def age_group_sales(report: DataFrame) -> DataFrame:
    """Customers and revenue per age band of a customer report."""
    return report.groupBy("age_categories").agg(
        F.count("*").alias("total_customer"), F.sum("total_sale").alias("total_sale")
    )


def country_sales_by_year(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, distinct customers and units per (customer country, year).

    Lines are summed per (customer, year) first; after the join each customer
    appears once per year, so counting rows counts distinct customers.
    """
    per_customer_year = (
        dated_lines(sales)
        .groupBy("customer_key", F.year("order_date").alias("order_year"))
        .agg(F.sum("sales_amount").alias("_amount"), F.sum("quantity").alias("_quantity"))
    )
    return (
        per_customer_year.join(customers.select("customer_key", "country"), "customer_key", "inner")
        .groupBy("country", "order_year")
        .agg(
            F.sum("_amount").alias("total_sales"),
            F.count("customer_key").alias("total_customer"),
            F.sum("_quantity").alias("total_quantity"),
        )
    )
