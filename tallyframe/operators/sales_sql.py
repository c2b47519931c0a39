"""Expected-result SQL (DuckDB dialect) stating what the sales operators return.

Each constant reads the raw tables as views under their own names and
returns the same rows and column types as the operator of the same name.
The customer report queries take their as-of date from ``REPORT_AS_OF``.
"""

# As-of date used by the stored customer report jobs and their expected-result SQL.
REPORT_AS_OF = "2025-01-01"

SALES_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customer,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC
"""

SALES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customer,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC
"""

MONTHLY_SALES_TOTAL_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC
"""

_MONTHLY_MEANS = """
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(sales_amount) AS BIGINT) // NULLIF(count(sales_amount), 0) AS mean_sale
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
"""

RUNNING_SALES_SQL = _MONTHLY_MEANS + """
SELECT order_month, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_month) AS BIGINT) AS cumulative_sales,
       CAST(CAST(sum(mean_sale) OVER (ORDER BY order_month) AS BIGINT)
            // NULLIF(count(mean_sale) OVER (ORDER BY order_month), 0) AS BIGINT)
         AS moving_average_sales
FROM m ORDER BY order_month
"""

RUNNING_SALES_BY_YEAR_SQL = _MONTHLY_MEANS + """
SELECT CAST(year(order_month) AS INTEGER) AS order_year, order_month, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY year(order_month) ORDER BY order_month)
            AS BIGINT) AS cumulative_sales,
       CAST(CAST(sum(mean_sale) OVER (PARTITION BY year(order_month) ORDER BY order_month)
                 AS BIGINT)
            // NULLIF(count(mean_sale) OVER (PARTITION BY year(order_month)
                                             ORDER BY order_month), 0) AS BIGINT)
         AS moving_average_sales
FROM m
"""

PRODUCT_YEAR_OVER_YEAR_SQL = """
WITH y AS (
  SELECT d.product_key, CAST(year(f.order_date) AS INTEGER) AS order_year, d.product_name,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sale
  FROM fact_sales f LEFT JOIN dim_products d ON f.product_key = d.product_key
  WHERE f.order_date IS NOT NULL
  GROUP BY d.product_key, d.product_name, year(f.order_date)
), a AS (
  SELECT *,
    CAST(CAST(sum(total_sale) OVER (PARTITION BY product_name) AS BIGINT)
         // NULLIF(count(total_sale) OVER (PARTITION BY product_name), 0) AS BIGINT)
      AS average_sales,
    total_sale - lag(total_sale) OVER (PARTITION BY product_name
                                       ORDER BY order_year, product_key NULLS FIRST)
      AS diff_year_change
  FROM y
)
SELECT product_key, order_year, product_name, total_sale, average_sales,
       total_sale - average_sales AS diff_avg,
       CASE WHEN total_sale - average_sales > 0 THEN 'above_avg'
            WHEN total_sale - average_sales < 0 THEN 'below_avg' ELSE '=avg' END AS avg_change,
       diff_year_change,
       CASE WHEN diff_year_change > 0 THEN 'Increase'
            WHEN diff_year_change < 0 THEN 'Decrease' ELSE 'No Change' END
         AS previous_year_change
FROM a ORDER BY product_name NULLS FIRST, order_year, product_key NULLS FIRST
"""

# Percent label: ratio * 100 fixed at ten decimals, rounded to two, trailing zeros cut.
_LABEL = (
    "concat(coalesce(regexp_replace(CAST(round(TRY_CAST({num} / NULLIF({den}, 0) * 100 "
    "AS DECIMAL(38,10)), 2) AS VARCHAR), '\\.?0+$', ''), ''), '%')"
)


def percent_label_sql(num: str, den: str) -> str:
    """DuckDB expression for the percent label of ``num / den``."""
    return _LABEL.format(num=f"CAST({num} AS DOUBLE)", den=f"CAST({den} AS DOUBLE)")


CATEGORY_SHARE_SQL = f"""
WITH c AS (
  SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sale
  FROM dim_products p JOIN fact_sales f ON p.product_key = f.product_key
  WHERE f.order_date IS NOT NULL GROUP BY p.category
), t AS (SELECT *, CAST(sum(total_sale) OVER () AS BIGINT) AS overall_sale FROM c)
SELECT category, total_sale, overall_sale,
       {percent_label_sql('total_sale', 'overall_sale')} AS percentage
FROM t ORDER BY total_sale DESC
"""

_COST_BAND = """CASE WHEN cost < 100 THEN 'Below 100'
     WHEN cost BETWEEN 100 AND 500 THEN '100-500'
     WHEN cost BETWEEN 500 AND 1000 THEN '500-1000'
     ELSE 'Above 1000' END"""

PRODUCT_COST_BANDS_SQL = f"""
SELECT {_COST_BAND} AS cost_range, CAST(count(product_key) AS BIGINT) AS total_products
FROM dim_products GROUP BY 1 ORDER BY 2 DESC
"""

COST_BAND_REVENUE_SQL = f"""
SELECT {_COST_BAND} AS cost_range,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT p.product_key) AS BIGINT) AS total_products
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL GROUP BY 1
"""

CATEGORY_SALES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, p.category,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_YEAR_OVER_YEAR_SQL = """
WITH y AS (
  SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS order_year,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sale
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2
), a AS (
  SELECT *,
    CAST(CAST(sum(total_sale) OVER (PARTITION BY category) AS BIGINT)
         // NULLIF(count(total_sale) OVER (PARTITION BY category), 0) AS BIGINT)
      AS average_sales,
    total_sale - lag(total_sale) OVER (PARTITION BY category ORDER BY order_year)
      AS diff_year_change
  FROM y
)
SELECT category, order_year, total_sale, average_sales, total_sale - average_sales AS diff_avg,
       CASE WHEN total_sale - average_sales > 0 THEN 'above_avg'
            WHEN total_sale - average_sales < 0 THEN 'below_avg' ELSE '=avg' END AS avg_change,
       diff_year_change,
       CASE WHEN diff_year_change > 0 THEN 'Increase'
            WHEN diff_year_change < 0 THEN 'Decrease' ELSE 'No Change' END
         AS previous_year_change
FROM a ORDER BY category NULLS FIRST, order_year
"""

CUSTOMER_SEGMENTS_SQL = """
WITH s AS (
  SELECT c.customer_key, sum(f.sales_amount) AS spend,
         date_diff('month', min(f.order_date), max(f.order_date)) AS lifespan
  FROM dim_customers c LEFT JOIN fact_sales f ON c.customer_key = f.customer_key
  GROUP BY c.customer_key
)
SELECT CASE WHEN lifespan >= 12 AND spend > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND spend <= 5000 THEN 'Regular' ELSE 'NEW' END
         AS customer_segment,
       CAST(count(customer_key) AS BIGINT) AS total_customer
FROM s GROUP BY 1 ORDER BY 2
"""


def customer_report_sql(as_of: str = REPORT_AS_OF) -> str:
    """Expected-result SQL of the customer report for a fixed as-of date."""
    return f"""
WITH a AS (
  SELECT c.customer_key, c.customer_id,
         concat(c.first_name, ' ', c.last_name) AS customer_name,
         CAST(year(DATE '{as_of}') - year(c.birthdate) AS INTEGER) AS age,
         CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_order,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sale,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
         CAST(count(DISTINCT f.product_key) AS BIGINT) AS total_product,
         max(f.order_date) AS last_order_date,
         CAST(date_diff('month', min(f.order_date), max(f.order_date)) AS INTEGER) AS lifespan
  FROM dim_customers c JOIN fact_sales f ON c.customer_key = f.customer_key
  WHERE f.order_date IS NOT NULL
  GROUP BY c.customer_key, c.customer_id, c.first_name, c.last_name, c.birthdate
)
SELECT customer_key, customer_id, customer_name, age,
       CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE 'Above 50' END AS age_categories,
       CASE WHEN lifespan >= 12 AND total_sale > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND total_sale < 5000 THEN 'Regular' ELSE 'New' END
         AS customer_tier,
       total_order, total_sale, total_quantity, total_product, last_order_date, lifespan,
       CAST(date_diff('month', last_order_date, DATE '{as_of}') AS INTEGER) AS recency,
       CAST(CASE WHEN total_order = 0 THEN 0 ELSE total_sale // total_order END AS BIGINT)
         AS average_order_value,
       CAST(CASE WHEN lifespan = 0 THEN total_sale ELSE total_sale // lifespan END AS BIGINT)
         AS average_monthly_spend
FROM a
"""


CUSTOMER_REPORT_SQL = customer_report_sql()

CUSTOMER_TIER_COUNTS_SQL = f"""
SELECT customer_tier, CAST(count(*) AS BIGINT) AS total_customer,
       CAST(sum(total_sale) AS BIGINT) AS total_sale
FROM ({CUSTOMER_REPORT_SQL}) r GROUP BY 1
"""

AGE_GROUP_SALES_SQL = f"""
SELECT age_categories, CAST(count(*) AS BIGINT) AS total_customer,
       CAST(sum(total_sale) AS BIGINT) AS total_sale
FROM ({CUSTOMER_REPORT_SQL}) r GROUP BY 1
"""

COUNTRY_SALES_BY_YEAR_SQL = """
SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS order_year,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS total_customer,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2
"""

FACT_SALES_VALIDATION_SQL = """
SELECT 'order_date_missing' AS rule,
       CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS violations FROM fact_sales
UNION ALL
SELECT 'repeated_line', CAST(coalesce(sum(n - 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM fact_sales
      GROUP BY order_number, product_key, customer_key, order_date, shipping_date, due_date,
               sales_amount, quantity, price) g
UNION ALL
SELECT 'unknown_product', CAST(count(*) AS BIGINT) FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
UNION ALL
SELECT 'unknown_customer', CAST(count(*) AS BIGINT) FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)
"""

CUSTOMER_REPORT_HISTORY_SQL = """
WITH ends AS (
  SELECT last_day(CAST(m AS DATE)) AS as_of
  FROM (SELECT unnest(generate_series(date_trunc('month', min(order_date)),
                                      date_trunc('month', max(order_date)), INTERVAL 1 MONTH)) AS m
        FROM fact_sales)
), a AS (
  SELECT e.as_of, c.customer_key, c.customer_id,
         concat(c.first_name, ' ', c.last_name) AS customer_name,
         CAST(year(e.as_of) - year(c.birthdate) AS INTEGER) AS age,
         CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_order,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sale,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
         CAST(count(DISTINCT f.product_key) AS BIGINT) AS total_product,
         max(f.order_date) AS last_order_date,
         CAST(date_diff('month', min(f.order_date), max(f.order_date)) AS INTEGER) AS lifespan
  FROM ends e JOIN fact_sales f ON f.order_date <= e.as_of
       JOIN dim_customers c ON c.customer_key = f.customer_key
  GROUP BY e.as_of, c.customer_key, c.customer_id, c.first_name, c.last_name, c.birthdate
)
SELECT as_of, customer_key, customer_id, customer_name, age,
       CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE 'Above 50' END AS age_categories,
       CASE WHEN lifespan >= 12 AND total_sale > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND total_sale < 5000 THEN 'Regular' ELSE 'New' END
         AS customer_tier,
       total_order, total_sale, total_quantity, total_product, last_order_date, lifespan,
       CAST(date_diff('month', last_order_date, as_of) AS INTEGER) AS recency,
       CAST(CASE WHEN total_order = 0 THEN 0 ELSE total_sale // total_order END AS BIGINT)
         AS average_order_value,
       CAST(CASE WHEN lifespan = 0 THEN total_sale ELSE total_sale // lifespan END AS BIGINT)
         AS average_monthly_spend
FROM a
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH f AS (
  SELECT customer_key, sales_amount, CAST(date_trunc('month', order_date) AS DATE) AS order_month
  FROM fact_sales WHERE order_date IS NOT NULL
), c AS (
  SELECT customer_key, min(order_month) AS cohort_month FROM f GROUP BY 1
), n AS (
  SELECT cohort_month, count(*) AS cohort_customers FROM c GROUP BY 1
)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, f.order_month) AS INTEGER) AS months_since_first,
       CAST(any_value(n.cohort_customers) AS BIGINT) AS cohort_customers,
       CAST(count(DISTINCT coalesce(f.customer_key, -1)) AS BIGINT) AS active_customers,
       CAST(count(DISTINCT coalesce(f.customer_key, -1)) AS DOUBLE)
         / any_value(n.cohort_customers) * 100 AS retained_percentage,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM f JOIN c ON f.customer_key IS NOT DISTINCT FROM c.customer_key
     JOIN n ON n.cohort_month = c.cohort_month
GROUP BY 1, 2
"""

FACT_SALES_CLEAN_SQL = """
SELECT DISTINCT * FROM fact_sales f
WHERE EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
  AND EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)
"""
