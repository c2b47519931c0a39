"""Stored and published customer reports, kept current by batch upserts.

``customer_report_publish`` rebuilds the report as a stored table and
publishes it under a name. ``merge_customer_report_batch`` keeps a stored
report current as new sales lines arrive: each batch's dated lines are
reduced to mergeable per-customer state, and only customers that received
lines are recomputed and upserted by customer key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import sales as ops
from tallyframe.operators.sales_sql import REPORT_AS_OF
from tallyframe.plans import changes
from tallyframe.plans.common import load
from tallyframe.sources import publish_view, replace_table


def customer_report_publish(
    spark: SparkSession,
    source_dir: str,
    as_of: str = REPORT_AS_OF,
    name: str = "report_customers",
    table: str = "report_customers_stored",
    location: str | None = None,
) -> DataFrame:
    """Build the customer report, store it as ``table`` and publish it as view ``name``.

    A rerun writes a new version and swaps the table in one step, so a reader
    of ``name`` sees one whole run, never a mix or a second copy.
    """
    report = ops.customer_report(
        load(spark, source_dir, "fact_sales"), load(spark, source_dir, "dim_customers"), as_of
    )
    replace_table(report, table, location)
    return publish_view(spark, name, f"SELECT * FROM `{table}`")


def fact_sales_clean(
    spark: SparkSession,
    source_dir: str,
    name: str = "fact_sales_clean",
    rejects: str = "fact_sales_set_aside",
    table: str = "fact_sales_checked",
    location: str | None = None,
) -> DataFrame:
    """Store one copy of every sales line, the good ones as ``name`` and the others as ``rejects``.

    A line whose product or customer is unknown is set aside, with the array
    ``reasons``. All lines are written once, to ``table``; the two names are
    views of it, so a rerun replaces both in one step and a reader never sees
    them at odds.
    """
    checked = ops.check_sales_lines(
        *(load(spark, source_dir, t) for t in ("fact_sales", "dim_products", "dim_customers"))
    )
    replace_table(checked, table, location)
    publish_view(spark, rejects, f"SELECT * FROM `{table}` WHERE reasons IS NOT NULL")
    columns = ", ".join(f"`{c}`" for c in checked.columns if c != "reasons")
    return publish_view(spark, name, f"SELECT {columns} FROM `{table}` WHERE reasons IS NULL")


# Lines of one customer whose orders and products are gathered in one row, at most, about.
GATHERED_LINES = 100_000

# What is counted once per customer, by the column that the count goes to.
_COUNTED = {"total_order": "order_number", "total_product": "product_key"}


def _batch_state(dated: DataFrame) -> DataFrame:
    """A row per customer with its sums, dates, orders and products; more rows where lines are very many."""
    pieces = F.ceil(F.count("*") / GATHERED_LINES).alias("_pieces")
    split = dated.groupBy("customer_key").agg(pieces).filter("_pieces > 1")
    piece = F.pmod(F.xxhash64(*_COUNTED.values()), F.coalesce("_pieces", F.lit(1)))
    return dated.join(F.broadcast(split), "customer_key", "left").groupBy(
        "customer_key", piece.alias("piece")
    ).agg(
        F.count("*").alias("lines"),
        F.sum("sales_amount").alias("total_sale"),
        F.sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        *(F.collect_set(value).alias(value) for value in _COUNTED.values()),
    )


def _metrics(state: DataFrame, batch_id: str) -> DataFrame:
    """Metrics over all batches in ``state`` of the customers that ``batch_id`` touched."""
    touched = state.filter(F.col(changes.BATCH) == batch_id).select("customer_key")
    lines = (
        state.select("customer_key", "lines").join(touched, "customer_key", "left_semi")
        .groupBy("customer_key").agg(F.sum("lines").alias("_lines"))
    )
    large = F.broadcast(lines.filter(F.col("_lines") > GATHERED_LINES).select("customer_key"))
    sums = [
        F.sum("total_sale").alias("total_sale"),
        F.sum("total_quantity").alias("total_quantity"),
        F.min("first_order_date").alias("_first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    ]
    most = state.join(large, "customer_key", "left_anti").join(touched, "customer_key", "left_semi")
    most = most.groupBy("customer_key").agg(
        *sums,
        *(
            F.size(F.array_distinct(F.flatten(F.collect_list(value)))).cast("bigint").alias(count)
            for count, value in _COUNTED.items()
        ),
    )
    rows = state.join(large, "customer_key", "left_semi")
    others = rows.groupBy("customer_key").agg(*sums)
    for count, value in _COUNTED.items():
        values = rows.select("customer_key", F.explode(value).alias(value)).distinct()
        counts = values.groupBy("customer_key").agg(F.count("*").alias(count))
        others = others.join(counts, "customer_key", "left").fillna(0, [count])
    return most.unionByName(others)


def merge_customer_report_batch(
    spark: SparkSession,
    lines: DataFrame,
    customers: DataFrame,
    batch_id: str,
    as_of: _dt.date | str = REPORT_AS_OF,
    table: str = "report_customers_current",
    location: str | None = None,
) -> DataFrame:
    """Upsert the report rows of customers that received lines in this batch.

    The batch's dated lines become state (per customer its sums and dates, and
    its sets of orders and products), and the touched customers' rows are
    recomputed from the state of all merged batches. State and rows are added
    to ``<table>_customers`` and ``<table>_changes``, so a batch writes as much
    as it touches, whatever the report's size; ``table`` is a view of each
    customer's latest row. A batch already merged is skipped.
    """
    merged = changes.batches_of(spark, f"{table}_changes")
    if batch_id in merged:
        return spark.table(table)
    store = f"{table}_customers"
    if not set(merged) <= set(changes.batches_of(spark, store)):
        raise ValueError(f"{store} lacks merged batches: merge them all into a new table")
    needed = ["customer_key", *_COUNTED.values(), "order_date", "sales_amount", "quantity"]
    dated = ops.dated_lines(lines).select(*needed).persist()  # counted per customer, then gathered
    changes.add_batch(_batch_state(dated), store, batch_id, location)
    dated.unpersist()
    state = spark.table(store).filter(F.col(changes.BATCH).isin(*merged, batch_id))
    fresh = ops.report_from_metrics(_metrics(state, batch_id), customers, as_of)
    changes.add_batch(fresh, f"{table}_changes", batch_id, location)
    return publish_view(spark, table, changes.latest_sql(spark, f"{table}_changes", "customer_key"))


def sales_reporting_refresh(
    spark: SparkSession,
    source_dir: str,
    as_of: str = REPORT_AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Rerun every sales analysis after a load, storing each as its own table.

    Each result replaces its table from the previous run in one step. The
    returned rows name every stored table with its row count, counted by
    Spark from the stored data.
    """
    sales = load(spark, source_dir, "fact_sales")
    products = load(spark, source_dir, "dim_products")
    customers = load(spark, source_dir, "dim_customers")
    report = ops.customer_report(sales, customers, as_of)
    results = {
        "sales_by_year": ops.sales_by_year(sales),
        "sales_by_month": ops.sales_by_month(sales),
        "monthly_sales_total": ops.monthly_sales_total(sales),
        "running_sales": ops.running_sales(sales),
        "running_sales_by_year": ops.running_sales_by_year(sales),
        "product_year_over_year": ops.product_year_over_year(sales, products),
        "category_share": ops.category_share(sales, products),
        "product_cost_bands": ops.product_cost_bands(products),
        "customer_segments": ops.customer_segments(sales, customers),
        "report_customers_stored": report,
    }
    counts = []
    for table, df in results.items():
        stored = replace_table(df, table, location)
        counts.append(
            stored.agg(F.count("*").alias("row_count")).select(
                F.lit(table).alias("table_name"), "row_count"
            )
        )
    publish_view(spark, "report_customers", "SELECT * FROM `report_customers_stored`")
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
