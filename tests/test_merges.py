"""Batch merges end equal to the whole-table jobs and write only what a batch changes."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.cleaning import clean_housing
from tallyframe.operators.sales import customer_report
from tallyframe.plans import changes, cleaning, sales, sales_store
from tallyframe.plans.cleaning_store import merge_housing_batch
from tallyframe.plans.common import load
from tallyframe.plans.sales_store import merge_customer_report_batch
from tallyframe.sources.schemas import schema_of
from tests.conftest import scale_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def test_upsert_equals_report(spark, store):
    src = scale_dir("sf0.01")
    lines = load(spark, src, "fact_sales")
    customers = load(spark, src, "dim_customers")
    years = sorted(r.y for r in lines.select(F.year("order_date").alias("y")).distinct().collect() if r.y)
    batch_of = F.coalesce(F.year("order_date"), F.lit(years[0]))
    for year in years:
        merge_customer_report_batch(
            spark, lines.filter(batch_of == year), customers, f"y{year}", "2025-01-01",
            table="t_upsert", location=store,
        )
    again = merge_customer_report_batch(
        spark, lines.filter(batch_of == years[-1]), customers, f"y{years[-1]}", "2025-01-01",
        table="t_upsert", location=store,
    )
    assert _rows(again) == _rows(sales.customer_report(spark, src, "2025-01-01"))


def test_upsert_accepts_a_batch_without_dated_lines(spark, store):
    src = scale_dir("odd")
    lines = load(spark, src, "fact_sales")
    customers = load(spark, src, "dim_customers")
    merge_customer_report_batch(
        spark, lines.filter(F.col("order_date").isNull()), customers, "undated", "2025-01-01",
        table="t_upsert_undated", location=store,
    )
    merged = merge_customer_report_batch(
        spark, lines.filter(F.col("order_date").isNotNull()), customers, "dated", "2025-01-01",
        table="t_upsert_undated", location=store,
    )
    assert _rows(merged) == _rows(sales.customer_report(spark, src, "2025-01-01"))


def _written(spark, table, batch):
    """Rows that a batch added to a table of changes."""
    return spark.table(table).filter(F.col(changes.BATCH) == batch)


def test_a_small_batch_writes_a_small_amount(spark, store):
    src = scale_dir("sf0.01")
    lines, customers = load(spark, src, "fact_sales"), load(spark, src, "dim_customers")
    few = F.col("customer_key").isin(2, 3)
    late = few & (F.col("order_date") >= "2013-01-01")
    for name, batch in {"most": lines.filter(~late), "o'few": lines.filter(late)}.items():
        merged = merge_customer_report_batch(
            spark, batch, customers, name, "2025-01-01", table="t_few_upserted", location=store
        )
    assert _rows(merged) == _rows(sales.customer_report(spark, src, "2025-01-01"))
    assert _written(spark, "t_few_upserted_changes", "o'few").count() in (1, 2)

    housing = load(spark, src, "housing_sales")
    parcel = F.col("parcel_id") == housing.filter("property_address IS NULL").first().parcel_id
    for name, batch in {"most": housing.filter(~parcel), "one": housing.filter(parcel)}.items():
        merged = merge_housing_batch(spark, batch, name, "t_few_cleaned", store)
    again = merge_housing_batch(spark, housing.filter(parcel), "again", "t_few_cleaned", store)
    whole = cleaning.housing_clean(spark, src, table="t_whole_cleaned", location=store)
    assert again.columns == whole.columns and _rows(again) == _rows(whole)
    assert _written(spark, "t_few_cleaned_prepared", "one").count() == housing.filter(parcel).count()
    assert _written(spark, "t_few_cleaned_prepared", "again").count() == 0


@pytest.mark.parametrize("gathered", [sales_store.GATHERED_LINES, 2])
def test_a_batch_keeps_few_rows_per_customer(spark, store, monkeypatch, gathered):
    """The lines are made up; with the lower limit, customers 1 and 2 have too many for one row."""
    monkeypatch.setattr(sales_store, "GATHERED_LINES", gathered)
    names = ["customer_key", "order_number", "product_key", "order_date", "sales_amount", "quantity"]
    schema, day = schema_of("fact_sales"), dt.date(2020, 1, 2)
    batches = [
        [(1, f"a{i // 2}", i, day, 10 + i, 1) for i in range(9)] + [(2, "b", 1, day, 5, 1), (3, "c", 1, day, 7, 2)],
        [(1, "a0", 0, day, 10, 1), (1, "a9", 3, dt.date(2021, 3, 1), 6000, 1), (2, "b", 1, day, 5, 1)],
        [(2, "d", 1, dt.date(2019, 5, 1), 8, 1), (2, "e", 2, None, 9, 1), (4, "f", 1, day, None, None)],
    ]
    customers = spark.createDataFrame(
        [(k, k + 10, "A", f"B{k}", dt.date(1980, 1, k)) for k in range(1, 5)],
        "customer_key bigint, customer_id bigint, first_name string, last_name string, birthdate date",
    )
    table, seen = f"t_gathered_{gathered}", []
    for i, batch in enumerate(batches):
        full = [tuple(dict(zip(names, row)).get(c) for c in schema.names) for row in batch]
        seen += full
        merged = merge_customer_report_batch(
            spark, spark.createDataFrame(full, schema), customers, f"b{i}", "2025-01-01", table, store
        )
        whole = customer_report(spark.createDataFrame(seen, schema), customers, "2025-01-01")
        assert _rows(merged) == _rows(whole)
    rows = spark.table(f"{table}_customers").count()
    assert rows > 7 if gathered == 2 else rows == 3 + 2 + 2


def _sales(spark, *rows):
    """Property sales made up for the test, from (unique_id, parcel_id, address) each."""
    schema = schema_of("housing_sales")
    common = {"land_use": "LOT", "sale_date": dt.datetime(2020, 1, 2), "sale_price": 5}
    full = [
        common | {"unique_id": i, "parcel_id": p, "property_address": a, "legal_reference": f"r{i}"}
        for i, p, a in rows
    ]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in full], schema)


def test_a_batch_revisits_stored_sales_without_shuffling_them_all(spark, store, monkeypatch):
    batches = [
        [(1, "a", "1 X ST, P"), (2, "a", None), (3, "b", None), (4, "c", "4 Z ST, P"), (5, "c", None)],
        [(6, "b", "6 Y ST, P"), (1, "d", "9 W ST, P"), (7, "a", "7 X ST, P")],  # sale 1 moves
        [(8, "d", None), (2, "a", "2 X ST, P"), (9, "b", None)],  # sale 2 gets its own address
        [(7, "a", None), (0, "c", "0 Z ST, P")],
    ]
    plans, add = [], changes.add_batch

    def noted(df, *args):
        with contextlib.redirect_stdout(io.StringIO()) as text:
            df.explain()
        plans.append(text.getvalue())
        add(df, *args)

    monkeypatch.setattr(changes, "add_batch", noted)
    latest = {}
    for i, rows in enumerate(batches):
        merged = merge_housing_batch(spark, _sales(spark, *rows), f"b{i}", "t_revisited", store)
        latest |= {r[0]: r for r in rows}
        assert _rows(merged) == _rows(clean_housing(_sales(spark, *latest.values())).select(*merged.columns))
    assert len(plans) == 4 and not any("Window" in p for p in plans)


def _counted(df):
    """``df``, and the number of its rows that were computed so far."""
    computed = df.sparkSession.sparkContext.accumulator(0)

    def count(row):
        computed.add(1)
        return row

    return df.sparkSession.createDataFrame(df.rdd.map(count), df.schema), computed


def test_a_batch_of_sales_is_read_once(spark, store):
    """Also where sales lack a parcel or address, come twice or change nothing, or a batch is empty."""
    batches = [
        [(1, "a", "1 X ST, P"), (2, "a", None), (2, "a", None), (3, None, None), (4, "b", "")],
        [(5, "a", "5 X ST, P"), (5, "a", "5 X ST, P"), (6, None, "6 Y ST, P"), (3, None, None)],
        [],
        [(1, "c", "1 X ST, P"), (7, "b", None), (4, "b", None), (2, "a", None)],
    ]
    written, latest = [], {}
    for i, rows in enumerate(batches):
        batch, computed = _counted(_sales(spark, *rows))
        merged = merge_housing_batch(spark, batch, f"b{i}", "t_read_once", store)
        assert computed.value == len(rows)
        latest |= {r[0]: r for r in rows}
        assert _rows(merged) == _rows(clean_housing(_sales(spark, *latest.values())).select(*merged.columns))
        written.append(sorted(r.unique_id for r in _written(spark, "t_read_once_prepared", f"b{i}").collect()))
    assert written == [[1, 2, 2, 3, 4], [5, 5, 6], [], [1, 2, 4, 7]]


@pytest.mark.parametrize("gathered", [sales_store.GATHERED_LINES, 1])
def test_a_batch_of_lines_is_read_once(spark, store, monkeypatch, gathered):
    """Also where lines lack a customer, order, product or date, come twice, or a batch is empty."""
    monkeypatch.setattr(sales_store, "GATHERED_LINES", gathered)
    schema, day = schema_of("fact_sales"), dt.date(2020, 1, 2)
    names = ["customer_key", "order_number", "product_key", "order_date", "sales_amount", "quantity"]
    batches = [
        [(1, "a", 1, day, 10, 1), (1, "a", 1, day, 10, 1), (None, "b", 1, day, 5, 1), (2, None, None, day, 7, None)],
        [],
        [(1, None, 2, dt.date(2021, 3, 1), 6000, 1), (2, "c", None, None, 9, 1), (None, None, None, None, None, None)],
    ]
    customers = spark.createDataFrame(
        [(k, k + 10, "A", None, None) for k in (1, 2, 3)],
        "customer_key bigint, customer_id bigint, first_name string, last_name string, birthdate date",
    )
    seen = []
    for i, rows in enumerate(batches):
        full = [tuple(dict(zip(names, row)).get(c) for c in schema.names) for row in rows]
        seen += full
        batch, computed = _counted(spark.createDataFrame(full, schema))
        merged = merge_customer_report_batch(
            spark, batch, customers, f"b{i}", "2025-01-01", f"t_lines_read_once_{gathered}", store
        )
        assert computed.value == len(rows)
        whole = customer_report(spark.createDataFrame(seen, schema), customers, "2025-01-01")
        assert _rows(merged) == _rows(whole)
