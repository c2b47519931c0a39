"""Analyses that follow customers, parcels, absences and reports over time, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import attendance, cleaning, epidemic, sales
from tallyframe.sources import SCHEMAS
from tests.conftest import assert_same_rows

D = dt.date


def rows_of(spark, table, columns, rows):
    """Rows with some columns of a table; the others are NULL."""
    schema = SCHEMAS[table]
    full = [tuple(dict(zip(columns, row)).get(f.name) for f in schema) for row in rows]
    return spark.createDataFrame(full, schema)


def lines(spark, rows):
    columns = ["order_number", "product_key", "customer_key", "order_date", "sales_amount", "quantity"]
    return rows_of(spark, "fact_sales", columns, rows)


def test_report_history_carries_quiet_months(spark):
    table = lines(spark, [
        ("A", 1, 1, D(2020, 1, 5), 10, 1),
        ("A", 2, 1, D(2020, 2, 1), 5, 1),  # an order over two months counts in the first
        ("B", 1, 1, D(2020, 4, 30), None, 1),
        ("C", 1, 2, D(2020, 3, 31), None, None),
        ("C", 1, 2, D(2020, 3, 31), None, None),
        ("D", 1, 9, D(2020, 6, 1), 7, 1),  # no customer of the dimension, but a month of the history
        ("E", 1, 1, None, 99, 1),
    ])
    columns = ["customer_key", "customer_id", "first_name", "last_name", "birthdate"]
    customers = rows_of(spark, "dim_customers", columns, [(1, 101, "Ann", None, D(1990, 7, 1)), (2, 102, None, "Bo", None)])
    history = sales.customer_report_history(table, customers)
    chosen = ["as_of", "customer_key", "total_order", "total_product", "total_sale", "lifespan", "recency"]
    ends = [D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 31), D(2020, 4, 30), D(2020, 5, 31), D(2020, 6, 30)]
    first = [(1, 1, 10, 0, 0), (1, 2, 15, 1, 0), (1, 2, 15, 1, 1), (2, 2, 15, 3, 0), (2, 2, 15, 3, 1), (2, 2, 15, 3, 2)]
    expected = [(end, 1, *row) for end, row in zip(ends, first)]
    expected += [(end, 2, 1, 1, None, 0, k) for k, end in enumerate(ends[2:])]
    assert_same_rows(history.select(*chosen).collect(), expected)
    last = history.filter(history.as_of == ends[-1]).drop("as_of")
    assert_same_rows(last.collect(), sales.customer_report(table, customers, ends[-1]).collect())
    assert sales.customer_report_history(table.limit(0), customers).count() == 0


@pytest.mark.parametrize("together", [sales.LINES_TOGETHER, 2, 0])
def test_report_history_equals_reports_however_many_lines_a_customer_has(spark, monkeypatch, together):
    """With the lower limits, some or all customers have too many lines for one task."""
    monkeypatch.setattr(sales, "LINES_TOGETHER", together)
    table = lines(spark, [
        ("A", 1, 1, D(2020, 1, 5), 10, 1),
        ("A", 1, 1, D(2020, 1, 5), 10, 1),
        ("A", 2, 1, D(2020, 2, 3), 20, None),
        (None, 1, 1, D(2020, 4, 9), 5000, 1),
        ("B", None, 2, D(2020, 2, 3), None, None),
        ("B", 1, 2, None, 9, 1),
        (None, None, 3, D(2020, 4, 9), 7, 2),
        ("C", 1, None, D(2020, 1, 5), 3, 1),
    ])
    columns = ["customer_key", "customer_id", "first_name", "birthdate"]
    customers = rows_of(spark, "dim_customers", columns, [(k, 10 + k, "Ann", D(1980, 1, k)) for k in (1, 2, 3, 4)])
    expected = []
    for end in (D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 31), D(2020, 4, 30)):
        report = sales.customer_report(table.filter(F.col("order_date") <= end), customers, end)
        expected += [(end, *row) for row in report.collect()]
    assert_same_rows(sales.customer_report_history(table, customers).collect(), expected)


def test_report_history_shuffles_the_lines_of_a_customer_once(spark, capsys):
    table = lines(spark, [("A", 1, 1, D(2020, 1, 5), 10, 1)])
    customers = rows_of(spark, "dim_customers", ["customer_key"], [(1,)])
    sales.customer_report_history(table, customers).explain()
    most = capsys.readouterr().out.split("LeftAnti")[0]
    dealt = [line for line in most.splitlines() if "Exchange hashpartitioning" in line]
    assert len([line for line in dealt if "REPARTITION_BY_NUM" in line]) == 1
    assert len(dealt) <= 2  # the other one deals out the customers


def test_cohorts_keep_all_sales(spark):
    table = lines(spark, [
        ("A", 1, 1, D(2020, 1, 5), 10, 1), ("B", 1, 1, D(2020, 3, 1), 5, 1), ("B", 1, 1, D(2020, 3, 1), 5, 1),
        ("C", 1, 2, D(2020, 1, 31), None, 1), ("D", 1, 3, D(2020, 2, 1), 1, 1), ("E", 1, 3, None, 50, 1),
    ])
    assert_same_rows(sales.customer_cohort_retention(table).collect(), [
        (D(2020, 1, 1), 0, 2, 2, 100.0, 10), (D(2020, 1, 1), 2, 2, 1, 50.0, 10), (D(2020, 2, 1), 0, 1, 1, 100.0, 1),
    ])


def test_lines_are_set_aside_with_every_reason(spark):
    day = D(2020, 1, 1)
    table = lines(spark, [
        ("A", 1, 1, day, 1, 1), ("A", 1, 1, day, 1, 1), ("A", 1, 1, day, None, 1),
        ("B", 9, 1, day, 1, 1), ("C", 1, 9, None, 1, 1), ("D", 9, None, day, 1, 1),
    ])
    products = rows_of(spark, "dim_products", ["product_key"], [(1,), (1,), (None,)])
    customers = rows_of(spark, "dim_customers", ["customer_key"], [(1,)])
    found = sales.check_sales_lines(table, products, customers)
    assert found.columns == [*table.columns, "reasons"]
    reasons = sorted((r.order_number, r.reasons or []) for r in found.collect())
    assert reasons == [
        ("A", []), ("A", []), ("B", ["unknown_product"]), ("C", ["unknown_customer"]),
        ("D", ["unknown_product", "unknown_customer"]),
    ]


def test_absences_are_matched_by_day(spark):
    day, next_day = D(2024, 1, 2), D(2024, 1, 3)
    shifts = rows_of(spark, "intraday_attendance", ["employee_id", "work_date", "absent_minutes", "absence_rate"], [
        (1, day, 30, 0.5), (1, day, None, 0.2), (1, next_day, None, 0.3), (2, day, 0, 0.0001), (3, day, 5, None),
    ])
    log = rows_of(spark, "attendance_log", ["employee_id", "work_date", "status", "validation"], [
        (1, day, "ABSENT", None), (1, day, "Absent", " "), (2, day, "absent", ""), (3, day, " Absent", None),
    ])
    assert_same_rows(attendance.attendance_reconciliation(shifts, log).collect(), [
        (1, day, 2, 30, 2, 1, "matched"), (1, next_day, 1, None, 0, 0, "not_logged"),
        (2, day, 0, None, 1, 1, "no_absent_shift"),
    ])


DAILY = ["continent", "location", "date", "population", "new_cases", "new_deaths"]


def test_incidence_covers_seven_calendar_days(spark):
    def day(number, hour=0):
        return dt.datetime(2024, 2, number, hour)

    table = rows_of(spark, "epidemic_daily", DAILY, [
        ("X", "P", day(1), 200.0, 10.0, None), ("X", "P", day(7, 12), None, 5.0, 1.0), ("X", "P", day(7), 200.0, -1.0, 1.0),
        ("X", "P", day(8), 0.0, 2.0, None), ("X", "P", day(20), 200.0, None, None), ("Y", "P", day(8), 100.0, 1.0, 0.0),
        (None, "World", day(8), 1.0, 9.0, 9.0),
    ])
    assert_same_rows(epidemic.seven_day_incidence(table).collect(), [
        ("X", "P", D(2024, 2, 1), 200.0, 10.0, None, 5000.0), ("X", "P", D(2024, 2, 7), 200.0, 14.0, 2.0, 7000.0),
        ("X", "P", D(2024, 2, 8), 0.0, 6.0, 2.0, None), ("X", "P", D(2024, 2, 20), 200.0, None, None, None),
        ("Y", "P", D(2024, 2, 8), 100.0, 1.0, 0.0, 1000.0),
    ])


def test_totals_are_compared_with_their_locations(spark):
    day, other = dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2, 12)
    table = rows_of(spark, "epidemic_daily", DAILY, [
        ("X", "P", day, 1.0, 10.0, 1.0), ("X", "P", day, 1.0, 10.0, 1.0), ("X", "Q", day, 1.0, 5.0, None),
        ("Y", "R", day, 1.0, 1.0, None), (None, "World", day, 1.0, 15.0, 2.0), (None, "X", day, 1.0, 15.0, 1.0),
        (None, "X", other, 1.0, 3.0, None), (None, "High income", day, 1.0, 99.0, 9.0),
    ])
    first, second = D(2024, 2, 1), D(2024, 2, 2)
    assert_same_rows(epidemic.aggregate_reconciliation(table).collect(), [
        ("World", first, 15.0, 16.0, -1.0, 2.0, 1.0, 1.0), ("X", first, 15.0, 15.0, 0.0, 1.0, 1.0, 0.0),
        ("X", second, 3.0, None, None, None, None, None), ("Y", first, None, 1.0, None, None, None, None),
    ])


def test_sales_meet_the_one_before(spark):
    columns = ["unique_id", "parcel_id", "property_address", "sale_date", "sale_price", "legal_reference"]

    def day(month, number):
        return dt.datetime(2020, month, number)

    table = rows_of(spark, "housing_sales", columns, [
        (5, "A", "1 ELM", day(1, 9), 100, "r5"), (2, "A", None, day(3, 1), 150, "r2"), (1, "A", "1 ELM", day(3, 1), 0, "r1"),
        (7, "A", "1 ELM", day(3, 1), 150, "r2"),  # recorded twice: the same as 2 once its address is filled
        (8, "A", "1 ELM", day(7, 2), 90, "r8"), (9, "B", "2 OAK", day(1, 1), 10, "r9"),
    ])
    assert_same_rows(cleaning.parcel_price_changes(table).collect(), [
        (1, "A", D(2020, 3, 1), 0, 5, D(2020, 1, 9), 100, 52, -100, -100.0),
        (2, "A", D(2020, 3, 1), 150, 1, D(2020, 3, 1), 0, 0, 150, None),
        (8, "A", D(2020, 7, 2), 90, 2, D(2020, 3, 1), 150, 123, -60, -40.0),
    ])
