"""Edge cases on small rows built here, including NULLs, ties and odd text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import attendance, cleaning, epidemic, sales
from tallyframe.sources import SCHEMAS

D = dt.date
TS = dt.datetime


def _sales_rows(spark, rows):
    """rows: (order_number, product_key, customer_key, order_date, sales_amount, quantity)."""
    full = [(o, p, c, d, None, None, a, q, None) for o, p, c, d, a, q in rows]
    return spark.createDataFrame(full, SCHEMAS["fact_sales"])


def _customers(spark, rows):
    """rows: (customer_key, first_name, last_name, birthdate)."""
    full = [(k, k + 100, f"C{k}", f, l, "X", None, None, b, None) for k, f, l, b in rows]
    return spark.createDataFrame(full, SCHEMAS["dim_customers"])


def _products(spark, rows):
    """rows: (product_key, product_name, category, cost)."""
    full = [(k, k, f"P{k}", n, None, c, None, None, cost, None, None) for k, n, c, cost in rows]
    return spark.createDataFrame(full, SCHEMAS["dim_products"])


def test_running_sales_truncates_means(spark):
    df = _sales_rows(
        spark,
        [
            ("SO1", 1, 1, D(2020, 1, 5), 1, 1),
            ("SO2", 1, 1, D(2020, 1, 9), 2, 1),
            ("SO3", 1, 1, D(2020, 2, 1), 10, 1),
            ("SO4", 1, 1, None, 99, 1),
        ],
    )
    rows = sales.running_sales(df).collect()
    assert [(r.total_sales, r.cumulative_sales, r.moving_average_sales) for r in rows] == [
        (3, 3, 1),
        (10, 13, 5),
    ]


def test_running_sales_by_year_restarts(spark):
    df = _sales_rows(
        spark, [("SO1", 1, 1, D(2020, 12, 10), 10, 1), ("SO2", 1, 1, D(2021, 1, 4), 4, 1)]
    )
    rows = sales.running_sales_by_year(df).orderBy("order_month").collect()
    assert [r.cumulative_sales for r in rows] == [10, 4]


def test_product_year_over_year_labels(spark):
    df = _sales_rows(
        spark, [("SO1", 1, 1, D(2010, 3, 1), 10, 1), ("SO2", 1, 1, D(2012, 3, 1), 11, 1)]
    )
    products = _products(spark, [(1, "Bike", "A", 10)])
    rows = sales.product_year_over_year(df, products).collect()
    assert [(r.average_sales, r.avg_change, r.diff_year_change, r.previous_year_change) for r in rows] == [
        (10, "=avg", None, "No Change"),
        (10, "above_avg", 1, "Increase"),
    ]


def test_category_share_labels(spark):
    df = _sales_rows(
        spark,
        [("SO1", 1, 1, D(2020, 1, 1), 1, 1), ("SO2", 2, 1, D(2020, 1, 1), 7, 1), ("SO3", 9, 1, D(2020, 1, 1), 5, 1)],
    )
    products = _products(spark, [(1, "a", "X", 1), (2, "b", "Y", 1)])
    rows = sales.category_share(df, products).collect()
    assert [(r.category, r.overall_sale, r.percentage) for r in rows] == [
        ("Y", 8, "87.5%"),
        ("X", 8, "12.5%"),
    ]


def test_cost_bands_first_match(spark):
    products = _products(
        spark,
        [(1, "a", "c", 99), (2, "b", "c", 100), (3, "c", "c", 500), (4, "d", "c", 1000), (5, "e", "c", 1001), (6, "f", "c", None)],
    )
    labels = products.select("product_key", sales.cost_band(F.col("cost")).alias("b")).orderBy("product_key")
    assert [r.b for r in labels.collect()] == [
        "Below 100", "100-500", "100-500", "500-1000", "Above 1000", "Above 1000"
    ]


def test_customer_report_edges(spark):
    df = _sales_rows(
        spark,
        [
            ("SO1", 1, 1, D(2020, 1, 31), 3, 1),
            ("SO2", 2, 1, D(2020, 2, 1), 4, 1),
            ("SO3", 1, 2, D(2019, 1, 1), 5000, 1),
            ("SO4", 1, 2, D(2020, 1, 1), 0, 1),
        ],
    )
    customers = _customers(
        spark, [(1, "A", None, D(1982, 12, 31)), (2, None, "B", None), (3, "No", "Sales", None)]
    )
    rows = {r.customer_key: r for r in sales.customer_report(df, customers, "2002-01-01").collect()}
    assert set(rows) == {1, 2}
    one, two = rows[1], rows[2]
    assert one.customer_name == "A " and one.age == 20 and one.age_categories == "20-29"
    assert one.lifespan == 1 and one.total_order == 2 and one.average_order_value == 3
    assert one.average_monthly_spend == 7 and one.customer_tier == "New"
    assert two.customer_name == " B" and two.age is None and two.age_categories == "Above 50"
    assert two.lifespan == 12 and two.total_sale == 5000 and two.customer_tier == "New"


def test_customer_segments_counts_customers_without_sales(spark):
    df = _sales_rows(
        spark,
        [("SO1", 1, 1, D(2019, 1, 1), 5000, 1), ("SO2", 1, 1, D(2020, 1, 1), None, 1), ("SO3", 1, 9, D(2020, 1, 1), 1, 1)],
    )
    customers = _customers(spark, [(1, "a", "b", None), (2, "c", "d", None)])
    rows = {r.customer_segment: r.total_customer for r in sales.customer_segments(df, customers).collect()}
    assert rows == {"Regular": 1, "NEW": 1}


def test_approximate_distinct_within_bound(spark):
    df = spark.range(0, 200000).select(
        F.concat(F.lit("SO"), F.col("id").cast("string")).alias("order_number"),
        F.lit(1).cast("bigint").alias("product_key"),
        (F.col("id") % 50000).alias("customer_key"),
        F.lit(D(2020, 1, 1)).alias("order_date"),
        F.lit(None).cast("date").alias("shipping_date"),
        F.lit(None).cast("date").alias("due_date"),
        F.lit(1).cast("bigint").alias("sales_amount"),
        F.lit(1).cast("bigint").alias("quantity"),
        F.lit(None).cast("bigint").alias("price"),
    )
    once = sales.sales_by_year_approx(df).collect()[0].total_customer
    twice = sales.sales_by_year_approx(df.unionByName(df)).collect()[0].total_customer
    assert abs(once - 50000) / 50000 < 0.05
    assert twice == once


def _daily(spark, rows):
    """rows: (continent, location, date, population, total_cases, total_deaths, new_vaccinations)."""
    full = [(None, c, l, d, p, tc, None, td, None, v, None) for c, l, d, p, tc, td, v in rows]
    return spark.createDataFrame(full, SCHEMAS["epidemic_daily"])


def test_death_rate_labels(spark):
    daily = _daily(
        spark,
        [
            ("E", "L", TS(2024, 1, d), 10.0, tc, td, None)
            for d, tc, td in [(1, 2.0, 1.0), (2, 3.0, 1.0), (3, 5.0, None), (4, 0.0, 1.0)]
        ]
        + [("E", "L", TS(2023, 12, 31, 12), 10.0, 1.0, 1.0, None)],
    )
    rows = epidemic.daily_death_rate(daily, "L", "2024-01-01").collect()
    assert [r.death_percentage for r in rows] == ["50%", "33.33%", "%", "%"]


def test_cumulative_vaccinations_ties_and_blanks(spark):
    rows = [
        ("E", "L", TS(2024, 1, 1), 100.0, None, None, None),
        ("E", "L", TS(2024, 1, 2), 100.0, None, None, " 5"),
        ("E", "L", TS(2024, 1, 3), 100.0, None, None, ""),
        ("E", "L", TS(2024, 1, 4), 100.0, None, None, "2"),
        ("E", "M", TS(2024, 1, 1), 0.0, None, None, "1"),
        ("E", "M", TS(2024, 1, 1, 12), 0.0, None, None, "2"),
        (None, "World", TS(2024, 1, 1), 1.0, None, None, "50"),
    ]
    out = epidemic.vaccination_coverage(_daily(spark, rows)).orderBy("location", "converted_date")
    got = [(r.location, r.vaccinated_cumulative, r.vaccinated_percentage_cumulative) for r in out.collect()]
    assert [(loc, total) for loc, total, _ in got] == [
        ("L", None), ("L", 5), ("L", 5), ("L", 7), ("M", 3), ("M", 3)
    ]
    assert [pct for _, _, pct in got] == [None, pytest.approx(5.0), pytest.approx(5.0), pytest.approx(7.0), None, None]


def test_bad_vaccination_text_fails(spark):
    daily = _daily(spark, [("E", "L", TS(2024, 1, 1), 1.0, None, None, "12a")])
    with pytest.raises(Exception, match="not a whole number"):
        epidemic.cumulative_vaccinations(daily).collect()


def _housing(spark, rows):
    """rows: (unique_id, parcel_id, property_address, owner_address, sold_as_vacant)."""
    full = [
        (i, p, "L", a, TS(2020, 1, 1), 100, "R", s, None, o, None, None, None, None, None, None, None, None, None)
        for i, p, a, o, s in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["housing_sales"])


def test_fill_and_candidates(spark):
    df = _housing(
        spark,
        [(1, "P", None, None, "Y"), (2, "P", "B", None, "N"), (3, "P", "A", None, None), (4, None, None, None, "Y "), (5, None, "C", None, "x")],
    )
    pairs = cleaning.fill_candidates(df).orderBy("donor_unique_id").collect()
    assert [(r.unique_id, r.donor_unique_id, r.populated_address) for r in pairs] == [(1, 2, "B"), (1, 3, "A")]
    filled = {r.unique_id: r.property_address for r in cleaning.fill_from_peers(df).collect()}
    assert filled == {1: "B", 2: "B", 3: "A", 4: None, 5: "C"}
    twice = {r.unique_id: r.property_address for r in cleaning.fill_from_peers(cleaning.fill_from_peers(df)).collect()}
    assert twice == filled
    recoded = {r.unique_id: r.sold_as_vacant for r in cleaning.recode_values(df).collect()}
    assert recoded == {1: "Yes", 2: "No", 3: None, 4: "Y ", 5: "x"}


def test_address_splits(spark):
    df = _housing(
        spark,
        [
            (1, "P", "1 A ST, X, Y", "X, TN", None),
            (2, "P", "NO COMMA", "5 ST. JOHN RD, X, TN", None),
            (3, "P", None, "P.O. BOX 7, X, TN", None),
        ],
    )
    first = {r.unique_id: (r.property_split_address, r.property_split_city) for r in cleaning.split_at_first(df).collect()}
    assert first == {1: ("1 A ST", " X, Y"), 2: (None, "NO COMMA"), 3: (None, None)}
    right = {
        r.unique_id: (r.owner_split_address, r.owner_split_city, r.owner_split_state)
        for r in cleaning.split_from_right(df).collect()
    }
    assert right == {1: (None, "X", " TN"), 2: (" JOHN RD", " X", " TN"), 3: (None, None, None)}


def test_duplicates_partition_the_input(spark):
    df = _housing(spark, [(1, "P", None, None, None), (2, "Q", None, None, None), (3, "R", None, None, None), (4, "S", "A", None, None)])
    dup = cleaning.find_duplicates(df).orderBy("unique_id").collect()
    assert [(r.unique_id, r.row_num) for r in dup] == [(2, 2), (3, 3)]
    kept = sorted(r.unique_id for r in cleaning.remove_duplicates(df).collect())
    assert kept == [1, 4]
    counts = {r.sold_as_vacant: r.value_count for r in cleaning.value_counts(df).collect()}
    assert counts == {None: 0}


def _intraday(spark, rows):
    """rows: (row_id, team_id, employee_name, absence_rate)."""
    full = [(i, t, i * 10, n, D(2024, 1, 2), None, 480, None, r) for i, t, n, r in rows]
    return spark.createDataFrame(full, SCHEMAS["intraday_attendance"])


def test_threshold_and_html(spark):
    df = _intraday(
        spark,
        [(1, 1, "zero", 0.0), (2, 1, "edge", 0.0001), (3, 1, "a<b&c", 0.005), (4, 1, None, None), (5, 2, None, 0.5)],
    )
    kept = [r.row_id for r in attendance.absence_over_threshold(df).orderBy("row_id").collect()]
    assert kept == [3, 5]
    tables = {r.team_id: r for r in attendance.html_tables(attendance.absence_over_threshold(df)).collect()}
    assert tables[1].row_count == 1
    assert "<td>a&lt;b&amp;c</td>" in tables[1].html
    assert tables[2].html.endswith("<tr><td>50</td><td></td><td>2024-01-02</td><td>480</td><td></td></tr></table>")


def test_html_does_not_depend_on_partitioning(spark):
    df = _intraday(spark, [(i, i % 3, f"e{i}", 0.5) for i in range(1, 400)])
    one = {r.team_id: r.html for r in attendance.html_tables(df.coalesce(1), chunk_rows=7).collect()}
    many = {r.team_id: r.html for r in attendance.html_tables(df.repartition(16), chunk_rows=7).collect()}
    assert one == many


def test_manager_reports_header_only_for_empty_team(spark):
    rows = _intraday(spark, [(1, 1, "x", 0.5)])
    # Made-up recipients and texts for the test.
    config = spark.createDataFrame(
        [(1, "m", "to@example.com", None, "S", "Text <b>", None), (9, "n", "t2@example.com", "cc", "S2", None, None)],
        SCHEMAS["report_settings"],
    )
    drafts = {r.team_id: r for r in attendance.manager_reports(rows, config).collect()}
    assert drafts[1].mail_cc == "" and drafts[1].mail_bcc == ""
    assert drafts[1].html_body.startswith("Hi Team,<br><br>Text <b><br><table")
    assert drafts[9].html_body == "Hi Team,<br><br><br>" + attendance.empty_table_html() + "<br><br>"


def test_unvalidated_absences_blank_rules(spark):
    log = spark.createDataFrame(
        [
            (1, 1, 1, D(2024, 1, 1), "Absent", None, None, None),
            (2, 1, 1, D(2024, 1, 1), "ABSENT", "", None, None),
            (3, 1, 1, D(2024, 1, 1), "Absent", "ok", None, None),
            (4, 1, 1, D(2024, 1, 1), " Absent", None, None, None),
            (5, 1, 1, D(2024, 1, 1), "absent", " ", None, None),
        ],
        SCHEMAS["attendance_log"],
    )
    assert sorted(r.row_id for r in attendance.unvalidated_absences(log).collect()) == [1, 2]


def test_duplicate_numbering_across_slices_matches_a_plain_window(spark):
    from pyspark.sql import Window

    # One hot group spread over many id slices, plus small groups and NULL keys.
    rows = [(i, "P", "HOT" if i % 3 else None, None, None) for i in range(1, 3000)]
    rows += [(5000 + i, "Q", f"A{i % 7}", None, None) for i in range(100)]
    df = _housing(spark, rows)
    got = {(r.unique_id, r.row_num) for r in cleaning.find_duplicates(df, slice_width=64).collect()}
    window = Window.partitionBy(*cleaning.DUPLICATE_KEYS).orderBy("unique_id")
    plain = df.withColumn("row_num", F.row_number().over(window)).filter("row_num > 1")
    assert got == {(r.unique_id, r.row_num) for r in plain.collect()}


def test_text_dates_strict_and_lenient(spark):
    df = spark.createDataFrame([("2021-03-04",), ("",), (" 2021-03-05 ",), (None,)], "d string")
    out = [r.c for r in cleaning.standardize_date(df, "d", "c").collect()]
    assert out == [D(2021, 3, 4), None, D(2021, 3, 5), None]
    bad = spark.createDataFrame([("04/03/2021",), ("junk",)], "d string")
    lenient = [r.c for r in cleaning.standardize_date(bad, "d", "c", fmt="dd/MM/yyyy", strict=False).collect()]
    assert lenient == [D(2021, 3, 4), None]
    with pytest.raises(Exception, match="unreadable date"):
        cleaning.standardize_date(bad, "d", "c", fmt="dd/MM/yyyy").collect()


def test_split_trim_option(spark):
    df = _housing(spark, [(1, "P", "1 A ST , X ", "A , B . C", None)])
    first = cleaning.split_at_first(df, trim=True).collect()[0]
    assert (first.property_split_address, first.property_split_city) == ("1 A ST", "X")
    right = cleaning.split_from_right(df, trim=True).collect()[0]
    assert (right.owner_split_address, right.owner_split_city, right.owner_split_state) == ("A", "B", "C")


def test_snapshot_keeps_values_after_source_changes(spark, store):
    from tallyframe.plans import epidemic as jobs
    from tests.conftest import scale_dir

    source = f"{store}/source"
    spark.read.parquet(f"{scale_dir('sf0.01')}/epidemic_daily.parquet").write.parquet(
        f"{source}/epidemic_daily.parquet"
    )
    before = sorted(map(tuple, jobs.vaccination_snapshot(spark, source, "t_frozen", store).collect()), key=str)
    spark.read.parquet(f"{scale_dir('odd')}/epidemic_daily.parquet").write.mode("overwrite").parquet(
        f"{source}/epidemic_daily.parquet"
    )
    after = sorted(map(tuple, spark.table("t_frozen").collect()), key=str)
    assert len(after) == len(before)


def test_report_pages_export(spark, store):
    rows = _intraday(spark, [(1, 1, "x", 0.5)])
    # Made-up recipients for the test.
    config = spark.createDataFrame(
        [(1, "m", "to@example.com", None, "S", None, None), (2, "n", "t2@example.com", None, "S2", None, None)],
        SCHEMAS["report_settings"],
    )
    from tallyframe.plans.attendance import export_report_pages

    export_report_pages(attendance.manager_reports(rows, config), f"{store}/pages")
    pages = spark.read.text(f"{store}/pages")
    assert sorted(r.team_id for r in pages.select("team_id").collect()) == [1, 2]


def test_vaccination_epoch_replay_changes_nothing(spark, store):
    from tallyframe.plans import epidemic as jobs
    from tallyframe.streaming.streams import merge_vaccination_reports, read_vaccination_coverage
    from tests.conftest import scale_dir

    raw = spark.read.parquet(f"{scale_dir('odd')}/epidemic_daily.parquet")
    late = raw.filter(F.year("date") == 2021)
    early = raw.filter((F.year("date") != 2021) | F.col("date").isNull())
    merge_vaccination_reports(early, 0, "t_vacc_epochs", store, buckets=4)
    merge_vaccination_reports(late, 1, "t_vacc_epochs", store, buckets=4)
    merge_vaccination_reports(late, 1, "t_vacc_epochs", store, buckets=4)
    got = read_vaccination_coverage(spark, "t_vacc_epochs")
    want = jobs.vaccination_coverage(spark, scale_dir("odd"))

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))

    assert rows(got) == rows(want)
