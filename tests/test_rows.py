"""Rows are compared in tasks that do not grow with the table."""

from pyspark.sql import functions as F

from tallyframe.operators import quality, rows, sales
from tallyframe.sources.schemas import schema_of


def test_equal_rows_meet_in_tasks_of_bounded_size(spark):
    table = spark.range(2000).select((F.col("id") % 1000).alias("a"), F.lit(None).cast("int").alias("b"))
    dealt = rows.equal_rows_together(table, rows_per_task=50)
    assert dealt.rdd.getNumPartitions() == 40
    places = dealt.withColumn("task", F.spark_partition_id()).groupBy("a").agg(
        F.count("*").alias("copies"), F.count_distinct("task").alias("tasks")
    )
    assert {(r.copies, r.tasks) for r in places.collect()} == {(2, 1)}


def _explained(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_lines_are_dealt_out_before_they_are_compared(spark, capsys):
    tables = [spark.createDataFrame([], schema_of(t)) for t in ("fact_sales", "dim_products", "dim_customers")]
    assert "REPARTITION_BY_NUM" in _explained(sales.check_sales_lines(*tables), capsys)


def test_copies_are_counted_after_rows_are_dealt_out(spark, capsys):
    table = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x")], "a int, b string")
    counted = quality.surplus_copies(table, "copies")
    assert "REPARTITION_BY_NUM" in _explained(counted, capsys)
    assert counted.first().copies == 2
