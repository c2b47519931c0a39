"""Restarts of the maintained streams, and catalog tables that belong to someone else."""

import glob
import os
import shutil

import pytest

from tallyframe.plans import epidemic
from tallyframe.sources import read_table, replace_table
from tallyframe.sources.tables import ForeignTable, SchemaMismatch
from tallyframe.streaming import streams
from tests.conftest import scale_dir

STREAMS = {
    "housing_sales": (streams.start_housing_dedupe, streams.read_deduplicated),
    "fact_sales": (streams.start_sales_by_month, streams.read_sales_by_month),
    "epidemic_daily": (streams.start_vaccination_coverage, streams.read_vaccination_coverage),
}


@pytest.mark.parametrize("source", STREAMS)
def test_stream_restarts_after_a_merge_that_was_not_recorded(spark, store, source):
    start, read = STREAMS[source]
    table, landing = f"t_restart_{source}", f"{store}/landing"
    rows = spark.read.parquet(f"{scale_dir('sf0.001')}/{source}.parquet")
    rows.limit(400).write.parquet(f"{landing}/one")
    start(spark, landing, f"{store}/checkpoint", table, store).awaitTermination()
    before = sorted(map(str, read(spark, table).collect()))
    (commit,) = glob.glob(f"{store}/checkpoint/commits/0")
    os.rename(commit, f"{store}/commit-0")  # as if the job had stopped before recording the epoch
    shutil.move(f"{store}/checkpoint/commits/.0.crc", f"{store}/commit-0.crc")
    start(spark, landing, f"{store}/checkpoint", table, store).awaitTermination()
    assert sorted(map(str, read(spark, table).collect())) == before
    with pytest.raises(streams.OtherStream):
        start(spark, landing, f"{store}/another", table, store)
    assert sorted(map(str, read(spark, table).collect())) == before


@pytest.mark.parametrize("source", STREAMS)
def test_checkpoint_made_afresh_is_another_stream(spark, store, source):
    start, read = STREAMS[source]
    table, landing, checkpoint = f"t_afresh_{source}", f"{store}/landing", f"{store}/checkpoint"
    spark.read.parquet(f"{scale_dir('sf0.001')}/{source}.parquet").limit(400).write.parquet(f"{store}/rows")
    rows = spark.read.parquet(f"{store}/rows")
    first, second = rows.randomSplit([1.0, 1.0], seed=5)
    first.write.parquet(f"{landing}/one")
    start(spark, landing, checkpoint, table, store).awaitTermination()
    before = sorted(map(str, read(spark, table).collect()))
    shutil.move(checkpoint, f"{store}/old-checkpoint")
    second.write.parquet(f"{store}/landing-two/two")
    with pytest.raises(streams.OtherStream):
        start(spark, f"{store}/landing-two", checkpoint, table, store)
    assert sorted(map(str, read(spark, table).collect())) == before
    start(spark, f"{store}/landing-two", checkpoint, table, store, add_to_table=True).awaitTermination()
    rows.write.parquet(f"{store}/landing-all/all")
    start(spark, f"{store}/landing-all", f"{store}/all", f"{table}_all", store).awaitTermination()
    expected = sorted(map(str, read(spark, f"{table}_all").collect()))
    assert sorted(map(str, read(spark, table).collect())) == expected != before


SINKS = {
    "intraday_attendance": streams.start_absence_alerts,
    "attendance_log": streams.start_unvalidated_absences,
}


@pytest.mark.parametrize("source", SINKS)
def test_sink_of_another_checkpoint_is_refused(spark, store, source):
    start, sink, checkpoint = SINKS[source], f"{store}/sink", f"{store}/checkpoint"
    rows = spark.read.parquet(f"{scale_dir('sf0.01')}/{source}.parquet")
    first, second = rows.randomSplit([1.0, 1.0], seed=5)

    def count(folder):
        return streams.read_file_sink(spark, folder, source).count()

    first.write.parquet(f"{store}/landing/one")
    start(spark, f"{store}/landing", sink, checkpoint).awaitTermination()
    before = count(sink)
    second.write.parquet(f"{store}/landing/two")
    with pytest.raises(streams.OtherStream):
        start(spark, f"{store}/landing", sink, f"{store}/another")
    start(spark, f"{store}/landing", sink, checkpoint).awaitTermination()
    after = count(sink)
    shutil.move(checkpoint, f"{store}/old-checkpoint")
    with pytest.raises(streams.OtherStream):
        start(spark, f"{store}/landing", sink, checkpoint)
    start(spark, f"{store}/landing", f"{store}/new-sink", checkpoint).awaitTermination()
    assert 0 < before < after == count(sink) == count(f"{store}/new-sink")


def test_foreign_table_stays(spark, store):
    spark.range(3).write.option("path", f"{store}/own").saveAsTable("t_foreign")
    with pytest.raises(ForeignTable):
        replace_table(spark.range(5).toDF("other"), "t_foreign", store)
    assert spark.table("t_foreign").count() == 3


def test_published_view_follows_its_source(spark, store):
    daily = spark.read.parquet(f"{scale_dir('sf0.001')}/epidemic_daily.parquet").where("continent is not null")
    daily.limit(10).write.parquet(f"{store}/epidemic_daily.parquet")
    epidemic.vaccination_view(spark, store, "t_following_view")
    daily.limit(5).write.mode("append").parquet(f"{store}/epidemic_daily.parquet")
    assert spark.sql("SELECT converted_date FROM t_following_view").count() == 15


@pytest.mark.parametrize("change", ["drop", "type"])
def test_load_rejects_a_folder_with_one_odd_file(spark, store, change):
    daily = spark.read.parquet(f"{scale_dir('sf0.001')}/epidemic_daily.parquet").limit(20)
    odd = daily.drop("continent") if change == "drop" else daily.withColumn("new_cases", daily.new_cases.cast("string"))
    daily.write.parquet(f"{store}/epidemic_daily.parquet")
    odd.write.mode("append").parquet(f"{store}/epidemic_daily.parquet")
    with pytest.raises(SchemaMismatch):
        epidemic.epidemic_daily_load(spark, store, "t_never_loaded", store)
    assert not spark.catalog.tableExists("t_never_loaded")
    assert read_table(spark, f"{scale_dir('sf0.001')}/epidemic_daily.parquet", "epidemic_daily").columns == daily.columns


def test_continent_coverage_counts_locations_without_a_report(spark):
    columns = "continent string, location string, date timestamp_ntz, population double, new_vaccinations string"
    rows = [("A", "x", "2021-01-01", 100.0, "10"), ("A", "y", "2021-01-02", 300.0, " 30"), ("A", "z", "2021-01-02", None, "5"), ("B", "q", "2021-01-01", 9.0, None), (None, "A", "2021-01-01", 1.0, "7")]
    table = spark.createDataFrame(rows, columns.replace("timestamp_ntz", "string"))
    table = table.withColumn("date", table.date.cast("timestamp"))
    found = {(r[0], str(r[1])): tuple(r[2:]) for r in epidemic.ops.vaccination_coverage_by_continent(table).collect()}
    assert found == {("A", "2021-01-01"): (400.0, 10, 2.5), ("A", "2021-01-02"): (400.0, 45, 10.0), ("B", "2021-01-01"): (9.0, None, None)}
