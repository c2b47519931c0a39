"""Streaming jobs over landing folders of raw table files."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions import month_start
from tallyframe.operators import attendance, cleaning, epidemic, sales
from tallyframe.plans import batches
from tallyframe.sources import schema_of
from tallyframe.sources.tables import create_partitioned_table


# Files that an epoch takes in at most, unless the caller sets another number.
FILES_PER_EPOCH = 1000


def read_landing(
    spark: SparkSession, landing_dir: str, table: str, files_per_trigger: int = FILES_PER_EPOCH
) -> DataFrame:
    """Stream the Parquet files landing in ``landing_dir``, oldest first, with a declared schema."""
    return (
        spark.readStream.schema(schema_of(table))
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


class OtherStream(ValueError):
    """Raised when a stream would write to a table or sink that another stream keeps."""


def _stream_in(spark: SparkSession, folder: str) -> str | None:
    """Name of the stream that ``folder`` belongs to, or None if none is stored in it."""
    try:
        stored = spark.read.schema("stream string").parquet(f"{folder}/_stream/name").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return stored.stream if stored else None


def _name_stream(spark: SparkSession, folder: str, stream: str) -> None:
    """Store in ``folder`` that it belongs to ``stream``."""
    named = spark.createDataFrame([(stream,)], "stream string").coalesce(1)
    named.write.mode("append").parquet(f"{folder}/_stream/name")


def _stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """Name of the stream with this checkpoint, stored inside the checkpoint's folder.

    Epochs are numbered afresh in every new checkpoint. A folder that was made
    afresh at the same path holds no name, and so becomes another stream.
    """
    folder = checkpoint_dir.rstrip("/")
    stream = _stream_in(spark, folder)
    if stream is None:
        stream = uuid.uuid4().hex
        _name_stream(spark, folder, stream)
    return stream


def _has_sink_log(spark: SparkSession, sink_dir: str) -> bool:
    try:
        return bool(spark.read.format("binaryFile").load(f"{sink_dir}/_spark_metadata").columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def _claim_sink(spark: SparkSession, sink_dir: str, checkpoint_dir: str) -> None:
    """Refuse a sink that another checkpoint wrote: it would skip epochs with numbers it has."""
    sink = sink_dir.rstrip("/")
    stream, owner = _stream_id(spark, checkpoint_dir), _stream_in(spark, sink)
    if owner is None and not _has_sink_log(spark, sink):
        _name_stream(spark, sink, stream)
    elif owner != stream:
        raise OtherStream(f"{sink_dir} was written from another checkpoint; choose a new folder")


def _file_sink(
    stream: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool
) -> StreamingQuery:
    _claim_sink(stream.sparkSession, sink_dir, checkpoint_dir)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _start(writer, available_now)


def start_absence_alerts(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    threshold: float = attendance.ABSENCE_THRESHOLD,
    available_now: bool = True,
    files_per_epoch: int = FILES_PER_EPOCH,
) -> StreamingQuery:
    """Emit every intraday shift above the absence threshold exactly once."""
    rows = read_landing(spark, landing_dir, "intraday_attendance", files_per_epoch)
    return _file_sink(
        attendance.absence_over_threshold(rows, threshold=threshold),
        sink_dir,
        checkpoint_dir,
        available_now,
    )


def start_unvalidated_absences(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_epoch: int = FILES_PER_EPOCH,
) -> StreamingQuery:
    """Append each consolidated entry that joins the unvalidated-absence queue exactly once."""
    rows = read_landing(spark, landing_dir, "attendance_log", files_per_epoch)
    queue = attendance.unvalidated_absences(rows)
    return _file_sink(queue, sink_dir, checkpoint_dir, available_now)


def read_file_sink(spark: SparkSession, sink_dir: str, table: str) -> DataFrame:
    """Committed rows of a file sink (its commit log hides files of unfinished epochs)."""
    return spark.read.schema(schema_of(table)).parquet(sink_dir)


# Columns of the monthly stream's distinct (month, customer) state.
_PAIRS = "order_month date, customer_key bigint"

MergeFn = Callable[[SparkSession, DataFrame, str, str, str | None], None]


def _claim(stored_epochs: DataFrame, stream: str, table: str, add: bool) -> None:
    """Refuse a table that has epochs of another stream, unless the caller wants to ``add`` to it."""
    others = stored_epochs.toDF("epoch").where(~F.col("epoch").startswith(stream))
    if not add and not others.isEmpty():
        raise OtherStream(f"{table} holds another checkpoint's epochs; pass add_to_table=True to add to them")


def _ledger_merge(table: str, location: str | None, stream: str, merge: MergeFn):
    """A foreachBatch function that merges each epoch into ``table`` once.

    The epoch's rows are cached while they are merged; only what the merge
    itself keeps is stored.
    """

    def apply(batch_df: DataFrame, epoch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_id = f"{stream}-epoch-{epoch_id}"
        if batches.is_merged(spark, table, batch_id):
            return
        state_path = batches.new_state_path(spark, table, batch_id, location)
        received = batch_df.persist()
        try:
            merge(spark, received, batch_id, state_path, location)
        finally:
            received.unpersist()

    return apply


def _foreach(
    stream: DataFrame, checkpoint_dir: str, fn, available_now: bool
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint_dir)
    return _start(writer, available_now)


def start_housing_dedupe(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    table: str = "housing_sales_deduplicated",
    location: str | None = None,
    available_now: bool = True,
    add_to_table: bool = False,
    files_per_epoch: int = FILES_PER_EPOCH,
) -> StreamingQuery:
    """Keep the lowest-unique_id sale of each duplicate group as sales arrive.

    Each epoch is reduced to one sale per duplicate key (NULL equal to NULL)
    and appended to a changelog whose folders are committed through the batch
    ledger; a sale that arrives later with a lower unique_id than the kept one
    simply wins on read. No state is held between epochs, so a stop at any
    point is followed by a clean restart. Read the result with
    :func:`read_deduplicated`.
    """

    def merge(spark, received, batch_id, state_path, location):
        cleaning.remove_duplicates(received).write.parquet(f"{state_path}/rows")
        ledger = batches.add_batch(spark, table, batch_id, state_path)
        ledger = batches.compact_state(
            spark,
            table,
            ledger,
            location,
            {"rows": cleaning.remove_duplicates},
            schemas={"rows": schema_of("housing_sales")},
        )
        batches.commit_version(spark, table, ledger, ledger, location)

    stream = _stream_id(spark, checkpoint_dir)
    _claim(batches.manifest(spark, table).select("batch_id"), stream, table, add_to_table)
    rows = read_landing(spark, landing_dir, "housing_sales", files_per_epoch)
    return _foreach(rows, checkpoint_dir, _ledger_merge(table, location, stream, merge), available_now)


def read_deduplicated(spark: SparkSession, table: str) -> DataFrame:
    """The de-duplicated sales kept by :func:`start_housing_dedupe` under ``table``."""
    paths = sorted({f"{r.state_path}/rows" for r in batches.manifest(spark, table).collect()})
    schema = schema_of("housing_sales")
    if not paths:
        return spark.createDataFrame([], schema)
    return cleaning.remove_duplicates(batches.union_state(spark, paths, schema))


def start_sales_by_month(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    table: str = "sales_by_month_current",
    location: str | None = None,
    available_now: bool = True,
    add_to_table: bool = False,
    files_per_epoch: int = FILES_PER_EPOCH,
) -> StreamingQuery:
    """Keep monthly revenue, distinct customers and units current as lines arrive.

    Late lines update their month; no month is ever closed. Each epoch adds
    its per-month sums to the stored ones and stores its distinct (month,
    customer) pairs in its own folder; only the months an epoch touches have
    their distinct customers recounted, over the pairs of committed epochs.
    Compacted pairs are partitioned by month and read with the touched months
    as a literal filter, so Spark prunes to those months (an epoch touches at
    most the calendar months its lines fall in). Read the result with
    :func:`read_sales_by_month`.
    """

    def merge(spark, received, batch_id, state_path, location):
        dated = sales.dated_lines(received).withColumn(
            "order_month", month_start(F.col("order_date"))
        )
        dated.select("order_month", "customer_key").distinct().write.parquet(
            f"{state_path}/pairs"
        )
        part = dated.groupBy("order_month").agg(
            F.sum("sales_amount").alias("_amount"),
            F.count("sales_amount").alias("_amounts"),
            F.sum("quantity").alias("_quantity"),
            F.count("quantity").alias("_quantities"),
        )
        old = batches.version_part(spark, table, "totals")
        sums = part if old is None else old.unionByName(part)
        totals = sums.groupBy("order_month").agg(
            F.sum("_amount").alias("_amount"),
            F.sum("_amounts").alias("_amounts"),
            F.sum("_quantity").alias("_quantity"),
            F.sum("_quantities").alias("_quantities"),
        )
        ledger = batches.add_batch(spark, table, batch_id, state_path)
        paths = sorted({r.state_path for r in ledger.select("state_path").collect()})
        touched = part.select("order_month")
        months = [r.order_month for r in touched.collect()]
        pairs = (
            batches.union_state(spark, [f"{p}/pairs" for p in paths], _PAIRS)
            .select("order_month", "customer_key")
            .filter(F.col("order_month").isin(months))
        )
        customers = pairs.groupBy("order_month").agg(
            F.count_distinct("customer_key").alias("total_customer")
        )
        fresh = (
            totals.join(touched, "order_month", "left_semi")
            .join(customers, "order_month", "left")
            .select(
                "order_month",
                F.when(F.col("_amounts") > 0, F.col("_amount")).alias("total_sales"),
                F.coalesce(F.col("total_customer"), F.lit(0)).cast("bigint").alias(
                    "total_customer"
                ),
                F.when(F.col("_quantities") > 0, F.col("_quantity")).alias("total_quantity"),
            )
        )
        if spark.catalog.tableExists(table):
            fresh = spark.table(table).join(touched, "order_month", "left_anti").unionByName(fresh)
        ledger = batches.compact_state(
            spark,
            table,
            ledger,
            location,
            {"pairs": lambda df: df.distinct()},
            partition_by={"pairs": ["order_month"]},
            schemas={"pairs": _PAIRS},
        )
        batches.commit_version(spark, table, fresh, ledger, location, extra={"totals": totals})

    stream = _stream_id(spark, checkpoint_dir)
    _claim(batches.manifest(spark, table).select("batch_id"), stream, table, add_to_table)
    rows = read_landing(spark, landing_dir, "fact_sales", files_per_epoch)
    return _foreach(rows, checkpoint_dir, _ledger_merge(table, location, stream, merge), available_now)


def read_sales_by_month(spark: SparkSession, table: str) -> DataFrame:
    """The monthly totals kept by :func:`start_sales_by_month`, as of the last epoch.

    A stream works in a session of its own, so the reading session must look
    up the table's current version again.
    """
    spark.catalog.refreshTable(table)
    return spark.table(table)


# Hash buckets of the maintained vaccination table; an epoch rewrites only
# the buckets of the locations it touches.
VACCINATION_BUCKETS = 64


def _attach_buckets(spark: SparkSession, table: str, root: str, buckets: list[int]) -> None:
    """Point the touched bucket partitions of ``table`` at their new folders under ``root``."""
    if not spark.catalog.tableExists(table):
        create_partitioned_table(spark, table, root, ["_bucket"])
        return
    present = {r.partition for r in spark.sql(f"SHOW PARTITIONS `{table}`").collect()}
    for b in buckets:
        path = f"{root}/_bucket={b}"
        if f"_bucket={b}" in present:
            spark.sql(f"ALTER TABLE `{table}` PARTITION (_bucket={b}) SET LOCATION '{path}'")
        else:
            spark.sql(f"ALTER TABLE `{table}` ADD PARTITION (_bucket={b}) LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def start_vaccination_coverage(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    table: str = "vaccination_coverage_current",
    location: str | None = None,
    buckets: int = VACCINATION_BUCKETS,
    available_now: bool = True,
    add_to_table: bool = False,
    files_per_epoch: int = FILES_PER_EPOCH,
) -> StreamingQuery:
    """Keep running vaccinations and coverage per location current as reports arrive.

    A late report changes the totals of every later date of its location.
    The maintained table is partitioned into hash buckets of the location;
    each epoch reads only the buckets its reports fall in (partition
    pruning), recomputes their locations from their stored rows plus the new
    ones, writes those buckets to a new folder and repoints just those
    partitions. Every row carries the epoch that added it, so a replayed
    epoch first drops its own earlier rows and the merge is idempotent. Read
    the result with :func:`read_vaccination_coverage`.
    """

    def apply(batch_df: DataFrame, epoch_id: int) -> None:
        merge_vaccination_reports(batch_df, f"{stream}-epoch-{epoch_id}", table, location, buckets)

    stream = _stream_id(spark, checkpoint_dir)
    if spark.catalog.tableExists(table):
        _claim(spark.table(table).select("_epoch"), stream, table, add_to_table)

    rows = read_landing(spark, landing_dir, "epidemic_daily", files_per_epoch)
    return _foreach(rows, checkpoint_dir, apply, available_now)


def read_vaccination_coverage(spark: SparkSession, table: str) -> DataFrame:
    """The maintained coverage rows of :func:`start_vaccination_coverage`."""
    return spark.table(table).select(
        *epidemic.VACCINATION_COLUMNS, "vaccinated_percentage_cumulative"
    )


def merge_vaccination_reports(
    reports: DataFrame,
    epoch_id: int | str,
    table: str = "vaccination_coverage_current",
    location: str | None = None,
    buckets: int = VACCINATION_BUCKETS,
) -> None:
    """Merge one epoch of raw daily reports into the bucketed coverage table.

    Merging the same epoch again gives the same table: rows a previous
    attempt of this epoch added are dropped before its reports are added.
    """
    spark = reports.sparkSession
    base = ["continent", "location", "converted_date", "population", "new_vaccinations"]
    arrived = (
        epidemic.standardize_report_date(epidemic.located_rows(reports))
        .select(*base)
        .withColumn("_epoch", F.lit(str(epoch_id)))
        .withColumn("_bucket", F.pmod(F.xxhash64("location"), F.lit(buckets)).cast("int"))
    )
    touched = sorted(r._bucket for r in arrived.select("_bucket").distinct().collect())
    if not touched:
        return
    rows = arrived
    if spark.catalog.tableExists(table):
        stored = spark.table(table).filter(
            F.col("_bucket").isin(touched) & (F.col("_epoch") != F.lit(str(epoch_id)))
        )
        rows = stored.select(*base, "_epoch", "_bucket").unionByName(arrived)
    totals = epidemic.running_by_day(epidemic.daily_vaccinations(rows))
    fresh = epidemic.with_coverage(
        rows.join(totals, ["location", "converted_date"], "inner").select(
            *epidemic.VACCINATION_COLUMNS, "_epoch", "_bucket"
        )
    )
    out = batches.new_state_path(spark, table, str(epoch_id), location)
    fresh.write.mode("errorifexists").partitionBy("_bucket").parquet(out)
    _attach_buckets(spark, table, out, touched)
