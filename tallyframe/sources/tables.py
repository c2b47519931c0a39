"""Reading raw files, and storing, swapping and publishing results.

Stored results are external Parquet tables in the session catalog. Each run
writes a fresh version folder and then repoints the table at it with one
catalog operation, so a reader sees either the previous run or the new one,
never a partly written table. Earlier version folders are left for the
operator's retention policy: a job removes only what it made itself.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyframe.sources.schemas import schema_of


class SchemaMismatch(ValueError):
    """Raised when a file's columns or types differ from the declared schema."""


def _same_fields(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def read_table(
    spark: SparkSession,
    path: str,
    table: str | None = None,
    schema: T.StructType | None = None,
    file_format: str = "parquet",
    every_file: bool = False,
) -> DataFrame:
    """Read a Parquet (default) or CSV file or folder with a declared schema.

    ``table`` names a schema from :mod:`tallyframe.sources.schemas`, or
    ``schema`` gives one. A Parquet file's own schema (taken from its
    footers, no data is read) must match it exactly in column names, order
    and types; a CSV export must have a header row with exactly the declared
    column names, and its values are parsed as the declared types, failing on
    unreadable values. Otherwise :class:`SchemaMismatch` is raised before any
    work starts. The footers of all files of a folder are compared, in a Spark
    job, so a file with another type or an extra column is noticed; with
    ``every_file`` each file is also checked for missing columns, which takes
    a short job per file.
    """
    declared = schema if schema is not None else schema_of(table)
    if file_format == "csv":
        return _read_csv(spark, path, declared)
    rows = spark.read.schema(declared).parquet(path)
    for part in rows.inputFiles() if every_file else [path]:
        try:
            found = spark.read.option("mergeSchema", "true").parquet(part).schema
        except PySparkException as error:
            if "MERGE_SCHEMA" not in str(error):
                raise
            raise SchemaMismatch(f"{part}: its files have different types") from error
        if not _same_fields(found, declared):
            raise SchemaMismatch(
                f"{part}: expected {declared.simpleString()}, found {found.simpleString()}"
            )
    return rows


def _read_csv(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    header = spark.read.option("header", "true").option("inferSchema", "false").csv(path).columns
    if header != declared.fieldNames():
        raise SchemaMismatch(f"{path}: expected columns {declared.fieldNames()}, found {header}")
    return (
        spark.read.schema(declared)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )


def storage_root(spark: SparkSession, location: str | None = None) -> str:
    """Folder under which jobs store tables, snapshots and stream state.

    An explicit ``location`` wins; otherwise the shared folder the session
    names in ``spark.checkpoint.dir``. There is no machine-local fallback:
    on a cluster every executor must reach the same folder.
    """
    if location:
        return location.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder, or pass a location")
    return root.rstrip("/")


def column_list(schema: T.StructType) -> str:
    """A table's column definitions as DDL text: ``(`a` bigint, `b` string)``."""
    return "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ")"


def create_partitioned_table(
    spark: SparkSession, name: str, path: str, partition_by: list[str]
) -> None:
    """Create catalog table ``name`` over the partitioned folder ``path`` and register its partitions."""
    quoted = quote(name)
    columns = column_list(spark.read.parquet(path).schema)
    spark.sql(
        f"CREATE TABLE {quoted} {columns} USING parquet "
        f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{path}'"
    )
    spark.sql(f"MSCK REPAIR TABLE {quoted}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def quote(name: str) -> str:
    """A table name as SQL, each of its parts in backticks."""
    return ".".join(f"`{part}`" for part in name.split("."))


def new_version_path(root: str, name: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root}/tables/{name}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def table_location(spark: SparkSession, name: str) -> str | None:
    """Current storage location of catalog table ``name``, or None if it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect():
        if row.col_name == "Location":
            return row.data_type
    return None


class ForeignTable(ValueError):
    """Raised instead of replacing a catalog table that this library did not store."""


def check_own(spark: SparkSession, name: str) -> None:
    """Raise :class:`ForeignTable` unless this library stored the existing table ``name``."""
    location = table_location(spark, name) or ""
    if f"/tables/{name}/v-" not in location:
        raise ForeignTable(f"{name} exists and was not stored by this library: choose another name")


def replace_table(
    df: DataFrame,
    name: str,
    location: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Store ``df`` as catalog table ``name``, replacing any earlier run atomically.

    The rows are written to a new version folder under ``location`` (default
    :func:`storage_root`); only when that write has committed is the table
    created or repointed. Returns the stored table as a DataFrame.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        check_own(spark, name)
    path = new_version_path(storage_root(spark, location), name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    attach_table(spark, name, path, partition_by)
    return spark.table(name)


def attach_table(
    spark: SparkSession, name: str, path: str, partition_by: list[str] | None = None
) -> None:
    """Point catalog table ``name`` at the committed folder ``path``.

    An existing table is replaced only if it was stored by
    :func:`replace_table` or a batch merge; any other raises
    :class:`ForeignTable` and stays as it is.
    """
    quoted = quote(name)
    stored_schema = spark.read.parquet(path).schema
    if spark.catalog.tableExists(name):
        check_own(spark, name)
        current = spark.table(name).schema
        if _same_fields(current, stored_schema) and not partition_by:
            spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {quoted}")
    if partition_by:
        create_partitioned_table(spark, name, path, partition_by)
    else:
        spark.sql(f"CREATE TABLE {quoted} USING parquet LOCATION '{path}'")


def publish_view(spark: SparkSession, name: str, select_sql: str) -> DataFrame:
    """Publish ``select_sql`` under ``name`` as a catalog view and read it back.

    The view stores the query text, so every read re-resolves its tables and
    reflects their current contents; publishing again replaces the definition.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {select_sql}")
    return spark.table(name)
