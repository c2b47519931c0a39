"""Stored tables that batches add to, read through views of their latest rows.

A batch writes only its own rows, in a folder that becomes a partition of the
table. Adding the partition is the commit: until then readers see nothing of
the batch, and an interrupted batch is simply merged again. A changed row is
written anew, and a view takes each key's row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources import storage_root
from tallyframe.sources.tables import check_own, column_list, new_version_path, quote, table_exists

# Partition column with the batch's name, and column with its place among all batches.
BATCH, NUMBER = "_batch", "_batch_number"


def _partition(batch_id: str) -> str:
    text = batch_id.replace("\\", "\\\\").replace("'", "\\'")
    return f"PARTITION ({BATCH} = '{text}')"


def batches_of(spark: SparkSession, table: str) -> list[str]:
    """Names of the batches that ``table`` holds, none if it does not exist."""
    if not table_exists(spark, table):
        return []
    return [r[BATCH] for r in spark.sql(f"SHOW PARTITIONS {quote(table)}").selectExpr(
        f"url_decode(substring(partition, {len(BATCH) + 2})) AS {BATCH}"
    ).collect()]


def add_batch(df: DataFrame, table: str, batch_id: str, location: str | None = None) -> None:
    """Store ``df`` as the rows of ``batch_id``, in place of any earlier attempt at that batch."""
    spark = df.sparkSession
    root = storage_root(spark, location)
    number = len(batches_of(spark, table)) + 1
    numbered = df.withColumn(NUMBER, F.lit(number))
    path = new_version_path(root, table)
    numbered.write.mode("errorifexists").parquet(path)
    if table_exists(spark, table):
        check_own(spark, table)
    else:
        columns = column_list(numbered.withColumn(BATCH, F.lit("")).schema)
        spark.sql(
            f"CREATE TABLE {quote(table)} {columns} USING parquet "
            f"PARTITIONED BY ({BATCH}) LOCATION '{new_version_path(root, table)}'"
        )
    partition = _partition(batch_id)
    spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS {partition}")
    spark.sql(f"ALTER TABLE {quote(table)} ADD {partition} LOCATION '{path}'")


def latest_sql(spark: SparkSession, table: str, key: str) -> str:
    """SELECT statement for the rows of ``table`` that no later batch wrote again, by ``key``."""
    columns = ", ".join(f"`{c}`" for c in spark.table(table).columns if c not in (BATCH, NUMBER))
    return (
        f"SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY `{key}` "
        f"ORDER BY {NUMBER} DESC) AS _rank FROM {quote(table)}) WHERE _rank = 1"
    )
