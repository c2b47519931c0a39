"""Batch merges into stored tables without a transactional table format.

A merged table is a catalog table whose location is ``<version>/data``. Its
sibling ``<version>/manifest`` lists the batches the version includes and
the immutable state folders each batch wrote. A merge writes its state and
a complete new version, then repoints the table in one catalog step; that
step is the commit. A batch already in the manifest is skipped, so merging
it again changes nothing, and a merge interrupted before the commit leaves
the table as it was, to be resumed with the same batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.sources import storage_root
from tallyframe.sources.tables import attach_table, new_version_path, table_location

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType(), False),
        T.StructField("state_path", T.StringType(), False),
    ]
)


def version_root(spark: SparkSession, table: str) -> str | None:
    """Folder of the table's current version (parent of its data folder)."""
    location = table_location(spark, table)
    if location is None or not location.rstrip("/").endswith("/data"):
        return None
    return location.rstrip("/")[: -len("/data")]


def manifest(spark: SparkSession, table: str) -> DataFrame:
    """Batches merged into the table's current version (empty for a new table)."""
    root = version_root(spark, table)
    if root is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/manifest")


def is_merged(spark: SparkSession, table: str, batch_id: str) -> bool:
    """Whether ``batch_id`` is already part of the table's current version."""
    return not manifest(spark, table).filter(F.col("batch_id") == F.lit(batch_id)).isEmpty()


def new_state_path(spark: SparkSession, table: str, batch_id: str, location: str | None) -> str:
    """A fresh, never reused folder for one attempt at merging ``batch_id``."""
    root = storage_root(spark, location)
    return f"{root}/state/{table}/batch-{batch_id}-{uuid.uuid4().hex[:12]}"


def new_version(spark: SparkSession, table: str, location: str | None) -> str:
    """A fresh folder for the table's next version."""
    return new_version_path(storage_root(spark, location), table)


def commit_version(
    spark: SparkSession,
    table: str,
    data: DataFrame,
    batches: DataFrame,
    location: str | None,
    extra: dict[str, DataFrame] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Write ``data``, any ``extra`` state and the manifest ``batches`` as a new
    version (in ``root`` when the caller already wrote state there), then swap
    the table to it."""
    root = root or new_version(spark, table, location)
    for name, df in (extra or {}).items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
    data.write.mode("errorifexists").parquet(f"{root}/data")
    batches.coalesce(1).write.mode("errorifexists").parquet(f"{root}/manifest")
    attach_table(spark, table, f"{root}/data")
    return spark.table(table)


def version_part(spark: SparkSession, table: str, name: str) -> DataFrame | None:
    """State folder ``name`` of the table's current version, or None for a new table."""
    root = version_root(spark, table)
    return None if root is None else spark.read.parquet(f"{root}/{name}")


def add_batch(spark: SparkSession, table: str, batch_id: str, state_path: str) -> DataFrame:
    """The current manifest plus one batch."""
    new = spark.createDataFrame([(batch_id, state_path)], MANIFEST_SCHEMA)
    return manifest(spark, table).unionByName(new)


COMPACTED = "batch-compacted-"


def is_compacted(state_path: str) -> bool:
    """Whether a state folder was written by :func:`compact_state`."""
    return state_path.rstrip("/").rsplit("/", 1)[-1].startswith(COMPACTED)


def union_state(
    spark: SparkSession, paths: list[str], schema: T.StructType | str | None = None
) -> DataFrame:
    """Union the state folders ``paths``; compacted ones are read on their own,
    since they may be partitioned while per-batch folders are not. A declared
    ``schema`` also reads folders of batches that produced no state rows."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    plain = [p for p in paths if not is_compacted(p.rsplit("/", 1)[0])]
    parts = [reader.parquet(p) for p in paths if is_compacted(p.rsplit("/", 1)[0])]
    if plain:
        parts.append(reader.parquet(*plain))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Number of state folders a manifest may reference before they are compacted.
COMPACT_AFTER = 16


def compact_state(
    spark: SparkSession,
    table: str,
    ledger: DataFrame,
    location: str | None,
    reducers: dict[str, Callable[[DataFrame], DataFrame]],
    every: int | None = None,
    partition_by: dict[str, list[str]] | None = None,
    schemas: dict[str, T.StructType | str] | None = None,
) -> DataFrame:
    """Fold the ledger's state folders into one once there are ``every`` of them
    (default :data:`COMPACT_AFTER`).

    Each ``reducers[kind]`` turns the union of all folders' ``kind`` state
    into an equivalent smaller one (sums of sums, distinct pairs, winners of
    winners). The compacted folder is new; the returned ledger points every
    batch at it and takes effect with the next commit, so reads stay bounded
    by one compacted folder plus the recent batches. ``partition_by`` names
    partition columns per kind, so that readers of the compacted state can
    prune it.
    """
    paths = sorted({r.state_path for r in ledger.select("state_path").collect()})
    if len(paths) < (every or COMPACT_AFTER):
        return ledger
    target = new_state_path(spark, table, "compacted", location)
    for kind, reduce in reducers.items():
        merged = union_state(spark, [f"{p}/{kind}" for p in paths], (schemas or {}).get(kind))
        writer = reduce(merged).write.mode("errorifexists")
        columns = (partition_by or {}).get(kind)
        if columns:
            writer = writer.partitionBy(*columns)
        writer.parquet(f"{target}/{kind}")
    return ledger.select("batch_id", F.lit(target).alias("state_path"))
