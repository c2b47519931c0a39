"""Merging newly recorded property sales into the stored cleaned table.

After each batch the table equals the full cleaning applied to every row
received so far. A new sale can give an earlier row of its parcel a different
filled address, and duplicate groups span parcels, so what is stored are the
prepared rows: cleaned but not yet de-duplicated, with their raw address and
raw sale date. Repeated sales are left out on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import cleaning as ops
from tallyframe.plans import changes
from tallyframe.sources import publish_view

_RAW_ADDRESS = "_raw_address"


def prepare(raw: DataFrame, donors: DataFrame | None = None) -> DataFrame:
    """Every cleaning step except de-duplication and the date drop, keeping the raw address.

    ``donors`` may be supplied to fill addresses from more sales than ``raw``.
    """
    out = raw.withColumn(_RAW_ADDRESS, F.col("property_address"))
    out = ops.standardize_date(out)
    out = ops.fill_from_peers(out, donors=donors)
    out = ops.split_at_first(out)
    out = ops.split_from_right(out)
    return ops.recode_values(out)


def _raw_of(prepared: DataFrame, raw_columns: list[str]) -> DataFrame:
    return prepared.withColumn("property_address", F.col(_RAW_ADDRESS)).select(*raw_columns)


def _kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept, so that Spark knows its size and need not shuffle for it if small."""
    df = df.persist()
    df.count()
    return df


def _changed_rows(stored: DataFrame, batch: DataFrame, keep: list[DataFrame]) -> DataFrame:
    """Prepared rows that ``batch`` adds to ``stored`` or changes there.

    A batch can change the stored sales it names again and, in its parcels,
    those whose address was missing. Only these are read as whole rows; the
    other sales of a parcel matter for their address alone. What is kept
    meanwhile is added to ``keep``.
    """
    ids = stored.select("unique_id", changes.NUMBER).unionByName(
        batch.select("unique_id"), allowMissingColumns=True
    )
    versions = ids.groupBy("unique_id").agg(
        F.max(changes.NUMBER).alias("_newest"),
        F.count(changes.NUMBER).alias("_versions"),
        F.count_if(F.col(changes.NUMBER).isNull()).alias("_incoming"),
    )
    several = versions.filter("_versions > 1 OR (_versions = 1 AND _incoming > 0)").persist()
    rewritten = _kept(several.filter("_versions > 1").select("unique_id", "_newest"))
    again = _kept(several.filter("_incoming > 0").select("unique_id"))
    outdated = (stored["unique_id"] == rewritten["unique_id"]) & (
        stored[changes.NUMBER] < rewritten["_newest"]
    )
    current = stored.join(rewritten, outdated, "left_anti")
    named = _kept(current.join(again, "unique_id", "left_semi"))
    others = current.join(again, "unique_id", "left_anti")
    parcels = batch.select("parcel_id").unionByName(named.select("parcel_id")).distinct()
    gaps = _kept(
        others.filter(F.col(_RAW_ADDRESS).isNull()).join(parcels, "parcel_id", "left_semi")
    )
    keep += [several, rewritten, again, named, gaps]

    addresses = others.select("unique_id", "parcel_id", F.col(_RAW_ADDRESS).alias("property_address"))
    donors = ops.peer_donors(
        addresses.unionByName(batch.select("unique_id", "parcel_id", "property_address"))
    )
    # A stored sale that the batch does not name can only get another address.
    address = F.col("property_address")
    revisited = gaps.withColumns({"_revisited": F.lit(True), "_address_before": address})
    incoming = batch.withColumns({"_revisited": F.lit(False), "_address_before": address})
    prepared = prepare(_raw_of(revisited, incoming.columns).unionByName(incoming), donors)
    same_address = F.col("_revisited") & address.eqNullSafe(F.col("_address_before"))
    changed = prepared.filter(~same_address).drop("_revisited", "_address_before")
    before = named.select(*(F.col(c).alias(f"_old_{c}") for c in changed.columns))
    same = [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in changed.columns]
    return changed.join(before, same, "left_anti")


def merge_housing_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: str,
    table: str = "housing_clean_merged",
    location: str | None = None,
) -> DataFrame:
    """Merge one batch of raw sales into stored table ``table``, upserting by unique_id.

    Of the parcels it touches, the sales that it may change are prepared again, and
    only those that come out different are added to ``<table>_prepared``. ``table`` is a
    view that takes each sale's latest row and leaves out repeated sales. A
    batch already merged is skipped, and an interrupted one simply merged again.
    """
    store = f"{table}_prepared"
    merged = changes.batches_of(spark, store)
    if batch_id in merged:
        return spark.table(table)
    batch = batch.select("*").persist()  # read once; a caller's own cached batch stays cached
    keep = [batch]
    fresh = _changed_rows(spark.table(store), batch, keep) if merged else prepare(batch)
    changes.add_batch(fresh, store, batch_id, location)
    for df in keep:
        df.unpersist()
    columns = ", ".join(f"`{c}`" for c in fresh.columns if c not in (_RAW_ADDRESS, "sale_date"))
    return publish_view(
        spark,
        table,
        f"SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY "
        f"{', '.join(ops.DUPLICATE_KEYS)} ORDER BY unique_id) AS _copy "
        f"FROM ({changes.latest_sql(spark, store, 'unique_id')})) WHERE _copy = 1",
    )
