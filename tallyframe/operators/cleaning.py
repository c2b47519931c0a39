"""Record cleaning: standardize dates, fill gaps from peer rows, split
addresses, recode flags and remove duplicates.

Column names are arguments with the property-sales names as defaults, so
the steps apply to any table; all other columns pass through unchanged.
Each step returns a new DataFrame: the source is never modified.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import part_from_right, ratio_percent, split_at_first as _split_first

# Columns whose equality marks two sales as the same recorded sale.
DUPLICATE_KEYS = ["property_address", "sale_price", "sale_date", "legal_reference"]

# Spelled-out values of the sold-as-vacant flag.
VACANT_RECODING = {"Y": "Yes", "N": "No"}


def standardize_date(
    df: DataFrame,
    src: str = "sale_date",
    out: str = "sale_date_converted",
    fmt: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Append ``out``, the calendar date of ``src`` with any time of day dropped.

    Timestamps and dates convert directly. Text is parsed with ``fmt`` when
    given (ISO otherwise); empty text becomes NULL. With ``strict`` unreadable
    text fails the job, otherwise it becomes NULL.
    """
    source = F.col(src)
    dtype = df.schema[src].dataType.typeName()
    if dtype in ("string", "varchar", "char"):
        text = F.nullif(F.trim(source), F.lit(""))
        parsed = F.try_to_date(text, fmt) if fmt else text.try_cast("date")
        if strict:
            failure = F.raise_error(F.concat(F.lit(f"unreadable date in {src}: '"), source, F.lit("'")))
            converted = F.when(text.isNotNull() & parsed.isNull(), failure.cast("date")).otherwise(
                parsed
            )
        else:
            converted = parsed
    else:
        converted = F.to_date(source)
    return df.withColumn(out, converted)


def missing_values(df: DataFrame, col: str = "property_address") -> DataFrame:
    """One row per record whose ``col`` is NULL (empty text is not missing)."""
    return df.filter(F.col(col).isNull()).select(col)


def fill_candidates(
    df: DataFrame, key: str = "parcel_id", id_col: str = "unique_id", col: str = "property_address"
) -> DataFrame:
    """Pair each record lacking ``col`` with every other record of its ``key``.

    A diagnostic preview of the fill: the output holds one row per such pair,
    so it grows with the square of a group's size by definition. Donor
    columns carry a ``donor_`` prefix. It is an equi-join on ``key`` (a NULL
    key matches nothing) with the id inequality as a residual condition;
    adaptive execution splits a hot key's partition.
    """
    needy = df.filter(F.col(col).isNull() & F.col(key).isNotNull()).select(
        F.col(id_col), F.col(key), F.col(col)
    )
    donors = df.filter(F.col(key).isNotNull()).select(
        F.col(id_col).alias(f"donor_{id_col}"),
        F.col(key).alias(f"donor_{key}"),
        F.col(col).alias(f"donor_{col}"),
    )
    pairs = needy.join(
        donors,
        (F.col(key) == F.col(f"donor_{key}")) & (F.col(id_col) != F.col(f"donor_{id_col}")),
        "inner",
    )
    return pairs.select(
        id_col,
        f"donor_{id_col}",
        key,
        f"donor_{key}",
        col,
        f"donor_{col}",
        F.coalesce(F.col(col), F.col(f"donor_{col}")).alias("populated_address"),
    )


def peer_donors(
    df: DataFrame, key: str = "parcel_id", id_col: str = "unique_id", col: str = "property_address"
) -> DataFrame:
    """One row per ``key``: the non-NULL ``col`` of its lowest-``id_col`` record.

    NULL values are filtered out first (``min_by`` alone could return one),
    and the aggregate combines map-side, so a hot key costs one row per task.
    """
    return (
        df.filter(F.col(col).isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.col(col), F.col(id_col)).alias("_donor_value"))
    )


def fill_from_peers(
    df: DataFrame,
    key: str = "parcel_id",
    id_col: str = "unique_id",
    col: str = "property_address",
    donors: DataFrame | None = None,
) -> DataFrame:
    """Fill a NULL ``col`` from the lowest-id record of the same ``key`` that has one.

    Only the records that need a value meet the donors, so the join shuffles
    the gaps and one row per key rather than the whole table. Non-NULL values
    never change, the row count is kept, and applying it twice equals applying
    it once. ``donors`` may be supplied (see :func:`peer_donors`) to fill from
    a wider set of records than ``df``.
    """
    columns = df.columns
    donors = donors if donors is not None else peer_donors(df, key, id_col, col)
    complete = df.filter(F.col(col).isNotNull())
    gaps = df.filter(F.col(col).isNull())
    filled = gaps.join(donors, key, "left").withColumn(
        col, F.coalesce(F.col(col), F.col("_donor_value"))
    )
    return complete.unionByName(filled.select(*columns))


def split_at_first(
    df: DataFrame,
    col: str = "property_address",
    outs: Sequence[str] = ("property_split_address", "property_split_city"),
    sep: str = ",",
    trim: bool = False,
) -> DataFrame:
    """Append the text before and after the first ``sep`` of ``col``.

    Without a separator the first part is NULL and the second the whole
    text; spaces and later separators stay in the second part unless
    ``trim``. A NULL input gives two NULLs.
    """
    head, tail = _split_first(F.col(col), sep)
    if trim:
        head, tail = F.trim(head), F.trim(tail)
    return df.withColumns({outs[0]: head, outs[1]: tail})


def split_from_right(
    df: DataFrame,
    col: str = "owner_address",
    outs: Sequence[str] = ("owner_split_address", "owner_split_city", "owner_split_state"),
    separators: str = "[.,]",
    max_parts: int = 4,
    trim: bool = False,
) -> DataFrame:
    """Append parts of ``col`` counted from the right, as PARSENAME reads them.

    Commas and periods both separate parts. ``outs`` name the third, second
    and last part from the right; a missing or empty part is NULL, and more
    than ``max_parts`` parts make all of them NULL.
    """
    parts = F.split(F.col(col), separators, -1)
    values = {}
    for n, out in zip((3, 2, 1), outs):
        value = part_from_right(parts, n, max_parts)
        values[out] = F.trim(value) if trim else value
    return df.withColumns(values)


def value_counts(df: DataFrame, col: str = "sold_as_vacant") -> DataFrame:
    """Frequency of each distinct value of ``col``, rarest first.

    Values compare exactly; NULL forms one group whose count is 0, since
    only non-NULL values are counted.
    """
    return (
        df.groupBy(col)
        .agg(F.count(col).alias("value_count"))
        .orderBy("value_count", F.col(col).asc_nulls_first())
    )


def recode_values(
    df: DataFrame, col: str = "sold_as_vacant", mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Replace exact matches of ``mapping`` keys in ``col``; other values stay."""
    mapping = VACANT_RECODING if mapping is None else mapping
    expr: Column | None = None
    for old, new in mapping.items():
        cond = F.col(col) == F.lit(old)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return df if expr is None else df.withColumn(col, expr.otherwise(F.col(col)))


# Width, in ids, of the slices a duplicate group is numbered in.
SLICE_WIDTH = 1 << 20


def find_duplicates(
    df: DataFrame,
    keys: Sequence[str] = DUPLICATE_KEYS,
    order_by: str = "unique_id",
    slice_width: int = SLICE_WIDTH,
) -> DataFrame:
    """Records that repeat an earlier one on ``keys``, with their number ``row_num``.

    Records are numbered by ``order_by`` within each group of equal keys
    (NULL equal to NULL); the ones numbered above 1 are returned. Keys are
    counted first, so that whole records are dealt out once, to meet the keys
    that occur several times, and only those records are numbered.

    A group is numbered in slices of ``slice_width`` consecutive ``order_by``
    values, so no task ever numbers more than one slice of a group, however
    large the group: each record gets its rank within its (group, slice),
    plus the number of the group's records in earlier slices. Those counts
    come from one row per (group, slice). ``order_by`` must be a whole
    number, unique per record.
    """
    # Integral division keeps slices exact for any id; NULL ids, which a
    # window numbers first, get the lowest slice.
    part = F.coalesce(
        F.call_function("div", F.col(order_by), F.lit(slice_width)),
        F.lit(-(2**63)).cast("bigint"),
    )
    by_slice = Window.partitionBy(*keys, "_slice")
    repeated = (
        df.groupBy(*[F.col(k).alias(f"_r_{k}") for k in keys])
        .agg(F.count("*").alias("_times"))
        .filter(F.col("_times") > 1)
    )
    same = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    local = (
        df.join(repeated, same, "left_semi")
        .withColumn("_slice", part)
        .withColumn("_local", F.row_number().over(by_slice.orderBy(F.col(order_by))))
        .withColumn("_n", F.count("*").over(by_slice))
    )
    renamed = [f"_k_{k}" for k in keys]
    earlier = (
        Window.partitionBy(*renamed)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        local.filter(F.col("_local") == 1)
        .select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], "_slice", "_n")
        .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .select(*renamed, F.col("_slice").alias("_k_slice"), "_offset")
    )
    cond = [local[k].eqNullSafe(offsets[f"_k_{k}"]) for k in keys]
    cond.append(local["_slice"] == offsets["_k_slice"])
    numbered = local.join(offsets, cond, "inner").withColumn(
        "row_num", (F.col("_local") + F.col("_offset")).cast("int")
    )
    return numbered.filter(F.col("row_num") > 1).select(*df.columns, "row_num")


def remove_duplicates(
    df: DataFrame, keys: Sequence[str] = DUPLICATE_KEYS, order_by: str = "unique_id"
) -> DataFrame:
    """Keep the record with the lowest ``order_by`` of each group of equal ``keys``.

    Written as ``row_number() = 1``, which Catalyst plans with a partial
    group limit before the shuffle: every task keeps only its lowest record
    per key, so a group holding a large share of the rows costs one record
    per task on the wire. NULL keys group together. Applying it twice equals
    applying it once.
    """
    window = Window.partitionBy(*keys).orderBy(F.col(order_by))
    return (
        df.withColumn("_keep_rank", F.row_number().over(window))
        .filter(F.col("_keep_rank") == 1)
        .drop("_keep_rank")
    )


def drop_unused_columns(df: DataFrame, cols: Sequence[str] = ("sale_date",)) -> DataFrame:
    """Remove ``cols`` once their converted copies exist."""
    return df.drop(*cols)


def clean_housing(df: DataFrame, dedupe: bool = True, donors: DataFrame | None = None) -> DataFrame:
    """All cleaning steps, in their order.

    Date copy, address fill, both address splits, flag recoding, then (with
    ``dedupe``) removal of repeated sales keyed on the filled address and the
    raw sale date, and finally the raw date is dropped. The fill comes first
    because the split and the duplicate key both read the address.
    """
    out = standardize_date(df)
    out = fill_from_peers(out, donors=donors)
    out = split_at_first(out)
    out = split_from_right(out)
    out = recode_values(out)
    if dedupe:
        out = remove_duplicates(out)
    return drop_unused_columns(out)


def parcel_price_changes(df: DataFrame) -> DataFrame:
    """Each cleaned sale compared with the sale of its parcel just before it.

    Addresses are filled and repeated sales removed as in
    :func:`clean_housing`. Sales are ordered by date, then id, and compared
    within a parcel and month; the first of a month meets the last one of an
    earlier month, found over one row per parcel and month. So a parcel that
    holds a large share of all sales is spread over as many tasks as it has
    months.
    """
    needed = df.select("unique_id", "parcel_id", *DUPLICATE_KEYS)
    sale = F.struct("sale_date", "unique_id", "sale_price")
    sales = remove_duplicates(fill_from_peers(needed)).select(
        "parcel_id", F.trunc("sale_date", "month").alias("_month"), sale.alias("_sale")
    )
    latest = Window.partitionBy("_parcel").orderBy("_of")
    months = (
        sales.groupBy(F.col("parcel_id").alias("_parcel"), F.col("_month").alias("_of"))
        .agg(F.max("_sale").alias("_last"))
        .select("_parcel", "_of", F.lag("_last").over(latest).alias("_earlier"))
    )
    within = Window.partitionBy("parcel_id", "_month").orderBy("_sale")
    same = F.col("parcel_id").eqNullSafe(F.col("_parcel")) & F.col("_month").eqNullSafe(F.col("_of"))
    price, before = F.col("_sale.sale_price"), F.col("_previous.sale_price")
    day, day_before = F.to_date("_sale.sale_date"), F.to_date("_previous.sale_date")
    return (
        sales.withColumn("_before", F.lag("_sale").over(within))
        .join(months, same)
        .withColumn("_previous", F.coalesce("_before", "_earlier"))
        .filter(F.col("_previous").isNotNull())
        .select(
            F.col("_sale.unique_id").alias("unique_id"),
            "parcel_id",
            day.alias("sale_date_converted"),
            price.alias("sale_price"),
            F.col("_previous.unique_id").alias("previous_unique_id"),
            day_before.alias("previous_sale_date"),
            before.alias("previous_sale_price"),
            F.datediff(day, day_before).alias("days_between"),
            (price - before).alias("price_change"),
            ratio_percent(price - before, before).alias("price_change_percentage"),
        )
    )


def vacancy_by_city(cleaned: DataFrame) -> DataFrame:
    """Number and value of cleaned sales per (split city, sold-as-vacant flag)."""
    return cleaned.groupBy("property_split_city", "sold_as_vacant").agg(
        F.count("*").alias("sales"), F.sum("sale_price").alias("total_price")
    )


def owner_state_counts(df: DataFrame) -> DataFrame:
    """Number of sales per owner state parsed from the owner address."""
    return (
        split_from_right(df)
        .groupBy("owner_split_state")
        .agg(F.count("*").alias("sales"))
    )
