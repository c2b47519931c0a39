"""Data-quality profiles: counts of rows that analyses must treat specially.

Each rule count is a full-table aggregate; rules that need no join share one
scan, and the result always has one row per rule, even when a count is 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import blank_to_null
from tallyframe.operators import cleaning
from tallyframe.operators.rows import equal_rows_together


def _rule_rows(counts: DataFrame, rules: list[str]) -> DataFrame:
    """Turn a one-row frame with one column per rule into (rule, violations) rows."""
    pairs = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in rules)
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, violations)")


def _all_rules(counts: dict[str, DataFrame]) -> DataFrame:
    """The rows of several one-row counts, each named by its rule."""
    return reduce(DataFrame.unionByName, (_rule_rows(c, [rule]) for rule, c in counts.items()))


def surplus_copies(df: DataFrame, name: str) -> DataFrame:
    """One row, one column ``name``: copies beyond the first of rows equal in every column.

    Grouping treats NULL as equal to NULL; a row present three times counts 2.
    """
    return (
        equal_rows_together(df)
        .groupBy(*df.columns)
        .count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias(name))
    )


def _count_if(cond: Column, name: str) -> Column:
    return F.count_if(cond).alias(name)


def rows_without_match(df: DataFrame, known: DataFrame, key: str, name: str) -> DataFrame:
    """One row, one column ``name``: rows of ``df`` whose ``key`` is NULL or not in ``known``.

    Rows are counted per key before the keys are matched.
    """
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .join(known.select(key), key, "left_anti")
        .agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias(name))
    )


def fact_sales_validation(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count sales lines that are undated, repeated, or name an unknown product or customer.

    Lines are counted per key before keys are matched with the dimensions;
    the repeat count groups by every column. A line may count under several
    rules.
    """
    counts = {
        "order_date_missing": sales.agg(
            _count_if(F.col("order_date").isNull(), "order_date_missing")
        ),
        "unknown_product": rows_without_match(sales, products, "product_key", "unknown_product"),
        "unknown_customer": rows_without_match(
            sales, customers, "customer_key", "unknown_customer"
        ),
        "repeated_line": surplus_copies(sales, "repeated_line"),
    }
    return _all_rules(counts)


def epidemic_daily_validation(daily: DataFrame) -> DataFrame:
    """Count aggregate rows, surplus repeated rows and unreadable vaccination text."""
    text = F.col("new_vaccinations")
    bad_text = text.isNotNull() & (
        blank_to_null(text).isNull() | ~F.trim(text).rlike(r"^[0-9]+\z")
    )
    counts = daily.agg(
        _count_if(F.col("continent").isNull(), "aggregate_row"),
        _count_if(bad_text, "bad_vaccination_text"),
    )
    singles = _rule_rows(counts, ["aggregate_row", "bad_vaccination_text"])
    repeats = _rule_rows(surplus_copies(daily, "repeated_row"), ["repeated_row"])
    return singles.unionByName(repeats)


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: its name and its number of NULL values.

    All counts come from one scan; empty text is not NULL.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return _rule_rows(counts, list(df.columns)).withColumnsRenamed(
        {"rule": "column_name", "violations": "null_count"}
    )


def housing_sales_validation(housing: DataFrame) -> DataFrame:
    """Count the property sales the cleaning must treat specially, one row per rule.

    ``address_missing``: NULL property address. ``address_unfillable``: NULL
    address and no other sale of the parcel has one (or no parcel).
    ``address_without_comma``: an address the first-comma split cannot
    divide. ``owner_address_over_four_parts``: an owner address with more
    than four comma- or period-separated parts, which the right-hand split
    leaves empty. ``repeated_sale``: sales that repeat an earlier one with the
    same address, price, sale date and legal reference.
    """
    address = F.col("property_address")
    parts = F.size(F.split(F.col("owner_address"), "[.,]", -1))
    counts = housing.agg(
        _count_if(address.isNull(), "address_missing"),
        _count_if(address.isNotNull() & (F.instr(address, ",") == 0), "address_without_comma"),
        _count_if(
            F.col("owner_address").isNotNull() & (parts > 4), "owner_address_over_four_parts"
        ),
    )
    singles = _rule_rows(
        counts, ["address_missing", "address_without_comma", "owner_address_over_four_parts"]
    )
    donors = housing.filter(address.isNotNull())
    others = {
        "address_unfillable": rows_without_match(
            housing.filter(address.isNull()), donors, "parcel_id", "address_unfillable"
        ),
        "repeated_sale": surplus_copies(housing.select(*cleaning.DUPLICATE_KEYS), "repeated_sale"),
    }
    return singles.unionByName(_all_rules(others))


def attendance_validation(
    intraday: DataFrame, log: DataFrame, settings: DataFrame, threshold: float = 0.0001
) -> DataFrame:
    """Count attendance rows the absence reports handle specially, one row per rule.

    ``rate_missing``: shifts with a NULL absence rate (never reported).
    ``rate_at_threshold``: shifts exactly at the threshold (not above it).
    ``zero_scheduled``: shifts with no scheduled minutes.
    ``team_without_settings``: shifts of teams that have no report settings,
    so no message carries them. ``status_with_spaces``: log entries whose
    status reads absent only after trimming spaces (the queue skips them).
    ``validation_only_spaces``: log entries whose validation is spaces only
    (not blank, so not queued).
    """
    rate = F.col("absence_rate")
    shift_counts = intraday.agg(
        _count_if(rate.isNull(), "rate_missing"),
        _count_if(rate == F.lit(threshold), "rate_at_threshold"),
        _count_if(F.col("scheduled_minutes") == 0, "zero_scheduled"),
    )
    unconfigured = rows_without_match(intraday, settings, "team_id", "team_without_settings")
    status, validation = F.col("status"), F.col("validation")
    log_counts = log.agg(
        _count_if(
            (F.lower(F.trim(status)) == "absent") & (F.lower(status) != "absent"),
            "status_with_spaces",
        ),
        _count_if(
            (F.length(validation) > 0) & (F.trim(validation) == ""), "validation_only_spaces"
        ),
    )
    shift_rules = ["rate_missing", "rate_at_threshold", "zero_scheduled"]
    log_rules = ["status_with_spaces", "validation_only_spaces"]
    singles = _rule_rows(shift_counts, shift_rules).unionByName(_rule_rows(log_counts, log_rules))
    return singles.unionByName(_rule_rows(unconfigured, ["team_without_settings"]))
