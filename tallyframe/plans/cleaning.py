"""Property-sale cleaning jobs over the raw ``housing_sales`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import cleaning as ops
from tallyframe.operators import quality
from tallyframe.plans.common import load
from tallyframe.sources import replace_table


def _housing(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "housing_sales")


def standardize_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with a date-only copy of its sale date."""
    return ops.standardize_date(_housing(spark, source_dir))


def missing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per sale without a property address."""
    return ops.missing_values(_housing(spark, source_dir))


def fill_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each address-less sale paired with every other sale of its parcel."""
    return ops.fill_candidates(_housing(spark, source_dir))


def fill_from_peers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale, missing addresses filled from the parcel's lowest-id sale with one."""
    return ops.fill_from_peers(_housing(spark, source_dir))


def split_at_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with its address split at the first comma."""
    return ops.split_at_first(_housing(spark, source_dir))


def split_from_right(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with its owner address split into street, city and state."""
    return ops.split_from_right(_housing(spark, source_dir))


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each sold-as-vacant value, rarest first."""
    return ops.value_counts(_housing(spark, source_dir))


def recode_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with Y and N spelled out as Yes and No."""
    return ops.recode_values(_housing(spark, source_dir))


def find_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales repeating an earlier one on address, price, date and reference."""
    return ops.find_duplicates(_housing(spark, source_dir))


def remove_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lowest-id sale of each group of repeated sales."""
    return ops.remove_duplicates(_housing(spark, source_dir))


def drop_unused_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale without the raw sale date."""
    return ops.drop_unused_columns(_housing(spark, source_dir))


def housing_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of NULLs in each column of the raw sales."""
    return quality.null_profile(_housing(spark, source_dir))


def owner_state_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of sales per owner state."""
    return ops.owner_state_counts(_housing(spark, source_dir))


def parcel_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned sale with its parcel's previous sale: price change and days between."""
    return ops.parcel_price_changes(_housing(spark, source_dir))


def vacancy_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales and their value per (city, sold-as-vacant flag)."""
    return ops.vacancy_by_city(ops.clean_housing(_housing(spark, source_dir)))


def housing_clean(
    spark: SparkSession,
    source_dir: str,
    table: str = "housing_clean",
    location: str | None = None,
) -> DataFrame:
    """Clean the raw sales and store them as table ``table``, replacing any earlier run.

    The result is written to a new folder under ``location`` (default: the
    session's shared checkpoint folder), never over the source, and the
    table is swapped to it in one catalog step.
    """
    cleaned = ops.clean_housing(_housing(spark, source_dir), dedupe=True)
    return replace_table(cleaned, table, location)


def housing_clean_as_written(
    spark: SparkSession,
    source_dir: str,
    table: str = "housing_clean_as_written",
    location: str | None = None,
) -> DataFrame:
    """Every cleaning step except duplicate removal, stored as ``table``."""
    cleaned = ops.clean_housing(_housing(spark, source_dir), dedupe=False)
    return replace_table(cleaned, table, location)


def housing_sales_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of sales the cleaning treats specially, one row per rule."""
    return quality.housing_sales_validation(_housing(spark, source_dir))
