"""Cleaning operators against expected-result SQL run by DuckDB over the same table."""

import pytest

from tallyframe.operators import cleaning_sql as ref
from tallyframe.plans import cleaning as jobs
from tests.conftest import assert_same_rows, duck_columns, duck_rows, scale_dir

CASES = {
    "standardize_date": (jobs.standardize_date, ref.STANDARDIZE_DATE_SQL, False),
    "missing_values": (jobs.missing_values, ref.MISSING_VALUES_SQL, False),
    "fill_candidates": (jobs.fill_candidates, ref.FILL_CANDIDATES_SQL, False),
    "fill_from_peers": (jobs.fill_from_peers, ref.FILL_FROM_PEERS_SQL, False),
    "split_at_first": (jobs.split_at_first, ref.SPLIT_AT_FIRST_SQL, False),
    "split_from_right": (jobs.split_from_right, ref.SPLIT_FROM_RIGHT_SQL, False),
    "value_counts": (jobs.value_counts, ref.VALUE_COUNTS_SQL, False),
    "recode_values": (jobs.recode_values, ref.RECODE_VALUES_SQL, False),
    "find_duplicates": (jobs.find_duplicates, ref.FIND_DUPLICATES_SQL, False),
    "remove_duplicates": (jobs.remove_duplicates, ref.REMOVE_DUPLICATES_SQL, False),
    "drop_unused_columns": (jobs.drop_unused_columns, ref.DROP_UNUSED_COLUMNS_SQL, False),
    "housing_null_profile": (jobs.housing_null_profile, ref.HOUSING_NULL_PROFILE_SQL, False),
    "owner_state_counts": (jobs.owner_state_counts, ref.OWNER_STATE_COUNTS_SQL, False),
    "vacancy_by_city": (jobs.vacancy_by_city, ref.VACANCY_BY_CITY_SQL, False),
    "parcel_price_changes": (jobs.parcel_price_changes, ref.PARCEL_PRICE_CHANGES_SQL, False),
    "housing_sales_validation": (
        jobs.housing_sales_validation,
        ref.HOUSING_SALES_VALIDATION_SQL,
        False,
    ),
}

STORED = {
    "housing_clean": (jobs.housing_clean, ref.HOUSING_CLEAN_SQL),
    "housing_clean_as_written": (jobs.housing_clean_as_written, ref.HOUSING_CLEAN_AS_WRITTEN_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, scale):
    job, sql, ordered = CASES[name]
    source = scale_dir(scale)
    result = job(spark, source)
    assert result.columns == duck_columns(sql, source)
    assert_same_rows(result.collect(), duck_rows(sql, source), ordered=ordered)


@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_cleaning_matches_and_reruns(spark, store, name):
    job, sql = STORED[name]
    source = scale_dir("sf0.01")
    table = f"t_{name}"
    first = job(spark, source, table=table, location=store)
    assert first.columns == duck_columns(sql, source)
    expected = duck_rows(sql, source)
    assert_same_rows(first.collect(), expected)
    again = job(spark, source, table=table, location=store)
    assert_same_rows(again.collect(), expected)
    assert spark.table(table).count() == len(expected)
