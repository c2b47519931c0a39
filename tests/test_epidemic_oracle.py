"""Epidemic operators against expected-result SQL run by DuckDB over the same table."""

import pytest

from tallyframe.operators import epidemic_sql as ref
from tallyframe.plans import epidemic as jobs
from tests.conftest import assert_same_rows, duck_columns, duck_rows, scale_dir

CASES = {
    "standardize_report_date": (jobs.standardize_report_date, ref.STANDARDIZE_REPORT_DATE_SQL),
    "daily_death_rate": (jobs.daily_death_rate, ref.DAILY_DEATH_RATE_SQL),
    "daily_exposure_rate": (jobs.daily_exposure_rate, ref.DAILY_EXPOSURE_RATE_SQL),
    "daily_rates_all_locations": (
        jobs.daily_rates_all_locations,
        ref.DAILY_RATES_ALL_LOCATIONS_SQL,
    ),
    "peak_infection_rate": (jobs.peak_infection_rate, ref.PEAK_INFECTION_RATE_SQL),
    "peak_death_count": (jobs.peak_death_count, ref.PEAK_DEATH_COUNT_SQL),
    "continent_peak_deaths": (jobs.continent_peak_deaths, ref.CONTINENT_PEAK_DEATHS_SQL),
    "global_totals": (jobs.global_totals, ref.GLOBAL_TOTALS_SQL),
    "continent_daily_new_cases": (
        jobs.continent_daily_new_cases,
        ref.CONTINENT_DAILY_NEW_CASES_SQL,
    ),
    "seven_day_incidence": (jobs.seven_day_incidence, ref.SEVEN_DAY_INCIDENCE_SQL),
    "epidemic_aggregate_reconciliation": (
        jobs.epidemic_aggregate_reconciliation,
        ref.AGGREGATE_RECONCILIATION_SQL,
    ),
    "cumulative_vaccinations": (jobs.cumulative_vaccinations, ref.CUMULATIVE_VACCINATIONS_SQL),
    "vaccination_coverage": (jobs.vaccination_coverage, ref.VACCINATION_COVERAGE_SQL),
    "latest_vaccination_coverage": (
        jobs.latest_vaccination_coverage,
        ref.LATEST_VACCINATION_COVERAGE_SQL,
    ),
    "epidemic_daily_validation": (
        jobs.epidemic_daily_validation,
        ref.EPIDEMIC_DAILY_VALIDATION_SQL,
    ),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, scale):
    job, sql = CASES[name]
    source = scale_dir(scale)
    result = job(spark, source)
    assert result.columns == duck_columns(sql, source)
    assert_same_rows(result.collect(), duck_rows(sql, source))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_single_location_rates_on_a_present_location(spark, scale):
    source = scale_dir(scale)
    death = jobs.daily_death_rate(spark, source, "Denvelkaka", "2023-06-15")
    rows = death.collect()
    assert rows, "the location has reports after the start date"
    assert_same_rows(rows, duck_rows(ref.daily_death_rate_sql("Denvelkaka", "2023-06-15"), source), ordered=True)
    exposure = jobs.daily_exposure_rate(spark, source, "Denvelkaka", "2023-06-15")
    expected = duck_rows(ref.daily_exposure_rate_sql("Denvelkaka", "2023-06-15"), source)
    assert_same_rows(exposure.collect(), expected, ordered=True)


def test_snapshot_is_typed_and_rebuilt(spark, store):
    source = scale_dir("sf0.01")
    first = jobs.vaccination_snapshot(spark, source, name="t_snapshot", location=store)
    types = dict(first.dtypes)
    assert types["converted_date"] == "timestamp_ntz"
    assert types["population"] == "decimal(18,0)"
    assert types["vaccinated_cumulative"] == "decimal(18,0)"
    expected = duck_rows(ref.VACCINATION_SNAPSHOT_SQL, source)
    assert_same_rows(first.collect(), expected)
    again = jobs.vaccination_snapshot(spark, source, name="t_snapshot", location=store)
    assert again.count() == len(expected)


def test_view_reads_back_and_republishes(spark):
    source = scale_dir("sf0.01")
    view = jobs.vaccination_view(spark, source, name="t_vaccination_view")
    assert_same_rows(view.collect(), duck_rows(ref.VACCINATION_VIEW_SQL, source))
    jobs.vaccination_view(spark, scale_dir("odd"), name="t_vaccination_view")
    expected = duck_rows(ref.VACCINATION_VIEW_SQL, scale_dir("odd"))
    assert_same_rows(spark.table("t_vaccination_view").collect(), expected)


def test_load_matches_and_rejects_other_schema(spark, store):
    from tallyframe.sources import SchemaMismatch

    source = scale_dir("sf0.01")
    loaded = jobs.epidemic_daily_load(spark, source, table="t_daily_loaded", location=store)
    assert_same_rows(loaded.collect(), duck_rows(ref.EPIDEMIC_DAILY_LOAD_SQL, source))
    bad = f"{store}/bad"
    spark.read.parquet(f"{source}/epidemic_daily.parquet").drop("iso_code").write.parquet(
        f"{bad}/epidemic_daily.parquet"
    )
    with pytest.raises(SchemaMismatch):
        jobs.epidemic_daily_load(spark, bad, table="t_daily_loaded", location=store)
    assert spark.table("t_daily_loaded").count() == len(loaded.collect())


def test_refresh_stores_every_result(spark, store):
    source = scale_dir("sf0.01")
    counts = {
        r.table_name: r.row_count
        for r in jobs.epidemic_reporting_refresh(spark, source, location=store).collect()
    }
    assert counts["epidemic_daily_converted"] == len(duck_rows(ref.EPIDEMIC_DAILY_LOAD_SQL, source))
    assert counts["epidemic_vaccination_coverage"] == len(
        duck_rows(ref.VACCINATION_COVERAGE_SQL, source)
    )
    assert counts["percent_population_vaccinated"] == len(duck_rows(ref.VACCINATION_VIEW_SQL, source))
    assert_same_rows(
        spark.table("epidemic_peak_death_count").collect(),
        duck_rows(ref.PEAK_DEATH_COUNT_SQL, source),
    )
    assert_same_rows(
        spark.table("epidemic_global_totals").collect(), duck_rows(ref.GLOBAL_TOTALS_SQL, source)
    )
