"""Epidemic jobs over the raw ``epidemic_daily`` table: analyses, the stored
daily table, the typed vaccination snapshot and the published view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import epidemic as ops
from tallyframe.operators import quality
from tallyframe.operators.epidemic_sql import running_vaccinations_view_sql
from tallyframe.plans.common import load, table_path
from tallyframe.sources import publish_view, read_table, replace_table


def _daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "epidemic_daily")


def standardize_report_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every daily report with a date-only copy of its timestamp."""
    return ops.standardize_report_date(_daily(spark, source_dir))


def daily_death_rate(
    spark: SparkSession,
    source_dir: str,
    location: str = ops.DEATH_RATE_LOCATION,
    since: str = ops.RATE_SINCE,
) -> DataFrame:
    """Deaths per case as a percent label, by day, for one location from ``since``."""
    return ops.daily_death_rate(_daily(spark, source_dir), location, since)


def daily_exposure_rate(
    spark: SparkSession,
    source_dir: str,
    location: str = ops.EXPOSURE_RATE_LOCATION,
    since: str = ops.RATE_SINCE,
) -> DataFrame:
    """Cases per head as a percent label, by day, for one location from ``since``."""
    return ops.daily_exposure_rate(_daily(spark, source_dir), location, since)


def daily_rates_all_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both daily percent labels for every located report."""
    return ops.daily_rates_all_locations(_daily(spark, source_dir))


def peak_infection_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak case total per location and its percent of population."""
    return ops.peak_infection_rate(_daily(spark, source_dir))


def peak_death_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak death total per location and its percent of population."""
    return ops.peak_death_count(_daily(spark, source_dir))


def continent_peak_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest single-location death total per continent."""
    return ops.continent_peak_deaths(_daily(spark, source_dir))


def global_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: new cases and deaths of all locations and deaths per case."""
    return ops.global_totals(_daily(spark, source_dir))


def continent_daily_new_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """New cases, deaths and reporting locations per (continent, day)."""
    return ops.continent_daily_new_cases(_daily(spark, source_dir))


def seven_day_incidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases and deaths of the last seven days per location and day, and cases per 100,000 people."""
    return ops.seven_day_incidence(_daily(spark, source_dir))


def epidemic_aggregate_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported continent and world totals against the sums of their locations."""
    return ops.aggregate_reconciliation(_daily(spark, source_dir))


def cumulative_vaccinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running vaccination total per location by report date."""
    return ops.cumulative_vaccinations(_daily(spark, source_dir))


def vaccination_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running vaccinations with the total as a percent of population."""
    return ops.vaccination_coverage(_daily(spark, source_dir))


def latest_vaccination_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total and coverage of each location on its latest date."""
    return ops.latest_vaccination_coverage(_daily(spark, source_dir))


def vaccination_coverage_by_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running vaccinations and coverage per continent and report date."""
    return ops.vaccination_coverage_by_continent(_daily(spark, source_dir))


def epidemic_daily_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of aggregate rows, repeats and unreadable dose text."""
    return quality.epidemic_daily_validation(_daily(spark, source_dir))


def epidemic_daily_load(
    spark: SparkSession,
    source_dir: str,
    table: str = "epidemic_daily_converted",
    location: str | None = None,
) -> DataFrame:
    """Load the raw daily file into stored table ``table`` with ``converted_date`` added.

    Every file must match the declared schema exactly, or nothing is written.
    A rerun writes a new version and swaps the table to it in one step.
    """
    daily = read_table(spark, table_path(source_dir, "epidemic_daily"), "epidemic_daily", every_file=True)
    return replace_table(ops.standardize_report_date(daily), table, location)


def vaccination_snapshot(
    spark: SparkSession,
    source_dir: str,
    name: str = "percent_population_vaccinated_snapshot",
    location: str | None = None,
) -> DataFrame:
    """Materialize typed running vaccinations as table ``name`` and report coverage from it.

    The snapshot is written to storage (not just cached), so later changes
    to the source do not alter it; a rerun drops and rebuilds it.
    """
    snapshot = replace_table(ops.snapshot_rows(_daily(spark, source_dir)), name, location)
    return ops.snapshot_coverage(snapshot)


def vaccination_view(
    spark: SparkSession, source_dir: str, name: str = "percent_population_vaccinated"
) -> DataFrame:
    """Publish running vaccinations per location as view ``name`` and read it back.

    The view stores its query text over the source's path, so a later read
    reflects the files that are there by then; publishing again replaces the
    definition. It has no percent column.
    """
    path = table_path(source_dir, "epidemic_daily")
    read_table(spark, path, "epidemic_daily")
    return publish_view(spark, name, running_vaccinations_view_sql(f"parquet.`{path}`"))


def epidemic_reporting_refresh(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Rerun every epidemic analysis after a load and store each result.

    Loads the daily table, then stores the rates, peaks, global totals and
    running vaccinations as tables computed from the stored daily table,
    rebuilds the snapshot and republishes the view. Returns one row per
    stored result: its table name and row count, counted by Spark.
    """
    loaded = epidemic_daily_load(spark, source_dir, "epidemic_daily_converted", location)
    base = loaded.drop("converted_date")
    steps = {
        "epidemic_death_rate": ops.daily_rates_all_locations(base),
        "epidemic_peak_infection_rate": ops.peak_infection_rate(base),
        "epidemic_peak_death_count": ops.peak_death_count(base),
        "epidemic_continent_peak_deaths": ops.continent_peak_deaths(base),
        "epidemic_global_totals": ops.global_totals(base),
        "epidemic_vaccination_coverage": ops.vaccination_coverage(base),
    }
    stored = {"epidemic_daily_converted": loaded}
    for table, df in steps.items():
        stored[table] = replace_table(df, table, location)
    stored["percent_population_vaccinated_snapshot"] = vaccination_snapshot(
        spark, source_dir, location=location
    )
    stored["percent_population_vaccinated"] = vaccination_view(spark, source_dir)
    counts = [
        df.agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t, df in stored.items()
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
