"""Epidemic time series: daily rates, peaks, global totals and running
vaccination totals per location.

Rows with a NULL continent are pre-aggregated world and continent totals
mixed into the per-location series; every analysis except the single-
location day-by-day rates leaves them out, or totals would count twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import parse_whole_number, percent_label, percent_value, ratio_percent
from tallyframe.operators.cleaning import standardize_date

# Location and start date of the single-location day-by-day reports.
DEATH_RATE_LOCATION = "United States"
EXPOSURE_RATE_LOCATION = "Vietnam"
RATE_SINCE = "2024-01-01"

VACCINATION_COLUMNS = [
    "continent",
    "location",
    "converted_date",
    "population",
    "new_vaccinations",
    "vaccinated_cumulative",
]


def standardize_report_date(daily: DataFrame) -> DataFrame:
    """Every row and column, plus ``converted_date``, the date part of ``date``."""
    return standardize_date(daily, "date", "converted_date")


def located_rows(daily: DataFrame) -> DataFrame:
    """Rows reported by a location (non-NULL continent); repeats are kept."""
    return daily.filter(F.col("continent").isNotNull())


def _one_location(daily: DataFrame, location: str, since: _dt.date | str) -> DataFrame:
    # "date part on or after since" is written on the raw timestamp, which
    # keeps both predicates pushable into the Parquet scan.
    start = F.lit(str(since)).cast("date").cast("timestamp_ntz")
    return standardize_report_date(
        daily.filter((F.col("location") == F.lit(location)) & (F.col("date") >= start))
    )


def daily_death_rate(
    daily: DataFrame, location: str = DEATH_RATE_LOCATION, since: _dt.date | str = RATE_SINCE
) -> DataFrame:
    """Deaths per recorded case as a percent label, day by day, for one location.

    ``location`` matches exactly; aggregate rows are not filtered out here.
    """
    return (
        _one_location(daily, location, since)
        .select(
            "continent",
            "location",
            "converted_date",
            "population",
            "total_cases",
            "total_deaths",
            percent_label(F.col("total_deaths"), F.col("total_cases")).alias("death_percentage"),
        )
        .orderBy("converted_date")
    )


def daily_exposure_rate(
    daily: DataFrame, location: str = EXPOSURE_RATE_LOCATION, since: _dt.date | str = RATE_SINCE
) -> DataFrame:
    """Recorded cases per head of population as a percent label, day by day, for one location."""
    return (
        _one_location(daily, location, since)
        .select(
            "continent",
            "location",
            "converted_date",
            "population",
            "total_cases",
            percent_label(F.col("total_cases"), F.col("population")).alias("expose_rate"),
        )
        .orderBy("converted_date")
    )


def daily_rates_all_locations(daily: DataFrame) -> DataFrame:
    """Both daily percent labels for every located row at once (no sort, no shuffle)."""
    return standardize_report_date(located_rows(daily)).select(
        "continent",
        "location",
        "converted_date",
        "population",
        "total_cases",
        "total_deaths",
        percent_label(F.col("total_deaths"), F.col("total_cases")).alias("death_percentage"),
        percent_label(F.col("total_cases"), F.col("population")).alias("expose_rate"),
    )


def peak_infection_rate(daily: DataFrame) -> DataFrame:
    """Highest case total per (continent, location, population) and its percent of population."""
    peaks = located_rows(daily).groupBy("continent", "location", "population").agg(
        F.max("total_cases").alias("highest_covid_cases")
    )
    return peaks.withColumn(
        "highest_expose_rate", percent_value(F.col("highest_covid_cases"), F.col("population"))
    ).orderBy(F.desc_nulls_last("highest_expose_rate"), "continent", "location")


def peak_death_count(daily: DataFrame) -> DataFrame:
    """Highest death total per (continent, location, population) and its percent of population."""
    peaks = located_rows(daily).groupBy("continent", "location", "population").agg(
        F.max("total_deaths").alias("highest_death_count")
    )
    return peaks.withColumn(
        "death_percentage", percent_value(F.col("highest_death_count"), F.col("population"))
    ).orderBy(F.desc_nulls_last("highest_death_count"), "continent", "location")


def continent_peak_deaths(daily: DataFrame) -> DataFrame:
    """Per continent, the largest death total of any single location in it.

    This is the peak of one location's running total, not a sum over the
    continent's locations.
    """
    return (
        located_rows(daily)
        .groupBy("continent")
        .agg(F.max("total_deaths").alias("highest_death_count"))
        .orderBy(F.desc_nulls_last("highest_death_count"), "continent")
    )


def global_totals(daily: DataFrame) -> DataFrame:
    """One row: all new cases and deaths reported by locations, and deaths per case."""
    return (
        located_rows(daily)
        .agg(F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths"))
        .withColumn(
            "total_death_percentage", percent_label(F.col("total_deaths"), F.col("total_cases"))
        )
    )


def continent_daily_new_cases(daily: DataFrame) -> DataFrame:
    """New cases, new deaths and reporting locations per (continent, report date)."""
    return (
        standardize_report_date(located_rows(daily))
        .groupBy("continent", "converted_date")
        .agg(
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
            F.count_distinct("location").alias("locations"),
        )
    )


# Days, the report date included, that recent incidence covers, and people it is given for.
RECENT_DAYS = 7
PER_PEOPLE = 100_000


def seven_day_incidence(daily: DataFrame) -> DataFrame:
    """Cases and deaths of the last seven calendar days per location, and cases per 100,000 people.

    Figures are summed per location and day first; the window over the six
    days before then runs over one row per day. A missing day adds nothing and
    does not lengthen the period.
    """
    days = (
        standardize_report_date(located_rows(daily))
        .groupBy("continent", "location", "converted_date")
        .agg(
            F.max("population").alias("population"),
            F.sum("new_cases").alias("_cases"),
            F.sum("new_deaths").alias("_deaths"),
        )
    )
    recent = (
        Window.partitionBy("continent", "location")
        .orderBy(F.unix_date("converted_date"))
        .rangeBetween(1 - RECENT_DAYS, 0)
    )
    cases = F.sum("_cases").over(recent)
    return days.select(
        "continent",
        "location",
        "converted_date",
        "population",
        cases.alias("cases_7_days"),
        F.sum("_deaths").over(recent).alias("deaths_7_days"),
        (F.try_divide(cases, F.col("population")) * PER_PEOPLE).alias("incidence"),
    )


# Location name of the pre-aggregated rows that cover all locations.
WORLD = "World"


def aggregate_reconciliation(daily: DataFrame) -> DataFrame:
    """Reported continent and world totals against the sums of their locations, per report date.

    Repeated rows count once. The rows are summed once, by continent for
    locations and by name for pre-aggregated rows; continents then add up to
    the world, and both sides meet in a second sum over those few rows.
    Pre-aggregated rows of other names are left out.
    """
    located = F.col("continent").isNotNull()
    days = (
        standardize_report_date(daily.distinct())
        .groupBy(
            F.coalesce("continent", "location").alias("area"),
            located.alias("_located"),
            "converted_date",
        )
        .agg(F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths"))
    )
    known = F.max("_located").over(Window.partitionBy("area")) | (F.col("area") == WORLD)
    areas = F.when(F.col("_located"), F.array_distinct(F.array("area", F.lit(WORLD))))
    sides = days.withColumn("_known", known).filter("_known").withColumn(
        "area", F.explode(F.coalesce(areas, F.array("area")))
    )

    def side(figure: str, of: Column) -> Column:
        return F.sum(F.when(of, F.col(figure)))

    columns = []
    for figure, name in (("cases", "case"), ("deaths", "death")):
        reported, summed = side(figure, ~F.col("_located")), side(figure, F.col("_located"))
        columns += [
            reported.alias(f"reported_{figure}"),
            summed.alias(f"located_{figure}"),
            (reported - summed).alias(f"{name}_difference"),
        ]
    return sides.groupBy("area", "converted_date").agg(*columns)


def daily_vaccinations(rows: DataFrame) -> DataFrame:
    """Doses per (location, converted_date), NULL when no row of that day has a figure.

    ``rows`` must already carry ``converted_date``. Text that is not a whole
    number fails the job.
    """
    return rows.groupBy("location", "converted_date").agg(
        F.sum(parse_whole_number(F.col("new_vaccinations"), "new_vaccinations")).alias("_doses")
    )


def running_by_day(daily_doses: DataFrame) -> DataFrame:
    """Running dose totals per location over the one-row-per-day table."""
    window = Window.partitionBy("location").orderBy("converted_date")
    return daily_doses.select(
        "location",
        "converted_date",
        F.sum("_doses").over(window).alias("vaccinated_cumulative"),
    )


def cumulative_vaccinations(daily: DataFrame) -> DataFrame:
    """Running whole-number total of vaccinations per location, by report date.

    Rows of one location on the same date share one total that includes all
    of them; the total is NULL until the location's first figure, and blank
    text adds nothing. Doses are summed per (location, day) first, the
    running window runs over that day table, and the totals are joined back
    to the rows on (location, day), so no window ever holds a location's raw
    rows and a location with many rows does not land in one task.
    """
    rows = standardize_report_date(located_rows(daily))
    totals = running_by_day(daily_vaccinations(rows))
    return rows.join(totals, ["location", "converted_date"], "inner").select(*VACCINATION_COLUMNS)


def with_coverage(rows: DataFrame) -> DataFrame:
    """Add the running total as an unrounded, uncapped percent of population."""
    return rows.withColumn(
        "vaccinated_percentage_cumulative",
        ratio_percent(F.col("vaccinated_cumulative"), F.col("population")),
    )


def vaccination_coverage(daily: DataFrame) -> DataFrame:
    """Running vaccinations per location with the running total as a percent of population."""
    return with_coverage(cumulative_vaccinations(daily))


def vaccination_coverage_by_continent(daily: DataFrame) -> DataFrame:
    """Running vaccinations and coverage per continent and report date.

    A location without a report on a day still counts with its earlier doses.
    Population is the sum of each location's highest reported one; coverage
    takes only the doses of locations that report a population. Rows are
    summed per (continent, location, day) before any window runs.
    """
    rows = standardize_report_date(located_rows(daily))
    people = rows.groupBy("continent", "location").agg(F.max("population").alias("_people"))
    doses = parse_whole_number(F.col("new_vaccinations"), "new_vaccinations")
    days = rows.groupBy("continent", "location", "converted_date").agg(F.sum(doses).alias("_doses"))
    counted = F.when(F.col("_people").isNotNull(), F.col("_doses"))
    totals = (
        days.join(people, ["continent", "location"])
        .groupBy("continent", "converted_date")
        .agg(F.sum("_doses").alias("_doses"), F.sum(counted).alias("_counted"))
    )
    population = people.groupBy("continent").agg(F.sum("_people").alias("population"))
    window = Window.partitionBy("continent").orderBy("converted_date")
    running = totals.join(population, "continent").select(
        "continent",
        "converted_date",
        "population",
        F.sum("_doses").over(window).alias("vaccinated_cumulative"),
        F.sum("_counted").over(window).alias("_counted"),
    )
    coverage = ratio_percent(F.col("_counted"), F.col("population"))
    return running.withColumn("vaccinated_percentage_cumulative", coverage).drop("_counted")


def latest_vaccination_coverage(daily: DataFrame) -> DataFrame:
    """Per (continent, location), running total and coverage on its latest report date."""
    latest = (
        vaccination_coverage(daily)
        .groupBy("continent", "location")
        .agg(
            F.max_by(
                F.struct(
                    F.col("converted_date").alias("last_date"),
                    "population",
                    "vaccinated_cumulative",
                    "vaccinated_percentage_cumulative",
                ),
                F.col("converted_date"),
            ).alias("_last")
        )
    )
    return latest.select("continent", "location", "_last.*")


def snapshot_rows(daily: DataFrame) -> DataFrame:
    """Running vaccinations with the snapshot's declared types.

    Text columns stay text; the report date becomes a timestamp at midnight;
    population, doses and running total become whole-number decimals of 18
    digits (population rounded half away from zero).
    """
    rows = cumulative_vaccinations(daily)
    whole = "decimal(18,0)"
    return rows.select(
        F.col("continent").cast("string"),
        F.col("location").cast("string"),
        F.col("converted_date").cast("timestamp_ntz").alias("converted_date"),
        F.col("population").cast(whole).alias("population"),
        parse_whole_number(F.col("new_vaccinations"), "new_vaccinations")
        .cast(whole)
        .alias("new_vaccinations"),
        F.col("vaccinated_cumulative").cast(whole).alias("vaccinated_cumulative"),
    )


def snapshot_coverage(snapshot: DataFrame) -> DataFrame:
    """Coverage percent (double) computed from a stored snapshot's decimal columns."""
    return with_coverage(snapshot)
