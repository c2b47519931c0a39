"""SQL stating what the epidemic operators return.

The ``*_SQL`` constants are DuckDB expected-result queries over ``epidemic_daily``
as a view. ``RUNNING_VACCINATIONS_VIEW_SQL`` is Spark SQL: the definition a
published view stores, so that every read re-resolves its source table.
"""

from tallyframe.operators.epidemic import DEATH_RATE_LOCATION, EXPOSURE_RATE_LOCATION, RATE_SINCE
from tallyframe.operators.sales_sql import percent_label_sql

_DAY = "CAST(date AS DATE)"
_DOSES = "CAST(nullif(trim(new_vaccinations), '') AS BIGINT)"


def _percent_value(num: str, den: str) -> str:
    return (
        f"CAST(round(TRY_CAST(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0) * 100 "
        "AS DECIMAL(38,10)), 2) AS DOUBLE)"
    )


STANDARDIZE_REPORT_DATE_SQL = f"SELECT *, {_DAY} AS converted_date FROM epidemic_daily"


def daily_death_rate_sql(location: str = DEATH_RATE_LOCATION, since: str = RATE_SINCE) -> str:
    return f"""
SELECT continent, location, {_DAY} AS converted_date, population, total_cases, total_deaths,
       {percent_label_sql('total_deaths', 'total_cases')} AS death_percentage
FROM epidemic_daily WHERE location = '{location}' AND {_DAY} >= DATE '{since}'
ORDER BY converted_date
"""


def daily_exposure_rate_sql(location: str = EXPOSURE_RATE_LOCATION, since: str = RATE_SINCE) -> str:
    return f"""
SELECT continent, location, {_DAY} AS converted_date, population, total_cases,
       {percent_label_sql('total_cases', 'population')} AS expose_rate
FROM epidemic_daily WHERE location = '{location}' AND {_DAY} >= DATE '{since}'
ORDER BY converted_date
"""


DAILY_DEATH_RATE_SQL = daily_death_rate_sql()

DAILY_EXPOSURE_RATE_SQL = daily_exposure_rate_sql()

DAILY_RATES_ALL_LOCATIONS_SQL = f"""
SELECT continent, location, {_DAY} AS converted_date, population, total_cases, total_deaths,
       {percent_label_sql('total_deaths', 'total_cases')} AS death_percentage,
       {percent_label_sql('total_cases', 'population')} AS expose_rate
FROM epidemic_daily WHERE continent IS NOT NULL
"""

PEAK_INFECTION_RATE_SQL = f"""
SELECT continent, location, population, max(total_cases) AS highest_covid_cases,
       {_percent_value('max(total_cases)', 'population')} AS highest_expose_rate
FROM epidemic_daily WHERE continent IS NOT NULL
GROUP BY continent, location, population ORDER BY highest_expose_rate DESC NULLS LAST
"""

PEAK_DEATH_COUNT_SQL = f"""
SELECT continent, location, population, max(total_deaths) AS highest_death_count,
       {_percent_value('max(total_deaths)', 'population')} AS death_percentage
FROM epidemic_daily WHERE continent IS NOT NULL
GROUP BY continent, location, population ORDER BY highest_death_count DESC NULLS LAST
"""

CONTINENT_PEAK_DEATHS_SQL = """
SELECT continent, max(total_deaths) AS highest_death_count
FROM epidemic_daily WHERE continent IS NOT NULL GROUP BY continent
ORDER BY highest_death_count DESC NULLS LAST
"""

GLOBAL_TOTALS_SQL = f"""
SELECT sum(new_cases) AS total_cases, sum(new_deaths) AS total_deaths,
       {percent_label_sql('sum(new_deaths)', 'sum(new_cases)')} AS total_death_percentage
FROM epidemic_daily WHERE continent IS NOT NULL
"""

CONTINENT_DAILY_NEW_CASES_SQL = f"""
SELECT continent, {_DAY} AS converted_date, sum(new_cases) AS new_cases,
       sum(new_deaths) AS new_deaths, CAST(count(DISTINCT location) AS BIGINT) AS locations
FROM epidemic_daily WHERE continent IS NOT NULL GROUP BY 1, 2
"""

CUMULATIVE_VACCINATIONS_SQL = f"""
SELECT continent, location, {_DAY} AS converted_date, population, new_vaccinations,
       CAST(sum({_DOSES}) OVER (PARTITION BY location ORDER BY {_DAY}) AS BIGINT)
         AS vaccinated_cumulative
FROM epidemic_daily WHERE continent IS NOT NULL
"""

VACCINATION_COVERAGE_SQL = f"""
SELECT *, CAST(vaccinated_cumulative AS DOUBLE) / NULLIF(population, 0) * 100
            AS vaccinated_percentage_cumulative
FROM ({CUMULATIVE_VACCINATIONS_SQL}) v
"""

LATEST_VACCINATION_COVERAGE_SQL = f"""
SELECT continent, location, max(converted_date) AS last_date,
       arg_max(population, converted_date) AS population,
       arg_max(vaccinated_cumulative, converted_date) AS vaccinated_cumulative,
       arg_max(vaccinated_percentage_cumulative, converted_date)
         AS vaccinated_percentage_cumulative
FROM ({VACCINATION_COVERAGE_SQL}) c GROUP BY continent, location
"""

VACCINATION_SNAPSHOT_SQL = f"""
WITH s AS (
  SELECT CAST(continent AS VARCHAR) AS continent, CAST(location AS VARCHAR) AS location,
         CAST(converted_date AS TIMESTAMP) AS converted_date,
         CAST(population AS DECIMAL(18,0)) AS population,
         CAST({_DOSES} AS DECIMAL(18,0)) AS new_vaccinations,
         CAST(vaccinated_cumulative AS DECIMAL(18,0)) AS vaccinated_cumulative
  FROM ({CUMULATIVE_VACCINATIONS_SQL}) v
)
SELECT *, CAST(vaccinated_cumulative AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100
            AS vaccinated_percentage_cumulative
FROM s
"""

VACCINATION_VIEW_SQL = CUMULATIVE_VACCINATIONS_SQL

EPIDEMIC_DAILY_LOAD_SQL = STANDARDIZE_REPORT_DATE_SQL

EPIDEMIC_DAILY_VALIDATION_SQL = """
SELECT 'aggregate_row' AS rule,
       CAST(count(*) FILTER (WHERE continent IS NULL) AS BIGINT) AS violations FROM epidemic_daily
UNION ALL
SELECT 'bad_vaccination_text', CAST(count(*) FILTER (
         WHERE new_vaccinations IS NOT NULL
           AND NOT regexp_full_match(trim(new_vaccinations), '[0-9]+')) AS BIGINT)
FROM epidemic_daily
UNION ALL
SELECT 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM epidemic_daily
      GROUP BY iso_code, continent, location, date, population, total_cases, new_cases,
               total_deaths, new_deaths, new_vaccinations, total_vaccinations) g
"""


def running_vaccinations_view_sql(source_table: str) -> str:
    """Spark SQL of the published running-vaccinations view over ``source_table``,
    a table name or a path such as ``parquet.`/folder` ``.

    The same plan as :func:`tallyframe.operators.epidemic.cumulative_vaccinations`:
    doses summed per (location, day), a running window over that day table,
    joined back to the located rows.
    """
    doses = (
        "CASE WHEN nullif(trim(new_vaccinations), '') IS NULL THEN CAST(NULL AS BIGINT) "
        "WHEN trim(new_vaccinations) RLIKE '^[+-]?[0-9]+\\\\z' "
        "THEN CAST(trim(new_vaccinations) AS BIGINT) "
        "ELSE CAST(raise_error(concat('not a whole number in new_vaccinations: ''', "
        "new_vaccinations, '''')) AS BIGINT) END"
    )
    return f"""
WITH rows AS (
  SELECT continent, location, to_date(date) AS converted_date, population, new_vaccinations
  FROM {source_table} WHERE continent IS NOT NULL
), days AS (
  SELECT location, converted_date, sum({doses}) AS doses
  FROM rows GROUP BY location, converted_date
), running AS (
  SELECT location, converted_date,
         sum(doses) OVER (PARTITION BY location ORDER BY converted_date) AS vaccinated_cumulative
  FROM days
)
SELECT r.continent, r.location, r.converted_date, r.population, r.new_vaccinations,
       t.vaccinated_cumulative
FROM rows r JOIN running t
  ON r.location = t.location AND r.converted_date = t.converted_date
"""

SEVEN_DAY_INCIDENCE_SQL = """
WITH d AS (
  SELECT continent, location, CAST(date AS DATE) AS converted_date, max(population) AS population,
         sum(new_cases) AS cases, sum(new_deaths) AS deaths
  FROM epidemic_daily WHERE continent IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.continent, a.location, a.converted_date, any_value(a.population) AS population,
       sum(b.cases) AS cases_7_days, sum(b.deaths) AS deaths_7_days,
       sum(b.cases) / nullif(any_value(a.population), 0) * 100000 AS incidence
FROM d a JOIN d b ON a.continent = b.continent AND a.location IS NOT DISTINCT FROM b.location
     AND b.converted_date BETWEEN a.converted_date - 6 AND a.converted_date
GROUP BY 1, 2, 3
"""

AGGREGATE_RECONCILIATION_SQL = """
WITH r AS (SELECT DISTINCT * FROM epidemic_daily),
located AS (
  SELECT continent AS area, CAST(date AS DATE) AS converted_date, new_cases, new_deaths
  FROM r WHERE continent IS NOT NULL
), l AS (
  SELECT area, converted_date, sum(new_cases) AS cases, sum(new_deaths) AS deaths
  FROM (SELECT * FROM located UNION ALL SELECT 'World', converted_date, new_cases, new_deaths FROM located)
  GROUP BY 1, 2
), a AS (
  SELECT location AS area, CAST(date AS DATE) AS converted_date,
         sum(new_cases) AS cases, sum(new_deaths) AS deaths
  FROM r WHERE continent IS NULL
    AND (location = 'World' OR location IN (SELECT area FROM located)) GROUP BY 1, 2
)
SELECT coalesce(a.area, l.area) AS area,
       coalesce(a.converted_date, l.converted_date) AS converted_date,
       a.cases AS reported_cases, l.cases AS located_cases, a.cases - l.cases AS case_difference,
       a.deaths AS reported_deaths, l.deaths AS located_deaths,
       a.deaths - l.deaths AS death_difference
FROM a FULL JOIN l ON a.area = l.area AND a.converted_date = l.converted_date
"""
