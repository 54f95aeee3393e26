"""Jobs that turn stored totals into weekly rates per 100,000 residents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from areatrends.operators import rates as ops
from areatrends.operators import series
from areatrends.sources import tables
from areatrends.sources.boundaries import normalize_boundaries


def weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.weekly_cases_by_zip(tables.case_counts(spark, tables_dir))


def population(spark: SparkSession, tables_dir: str, year: int = ops.DEFAULT_POPULATION_YEAR) -> DataFrame:
    return ops.population_by_zip(tables.population_estimates(spark, tables_dir), year)


def rates(
    spark: SparkSession,
    tables_dir: str,
    denylist: Sequence[int] = ops.DEFAULT_DENYLIST,
    strict: bool = False,
) -> DataFrame:
    return ops.weekly_rates(weekly(spark, tables_dir), population(spark, tables_dir), denylist, strict)


def population_for_year(
    spark: SparkSession, tables_dir: str, year: int = ops.DEFAULT_POPULATION_YEAR
) -> DataFrame:
    """Population estimate rows of one year (2019 by default)."""
    return ops.population_for_year(tables.population_estimates(spark, tables_dir), year)


def population_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residents per ZIP in 2019."""
    return population(spark, tables_dir)


def zip_denylist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly new cases without PO-box ZIPs."""
    return ops.zip_denylist(weekly(spark, tables_dir))


def inactive_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIPs with a single weekly row of 0 new cases."""
    return ops.inactive_zips(weekly(spark, tables_dir))


def drop_inactive_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly new cases without PO-box and inactive ZIPs."""
    return ops.drop_inactive_zips(weekly(spark, tables_dir))


def attach_population(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Cleaned weekly rows with their ZIP's 2019 population."""
    return ops.attach_population(
        ops.drop_inactive_zips(weekly(spark, tables_dir)), population(spark, tables_dir), strict
    )


def cases_per_100k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored running total per 100,000 residents."""
    return ops.cases_per_100k(tables.case_counts(spark, tables_dir), population(spark, tables_dir))


def weekly_rates(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Cleaned weekly new cases with cases per 100,000 residents."""
    return rates(spark, tables_dir, strict=strict)


def available_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ZIPs a dashboard user can select."""
    return ops.available_zips(rates(spark, tables_dir))


def covered_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and total population of the cleaned ZIPs."""
    return ops.covered_population(rates(spark, tables_dir), population(spark, tables_dir))


def overall_weekly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-ZIP weekly new cases per 100,000 residents of the cleaned ZIPs."""
    covered = ops.covered_population(rates(spark, tables_dir), population(spark, tables_dir))
    return ops.overall_weekly_rate(series.weekly_totals(weekly(spark, tables_dir)), covered)



def seven_day_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases per 100,000 residents over the last seven days, per ZIP and stored date."""
    return ops.seven_day_incidence(tables.case_counts(spark, tables_dir), population(spark, tables_dir))


def rate_change_alerts(spark: SparkSession, tables_dir: str, factor: float = 2.0) -> DataFrame:
    """ZIPs whose weekly rate rose by more than ``factor`` over the week before."""
    return ops.rate_change_alerts(rates(spark, tables_dir), factor)


def community_weekly_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly new cases and rate per 100,000 residents of each named community."""
    features = normalize_boundaries(tables.zip_boundaries(spark, tables_dir))
    return ops.community_weekly_rates(rates(spark, tables_dir), population(spark, tables_dir), features)


def population_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residents in 2019 by community, age group and sex, with all subtotals."""
    features = normalize_boundaries(tables.zip_boundaries(spark, tables_dir))
    return ops.population_subtotals(population_for_year(spark, tables_dir), features)


# Reference SQL (DuckDB).  The shared CTEs follow the job defaults: 2019
# population, PO-box ZIPs 92092 and 92168.

RATES_CTES = """
weekly AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week, zip, max(cases) - min(cases) AS cases
  FROM case_counts GROUP BY 1, 2
),
inactive AS (
  SELECT zip, min(week) AS week FROM weekly GROUP BY zip
  HAVING count(*) = 1 AND max(cases) = 0
),
pop AS (
  SELECT zip, CAST(sum(population) AS BIGINT) AS population
  FROM population_estimates WHERE year = 2019 GROUP BY zip
),
cleaned AS (
  SELECT week, zip, cases FROM weekly
  WHERE zip NOT IN (92092, 92168) AND zip NOT IN (SELECT zip FROM inactive)
),
withpop AS (
  SELECT c.week, c.zip, c.cases, p.population FROM cleaned c LEFT JOIN pop p USING (zip)
),
rates AS (
  SELECT week, zip, cases,
         CASE WHEN population > 0 THEN cases / (population / CAST(100000 AS DOUBLE)) END
           AS cases_per_100k
  FROM withpop
),
covered AS (
  SELECT count(*) AS zips, CAST(sum(p.population) AS BIGINT) AS population
  FROM (SELECT DISTINCT zip FROM rates) z LEFT JOIN pop p USING (zip)
),
totals AS (
  SELECT week, sum(cases) AS cases, stddev_samp(cases) AS cases_stddev FROM weekly GROUP BY week
),
overall AS (
  SELECT t.week, t.cases,
         CASE WHEN c.population > 0 THEN t.cases / (c.population / CAST(100000 AS DOUBLE)) END
           AS cases_per_100k
  FROM totals t, covered c
)
"""

POPULATION_2019_ROWS_SQL = """
SELECT year, zip, age_group, sex, population FROM population_estimates WHERE year = 2019
"""

POPULATION_2019_BY_ZIP_SQL = f"WITH {RATES_CTES} SELECT zip, population FROM pop"

WEEKLY_WITHOUT_PO_BOXES_SQL = f"""WITH {RATES_CTES}
SELECT week, zip, cases FROM weekly WHERE zip NOT IN (92092, 92168)"""

INACTIVE_ZIPS_SQL = f"WITH {RATES_CTES} SELECT zip, week FROM inactive"

CLEANED_WEEKLY_SQL = f"WITH {RATES_CTES} SELECT week, zip, cases FROM cleaned"

CLEANED_WEEKLY_WITH_POPULATION_SQL = f"WITH {RATES_CTES} SELECT week, zip, cases, population FROM withpop"

RUNNING_TOTALS_PER_100K_SQL = f"""WITH {RATES_CTES}
SELECT c.date, c.zip, c.cases,
       CASE WHEN p.population > 0 THEN c.cases / (p.population / CAST(100000 AS DOUBLE)) END
         AS cases_per_100k
FROM case_counts c LEFT JOIN pop p USING (zip)"""

WEEKLY_RATES_SQL = f"WITH {RATES_CTES} SELECT week, zip, cases, cases_per_100k FROM rates"

SELECTABLE_ZIPS_SQL = f"WITH {RATES_CTES} SELECT DISTINCT zip FROM rates"

COVERED_POPULATION_SQL = f"WITH {RATES_CTES} SELECT zips, population FROM covered"

POOLED_WEEKLY_RATE_SQL = f"WITH {RATES_CTES} SELECT week, cases, cases_per_100k FROM overall"

GROWTH_OVER_SEVEN_DAYS_SQL = f"""WITH {RATES_CTES},
known AS (SELECT * FROM case_counts WHERE cases IS NOT NULL AND zip NOT IN (92092, 92168)),
based AS (
  SELECT c.date, c.zip, b.date AS base_date, c.cases - b.cases AS new_cases
  FROM known c ASOF JOIN known b ON b.zip = c.zip AND c.date - 7 >= b.date
)
SELECT date, zip, base_date, new_cases,
       CASE WHEN population > 0
            THEN new_cases * 7 / date_diff('day', base_date, date) / (population / CAST(100000 AS DOUBLE))
       END AS cases_per_100k
FROM based LEFT JOIN pop USING (zip)"""

DOUBLED_WEEKLY_RATES_SQL = f"""WITH {RATES_CTES}
SELECT r.week, r.zip, r.cases, r.cases_per_100k, b.cases_per_100k AS previous_per_100k,
       CASE WHEN b.cases_per_100k > 0 THEN r.cases_per_100k / b.cases_per_100k END AS ratio
FROM rates r JOIN rates b ON b.zip = r.zip AND b.week = r.week - 7
WHERE b.cases_per_100k IS NOT NULL AND r.cases > 2 * b.cases"""

COMMUNITY_WEEKLY_RATES_SQL = f"""WITH {RATES_CTES},
named AS (
  SELECT DISTINCT try_cast(regexp_extract(trim(zip), '^([0-9]+)(\\.0+)?$', 1) AS INTEGER) AS zip,
         lower(trim(community)) AS community
  FROM zip_boundaries WHERE trim(community) <> ''
),
members AS (
  SELECT DISTINCT community, zip, population
  FROM named JOIN withpop USING (zip) WHERE population > 0
),
residents AS (
  SELECT community, CAST(sum(population) AS BIGINT) AS population FROM members GROUP BY community
)
SELECT community, week, count(*) AS zips, sum(cases) AS cases, any_value(r.population) AS population,
       sum(cases) / (any_value(r.population) / CAST(100000 AS DOUBLE)) AS cases_per_100k
FROM members JOIN rates USING (zip) JOIN residents r USING (community)
GROUP BY community, week"""


POPULATION_SUBTOTALS_SQL = """
WITH named AS (
  SELECT DISTINCT try_cast(regexp_extract(trim(zip), '^([0-9]+)(\\.0+)?$', 1) AS INTEGER) AS zip,
         lower(trim(community)) AS community
  FROM zip_boundaries WHERE trim(community) <> ''
),
estimates AS (SELECT zip, age_group, sex, population FROM population_estimates WHERE year = 2019)
SELECT community, age_group, sex, FALSE AS all_communities, grouping(age_group) = 1 AS all_ages,
       grouping(sex) = 1 AS all_sexes, count(DISTINCT zip) AS zips, CAST(sum(population) AS BIGINT) AS population
FROM estimates LEFT JOIN named USING (zip)
GROUP BY GROUPING SETS ((community, age_group, sex), (community, age_group), (community, sex), (community))
UNION ALL
SELECT NULL, age_group, sex, TRUE, grouping(age_group) = 1, grouping(sex) = 1,
       count(DISTINCT zip), CAST(sum(population) AS BIGINT)
FROM estimates GROUP BY GROUPING SETS ((age_group, sex), (age_group), (sex), ())"""
