"""Jobs over the stored running totals of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatrends.operators import series as ops
from areatrends.sources import tables


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.case_counts(spark, tables_dir)


def fact_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row, with the fixed schema."""
    return _counts(spark, tables_dir).select("date", "zip", "cases")


def calendar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row tagged with its week and weekday."""
    return ops.calendar_keys(_counts(spark, tables_dir))


def weekly_cases_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases per ZIP and week."""
    return ops.weekly_cases_by_zip(_counts(spark, tables_dir))


def weekly_cases_one_zip(
    spark: SparkSession, tables_dir: str, zip_code: int | None = None
) -> DataFrame:
    """New cases per week of one ZIP; ``None`` (the default) means every ZIP."""
    return ops.weekly_cases_one_zip(_counts(spark, tables_dir), zip_code)


def weekly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly sum and sample deviation of new cases over all ZIPs."""
    return ops.weekly_totals(ops.weekly_cases_by_zip(_counts(spark, tables_dir)))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-ZIP total of each stored date."""
    return ops.daily_totals(_counts(spark, tables_dir))


def daily_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of the all-ZIP total between consecutive stored dates."""
    return ops.daily_delta(ops.daily_totals(_counts(spark, tables_dir)))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily change per weekday."""
    return ops.weekday_profile(ops.daily_delta(ops.daily_totals(_counts(spark, tables_dir))))


def first_stored_date(counts: DataFrame) -> dt.date | None:
    """The earliest stored date (a one-value aggregate), or None for an empty table."""
    return counts.agg(F.min("date")).first()[0]


def snapshot_on_date(
    spark: SparkSession, tables_dir: str, day: dt.date | None = None
) -> DataFrame:
    """Stored rows of one date; by default the first stored date, the series' baseline."""
    counts = _counts(spark, tables_dir)
    if day is None:
        day = first_stored_date(counts)
    if day is None:
        return counts.where(F.lit(False))
    return ops.snapshot_on_date(counts, day)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of the latest stored date."""
    return ops.latest_snapshot(_counts(spark, tables_dir))


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored date."""
    return ops.high_water_mark(_counts(spark, tables_dir))


def missing_report_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days inside the stored range that have no stored row."""
    return ops.missing_report_dates(_counts(spark, tables_dir))


def ordered_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly new cases per ZIP in presentation order: by week, then ZIP.

    Ordering is applied to this final output only, never inside a pipeline.
    """
    return ops.weekly_cases_by_zip(_counts(spark, tables_dir)).orderBy("week", "zip")


def revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored running totals that fall from one date to a ZIP's next stored date."""
    return ops.revision_audit(_counts(spark, tables_dir))


# Reference SQL (DuckDB) over the input tables, with the jobs' default parameters.

STORED_ROWS_SQL = "SELECT date, zip, cases FROM case_counts"

CALENDAR_KEYS_SQL = """
SELECT date, zip, CAST(date_trunc('week', date) AS DATE) AS week,
       CAST(dayofweek(date) AS INTEGER) AS dow
FROM case_counts
"""

WEEKLY_NEW_CASES_SQL = """
SELECT CAST(date_trunc('week', date) AS DATE) AS week, zip, max(cases) - min(cases) AS cases
FROM case_counts GROUP BY 1, 2
"""

WEEKLY_TOTALS_SQL = f"""
SELECT week, sum(cases) AS cases, stddev_samp(cases) AS cases_stddev
FROM ({WEEKLY_NEW_CASES_SQL}) w GROUP BY week
"""

DAILY_TOTALS_SQL = "SELECT date, sum(cases) AS case_sum FROM case_counts GROUP BY date"

DAILY_DELTA_SQL = f"""
SELECT date, CAST(dayofweek(date) AS INTEGER) AS dow,
       case_sum - lag(case_sum) OVER (ORDER BY date) AS cases
FROM ({DAILY_TOTALS_SQL}) t
"""

WEEKDAY_MEAN_DELTA_SQL = f"""
SELECT dow, avg(cases) AS cases FROM ({DAILY_DELTA_SQL}) d GROUP BY dow
"""

FIRST_DATE_SNAPSHOT_SQL = """
SELECT date, zip, cases FROM case_counts WHERE date = (SELECT min(date) FROM case_counts)
"""

LATEST_DATE_SNAPSHOT_SQL = """
SELECT date, zip, cases FROM case_counts WHERE date = (SELECT max(date) FROM case_counts)
"""

LATEST_STORED_DATE_SQL = "SELECT max(date) AS latest_date FROM case_counts"

DAYS_WITHOUT_ROWS_SQL = """
WITH d AS (SELECT DISTINCT date FROM case_counts),
cal AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM d
)
SELECT c.date, CAST(dayofweek(c.date) AS INTEGER) AS dow,
       (SELECT max(date) FROM d WHERE d.date < c.date) AS prev_date,
       (SELECT min(date) FROM d WHERE d.date > c.date) AS next_date
FROM cal c
WHERE c.date NOT IN (SELECT date FROM d)
"""

FALLING_TOTALS_SQL = """
WITH k AS (
  SELECT zip, lag(date) OVER w AS prev_date, lag(cases) OVER w AS prev_cases, date, cases
  FROM case_counts WHERE cases IS NOT NULL
  WINDOW w AS (PARTITION BY zip ORDER BY date)
)
SELECT zip, prev_date, prev_cases, date, cases, prev_cases - cases AS drop
FROM k WHERE cases < prev_cases
"""
