"""The counts as they were known on any capture day, corrections included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from areatrends.operators import history as ops
from areatrends.plans.reports import PARSE_CTES
from areatrends.plans.staging import stage_reports
from areatrends.sources import tables


def counts_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every count that a valid report gave, with the days on which it was the newest known."""
    return ops.counts_history(stage_reports(spark, tables.report_lines(spark, tables_dir)).rows)


def counts_known_on(spark: SparkSession, tables_dir: str, day: dt.date) -> DataFrame:
    """The whole counts table as it was known on a chosen capture day."""
    return ops.known_on(counts_as_of(spark, tables_dir), day)


# Reference SQL (DuckDB) over the landed reports.

COUNTS_HISTORY_SQL = f"""WITH {PARSE_CTES},
daily AS (
  SELECT t.date, t.zip, CAST(strptime(substr(t.capture_id, 1, 8), '%Y%m%d') AS DATE) AS day,
         max(t.capture_id) AS capture_id, arg_max(t.cases, t.capture_id) AS cases
  FROM typed t JOIN verdict v USING (capture_id) WHERE v.reason IS NULL GROUP BY 1, 2, 3
),
changes AS (
  SELECT * FROM daily
  QUALIFY lag(cases) OVER (PARTITION BY date, zip ORDER BY day) IS DISTINCT FROM cases
)
SELECT date, zip, cases, day AS known_from,
       lead(day) OVER (PARTITION BY date, zip ORDER BY day) AS known_until, capture_id
FROM changes"""
