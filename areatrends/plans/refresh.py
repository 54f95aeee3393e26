"""Weekly rates kept up to date beside the counts table, week by week.

``WeeklyTables`` is a folder of two tables partitioned by week: the weekly new
cases of every ZIP, and the cleaned rates that a dashboard reads.  After an
append only the weeks with new dates are aggregated again, from their own
partitions of the counts.  A ZIP that this makes active or inactive can also
change older weeks, which the small weekly tables are enough to rebuild.

Weeks are noted before their rows are appended and ticked off once the tables
hold them, so a refresh that died is made up for by the next one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatrends.functions.calendar import week_start
from areatrends.operators import rates as rate_ops
from areatrends.operators import series
from areatrends.plans import ingest
from areatrends.plans.rates import RATES_CTES, population
from areatrends.session import new_work_dir, staged
from areatrends.sources import tables
from areatrends.sources.counts import CountsTable, table_exists

CASES = "week date, zip int, cases double"
RATES = CASES + ", cases_per_100k double"
NOTES = "run string, week date"


@dataclass(frozen=True)
class WeeklyTables:
    """Weekly new cases and weekly rates, each a folder partitioned by ``week``."""

    path: str

    def cases(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(CASES).parquet(f"{self.path}/cases").select("week", "zip", "cases")

    def rates(self, spark: SparkSession) -> DataFrame:
        found = spark.read.schema(RATES).parquet(f"{self.path}/rates")
        return found.select("week", "zip", "cases", "cases_per_100k")

    def replace(self, name: str, rows: DataFrame, weeks: list[dt.date]) -> None:
        """Put ``rows`` in place of all rows of ``weeks``; other weeks are not written."""
        rows.repartition("week").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "week"
        ).parquet(f"{self.path}/{name}")
        held = {row.week for row in rows.select("week").distinct().collect()}
        for week in sorted(set(weeks) - held):
            rows.where(F.lit(False)).drop("week").write.mode("overwrite").parquet(f"{self.path}/{name}/week={week}")

    def note(self, run: str, appended: DataFrame) -> None:
        """Remember the weeks that ``appended`` touches, before the counts change."""
        weeks = appended.select(F.lit(run).alias("run"), week_start(F.col("date")).alias("week")).distinct()
        weeks.coalesce(1).write.mode("append").parquet(f"{self.path}/noted")

    def open_notes(self, spark: SparkSession) -> DataFrame:
        """Noted weeks that no finished refresh has covered."""
        if not table_exists(spark, f"{self.path}/noted"):
            return spark.createDataFrame([], NOTES)
        noted = spark.read.schema(NOTES).parquet(f"{self.path}/noted")
        if table_exists(spark, f"{self.path}/done"):
            noted = noted.join(spark.read.schema("run string").parquet(f"{self.path}/done"), "run", "left_anti")
        return noted


def create_weekly_tables(spark: SparkSession, tables_dir: str, counts: DataFrame, path: str) -> WeeklyTables:
    """Both weekly tables over all of ``counts``."""
    made = WeeklyTables(path)
    weekly = series.weekly_cases_by_zip(counts)
    weekly.repartition("week").write.partitionBy("week").parquet(f"{path}/cases")
    rates = rate_ops.weekly_rates(made.cases(spark), population(spark, tables_dir))
    rates.repartition("week").write.partitionBy("week").parquet(f"{path}/rates")
    return made


def refresh(spark: SparkSession, tables_dir: str, counts: DataFrame, weekly: WeeklyTables) -> DataFrame:
    """Bring ``weekly`` up to date with the noted weeks of ``counts``; returns the rates it replaced."""
    notes = staged(weekly.open_notes(spark), "noted-weeks")
    # Weeks are bounded by the calendar; as literals they prune the scans to their partitions.
    touched = [row.week for row in notes.select("week").distinct().collect()]
    if not touched:
        return spark.createDataFrame([], RATES)
    days = [week + dt.timedelta(days=i) for week in touched for i in range(7)]
    fresh = staged(series.weekly_cases_by_zip(counts.where(F.col("date").isin(days))), "fresh-weeks")
    before = weekly.cases(spark)
    after = staged(before.where(~F.col("week").isin(touched)).unionByName(fresh), "weeks-after")

    was, now = (rate_ops.inactive_zips(cases).select("zip").distinct() for cases in (before, after))
    changed = was.join(now, "zip", "left_anti").unionByName(now.join(was, "zip", "left_anti"))
    other = after.join(changed, "zip", "left_semi").select("week").distinct()
    affected = sorted({*touched, *(row.week for row in other.collect())})

    rates = rate_ops.weekly_rates(after, population(spark, tables_dir))
    replaced = staged(rates.where(F.col("week").isin(affected)), "affected-weeks")
    # The rates go first: a refresh that dies between the two finds the same weeks again.
    weekly.replace("rates", replaced, affected)
    weekly.replace("cases", fresh, touched)
    notes.select("run").distinct().coalesce(1).write.mode("append").parquet(f"{weekly.path}/done")
    return replaced


def weekly_rates_refresh(
    spark: SparkSession, tables_dir: str, table: CountsTable | None = None, weekly: WeeklyTables | None = None
) -> DataFrame:
    """Load all landed reports, then replace only the weeks of the rates table that this affects.

    Returns the new rows of those weeks; none if nothing was loaded.  Without
    ``weekly``, the tables are made first from what ``table`` holds.
    """
    table = table or ingest.working_table(spark, tables_dir)
    if weekly is None:
        weekly = create_weekly_tables(spark, tables_dir, table.read(spark), new_work_dir(spark, "weekly"))
    run = uuid.uuid4().hex
    ingest.ingest(
        spark, tables.report_lines(spark, tables_dir), table, ingest.rejects_path_of(table),
        before_append=lambda appended: weekly.note(run, appended),
    )
    return refresh(spark, tables_dir, table.read(spark), weekly)


# Reference SQL (DuckDB): the rates after the load, in weeks that it touches or in which
# a ZIP became active or inactive.

AFFECTED_WEEKS_SQL = f"""WITH refreshed AS ({ingest.TABLE_AFTER_APPEND_SQL}),
appended AS ({ingest.APPENDED_ROWS_SQL}),
{RATES_CTES.replace("FROM case_counts", "FROM refreshed")},
weekly_before AS (
  SELECT date_trunc('week', date) AS week, zip, max(cases) - min(cases) AS cases FROM case_counts GROUP BY 1, 2
),
inactive_before AS (
  SELECT zip FROM weekly_before GROUP BY zip HAVING count(*) = 1 AND max(cases) = 0
),
changed AS (
  (SELECT zip FROM inactive EXCEPT SELECT zip FROM inactive_before)
  UNION (SELECT zip FROM inactive_before EXCEPT SELECT zip FROM inactive)
),
affected AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week FROM appended
  UNION SELECT week FROM weekly WHERE zip IN (SELECT zip FROM changed)
)
SELECT week, zip, cases, cases_per_100k FROM rates WHERE week IN (SELECT week FROM affected)"""
