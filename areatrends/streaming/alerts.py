"""Alerts kept current while captures and landed reports arrive as streams.

The streams reduce what arrives to one row per landed report and one per
archived capture of a report, in any order and however often a row is repeated.
That state is as small as the number of reports.  It is written per batch and
restored from the checkpoint after a stop, so nothing is lost or counted twice.
The alerts follow from it whenever they are asked for; a report that lands late
takes its alert back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatrends import schemas
from areatrends.operators import alerts
from areatrends.operators.captures import REPORT_SUFFIX, with_capture_times
from areatrends.session import new_work_dir
from areatrends.sources.tables import table_path
from areatrends.streaming.aggregates import drain, latest_versions

DEFAULT_MAX_FILES_PER_TRIGGER = 50


def _arriving(spark: SparkSession, tables_dir: str, name: str, max_files: int) -> DataFrame:
    path = table_path(tables_dir, name)
    # A pattern, because a table can be one file or a folder of them.
    return (
        spark.readStream.schema(schemas.TABLES[name])
        .option("maxFilesPerTrigger", max_files)
        .parquet(f"{path[:-1]}[{path[-1]}]")
    )


def landed_reports(spark: SparkSession, tables_dir: str, name: str, work_dir: str, max_files: int) -> DataFrame:
    """``capture_id, source_url`` of every report that has landed so far."""
    lines = _arriving(spark, tables_dir, name, max_files)
    reports = lines.groupBy("capture_id").agg(F.min("source_url").alias("source_url"))
    drain(reports, f"{work_dir}/landed", f"{work_dir}/landed-checkpoint", ["capture_id"])
    return latest_versions(spark, f"{work_dir}/landed", ["capture_id"])


def listed_reports(spark: SparkSession, tables_dir: str, work_dir: str, max_files: int) -> DataFrame:
    """``original, url, capture_ts`` of every archived capture of a report listed so far."""
    captures = _arriving(spark, tables_dir, "archive_captures", max_files)
    timed = with_capture_times(captures.where(F.col("original").endswith(REPORT_SUFFIX)))
    keys = ["original", "url"]
    listed = timed.where("capture_ts is not null").groupBy(*keys).agg(F.max("capture_ts").alias("capture_ts"))
    drain(listed, f"{work_dir}/listed", f"{work_dir}/listed-checkpoint", keys)
    return latest_versions(spark, f"{work_dir}/listed", keys)


def silent_publisher_alarms(
    spark: SparkSession,
    tables_dir: str,
    days: int = 3,
    work_dir: str | None = None,
    max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Publishers from whom no report arrived for more than ``days`` days, one row per silence.

    Takes in what has arrived since the last call with the same ``work_dir``.
    """
    work_dir = work_dir or new_work_dir(spark, "silences")
    landed = landed_reports(spark, tables_dir, "regional_reports", work_dir, max_files_per_trigger)
    return alerts.silent_publishers(landed, days)


def unlanded_capture_alerts(
    spark: SparkSession,
    tables_dir: str,
    days: int = 2,
    work_dir: str | None = None,
    max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Archived captures of a report after which none of that URL landed within ``days`` days.

    Takes in what has arrived since the last call with the same ``work_dir``.
    """
    work_dir = work_dir or new_work_dir(spark, "unlanded")
    listed = listed_reports(spark, tables_dir, work_dir, max_files_per_trigger)
    landed = landed_reports(spark, tables_dir, "report_lines", work_dir, max_files_per_trigger)
    return alerts.unlanded_captures(listed, landed, days)


# Reference SQL (DuckDB) over the tables as they stand once everything has arrived.

SILENCES_SQL = """
WITH arrivals AS (
  SELECT DISTINCT source_url, capture_id, strptime(capture_id, '%Y%m%d%H%M%S') AS seen FROM regional_reports
)
SELECT source_url, capture_id, seen AS last_seen, seen + INTERVAL 3 DAY AS alarm_at
FROM arrivals a
WHERE seen + INTERVAL 3 DAY < (SELECT max(seen) FROM arrivals)
  AND NOT EXISTS (SELECT 1 FROM arrivals b
                  WHERE b.source_url = a.source_url AND b.seen > a.seen AND b.seen <= a.seen + INTERVAL 3 DAY)"""

NEVER_LANDED_IN_TIME_SQL = """
WITH landed AS (
  SELECT DISTINCT source_url, strptime(capture_id, '%Y%m%d%H%M%S') AS seen FROM report_lines
),
listed AS (
  SELECT DISTINCT original AS source_url, url,
         try_strptime(regexp_extract(url, '/web/([0-9]+)/', 1), '%Y%m%d%H%M%S') AS capture_ts
  FROM archive_captures
  WHERE original LIKE '%/daily-cases-by-zip.pdf' AND length(regexp_extract(url, '/web/([0-9]+)/', 1)) = 14
)
SELECT source_url, url, capture_ts, capture_ts + INTERVAL 2 DAY AS alert_at
FROM listed l
WHERE capture_ts + INTERVAL 2 DAY < (SELECT max(seen) FROM landed)
  AND NOT EXISTS (SELECT 1 FROM landed r WHERE r.source_url = l.source_url
                  AND r.seen BETWEEN l.capture_ts AND l.capture_ts + INTERVAL 2 DAY)"""
