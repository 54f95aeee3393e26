"""Jobs over the web-archive listing of a data folder.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.  When no
``source`` is given, jobs use the report URL of the landed reports (the
smallest, should there be several publishers).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatrends.operators import captures as ops
from areatrends.session import staged
from areatrends.sources import tables


def default_source(spark: SparkSession, tables_dir: str) -> str | None:
    """The report URL of the landed reports (smallest if several)."""
    row = tables.report_lines(spark, tables_dir).agg(F.min("source_url")).first()
    return row[0] if row else None


def resolve_source(spark: SparkSession, tables_dir: str, source: str | None) -> str:
    """``source`` when given, else the landed reports' report URL."""
    chosen = source if source is not None else default_source(spark, tables_dir)
    if chosen is None:
        raise ValueError("no report URL given and no landed reports to take one from")
    return chosen


def capture_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture id and capture time of every archive capture."""
    return ops.capture_timestamps(tables.archive_captures(spark, tables_dir))


def captures_in_window(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    lo: dt.date | None = None,
    hi: dt.date | None = None,
) -> DataFrame:
    """Captures of one report URL with a capture date in ``[lo, hi]`` (open when None)."""
    return ops.captures_in_window(
        tables.archive_captures(spark, tables_dir), resolve_source(spark, tables_dir, source), lo, hi
    )


def fetched_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures whose fetch returned HTTP 200."""
    return ops.fetched_captures(tables.archive_captures(spark, tables_dir))


def unique_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest capture of each distinct content digest."""
    return ops.unique_captures(tables.archive_captures(spark, tables_dir))


def capture_cap(
    spark: SparkSession, tables_dir: str, source: str | None = None, n: int = ops.DEFAULT_CAP
) -> DataFrame:
    """The first ``n`` unique captures of a report URL, ranked."""
    unique = ops.unique_captures(tables.archive_captures(spark, tables_dir))
    return ops.capture_cap(unique, resolve_source(spark, tables_dir, source), n)


def capture_fetch_list(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    lo: dt.date | None = None,
    hi: dt.date | None = None,
    cap: int = ops.DEFAULT_CAP,
    backfill: bool = False,
) -> DataFrame:
    """The captures of a report URL that a run downloads."""
    return ops.capture_fetch_list(
        tables.archive_captures(spark, tables_dir),
        resolve_source(spark, tables_dir, source), lo, hi, cap, backfill,
    )



def refetch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report contents of all publishers that never landed, to be fetched again."""
    return ops.refetch_list(
        tables.archive_captures(spark, tables_dir), tables.report_lines(spark, tables_dir)
    )


def archive_site_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archive holds per site and month; its summaries also serve longer periods."""
    summaries = staged(ops.site_summaries(tables.archive_captures(spark, tables_dir)), "site-summaries")
    return ops.site_profile(summaries, "month")


# Reference SQL (DuckDB) over the input tables, with the jobs' default parameters.

CAPTURE_IDS_SQL = """
SELECT url,
       NULLIF(regexp_extract(url, '/web/([0-9]+)/', 1), '') AS capture_id,
       CASE WHEN length(NULLIF(regexp_extract(url, '/web/([0-9]+)/', 1), '')) = 14
            THEN CAST(try_strptime(regexp_extract(url, '/web/([0-9]+)/', 1), '%Y%m%d%H%M%S') AS TIMESTAMP)
       END AS capture_ts
FROM archive_captures
"""

CAPTURES_OF_REPORT_URL_SQL = f"""
WITH t AS ({CAPTURE_IDS_SQL.replace('SELECT url,', 'SELECT *,', 1)})
SELECT url, original, mime, status, digest, length, capture_id, capture_ts
FROM t
WHERE original = (SELECT min(source_url) FROM report_lines) AND capture_ts IS NOT NULL
"""

CAPTURES_FETCHED_OK_SQL = """
SELECT url, original, digest, length FROM archive_captures WHERE status = 200
"""

EARLIEST_CAPTURE_PER_DIGEST_SQL = f"""
WITH t AS ({CAPTURE_IDS_SQL.replace('SELECT url,', 'SELECT *,', 1)}),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY digest
    ORDER BY capture_ts, url, CASE WHEN status = 200 THEN 0 ELSE 1 END, status NULLS LAST) AS rn
  FROM t WHERE capture_ts IS NOT NULL
)
SELECT digest, url, original, status, capture_id, capture_ts FROM r WHERE rn = 1
"""

FIRST_100_UNIQUE_CAPTURES_SQL = f"""
WITH u AS ({EARLIEST_CAPTURE_PER_DIGEST_SQL}),
r AS (
  SELECT *, row_number() OVER (ORDER BY capture_ts, url, digest) AS rank
  FROM u WHERE original = (SELECT min(source_url) FROM report_lines)
)
SELECT CAST(rank AS INTEGER) AS rank, capture_id, capture_ts, url, digest, status
FROM r WHERE rank <= 100
"""

REPORT_URL_FETCH_LIST_SQL = f"""
WITH w AS ({CAPTURES_OF_REPORT_URL_SQL}),
d AS (
  SELECT *, row_number() OVER (
    PARTITION BY digest
    ORDER BY capture_ts, url, CASE WHEN status = 200 THEN 0 ELSE 1 END, status NULLS LAST) AS rn
  FROM w
),
c AS (
  SELECT * FROM d WHERE rn = 1 ORDER BY capture_ts, url, digest LIMIT 100
)
SELECT capture_id, capture_ts, url, digest FROM c WHERE status = 200
"""

REPORTS_NEVER_LANDED_SQL = f"""
WITH t AS ({CAPTURE_IDS_SQL.replace('SELECT url,', 'SELECT *,', 1)}),
r AS (SELECT * FROM t WHERE original LIKE '%/daily-cases-by-zip.pdf' AND capture_ts IS NOT NULL),
landed AS (
  SELECT DISTINCT original, digest FROM r
  WHERE (original, capture_id) IN (SELECT (source_url, capture_id) FROM report_lines)
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY original, digest
    ORDER BY CASE WHEN status = 200 THEN 0 ELSE 1 END, capture_ts, url) AS rn
  FROM r
),
urls AS (SELECT original, digest, count(DISTINCT url) AS captures FROM r GROUP BY original, digest)
SELECT original AS source_url, digest, captures, url, capture_id
FROM ranked JOIN urls USING (original, digest) ANTI JOIN landed USING (original, digest)
WHERE rn = 1
"""
