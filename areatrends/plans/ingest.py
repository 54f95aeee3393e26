"""Ingest runs: landed reports in, validated rows appended to the counts table.

An ingest has two steps.  ``stage_reports`` parses and validates every
report of a set of landed lines once and writes two small tables to the
shared checkpoint folder: one verdict per report and the typed rows of the
valid ones.  ``ingest`` then chooses which reports load (see
``areatrends.operators.ingest``), lands the accepted rows in a staging
table (the choice reads the table it appends to), appends them one file per
date under a single-writer lock, and records each newly rejected report
once.  Running it again over the same reports appends nothing, because every
accepted report's keys are then stored.

The ``(spark, tables_dir)`` jobs below treat the folder's ``case_counts`` as
a read-only base snapshot and append to their own date-partitioned folder in
the shared checkpoint folder, so input tables are never written; pass a
``CountsTable`` to ingest into a real table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatrends import schemas
from areatrends.functions.captures import capture_day
from areatrends.operators import audit as audit_ops
from areatrends.operators import captures as capture_ops
from areatrends.operators import ingest as ingest_ops
from areatrends.operators.reports import DEFAULT_REJECT_WIDTHS
from areatrends.plans.captures import CAPTURE_IDS_SQL, REPORT_URL_FETCH_LIST_SQL, resolve_source
from areatrends.plans.reports import PARSE_CTES
from areatrends.plans.staging import StagedReports, stage_reports
from areatrends.session import new_work_dir, staged
from areatrends.sources import counts as store
from areatrends.sources import tables
from areatrends.sources.counts import CountsTable

# Start of the capture window when the table is still empty.
DEFAULT_START = dt.date(2018, 1, 1)
# Backfill runs stop this many days before the as-of date.
BACKFILL_LAG_DAYS = 14
# Reports captured this many days or more after their report date are late.
LATE_AFTER_DAYS = 7


def today() -> dt.date:
    """Today's date in UTC, the default as-of date of a run."""
    return dt.datetime.now(dt.timezone.utc).date()


def _append_new_rejects(spark: SparkSession, rejects: DataFrame, rejects_path: str) -> None:
    """Append rejects whose capture is not recorded yet.

    The recorded captures are listed when the plan is built and the new
    files are published only when the append commits, so reading and
    appending the same log in one job is safe.
    """
    fresh = rejects
    if store.table_exists(spark, rejects_path):
        seen = spark.read.schema(schemas.REJECTS).parquet(rejects_path).select("capture_id")
        fresh = fresh.join(seen, "capture_id", "left_anti")
    fresh.select("capture_id", "source_url", "reason").write.mode("append").parquet(rejects_path)


def _append_accepted(
    spark: SparkSession,
    valid: DataFrame,
    rows: DataFrame,
    stored: DataFrame,
    table: CountsTable,
    staging: str,
    before_append: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Append what loads next to ``stored``, by way of ``staging``; the caller holds the lock."""
    ingest_ops.accepted_rows(valid, rows, stored).write.parquet(staging)
    appended = spark.read.parquet(staging).select("capture_id", "source_url", "date", "zip", "cases")
    if before_append is not None:
        before_append(appended)
    table.append(appended)
    return appended


def ingest(
    spark: SparkSession,
    lines: DataFrame,
    table: CountsTable,
    rejects_path: str | None = None,
    widths: Sequence[int] = DEFAULT_REJECT_WIDTHS,
    before_append: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Validate ``lines`` as whole reports and append the accepted rows to ``table``.

    Returns them as read back: capture_id, source_url, date, zip, cases.
    ``before_append`` is called with the accepted rows before the table gains them.
    """
    staged = stage_reports(spark, lines, widths)
    with table.writer():
        valid = staged.valid_reports()
        staging = new_work_dir(spark, "append-staging")
        appended = _append_accepted(spark, valid, staged.rows, table.read(spark), table, staging, before_append)
    if rejects_path is not None:
        _append_new_rejects(spark, staged.rejects(), rejects_path)
    return appended


def working_table(spark: SparkSession, tables_dir: str, seed: bool = True) -> CountsTable:
    """A fresh appendable table in the shared checkpoint folder.

    With ``seed`` it extends the folder's ``case_counts`` as a read-only base
    snapshot; otherwise it starts empty.
    """
    path = new_work_dir(spark, "counts") + "/case_counts"
    base = tables.table_path(tables_dir, "case_counts") if seed else None
    table = CountsTable(path, base, private=True)
    table.create(spark)
    return table


def rejects_path_of(table: CountsTable) -> str:
    return table.path.rstrip("/") + "_rejects"


def ingest_reports(
    spark: SparkSession, tables_dir: str, table: CountsTable | None = None
) -> DataFrame:
    """Ingest all landed reports; returns the appended ``date, zip, cases``."""
    table = table or working_table(spark, tables_dir)
    appended = ingest(spark, tables.report_lines(spark, tables_dir), table, rejects_path_of(table))
    return appended.select("date", "zip", "cases")


def atomic_append(
    spark: SparkSession, tables_dir: str, table: CountsTable | None = None
) -> DataFrame:
    """Ingest all landed reports; returns the whole table afterwards."""
    table = table or working_table(spark, tables_dir)
    ingest(spark, tables.report_lines(spark, tables_dir), table, rejects_path_of(table))
    return table.read(spark)


def late_report_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that an ingest of all reports appends from late reports, with their lag.

    A report is late when captured ``LATE_AFTER_DAYS`` or more after its
    report date.  Nothing is dropped for lateness: the same rules as any
    other report apply, so this is a view of the ingest's accepted rows.
    The reports are parsed once into staging tables, which every later step
    reads.
    """
    staged = stage_reports(spark, tables.report_lines(spark, tables_dir))
    accepted = ingest_ops.accepted_rows(
        staged.valid_reports(), staged.rows, tables.case_counts(spark, tables_dir)
    )
    lag = F.datediff(capture_day(F.col("capture_id")), F.col("date"))
    return accepted.select(
        "date", "zip", "cases", "capture_id", lag.cast("int").alias("lag_days")
    ).where(F.col("lag_days") >= LATE_AFTER_DAYS)


def backfill_ingest(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | None = None,
    export_path: str | None = None,
) -> DataFrame:
    """History load into a new empty table, then export it as a seed CSV.

    Uses every report captured on or before ``as_of - 14 days`` (no cap),
    starts from an empty table without seeding, and returns the table.
    """
    as_of = as_of or today()
    cutoff = as_of - dt.timedelta(days=BACKFILL_LAG_DAYS)
    table = working_table(spark, tables_dir, seed=False)
    lines = tables.report_lines(spark, tables_dir).where(
        capture_day(F.col("capture_id")) <= F.lit(cutoff)
    )
    ingest(spark, lines, table, rejects_path_of(table))
    store.export_seed_csv(
        table.read(spark), export_path or new_work_dir(spark, "seed") + "/seed"
    )
    return table.read(spark)


def latest_capture_day(lines: DataFrame) -> dt.date | None:
    """The last day on which a landed report was captured; None without reports."""
    return lines.agg(F.max(capture_day(F.col("capture_id")))).first()[0]


def single_day_replay(
    spark: SparkSession,
    tables_dir: str,
    day: dt.date | None = None,
    table: CountsTable | None = None,
) -> DataFrame:
    """Reprocess the reports captured on ``day`` (default: the latest capture day).

    Returns every typed row of each valid report of that day, without the
    stored-date check or the earliest-capture choice.  The table gains only
    the keys it lacks, each from the smallest capture id listing it.
    """
    lines = tables.report_lines(spark, tables_dir)
    if day is None:
        day = latest_capture_day(lines)
    todays = lines.where(capture_day(F.col("capture_id")) == F.lit(day))
    staged = stage_reports(spark, todays)
    table = table or working_table(spark, tables_dir)
    staging = new_work_dir(spark, "replay-staging")
    with table.writer():
        keys = ingest_ops.stored_keys_on_dates(table.read(spark), staged.rows)
        first = staged.rows.join(keys, ["date", "zip"], "left_anti").groupBy("date", "zip").agg(
            F.min_by("cases", "capture_id").alias("cases")
        )
        first.write.parquet(staging)
        table.append(spark.read.parquet(staging))
    return staged.rows.select("capture_id", "source_url", "date", "zip", "cases")


def ingest_window(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | None = None,
    backfill: bool = False,
) -> DataFrame:
    """The capture-date range of a run: high-water mark (or 2018-01-01) to as-of.

    In backfill mode the range ends 14 days before the as-of date.
    """
    return window_of(tables.case_counts(spark, tables_dir), as_of or today(), backfill)


def window_of(counts: DataFrame, as_of: dt.date, backfill: bool) -> DataFrame:
    """One row: from_date, to_date and both as yyyyMMdd text."""
    to_date = as_of - dt.timedelta(days=BACKFILL_LAG_DAYS) if backfill else as_of
    frm = F.coalesce(F.max("date"), F.lit(DEFAULT_START))
    return counts.agg(frm.alias("from_date")).select(
        "from_date",
        F.lit(to_date).alias("to_date"),
        F.date_format("from_date", "yyyyMMdd").alias("from_text"),
        F.date_format(F.lit(to_date), "yyyyMMdd").alias("to_text"),
    )


def daily_ingest_run(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    as_of: dt.date | None = None,
    backfill: bool = False,
    seed_only: bool = False,
    table: CountsTable | None = None,
    cap: int = capture_ops.DEFAULT_CAP,
) -> DataFrame:
    """The scheduled daily job: window from the high-water mark, capped fetch list, ingest.

    Creates the table first when it is absent (seeded from the folder's
    ``case_counts`` unless in backfill mode); with ``seed_only`` it stops
    there.  Only the landed reports on the fetch list are read.  Returns the
    appended ``date, zip, cases``.
    """
    as_of = as_of or today()
    table = table or working_table(spark, tables_dir)
    seeded = table.base is None and not backfill
    table.create(spark, tables.case_counts(spark, tables_dir) if seeded else None)
    if seed_only:
        return spark.createDataFrame([], schemas.COUNTS)
    window = window_of(table.read(spark), as_of, backfill).first()
    fetch = capture_ops.capture_fetch_list(
        tables.archive_captures(spark, tables_dir), resolve_source(spark, tables_dir, source),
        window["from_date"], window["to_date"], None if backfill else cap, backfill,
    )
    # The ingest reads the lines more than once; the archive is read once.
    fetch_path = new_work_dir(spark, "fetch-list")
    fetch.select("capture_id").distinct().write.parquet(fetch_path)
    listed = tables.report_lines(spark, tables_dir).join(
        spark.read.parquet(fetch_path), "capture_id", "left_semi"
    )
    appended = ingest(spark, listed, table, rejects_path_of(table))
    return appended.select("date", "zip", "cases")


def catch_up_ingest(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    as_of: dt.date | None = None,
    cap: int = capture_ops.DEFAULT_CAP,
    table: CountsTable | None = None,
) -> DataFrame:
    """Repeat capped daily runs from the stored high-water mark until one appends nothing.

    The landed reports are parsed and validated once and the report URL's
    timed captures are staged once; each run then only builds its capped
    fetch list and stages the rows of the listed reports that load.  The table
    gains what all runs staged in one append at the end, under a writer lock
    that is held from the first look at the table, so no other writer's rows are
    missed.  The driver keeps the high-water mark and the ids of the captures
    fetched from this one URL.  Returns every row appended over all runs.
    """
    as_of = as_of or today()
    src = resolve_source(spark, tables_dir, source)
    table = table or working_table(spark, tables_dir)
    staged = stage_reports(spark, tables.report_lines(spark, tables_dir))
    captures_path = new_work_dir(spark, "source-captures")
    capture_ops.captures_in_window(
        tables.archive_captures(spark, tables_dir), src, None, as_of
    ).write.parquet(captures_path)
    captures = spark.read.parquet(captures_path)
    work, runs = new_work_dir(spark, "catch-up"), 0
    fetched: set[str] = set()
    with table.writer():
        before = stored = table.read(spark)
        mark = stored.agg(F.max("date")).first()[0]
        while True:
            fetch = capture_ops.capture_fetch_list(
                captures, src, mark or DEFAULT_START, as_of, cap, False
            )
            # At most ``cap`` captures: a bounded list, fetched to filter the staged reports.
            ids = [row.capture_id for row in fetch.select("capture_id").collect()]
            if not ids:
                break
            fetched.update(ids)
            listed = staged.listed_ids(ids)
            accepted = ingest_ops.accepted_rows(listed.valid_reports(), listed.rows, stored)
            accepted.write.parquet(f"{work}/run={runs}")
            newest = spark.read.parquet(f"{work}/run={runs}").agg(F.max("date")).first()[0]
            runs += 1
            if newest is None:
                break
            mark = max(mark or newest, newest)
            # What all runs staged is one folder, so the plan stays as long as it is.
            stored = before.unionByName(store.read_counts(spark, work))
        if runs:
            table.append(store.read_counts(spark, work))
            _append_new_rejects(spark, staged.listed_ids(sorted(fetched)).rejects(), rejects_path_of(table))
    if not runs:
        return spark.createDataFrame([], schemas.COUNTS)
    return store.read_counts(spark, work)


def publisher_ingest_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report URL and capture day: captures listed and fetched, reports landed,
    valid, rejected and loaded by an ingest of all landed reports.

    The report URLs are those of the landed reports (one row per publisher);
    the archive is filtered to them before anything else.
    """
    lines = tables.report_lines(spark, tables_dir)
    urls = lines.select(F.col("source_url").alias("original")).distinct()
    timed = capture_ops.with_capture_times(
        tables.archive_captures(spark, tables_dir).join(urls, "original", "left_semi")
    )
    staged = stage_reports(spark, lines)
    accepted = ingest_ops.accepted_rows(
        staged.valid_reports(), staged.rows, tables.case_counts(spark, tables_dir)
    )
    return audit_ops.ingest_health(timed, staged.reports, accepted).select(
        "source_url", "day", "listed", "fetched_ok", "landed", "valid", "rejected", "loaded"
    )


def correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a publisher's newest report of a date differs from what an ingest stores.

    The ingest keeps the first report of a date and ignores corrections; this
    job shows them and changes nothing.
    """
    staged = stage_reports(spark, tables.report_lines(spark, tables_dir))
    counts = tables.case_counts(spark, tables_dir)
    accepted = ingest_ops.accepted_rows(staged.valid_reports(), staged.rows, counts)
    stored = counts.unionByName(accepted.select("date", "zip", "cases"))
    return audit_ops.correction_audit(staged.valid_reports(), staged.rows, stored)


def regional_conflicts(spark: SparkSession, tables_dir: str, table: CountsTable | None = None) -> DataFrame:
    """Load the reports of publishers whose areas overlap, and show what is lost between them.

    The reports are loaded into ``table`` (a new one by default) by the rules of
    ``ingest_reports``, as if it were empty; what it already holds is not appended
    again.  Returns one row per report that another publisher's report kept out.
    """
    table = table or working_table(spark, tables_dir, seed=False)
    reports = stage_reports(spark, tables.read_table(spark, tables_dir, "regional_reports"))
    winners = ingest_ops.first_report_per_date(reports.valid_reports()).select("capture_id")
    candidates = staged(reports.rows.join(winners, "capture_id", "left_semi"), "candidates")
    loaded = staged(ingest_ops.drop_conflicts(candidates), "loaded")
    with table.writer():
        blocked = ingest_ops.blocked_by_stored(loaded, table.read(spark))
        new = staged(loaded.join(blocked, "capture_id", "left_anti"), "append-staging")
        table.append(new)
        _append_new_rejects(spark, reports.rejects(), rejects_path_of(table))
    return ingest_ops.report_conflicts(candidates, loaded)


def first_daily_run(
    spark: SparkSession,
    tables_dir: str,
    seed_csv_path: str,
    table: CountsTable | None = None,
    source: str | None = None,
    as_of: dt.date | None = None,
    seed_only: bool = False,
) -> DataFrame:
    """The daily job on a new installation; returns the whole table afterwards.

    An absent table is created and filled from the seed CSV; one that exists is
    not seeded again.  Then the daily run loads new reports up to ``as_of`` (the
    latest capture day of the landed reports by default), unless ``seed_only``.
    """
    table = table or CountsTable(new_work_dir(spark, "counts") + "/case_counts", private=True)
    table.create(spark, store.seed_csv_load(spark, seed_csv_path))
    if not seed_only:
        as_of = as_of or latest_capture_day(tables.report_lines(spark, tables_dir))
        daily_ingest_run(spark, tables_dir, source, as_of, table=table)
    return table.read(spark)


def snapshot_export(
    spark: SparkSession, tables_dir: str, export_path: str | None = None
) -> DataFrame:
    """Write the counts table as a headerless seed CSV and read it back."""
    path = export_path or new_work_dir(spark, "export") + "/seed"
    store.export_seed_csv(tables.case_counts(spark, tables_dir), path)
    return store.seed_csv_load(spark, path)


def table_bootstrap(
    spark: SparkSession,
    table_path: str,
    seed_csv_path: str,
    backfill: bool = False,
    seed_only: bool = False,
) -> DataFrame:
    """Create the table if absent, seeded from the CSV unless in backfill mode.

    An existing table is left unchanged.  Returns the table's rows.  This step
    loads no reports, so ``seed_only`` changes nothing here; it is taken so that
    a run's options can be passed on as they are.
    """
    seed = None if backfill else store.seed_csv_load(spark, seed_csv_path)
    store.create_table(spark, table_path, seed)
    return store.read_counts(spark, table_path)


# Reference SQL (DuckDB) over the input tables, with the jobs' default
# parameters (as-of date today, the landed reports' URL, a cap of 100).

def _accepted_sql(extra_ctes: str = "", listed: str = "TRUE", stored: str = "case_counts") -> str:
    return f"""WITH {PARSE_CTES}{extra_ctes},
winners AS (
  SELECT source_url, report_date AS date, min(capture_id) AS capture_id
  FROM verdict WHERE reason IS NULL AND {listed} GROUP BY source_url, report_date
),
wrows AS (SELECT t.capture_id, t.source_url, t.date, t.zip, t.cases
          FROM typed t JOIN winners w USING (capture_id)),
blocked AS (
  SELECT DISTINCT r.capture_id FROM wrows r JOIN {stored} c ON c.date = r.date AND c.zip = r.zip
),
remaining AS (SELECT * FROM wrows WHERE capture_id NOT IN (SELECT capture_id FROM blocked)),
losers AS (
  SELECT DISTINCT capture_id FROM (
    SELECT capture_id, min(capture_id) OVER (PARTITION BY date, zip) AS m FROM remaining) x
  WHERE capture_id > m
),
accepted AS (
  SELECT * FROM remaining WHERE capture_id NOT IN (SELECT capture_id FROM losers)
)"""


APPENDED_ROWS_SQL = _accepted_sql() + "\nSELECT date, zip, cases FROM accepted"

TABLE_AFTER_APPEND_SQL = (
    _accepted_sql()
    + "\nSELECT date, zip, cases FROM case_counts UNION ALL SELECT date, zip, cases FROM accepted"
)

LATE_APPENDED_ROWS_SQL = _accepted_sql() + """
SELECT date, zip, cases, capture_id,
       CAST(date_diff('day', date, CAST(strptime(substr(capture_id, 1, 8), '%Y%m%d') AS DATE))
            AS INTEGER) AS lag_days
FROM accepted
WHERE date_diff('day', date, CAST(strptime(substr(capture_id, 1, 8), '%Y%m%d') AS DATE)) >= 7"""

BACKFILL_TABLE_SQL = _accepted_sql(
    extra_ctes=""",
empty_store AS (SELECT * FROM case_counts WHERE FALSE)""",
    listed="CAST(strptime(substr(capture_id, 1, 8), '%Y%m%d') AS DATE) <= current_date - 14",
    stored="empty_store",
) + "\nSELECT date, zip, cases FROM accepted"

LATEST_DAY_REPLAY_SQL = f"""WITH {PARSE_CTES},
day AS (SELECT max(substr(capture_id, 1, 8)) AS d FROM report_lines)
SELECT t.capture_id, t.source_url, t.date, t.zip, t.cases
FROM typed t JOIN verdict v USING (capture_id)
WHERE v.reason IS NULL AND substr(t.capture_id, 1, 8) = (SELECT d FROM day)"""

RUN_WINDOW_SQL = """
SELECT COALESCE(max(date), DATE '2018-01-01') AS from_date, current_date AS to_date,
       strftime(COALESCE(max(date), DATE '2018-01-01'), '%Y%m%d') AS from_text,
       strftime(current_date, '%Y%m%d') AS to_text
FROM case_counts
"""

DAILY_RUN_APPENDED_SQL = _accepted_sql(
    extra_ctes=f""",
fetched AS (
  SELECT * FROM ({REPORT_URL_FETCH_LIST_SQL.replace(
      "WHERE original = (SELECT min(source_url) FROM report_lines) AND capture_ts IS NOT NULL",
      "WHERE original = (SELECT min(source_url) FROM report_lines) AND capture_ts IS NOT NULL"
      " AND CAST(capture_ts AS DATE) BETWEEN (SELECT max(date) FROM case_counts)"
      " AND current_date")}) f
)""",
    listed="capture_id IN (SELECT capture_id FROM fetched)",
) + "\nSELECT date, zip, cases FROM accepted"

INGEST_HEALTH_SQL = _accepted_sql() + f""",
timed AS ({CAPTURE_IDS_SQL.replace('SELECT url,', 'SELECT *,', 1)}),
caps AS (
  SELECT original AS source_url, CAST(capture_ts AS DATE) AS day,
         count(*) AS listed, count(*) FILTER (WHERE status = 200) AS fetched_ok
  FROM timed
  WHERE capture_ts IS NOT NULL AND original IN (SELECT source_url FROM report_lines)
  GROUP BY 1, 2
),
rep AS (
  SELECT source_url, CAST(strptime(substr(capture_id, 1, 8), '%Y%m%d') AS DATE) AS day,
         count(*) AS landed, count(*) FILTER (WHERE reason IS NULL) AS valid,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
  FROM verdict GROUP BY 1, 2
),
ld AS (
  SELECT source_url, CAST(strptime(substr(capture_id, 1, 8), '%Y%m%d') AS DATE) AS day,
         count(DISTINCT capture_id) AS loaded
  FROM accepted GROUP BY 1, 2
),
keys AS (
  SELECT source_url, day FROM caps UNION SELECT source_url, day FROM rep
  UNION SELECT source_url, day FROM ld
)
SELECT k.source_url, k.day,
       CAST(COALESCE(c.listed, 0) AS BIGINT) AS listed,
       CAST(COALESCE(c.fetched_ok, 0) AS BIGINT) AS fetched_ok,
       CAST(COALESCE(r.landed, 0) AS BIGINT) AS landed,
       CAST(COALESCE(r.valid, 0) AS BIGINT) AS valid,
       CAST(COALESCE(r.rejected, 0) AS BIGINT) AS rejected,
       CAST(COALESCE(l.loaded, 0) AS BIGINT) AS loaded
FROM keys k
LEFT JOIN caps c USING (source_url, day)
LEFT JOIN rep r USING (source_url, day)
LEFT JOIN ld l USING (source_url, day)"""

CORRECTED_COUNTS_SQL = f"""WITH stored AS ({TABLE_AFTER_APPEND_SQL}),
{PARSE_CTES},
newest AS (
  SELECT source_url, report_date, max(capture_id) AS capture_id
  FROM verdict WHERE reason IS NULL GROUP BY source_url, report_date
)
SELECT t.source_url, t.date, t.zip, t.capture_id, t.cases AS reported_cases,
       s.cases AS stored_cases, t.cases - s.cases AS change,
       CASE WHEN s.zip IS NULL THEN 'missing' ELSE 'changed' END AS kind
FROM typed t JOIN newest USING (capture_id) LEFT JOIN stored s ON s.date = t.date AND s.zip = t.zip
WHERE s.zip IS NULL OR t.cases IS DISTINCT FROM s.cases"""
