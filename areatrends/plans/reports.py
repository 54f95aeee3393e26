"""Jobs that parse and validate the landed reports of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatrends.operators import audit
from areatrends.operators import ingest as ingest_ops
from areatrends.operators import reports as ops
from areatrends.plans.staging import judge_reports, rejected_reports, stage_reports, valid_reports
from areatrends.sources import tables


def _parse(spark: SparkSession, tables_dir: str) -> ops.ReportParse:
    return ops.ReportParse(tables.report_lines(spark, tables_dir))


def report_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report line split into its CSV cells."""
    return ops.report_cells(tables.report_lines(spark, tables_dir))


def header_locate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table header line of every report."""
    return ops.header_locate(tables.report_lines(spark, tables_dir))


def layout_reject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose header is seven cells wide, a layout known to misalign."""
    return ops.layout_reject(tables.report_lines(spark, tables_dir))


def column_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header and data lines without the row-number and rate columns."""
    return ops.column_cleanup(_parse(spark, tables_dir).parsed)


def report_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'Data through' date of every report."""
    return ops.report_dates(tables.report_lines(spark, tables_dir))


def stack_column_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ZIP/count pair of every data line."""
    return _parse(spark, tables_dir).pairs.select(
        "capture_id", "line_no", "pair_no", "zip_text", "count_text"
    )


def valid_zip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose ZIP cell starts with a digit."""
    return _parse(spark, tables_dir).valid.select(
        "capture_id", "line_no", "pair_no", "zip_text", "count_text"
    )


def clean_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count cells without thousands separators."""
    return ops.clean_counts(_parse(spark, tables_dir).valid).select(
        "capture_id", "line_no", "pair_no", "count_text", "count_clean"
    )


def typed_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ZIP/count pairs stamped with their report date."""
    return _parse(spark, tables_dir).typed


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIPs listed more than once within one report."""
    return ops.duplicate_keys(_parse(spark, tables_dir).typed)


def report_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid report with the first check it fails."""
    return rejected_reports(judge_reports(spark, tables.report_lines(spark, tables_dir)))


def first_report_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest valid capture per publisher and report date."""
    reports = judge_reports(spark, tables.report_lines(spark, tables_dir))
    return ingest_ops.first_report_per_date(valid_reports(reports))


def new_dates_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning reports whose listed (date, zip) keys are not stored yet."""
    staged = stage_reports(spark, tables.report_lines(spark, tables_dir))
    winners = ingest_ops.first_report_per_date(staged.valid_reports())
    rows = staged.rows.join(winners.select("capture_id"), "capture_id", "left_semi")
    return ingest_ops.new_dates_only(winners, rows, tables.case_counts(spark, tables_dir))


def ingest_rejects_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected reports per publisher and reason, with first and last capture ids."""
    return audit.ingest_rejects_summary(report_rejects(spark, tables_dir))


# Reference SQL (DuckDB) over the input tables.  Cells are split by masking
# commas inside quotes (odd-numbered pieces between double quotes), which is
# independent of the lookahead split the jobs use.

REPORT_LINE_CELLS_SQL = """
SELECT capture_id, line_no,
  list_transform(
    string_split(
      array_to_string(
        list_transform(string_split(line, '"'),
                       lambda p, i: CASE WHEN i % 2 = 0 THEN replace(p, ',', chr(1)) ELSE p END),
        '"'),
      ','),
    lambda c: replace(regexp_replace(c, '^"(.*)"$', '\\1'), chr(1), ',')) AS cells
FROM report_lines
"""

HEADER_LINE_PER_REPORT_SQL = """
SELECT capture_id,
  CAST(COALESCE(min(CASE WHEN contains(line, 'Case Count') THEN line_no END),
                min(CASE WHEN contains(line, 'Zip Code,Count') THEN line_no END)) AS INTEGER)
    AS header_line_no
FROM report_lines GROUP BY capture_id
"""

REPORT_DATE_SQL = """
WITH h AS (SELECT DISTINCT capture_id, header_text FROM report_lines),
m AS (
  SELECT capture_id,
         regexp_extract(header_text, 'Data through ([0-9]+)/([0-9]+)/([0-9]+)', 1) AS mo,
         regexp_extract(header_text, 'Data through ([0-9]+)/([0-9]+)/([0-9]+)', 2) AS dy,
         regexp_extract(header_text, 'Data through ([0-9]+)/([0-9]+)/([0-9]+)', 3) AS yr
  FROM h
)
SELECT capture_id,
  CASE WHEN length(yr) = 4 THEN
    try_cast(yr || '-' || lpad(mo, 2, '0') || '-' || lpad(dy, 2, '0') AS DATE)
  END AS report_date
FROM m
"""

# All parsing stages as one chain of CTEs; the named queries below select from it.
PARSE_CTES = f"""
cells AS ({REPORT_LINE_CELLS_SQL}),
hdr AS ({HEADER_LINE_PER_REPORT_SQL}),
dates AS ({REPORT_DATE_SQL}),
src AS (SELECT DISTINCT capture_id, source_url FROM report_lines),
hcells AS (
  SELECT h.capture_id, h.header_line_no, c.cells AS header_cells
  FROM hdr h JOIN cells c ON c.capture_id = h.capture_id AND c.line_no = h.header_line_no
),
masks AS (
  SELECT capture_id, header_line_no, len(header_cells) AS width,
    list_transform(header_cells, lambda x, i:
      NOT ((i = 1 AND regexp_full_match(x, '[0-9]*')) OR x = 'Rate per 100,000*')) AS keep
  FROM hcells
),
cleaned AS (
  SELECT c.capture_id, c.line_no, m.header_line_no, m.width,
    list_filter(c.cells, lambda x, i: COALESCE(m.keep[i], TRUE)) AS cells,
    len(list_filter(m.keep, lambda k: k)) AS clean_width
  FROM cells c JOIN masks m ON c.capture_id = m.capture_id
  WHERE m.width <> 7 AND c.line_no >= m.header_line_no
),
pairs AS (
  SELECT c.capture_id, c.line_no, CAST(k AS INTEGER) AS pair_no,
         c.cells[2 * k + 1] AS zip_text, c.cells[2 * k + 2] AS count_text
  FROM cleaned c, range(0, CAST(floor(c.clean_width / 2) AS BIGINT)) AS r(k)
  WHERE c.line_no > c.header_line_no
),
valid AS (
  SELECT * FROM pairs WHERE regexp_matches(zip_text, '^[0-9]')
),
typed AS (
  SELECT v.capture_id, s.source_url, v.line_no, v.pair_no, d.report_date AS date,
    CASE WHEN regexp_full_match(v.zip_text, '[0-9]+(\\.0)?')
         THEN try_cast(regexp_replace(v.zip_text, '\\.0$', '') AS INTEGER) END AS zip,
    CASE WHEN regexp_full_match(replace(v.count_text, ',', ''), '[0-9]+(\\.[0-9]+)?')
         THEN try_cast(replace(v.count_text, ',', '') AS DOUBLE) END AS cases
  FROM valid v JOIN src s USING (capture_id) JOIN dates d USING (capture_id)
),
dups AS (
  SELECT capture_id, zip, count(*) AS n FROM typed WHERE zip IS NOT NULL
  GROUP BY capture_id, zip HAVING count(*) > 1
),
verdict AS (
  SELECT s.capture_id, s.source_url, d.report_date,
    CASE
      WHEN h.header_line_no IS NULL THEN 'no_header'
      WHEN m.width = 7 THEN 'layout'
      WHEN d.report_date IS NULL THEN 'bad_date'
      WHEN NOT EXISTS (SELECT 1 FROM valid v WHERE v.capture_id = s.capture_id) THEN 'empty'
      WHEN EXISTS (SELECT 1 FROM typed t WHERE t.capture_id = s.capture_id
                   AND (t.zip IS NULL OR t.cases IS NULL)) THEN 'bad_value'
      WHEN EXISTS (SELECT 1 FROM dups x WHERE x.capture_id = s.capture_id) THEN 'duplicate_key'
    END AS reason
  FROM src s JOIN hdr h USING (capture_id) JOIN dates d USING (capture_id)
  LEFT JOIN masks m USING (capture_id)
)
"""

COLUMN_CLEANUP_SQL = f"WITH {PARSE_CTES} SELECT capture_id, line_no, cells FROM cleaned"

COLUMN_PAIRS_SQL = f"""WITH {PARSE_CTES}
SELECT capture_id, line_no, pair_no, zip_text, count_text FROM pairs"""

ZIP_PAIRS_SQL = f"""WITH {PARSE_CTES}
SELECT capture_id, line_no, pair_no, zip_text, count_text FROM valid"""

COUNT_CELLS_WITHOUT_SEPARATORS_SQL = f"""WITH {PARSE_CTES}
SELECT capture_id, line_no, pair_no, count_text, replace(count_text, ',', '') AS count_clean
FROM valid"""

TYPED_PAIRS_SQL = f"""WITH {PARSE_CTES}
SELECT capture_id, source_url, line_no, pair_no, date, zip, cases,
       (zip IS NOT NULL AND cases IS NOT NULL) AS ok
FROM typed"""

SEVEN_WIDE_HEADERS_SQL = f"""WITH {PARSE_CTES}
SELECT m.capture_id, s.source_url, CAST(m.width AS INTEGER) AS width
FROM masks m JOIN src s USING (capture_id) WHERE m.width = 7"""

REPEATED_ZIPS_SQL = f"""WITH {PARSE_CTES}
SELECT capture_id, zip, n FROM dups"""

REJECTED_REPORTS_SQL = f"""WITH {PARSE_CTES}
SELECT capture_id, source_url, reason FROM verdict WHERE reason IS NOT NULL"""

EARLIEST_VALID_REPORT_SQL = f"""WITH {PARSE_CTES}
SELECT source_url, report_date AS date, min(capture_id) AS capture_id, count(*) AS candidates
FROM verdict WHERE reason IS NULL GROUP BY source_url, report_date"""

UNSTORED_WINNING_REPORTS_SQL = f"""WITH {PARSE_CTES},
winners AS (
  SELECT source_url, report_date AS date, min(capture_id) AS capture_id
  FROM verdict WHERE reason IS NULL GROUP BY source_url, report_date
),
wrows AS (SELECT t.* FROM typed t JOIN winners w USING (capture_id))
SELECT w.source_url, w.date, w.capture_id,
       (SELECT count(DISTINCT zip) FROM wrows r WHERE r.capture_id = w.capture_id) AS zips
FROM winners w
WHERE NOT EXISTS (
  SELECT 1 FROM wrows r JOIN case_counts c ON c.date = r.date AND c.zip = r.zip
  WHERE r.capture_id = w.capture_id)"""

REJECTS_BY_PUBLISHER_AND_REASON_SQL = f"""WITH {PARSE_CTES}
SELECT source_url, reason, count(DISTINCT capture_id) AS reports,
       min(capture_id) AS first_capture_id, max(capture_id) AS last_capture_id
FROM verdict WHERE reason IS NOT NULL GROUP BY source_url, reason"""
