"""Parse and validate landed reports, line by line, all captures at once.

A report is every line of one ``capture_id``.  Per-report facts are
aggregates with map-side partial aggregation, never windows over a report:
the header line is a ``min_by`` over (marker priority, line number), the
checks are counts and ``bool_and`` per report, duplicate ZIPs a count per
(report, ZIP).  These one-row-per-report tables are small and are joined
back to the lines, so a report holding a large share of all lines is split
across tasks like any other data, and the lines themselves need not be
shuffled when the per-report table is broadcast.

Steps, in the order a report goes through them:

1. ``report_cells``      split each CSV line into cells (quote aware)
2. ``header_locate``     find the table header line
3. ``layout_reject``     flag header widths known to misalign (7 by default)
4. ``column_cleanup``    drop the row-number column and rate columns
5. ``report_dates``      read the "Data through M/D/YYYY" date
6. ``stack_column_pairs`` unpivot side-by-side ZIP/count pairs
7. ``valid_zip_rows``    keep pairs whose ZIP cell starts with a digit
8. ``clean_counts``      strip thousands separators
9. ``typed_report_rows`` type ZIP and count, flag what does not parse
10. ``duplicate_keys``   ZIPs listed twice in one report
11. ``report_rejects``   the first failing check of each invalid report
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areatrends.functions.reports import (
    HEADER_FALLBACK_MARKER,
    HEADER_MARKER,
    RATE_COLUMN_HEADER,
    clean_count,
    parse_count,
    parse_zip,
    report_date,
    split_cells,
    starts_with_digit,
)

# Header widths (row-number column included) whose tables are known to misalign.
DEFAULT_REJECT_WIDTHS = (7,)

# Rejection reasons, in the order the checks run; the first failing one is kept.
REASONS = ("no_header", "layout", "bad_date", "empty", "bad_value", "duplicate_key")


def report_cells(lines: DataFrame) -> DataFrame:
    """``capture_id, line_no, cells``: each line split into its CSV cells."""
    return lines.select("capture_id", "line_no", split_cells(F.col("line")).alias("cells"))


def _kept_positions(header_cells: Column) -> Column:
    """Per header position: False for the row-number column and rate columns."""
    return F.transform(
        header_cells,
        lambda h, i: ~(((i == 0) & h.rlike(r"^[0-9]*$")) | (h == F.lit(RATE_COLUMN_HEADER))),
    )


def _marker_priority(line: Column) -> Column:
    """0 for a line with the primary header marker, 1 for the fallback, else NULL."""
    return F.when(line.contains(HEADER_MARKER), F.lit(0)).when(
        line.contains(HEADER_FALLBACK_MARKER), F.lit(1)
    )


def report_headers(lines: DataFrame, widths: Sequence[int] = DEFAULT_REJECT_WIDTHS) -> DataFrame:
    """One row per report: where its table header is and which columns to keep.

    Columns: capture_id, source_url, report_date, header_line_no,
    header_width (raw cell count of the header line, row-number column
    included), layout_flag, keep (per header position: False for the
    row-number column and rate columns) and clean_width (cells kept).
    The header line is found by one aggregate with partial aggregation; the
    page text travels at most once per task and report before the date is
    read from it.
    """
    priority = _marker_priority(F.col("line"))
    header = F.min_by(
        F.struct(F.col("line_no").alias("line_no"), F.col("line").alias("line")),
        F.when(priority.isNotNull(), F.struct(priority.alias("p"), F.col("line_no").alias("n"))),
    )
    per_report = lines.groupBy("capture_id").agg(
        F.min("source_url").alias("source_url"),
        F.min("header_text").alias("header_text"),
        header.alias("_header"),
    )
    cells = split_cells(F.col("_header.line"))
    keep = _kept_positions(cells)
    has_header = F.col("_header").isNotNull()
    width = F.when(has_header, F.size(cells))
    return per_report.select(
        "capture_id",
        "source_url",
        report_date(F.col("header_text")).alias("report_date"),
        F.col("_header.line_no").alias("header_line_no"),
        width.alias("header_width"),
        F.coalesce(width.isin(list(widths)), F.lit(False)).alias("layout_flag"),
        F.when(has_header, keep).alias("keep"),
        F.when(has_header, F.size(F.filter(keep, lambda k: k))).alias("clean_width"),
    )


def parse_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every line with its cells and its report's header facts.

    ``headers`` is ``report_headers`` of the same lines.  Output: capture_id,
    source_url, report_date, line_no, line, cells, header_line_no,
    header_width, layout_flag, clean_cells (cells without dropped positions)
    and clean_width.
    """
    joined = lines.select("capture_id", "line_no", "line").join(headers, "capture_id", "left")
    cells = split_cells(F.col("line"))
    return joined.select(
        "capture_id", "source_url", "report_date", "line_no", "line",
        cells.alias("cells"),
        "header_line_no", "header_width", "layout_flag",
        F.filter(cells, lambda c, i: F.coalesce(F.get(F.col("keep"), i), F.lit(True)))
        .alias("clean_cells"),
        "clean_width",
    )


def header_locate(lines: DataFrame) -> DataFrame:
    """``capture_id, header_line_no``: the header line of each report, NULL if none."""
    line_no = F.col("line_no")
    return lines.groupBy("capture_id").agg(
        F.coalesce(
            F.min(F.when(F.col("line").contains(HEADER_MARKER), line_no)),
            F.min(F.when(F.col("line").contains(HEADER_FALLBACK_MARKER), line_no)),
        ).alias("header_line_no")
    )


def layout_reject(lines: DataFrame, widths: Sequence[int] = DEFAULT_REJECT_WIDTHS) -> DataFrame:
    """``capture_id, source_url, width`` of reports whose header width is in ``widths``."""
    return report_headers(lines, widths).where(F.col("layout_flag")).select(
        "capture_id", "source_url", F.col("header_width").alias("width")
    )


def column_cleanup(parsed: DataFrame) -> DataFrame:
    """``capture_id, line_no, cells`` of header and data lines, dropped columns removed."""
    return parsed.where(
        F.col("header_line_no").isNotNull()
        & ~F.col("layout_flag")
        & (F.col("line_no") >= F.col("header_line_no"))
    ).select("capture_id", "line_no", F.col("clean_cells").alias("cells"))


def report_dates(lines: DataFrame) -> DataFrame:
    """``capture_id, report_date`` from the first page text of each report."""
    dated = lines.select("capture_id", report_date(F.col("header_text")).alias("report_date"))
    return dated.groupBy("capture_id").agg(F.first("report_date").alias("report_date"))


def stack_column_pairs(parsed: DataFrame) -> DataFrame:
    """One row per ZIP/count pair of each data line.

    With ``w`` cells in the cleaned header, pairs ``k = 0 .. w//2 - 1`` take
    cells ``2k`` and ``2k + 1`` (NULL where the line is shorter).  Carries
    ``source_url`` and ``report_date`` along for the typing step.
    """
    is_data = (
        F.col("header_line_no").isNotNull()
        & ~F.col("layout_flag")
        & (F.col("line_no") > F.col("header_line_no"))
    )
    n_pairs = F.floor(F.col("clean_width") / 2).cast("int")
    cells = F.col("clean_cells")
    pair_structs = F.transform(
        F.sequence(F.lit(0), n_pairs - 1),
        lambda k: F.struct(
            k.alias("pair_no"),
            F.get(cells, k * 2).alias("zip_text"),
            F.get(cells, k * 2 + 1).alias("count_text"),
        ),
    )
    return parsed.where(is_data).select(
        "capture_id", "source_url", "report_date", "line_no",
        F.inline(F.when(n_pairs >= 1, pair_structs)),
    )


def valid_zip_rows(pairs: DataFrame) -> DataFrame:
    """Pairs whose ZIP cell begins with an ASCII digit (labels, totals, blanks drop)."""
    return pairs.where(starts_with_digit(F.col("zip_text")))


def clean_counts(valid: DataFrame) -> DataFrame:
    """Add ``count_clean``: the count cell without thousands separators."""
    return valid.withColumn("count_clean", clean_count(F.col("count_text")))


def typed_report_rows(valid: DataFrame) -> DataFrame:
    """Typed pairs: report date, integer ZIP, numeric count and an ``ok`` flag."""
    cleaned = clean_counts(valid)
    zip_code = parse_zip(F.col("zip_text"))
    cases = parse_count(F.col("count_clean"))
    return cleaned.select(
        "capture_id",
        "source_url",
        "line_no",
        "pair_no",
        F.col("report_date").alias("date"),
        zip_code.alias("zip"),
        cases.alias("cases"),
        (zip_code.isNotNull() & cases.isNotNull()).alias("ok"),
    )


def duplicate_keys(typed: DataFrame) -> DataFrame:
    """``capture_id, zip, n`` for ZIPs listed more than once in one report."""
    return (
        typed.where(F.col("zip").isNotNull())
        .groupBy("capture_id", "zip")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def report_verdicts(headers: DataFrame, typed: DataFrame) -> DataFrame:
    """``capture_id, source_url, report_date, reason`` for every report.

    ``reason`` is the first failing check (NULL for a valid report): no
    header, a misaligned layout, no report date, no ZIP rows, a value that
    does not parse, a ZIP listed twice.  The row checks are aggregates with
    partial aggregation per report and per (report, ZIP), joined to the one
    row per report of ``headers``.
    """
    stats = typed.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.bool_and("ok").alias("all_ok"),
    )
    repeated = duplicate_keys(typed).select("capture_id").distinct().withColumn(
        "has_duplicate", F.lit(True)
    )
    joined = headers.join(stats, "capture_id", "left").join(repeated, "capture_id", "left")
    reason = (
        F.when(F.col("header_line_no").isNull(), F.lit("no_header"))
        .when(F.col("layout_flag"), F.lit("layout"))
        .when(F.col("report_date").isNull(), F.lit("bad_date"))
        .when(F.coalesce(F.col("n_valid"), F.lit(0)) == 0, F.lit("empty"))
        .when(~F.col("all_ok"), F.lit("bad_value"))
        .when(F.coalesce(F.col("has_duplicate"), F.lit(False)), F.lit("duplicate_key"))
    )
    return joined.select("capture_id", "source_url", "report_date", reason.alias("reason"))


def parse_whole_reports(reports: DataFrame, widths: Sequence[int] = DEFAULT_REJECT_WIDTHS) -> DataFrame:
    """Parse reports that are one row each, without grouping or joining anything.

    ``reports`` has ``header_text`` and ``lines`` (array of the table's lines) beside
    other columns, which stay.  Adds report_date, reason (see ``report_verdicts``)
    and ``counts``, an array of the report's zip and cases.  The checks are those of
    ``ReportParse``, which is for reports given line by line.
    """
    line = F.col("lines")
    primary = F.array_position(F.transform(line, lambda x: x.contains(HEADER_MARKER)), True)
    fallback = F.array_position(F.transform(line, lambda x: x.contains(HEADER_FALLBACK_MARKER)), True)
    others = [c for c in reports.columns if c not in ("header_text", "lines")]
    located = reports.select(
        *others, "lines",
        report_date(F.col("header_text")).alias("report_date"),
        F.coalesce(F.nullif(primary, F.lit(0)), F.nullif(fallback, F.lit(0))).cast("int").alias("_at"),
    )
    header = split_cells(F.get("lines", F.col("_at") - 1))
    kept = located.select("*", F.size(header).alias("_width"), _kept_positions(header).alias("_keep"))
    n_pairs = F.floor(F.size(F.filter("_keep", lambda k: k)) / 2).cast("int")
    sized = kept.select("*", F.when(n_pairs >= 1, F.sequence(F.lit(0), n_pairs - 1)).alias("_pairs"))

    def pairs(text: Column) -> Column:
        cells = F.filter(split_cells(text), lambda c, i: F.coalesce(F.get("_keep", i), F.lit(True)))
        # The array of one element binds the cells, so that they are split once a line.
        return F.flatten(F.transform(F.array(cells), lambda cells: F.transform(
            "_pairs", lambda k: F.struct(F.get(cells, k * 2).alias("zip"), F.get(cells, k * 2 + 1).alias("count"))
        )))

    data = F.slice("lines", F.col("_at") + 1, F.size("lines"))
    listed = F.filter(F.flatten(F.transform(data, pairs)), lambda p: starts_with_digit(p["zip"]))
    typed = F.transform(listed, lambda p: F.struct(
        parse_zip(p["zip"]).alias("zip"), parse_count(clean_count(p["count"])).alias("cases")
    ))
    counted = sized.select("*", typed.alias("counts"))
    zips = F.transform("counts", lambda c: c["zip"])
    reason = (
        F.when(F.col("_at").isNull(), F.lit("no_header"))
        .when(F.col("_width").isin(list(widths)), F.lit("layout"))
        .when(F.col("report_date").isNull(), F.lit("bad_date"))
        .when(F.coalesce(F.size("counts"), F.lit(0)) <= 0, F.lit("empty"))
        .when(F.exists("counts", lambda c: c["zip"].isNull() | c["cases"].isNull()), F.lit("bad_value"))
        .when(F.size(F.array_distinct(zips)) < F.size("counts"), F.lit("duplicate_key"))
    )
    return counted.select(*others, "report_date", reason.alias("reason"), "counts")


class ReportParse:
    """All intermediate tables of parsing one set of report lines.

    Built lazily from the lines.  ``headers`` has one row per report; pass a
    staged copy of it (see ``areatrends.plans.staging``) to let Spark
    broadcast it by its real size.
    """

    def __init__(
        self,
        lines: DataFrame,
        widths: Sequence[int] = DEFAULT_REJECT_WIDTHS,
        headers: DataFrame | None = None,
    ):
        self.lines = lines
        self.widths = tuple(widths)
        self.headers = headers if headers is not None else report_headers(lines, self.widths)
        self.parsed = parse_lines(lines, self.headers)
        self.pairs = stack_column_pairs(self.parsed)
        self.valid = valid_zip_rows(self.pairs)
        self.typed = typed_report_rows(self.valid)

    def reports(self) -> DataFrame:
        """One row per capture: capture_id, source_url, report_date, reason (NULL if valid)."""
        return report_verdicts(self.headers, self.typed)

    def rejects(self) -> DataFrame:
        """``capture_id, source_url, reason`` of every invalid report."""
        return self.reports().where(F.col("reason").isNotNull()).select(
            "capture_id", "source_url", "reason"
        )

    def valid_reports(self) -> DataFrame:
        """``capture_id, source_url, date`` of every report that passes all checks."""
        return self.reports().where(F.col("reason").isNull()).select(
            "capture_id", "source_url", F.col("report_date").alias("date")
        )

    def valid_rows(self) -> DataFrame:
        """Typed rows of valid reports: capture_id, source_url, date, zip, cases."""
        return self.typed.join(
            self.valid_reports().select("capture_id"), "capture_id", "left_semi"
        ).select("capture_id", "source_url", "date", "zip", "cases")
