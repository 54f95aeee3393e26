"""Parsed landed reports, staged once in the shared checkpoint folder.

Several jobs need both the verdict of every report and the typed rows of
the valid ones.  Computing both from one lazy parse would repeat the parse
(and its shuffle) in every branch of the plan, so ``stage_reports`` parses
once, writes the two small tables, and every later step reads those.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatrends.operators.reports import DEFAULT_REJECT_WIDTHS, ReportParse, report_headers
from areatrends.session import new_work_dir


def valid_reports(reports: DataFrame) -> DataFrame:
    """``capture_id, source_url, date`` of the reports that pass all checks."""
    return reports.where(F.col("reason").isNull()).select(
        "capture_id", "source_url", F.col("report_date").alias("date")
    )


def rejected_reports(reports: DataFrame) -> DataFrame:
    """``capture_id, source_url, reason`` of the reports that fail one."""
    return reports.where(F.col("reason").isNotNull()).select("capture_id", "source_url", "reason")


@dataclass
class StagedReports:
    """Parsed landed reports, written once to the shared checkpoint folder.

    ``reports``: capture_id, source_url, report_date, reason (NULL if valid).
    ``rows``: capture_id, source_url, date, zip, cases of valid reports.
    """

    reports: DataFrame
    rows: DataFrame

    def listed_ids(self, capture_ids: Sequence[str]) -> StagedReports:
        """The same reports restricted to a short, bounded list of capture ids.

        The list becomes a literal filter that the Parquet scan of the staged
        tables evaluates.
        """
        cond = F.col("capture_id").isin(list(capture_ids)) if capture_ids else F.lit(False)
        return StagedReports(self.reports.where(cond), self.rows.where(cond))

    def valid_reports(self) -> DataFrame:
        return valid_reports(self.reports)

    def rejects(self) -> DataFrame:
        return rejected_reports(self.reports)


def _staged_parse(work: str, lines: DataFrame, widths: Sequence[int]) -> ReportParse:
    """The parse of ``lines`` over a written table of their headers."""
    report_headers(lines, widths).write.parquet(f"{work}/headers")
    return ReportParse(lines, widths, headers=lines.sparkSession.read.parquet(f"{work}/headers"))


def judge_reports(
    spark: SparkSession, lines: DataFrame, widths: Sequence[int] = DEFAULT_REJECT_WIDTHS
) -> DataFrame:
    """The ``reports`` of ``stage_reports``, for jobs that don't need the rows."""
    return _staged_parse(new_work_dir(spark, "headers"), lines, widths).reports()


def stage_reports(
    spark: SparkSession, lines: DataFrame, widths: Sequence[int] = DEFAULT_REJECT_WIDTHS
) -> StagedReports:
    """Parse and validate ``lines``; write verdicts and valid rows to staging.

    First the one-row-per-report header table is written; read back, its
    real size lets Spark broadcast it to the lines, which are then parsed
    without being shuffled.  The typed pairs are persisted while the
    verdicts and the valid rows are written, so the lines are read twice in
    all.  The written tables cut the lineage for every later step, which
    then survives the loss of an executor without re-parsing.
    """
    work = new_work_dir(spark, "reports")
    parse = _staged_parse(work, lines, widths)
    typed = parse.typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parse.reports().write.parquet(f"{work}/reports")
        reports = spark.read.parquet(f"{work}/reports")
        valid_ids = reports.where(F.col("reason").isNull()).select("capture_id")
        typed.join(valid_ids, "capture_id", "left_semi").select(
            "capture_id", "source_url", "date", "zip", "cases"
        ).write.parquet(f"{work}/rows")
    finally:
        typed.unpersist()
    return StagedReports(reports, spark.read.parquet(f"{work}/rows"))
