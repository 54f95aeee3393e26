"""Streaming report ingest: landed report files in, counts table rows out.

Report files (``<capture_id>/report.txt``, at any depth below a landing
folder of one or more publishers) are read as a file stream, one row per file, so a
report is never split across micro-batches and ``max_files_per_trigger``
bounds each batch.  Every micro-batch applies the rules of the batch ingest
(``areatrends.plans.ingest.ingest``) against the table as it stands, which
includes rows written by earlier batches.  The first valid report of each
report date is recorded and keeps its date, so a correction in a later batch is
ignored as it would be in the same one; the result doesn't depend on how many
files a batch holds.  The ingest is idempotent: a batch replayed after a failure
finds its reports' keys stored and appends nothing, and rejects are recorded
once per capture.  There is no watermark, so an old report date that is not
stored yet still loads.

A batch is small and there can be very many, so what counts is the fixed cost of
one.  A file holds a whole report, so the stream itself parses and validates it,
without grouping lines.  Of the table and the recorded first reports, a batch
lists and reads its own dates only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from areatrends import schemas
from areatrends.operators import ingest as ingest_ops
from areatrends.operators.reports import parse_whole_reports
from areatrends.plans.staging import rejected_reports, valid_reports
from areatrends.sources.counts import CountsTable, read_dates, table_exists
from areatrends.sources.reports import landed_file_stream, reports_from_files

DEFAULT_MAX_FILES_PER_TRIGGER = 20
# Settings of the stream's own session: a small batch isn't worth planning again
# between stages, or a job to list its dates.
SMALL_BATCHES = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}
WINNERS = StructType([
    StructField("source_url", StringType()),
    StructField("date", DateType()),
    StructField("capture_id", StringType()),
])


def _hold_dates(valid: DataFrame, winners_path: str, dates: Sequence[dt.date]) -> list[str]:
    """Capture ids that hold the dates of a batch's valid reports, recorded at ``winners_path``.

    The first report recorded for a publisher and date keeps it, also when its
    rows don't load.  It is recorded before its rows are appended, so a batch that
    is repeated after a failure chooses the same reports.
    """
    first = ingest_ops.first_report_per_date(valid).collect()
    urls = list({row.source_url for row in first})
    held = read_dates(valid.sparkSession, winners_path, WINNERS, dates).where(F.col("source_url").isin(urls))
    holders = {(row.source_url, row.date): row.capture_id for row in held.collect()}
    new = [row.capture_id for row in first if (row.source_url, row.date) not in holders]
    if new:
        record = valid.where(F.col("capture_id").isin(new)).select(*WINNERS.fieldNames())
        record.write.mode("append").partitionBy("date").parquet(winners_path)
    return [*holders.values(), *new]


def _append_accepted(reports: DataFrame, table: CountsTable, winners_path: str, dates: Sequence[dt.date]) -> None:
    """Append what loads of a batch's reports, whose valid ones have ``dates``."""
    holders = _hold_dates(valid_reports(reports), winners_path, dates)
    rows = reports.where(F.col("reason").isNull() & F.col("capture_id").isin(holders)).select(
        "capture_id", "source_url", F.col("report_date").alias("date"), F.inline("counts")
    )
    stored = table.read_dates(reports.sparkSession, dates)
    blocked = [row.capture_id for row in ingest_ops.blocked_by_stored(rows, stored).collect()]
    table.append(ingest_ops.drop_conflicts(rows.where(~F.col("capture_id").isin(blocked))))


def _record_rejects(rejects: DataFrame, capture_ids: Sequence[str], rejects_path: str) -> None:
    """Append the rejects of a batch, ``capture_ids``, that are not recorded yet."""
    spark = rejects.sparkSession
    if table_exists(spark, rejects_path):
        recorded = spark.read.schema(schemas.REJECTS).parquet(rejects_path).select("capture_id")
        seen = {row.capture_id for row in recorded.where(F.col("capture_id").isin(list(capture_ids))).collect()}
        if seen.issuperset(capture_ids):
            return
        rejects = rejects.where(~F.col("capture_id").isin(list(seen)))
    rejects.coalesce(1).write.mode("append").parquet(rejects_path)


def ingest_batch(table: CountsTable, rejects_path: str, winners_path: str):
    """The ``foreachBatch`` function that ingests one micro-batch of parsed reports."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for name, value in SMALL_BATCHES.items():
            spark.conf.set(name, value)
        reports = batch.persist()
        try:
            # One short row per file of the batch.
            verdicts = reports.select("path", "capture_id", "report_date", "reason").collect()
            files = {row.capture_id: row.path for row in verdicts}
            if len(files) < len(verdicts):  # A capture that landed twice counts once.
                reports = reports.where(F.col("path").isin(list(files.values())))
                verdicts = [row for row in verdicts if files[row.capture_id] == row.path]
            dates = sorted({row.report_date for row in verdicts if row.reason is None})
            if dates:
                with table.writer():
                    _append_accepted(reports, table, winners_path, dates)
            rejected = [row.capture_id for row in verdicts if row.reason is not None]
            _record_rejects(rejected_reports(reports), rejected, rejects_path)
        finally:
            batch.unpersist()

    return run


def incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    source_url: str | Column,
    table: CountsTable,
    checkpoint_dir: str,
    rejects_path: str | None = None,
    max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER,
    wait: bool = True,
):
    """Start (or resume from ``checkpoint_dir``) the ingest stream of a landing folder.

    ``source_url`` is the report URL of the files.  Where several publishers share
    the folder, it is an expression that gives a file's URL from its ``path``; one
    stream for all of them loads their reports in the order of arrival.

    With ``wait`` the stream drains every file present now and stops
    (``availableNow``); otherwise it keeps running and the query is returned.
    """
    files = landed_file_stream(spark, landing_dir, max_files_per_trigger)
    source = source_url if isinstance(source_url, Column) else F.lit(source_url)
    reports = parse_whole_reports(reports_from_files(files, source))
    rejects_path = rejects_path or table.path + "_rejects"
    writer = (
        reports.writeStream.foreachBatch(ingest_batch(table, rejects_path, table.path + "_winners"))
        .option("checkpointLocation", checkpoint_dir)
    )
    if wait:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime="1 minute").start()
