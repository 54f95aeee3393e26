"""Decide which validated reports a run appends to the stored counts table.

Rules, applied to all reports of a run together:

* Of the valid reports with the same publisher (``source_url``) and report
  date, only the earliest capture is a candidate; later captures, corrections
  included, are ignored whole (``first_report_per_date``).
* A candidate is skipped whole when the table already holds a row on its
  date for any ZIP it lists (``new_dates_only``).  There is no cut-off on
  lateness: an old date that is absent still loads.
* Remaining candidates that list the same (date, zip) are decided in the order
  of their capture ids: one is skipped whole if a kept one has its key.

Everything is a join or an aggregate over one run's reports; the stored
table is read only on the dates the run touches (partition pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatrends.session import new_work_dir


def first_report_per_date(valid_reports: DataFrame) -> DataFrame:
    """``source_url, date, capture_id, candidates``: the earliest valid capture per date."""
    return valid_reports.groupBy("source_url", "date").agg(
        F.min("capture_id").alias("capture_id"),
        F.count(F.lit(1)).alias("candidates"),
    )


def stored_keys_on_dates(stored: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct stored ``(date, zip)`` keys on the given dates.

    The dates of one run are bounded by the calendar, so they are broadcast;
    on a date-partitioned table this prunes the scan to those partitions.
    """
    return (
        stored.select("date", "zip")
        .join(F.broadcast(dates.select("date").distinct()), "date", "left_semi")
        .distinct()
    )


def blocked_by_stored(winner_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``capture_id`` of winners listing a (date, zip) the table already holds."""
    keys = stored_keys_on_dates(stored, winner_rows)
    return (
        winner_rows.select("capture_id", "date", "zip")
        .join(keys, ["date", "zip"], "left_semi")
        .select("capture_id")
        .distinct()
    )


def new_dates_only(winners: DataFrame, winner_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Winning reports not blocked by stored rows, with their number of distinct ZIPs."""
    blocked = blocked_by_stored(winner_rows, stored)
    zips = winner_rows.groupBy("capture_id").agg(F.count_distinct("zip").alias("zips"))
    return (
        winners.join(blocked, "capture_id", "left_anti")
        .join(zips, "capture_id", "left")
        .select("source_url", "date", "capture_id", F.coalesce("zips", F.lit(0)).cast("bigint").alias("zips"))
    )


def drop_conflicts(rows: DataFrame) -> DataFrame:
    """Skip whole reports that share a (date, zip) with a smaller capture id that is kept.

    Each turn keeps the reports that come first on all their shared keys and
    skips the others there.  Only reports of different publishers can share a
    key, so there are few, and mostly none.
    """
    keys = ["date", "zip"]
    listed = rows.select("capture_id", *keys).distinct()
    shared = listed.groupBy(*keys).count().where("count > 1").select(*keys)
    if shared.isEmpty():
        return rows
    contested = _staged(listed.join(shared, keys, "left_semi"))
    skipped = None
    while not contested.isEmpty():
        first = contested.groupBy(*keys).agg(F.min("capture_id").alias("first"))
        ranked = contested.join(first, keys)
        kept = ranked.groupBy("capture_id").agg(F.bool_and(F.col("capture_id") == F.col("first")).alias("kept"))
        kept = kept.where("kept").select("capture_id")
        taken = contested.join(kept, "capture_id", "left_semi").select(*keys)
        losers = contested.join(taken, keys, "left_semi").join(kept, "capture_id", "left_anti")
        losers = _staged(losers.select("capture_id").distinct())
        skipped = losers if skipped is None else skipped.unionByName(losers)
        rest = contested.join(kept, "capture_id", "left_anti")
        contested = _staged(rest.join(losers, "capture_id", "left_anti"))
    return rows if skipped is None else rows.join(skipped, "capture_id", "left_anti")


def _staged(df: DataFrame) -> DataFrame:
    path = new_work_dir(df.sparkSession, "conflicts")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def accepted_rows(valid_reports: DataFrame, valid_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows a run appends: ``capture_id, source_url, date, zip, cases``.

    ``valid_reports`` (capture_id, source_url, date) and ``valid_rows``
    (capture_id, source_url, date, zip, cases) describe the run's valid
    reports.  The earliest capture per (publisher, date) is the candidate; a
    candidate is skipped whole when any listed key is stored; conflicts
    between new reports go to the smaller capture id.
    """
    winners = first_report_per_date(valid_reports)
    winner_rows = valid_rows.join(winners.select("capture_id"), "capture_id", "left_semi")
    blocked = blocked_by_stored(winner_rows, stored)
    remaining = winner_rows.join(blocked, "capture_id", "left_anti")
    return drop_conflicts(remaining)


def report_conflicts(winner_rows: DataFrame, loaded: DataFrame) -> DataFrame:
    """What is lost with the candidates that another publisher's report kept out.

    ``capture_id, source_url, date, zips, held, differing, lost`` per skipped
    candidate: the ZIPs that it lists, those with a loaded count on its date, those
    of them with another count, and those that no loaded report gives.
    """
    skipped = winner_rows.join(loaded.select("capture_id").distinct(), "capture_id", "left_anti")
    counts = loaded.select("date", "zip", F.col("cases").alias("loaded_cases"), F.lit(True).alias("is_held"))
    compared = skipped.join(counts, ["date", "zip"], "left")
    return compared.groupBy("capture_id", "source_url", "date").agg(
        F.count("*").alias("zips"),
        F.count_if(F.col("is_held")).alias("held"),
        F.count_if(F.col("is_held") & ~F.col("cases").eqNullSafe(F.col("loaded_cases"))).alias("differing"),
        F.count_if(F.col("is_held").isNull()).alias("lost"),
    )
