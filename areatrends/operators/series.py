"""Time-series views of the stored running totals.

Stored ``cases`` is a running total per ZIP that may fall (revisions) and
has holes (missing report dates).  Weekly new cases are the largest minus
the smallest total stored inside a Monday-based week: growth between weeks
is not counted and one observation gives 0.  All aggregates here are plain
``groupBy``s with map-side partial aggregation; the only global ordering is
over one row per stored date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areatrends.functions.calendar import week_start, weekday_number


def calendar_keys(counts: DataFrame) -> DataFrame:
    """``date, zip, week, dow``: Monday-based week and weekday (Sunday = 0)."""
    return counts.select(
        "date", "zip",
        week_start(F.col("date")).alias("week"),
        weekday_number(F.col("date")).alias("dow"),
    )


def weekly_cases_by_zip(counts: DataFrame) -> DataFrame:
    """``week, zip, cases``: max minus min of the week's non-NULL totals per ZIP."""
    return counts.groupBy(week_start(F.col("date")).alias("week"), "zip").agg(
        (F.max("cases") - F.min("cases")).alias("cases")
    )


def weekly_cases_one_zip(counts: DataFrame, zip_code: int | None) -> DataFrame:
    """``weekly_cases_by_zip`` of one ZIP; ``None`` selects every ZIP.

    The ZIP filter is applied before the aggregate, so it reaches the scan.
    """
    if zip_code is not None:
        counts = counts.where(F.col("zip") == F.lit(int(zip_code)))
    return weekly_cases_by_zip(counts)


def weekly_totals(weekly: DataFrame) -> DataFrame:
    """``week, cases, cases_stddev``: sum and sample deviation over all ZIPs."""
    return weekly.groupBy("week").agg(
        F.sum("cases").alias("cases"),
        F.stddev_samp("cases").alias("cases_stddev"),
    )


def daily_totals(counts: DataFrame) -> DataFrame:
    """``date, case_sum``: sum of the non-NULL running totals of every stored date."""
    return counts.groupBy("date").agg(F.sum("cases").alias("case_sum"))


def daily_delta(totals: DataFrame) -> DataFrame:
    """``date, dow, cases``: change of the all-ZIP total since the previous stored date.

    The ordered window runs over one row per stored date, a set bounded by
    the calendar rather than by the data volume.
    """
    prev = F.lag("case_sum").over(Window.orderBy("date"))
    return totals.select(
        "date",
        weekday_number(F.col("date")).alias("dow"),
        (F.col("case_sum") - prev).alias("cases"),
    )


def weekday_profile(delta: DataFrame) -> DataFrame:
    """``dow, cases``: mean daily change per weekday, Sunday = 0."""
    return delta.groupBy("dow").agg(F.avg("cases").alias("cases"))


def snapshot_on_date(counts: DataFrame, day: dt.date) -> DataFrame:
    """Stored rows of exactly ``day`` (no fallback); prunes to one partition."""
    return counts.where(F.col("date") == F.lit(day)).select("date", "zip", "cases")


def latest_snapshot(counts: DataFrame) -> DataFrame:
    """Stored rows on the table's latest date (not each ZIP's own latest row).

    The latest date is an uncorrelated scalar subquery, which Spark turns
    into a partition filter on a date-partitioned table.
    """
    latest = counts.agg(F.max("date")).scalar()
    return counts.where(F.col("date") == latest).select("date", "zip", "cases")


def high_water_mark(counts: DataFrame) -> DataFrame:
    """``latest_date``: the largest stored date, NULL for an empty table."""
    return counts.agg(F.max("date").alias("latest_date"))


def missing_report_dates(counts: DataFrame) -> DataFrame:
    """Calendar days strictly between the first and last stored date with no row.

    Each gap between consecutive stored dates expands into its missing days,
    tagged with the stored dates around it.
    """
    dates = counts.select("date").distinct()
    nxt = F.lead("date").over(Window.orderBy("date"))
    gaps = dates.select(F.col("date").alias("prev_date"), nxt.alias("next_date")).where(
        F.datediff("next_date", "prev_date") > 1
    )
    days = gaps.select(
        "prev_date", "next_date",
        F.explode(F.sequence(F.date_add("prev_date", 1), F.date_sub("next_date", 1))).alias("date"),
    )
    return days.select(
        "date", weekday_number(F.col("date")).alias("dow"), "prev_date", "next_date"
    )


def revision_audit(counts: DataFrame) -> DataFrame:
    """Running totals that fall from one stored value of a ZIP to its next.

    ``zip, prev_date, prev_cases, date, cases, drop`` for each consecutive
    pair of non-NULL totals of a ZIP (ordered by date) where the total went
    down, i.e. the publisher revised earlier counts.  The window is per ZIP,
    which holds at most one row per stored date.
    """
    known = counts.where(F.col("cases").isNotNull())
    per_zip = Window.partitionBy("zip").orderBy("date")
    paired = known.select(
        "zip",
        F.lag("date").over(per_zip).alias("prev_date"),
        F.lag("cases").over(per_zip).alias("prev_cases"),
        "date",
        "cases",
    )
    return paired.where(F.col("cases") < F.col("prev_cases")).select(
        "zip", "prev_date", "prev_cases", "date", "cases",
        (F.col("prev_cases") - F.col("cases")).alias("drop"),
    )
