"""What the counts were known to be at any time, corrections included.

The stored table keeps the first report of a date.  The history keeps every
count that a valid report ever gave, with the days on which it was the newest
one known, so an old dashboard can be rebuilt and revisions can be studied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areatrends.functions.captures import capture_day

KEYS = ("date", "zip")


def counts_history(rows: DataFrame) -> DataFrame:
    """``date, zip, cases, known_from, known_until, capture_id``: one row per unbroken run of days.

    ``rows`` are those of valid reports (capture_id, date, zip, cases).  A count
    holds from its report's capture day until a later report gives another one;
    ``known_until`` is the first day after it, or NULL.  Of one day's reports, the
    last counts.  A window holds the reports of one date and ZIP.
    """
    daily = rows.groupBy(*KEYS, capture_day(F.col("capture_id")).alias("known_from")).agg(
        F.max("capture_id").alias("capture_id"), F.max_by("cases", "capture_id").alias("cases")
    )
    in_order = Window.partitionBy(*KEYS).orderBy("known_from")
    first = F.row_number().over(in_order) == 1
    changed = ~F.col("cases").eqNullSafe(F.lag("cases").over(in_order))
    runs = daily.withColumn("starts", first | changed).where("starts")
    return runs.select(
        *KEYS, "cases", "known_from", F.lead("known_from").over(in_order).alias("known_until"), "capture_id"
    )


def known_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The counts as they were known on ``day``: ``date, zip, cases``, each key once."""
    holds = (F.col("known_from") <= F.lit(day)) & (F.coalesce("known_until", F.lit(dt.date.max)) > F.lit(day))
    return history.where(holds).select(*KEYS, "cases")


def known_at(questions: DataFrame, history: DataFrame) -> DataFrame:
    """``questions`` (date, zip, day, ...) with the ``cases`` known on each one's ``day``.

    NULL where nothing was known yet.  An as-of join: of a key's intervals, at most
    one holds the day, and keys are equal, so Spark can hash them.
    """
    spans = history.select(*(F.col(k).alias(f"_{k}") for k in KEYS), "cases", "known_from", "known_until")
    same_key = (F.col("date") == F.col("_date")) & (F.col("zip") == F.col("_zip"))
    holds = (F.col("known_from") <= F.col("day")) & (F.coalesce("known_until", F.lit(dt.date.max)) > F.col("day"))
    return questions.join(spans, same_key & holds, "left").select(*questions.columns, "cases")
