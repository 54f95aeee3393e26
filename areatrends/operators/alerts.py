"""What should have arrived and didn't: silent publishers and captures that never landed.

Both look from each event to the next one that would have been in time.  A
window holds the reports and captures of one report URL.  An event is judged
only once something newer than its deadline has landed anywhere, so the age of
the newest report is the clock, not the time at which a job happens to run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areatrends.functions.captures import capture_time


def _deadline(start: str, days: int) -> Column:
    return F.col(start) + F.make_dt_interval(F.lit(days))


def silent_publishers(arrivals: DataFrame, days: int) -> DataFrame:
    """``source_url, capture_id, last_seen, alarm_at``: the last report before each silence.

    ``arrivals`` has one row per landed report (capture_id, source_url).
    """
    timed = arrivals.withColumn("last_seen", capture_time(F.col("capture_id"))).where("last_seen is not null")
    following = F.lead("last_seen").over(Window.partitionBy("source_url").orderBy("last_seen", "capture_id"))
    newest = timed.agg(F.max("last_seen")).scalar()
    judged = timed.withColumns({"alarm_at": _deadline("last_seen", days), "next_seen": following})
    return judged.where(
        (F.col("alarm_at") < newest) & F.coalesce(F.col("next_seen") > F.col("alarm_at"), F.lit(True))
    ).select("source_url", "capture_id", "last_seen", "alarm_at")


def unlanded_captures(listed: DataFrame, arrivals: DataFrame, days: int) -> DataFrame:
    """``source_url, url, capture_ts, alert_at``: captures after which no report of their URL landed.

    ``listed`` has one row per archived capture of a report (original, url,
    capture_ts), ``arrivals`` one per landed report (capture_id, source_url).
    """
    landed = arrivals.select("source_url", capture_time(F.col("capture_id")).alias("at")).where("at is not null")
    events = listed.select(F.col("original").alias("source_url"), "url", F.col("capture_ts").alias("at"), F.lit(False).alias("is_report"))
    events = events.unionByName(landed.select("source_url", F.lit(None).cast("string").alias("url"), "at", F.lit(True).alias("is_report")))
    # A report that lands in the second of the capture is in time, hence the order within a second.
    from_here = Window.partitionBy("source_url").orderBy("at", "is_report").rowsBetween(0, Window.unboundedFollowing)
    next_report = F.min(F.when(F.col("is_report"), F.col("at"))).over(from_here)
    judged = events.withColumns({"next_report": next_report, "alert_at": _deadline("at", days)})
    newest = landed.agg(F.max("at")).scalar()
    return judged.where(
        ~F.col("is_report")
        & (F.col("alert_at") < newest)
        & F.coalesce(F.col("next_report") > F.col("alert_at"), F.lit(True))
    ).select("source_url", "url", F.col("at").alias("capture_ts"), "alert_at")
