"""Data-quality reports: area coverage, rejected reports and ingest health per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatrends.functions.captures import capture_day
from areatrends.operators.rates import DEFAULT_POPULATION_YEAR


def area_coverage_audit(
    counts: DataFrame,
    estimates: DataFrame,
    boundaries: DataFrame,
    year: int = DEFAULT_POPULATION_YEAR,
) -> DataFrame:
    """Per ZIP: has counts, has a population for ``year`` (and its sum), feature count.

    Each source is reduced per ZIP on its own, then the three are unioned and
    reduced once more, so the final step shuffles one row per ZIP per source.
    """
    in_year = F.col("year") == F.lit(int(year))
    from_counts = counts.groupBy("zip").agg(F.lit(True).alias("in_counts")).select(
        "zip", "in_counts",
        F.lit(None).cast("boolean").alias("has_pop"),
        F.lit(None).cast("bigint").alias("pop"),
        F.lit(None).cast("bigint").alias("features"),
    )
    from_population = estimates.groupBy("zip").agg(
        F.max(in_year & F.col("population").isNotNull()).alias("has_pop"),
        F.sum(F.when(in_year, F.col("population"))).cast("bigint").alias("pop"),
    ).select(
        "zip", F.lit(None).cast("boolean").alias("in_counts"), "has_pop", "pop",
        F.lit(None).cast("bigint").alias("features"),
    )
    from_boundaries = boundaries.where(F.col("zip").isNotNull()).groupBy("zip").agg(
        F.count(F.lit(1)).alias("features")
    ).select(
        "zip", F.lit(None).cast("boolean").alias("in_counts"),
        F.lit(None).cast("boolean").alias("has_pop"),
        F.lit(None).cast("bigint").alias("pop"), "features",
    )
    merged = from_counts.unionByName(from_population).unionByName(from_boundaries)
    return merged.groupBy("zip").agg(
        F.coalesce(F.max("in_counts"), F.lit(False)).alias("in_counts"),
        F.coalesce(F.max("has_pop"), F.lit(False)).alias("has_population_2019"),
        F.max("pop").alias("population_2019"),
        F.coalesce(F.max("features"), F.lit(0)).cast("bigint").alias("features"),
    )


def ingest_rejects_summary(rejects: DataFrame) -> DataFrame:
    """Per publisher and reason: rejected reports and first/last capture ids."""
    return rejects.groupBy("source_url", "reason").agg(
        F.count_distinct("capture_id").alias("reports"),
        F.min("capture_id").alias("first_capture_id"),
        F.max("capture_id").alias("last_capture_id"),
    )


def ingest_health(
    timed_captures: DataFrame, report_verdicts: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Per report URL and capture day: how far that day's captures got.

    ``timed_captures`` (original, capture_id, capture_ts, status) are the
    archive captures of the report URLs; ``report_verdicts`` (capture_id,
    source_url, reason) the landed reports; ``loaded`` (capture_id,
    source_url) the reports an ingest accepts.  Output: source_url, day,
    listed, fetched_ok, landed, valid, rejected, loaded.  Each input is
    reduced per (URL, day) on its own, then the three are unioned and
    reduced once more, so no full outer join is needed.
    """
    zero = F.lit(0).cast("bigint")
    listed = timed_captures.where(F.col("capture_ts").isNotNull()).groupBy(
        F.col("original").alias("source_url"), F.to_date("capture_ts").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("listed"),
        F.count(F.when(F.col("status") == 200, F.lit(1))).alias("fetched_ok"),
    ).select("source_url", "day", "listed", "fetched_ok",
             zero.alias("landed"), zero.alias("valid"), zero.alias("rejected"), zero.alias("loaded"))
    landed = report_verdicts.groupBy(
        "source_url", capture_day(F.col("capture_id")).alias("day")
    ).agg(
        F.count(F.lit(1)).alias("landed"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("valid"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rejected"),
    ).select("source_url", "day", zero.alias("listed"), zero.alias("fetched_ok"),
             "landed", "valid", "rejected", zero.alias("loaded"))
    done = loaded.select("capture_id", "source_url").distinct().groupBy(
        "source_url", capture_day(F.col("capture_id")).alias("day")
    ).agg(F.count(F.lit(1)).alias("loaded")).select(
        "source_url", "day", zero.alias("listed"), zero.alias("fetched_ok"),
        zero.alias("landed"), zero.alias("valid"), zero.alias("rejected"), "loaded",
    )
    merged = listed.unionByName(landed).unionByName(done)
    counts = ["listed", "fetched_ok", "landed", "valid", "rejected", "loaded"]
    return merged.groupBy("source_url", "day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts]
    )


def correction_audit(valid_reports: DataFrame, valid_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Counts of each publisher's newest valid report of a date that differ from the stored ones.

    ``source_url, date, zip, capture_id, reported_cases, stored_cases, change,
    kind``: ``missing`` when nothing is stored for the date and ZIP, else
    ``changed``.  Stored ZIPs that the report leaves out give no row.
    """
    newest = valid_reports.groupBy("source_url", "date").agg(F.max("capture_id").alias("capture_id"))
    reported = valid_rows.join(newest, ["source_url", "date", "capture_id"], "left_semi")
    held = stored.select("date", "zip", F.col("cases").alias("stored_cases"), F.lit(True).alias("held"))
    compared = reported.join(held, ["date", "zip"], "left")
    return compared.where(
        F.col("held").isNull() | ~F.col("cases").eqNullSafe(F.col("stored_cases"))
    ).select(
        "source_url", "date", "zip", "capture_id",
        F.col("cases").alias("reported_cases"), "stored_cases",
        (F.col("cases") - F.col("stored_cases")).alias("change"),
        F.when(F.col("held").isNull(), "missing").otherwise("changed").alias("kind"),
    )
