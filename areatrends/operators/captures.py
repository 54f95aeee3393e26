"""Choosing which archived captures of a report URL a run downloads.

The archive listing is the largest input and is heavily skewed (a landing
page can hold a tenth of all rows), so every step here is either a narrow
filter that the Parquet scan can push down, or an aggregate with map-side
partial aggregation, never a per-key collect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areatrends.functions.captures import capture_id, capture_time

DEFAULT_CAP = 100
REPORT_SUFFIX = "/daily-cases-by-zip.pdf"


def with_capture_times(captures: DataFrame) -> DataFrame:
    """Add ``capture_id`` and ``capture_ts`` parsed from each archive URL."""
    cid = capture_id(F.col("url"))
    return captures.withColumn("capture_id", cid).withColumn(
        "capture_ts", capture_time(F.col("capture_id"))
    )


def capture_timestamps(captures: DataFrame) -> DataFrame:
    """``url, capture_id, capture_ts`` for every capture, duplicates kept."""
    return with_capture_times(captures).select("url", "capture_id", "capture_ts")


def _in_dates(ts: str, lo: dt.date | None, hi: dt.date | None):
    day = F.to_date(F.col(ts))
    cond = F.col(ts).isNotNull()
    if lo is not None:
        cond = cond & (day >= F.lit(lo))
    if hi is not None:
        cond = cond & (day <= F.lit(hi))
    return cond


def captures_in_window(
    captures: DataFrame, source: str, lo: dt.date | None, hi: dt.date | None
) -> DataFrame:
    """Captures of exactly ``source`` whose capture date is in ``[lo, hi]``.

    ``None`` leaves that end open.  The equality on ``original`` reaches the
    Parquet scan as a pushed filter.
    """
    return (
        with_capture_times(captures.where(F.col("original") == F.lit(source)))
        .where(_in_dates("capture_ts", lo, hi))
        .select("url", "original", "mime", "status", "digest", "length",
                "capture_id", "capture_ts")
    )


def fetched_captures(captures: DataFrame) -> DataFrame:
    """Captures whose fetch returned HTTP 200; failed fetches (NULL) drop out."""
    return captures.where(F.col("status") == 200).select("url", "original", "digest", "length")


def _earliest_order():
    """Sort key of the earliest capture: time, url, then 200 first, then status, NULL last.

    NULL when the capture has no capture time, so ``min_by`` skips the row.
    """
    key = F.struct(
        F.col("capture_ts").alias("k1"),
        F.col("url").alias("k2"),
        F.when(F.col("status") == 200, 0).otherwise(1).alias("k3"),
        F.col("status").isNull().alias("k4"),
        F.coalesce(F.col("status"), F.lit(0)).alias("k5"),
    )
    return F.when(F.col("capture_ts").isNotNull(), key)


def earliest_per_digest(timed: DataFrame, payload: list[str]) -> DataFrame:
    """One row per digest: its earliest capture that has a capture time.

    A ``min_by`` aggregate: partial results are combined map-side, so a
    digest that repeats across a third of the archive costs no more than a
    rare one.  Rows without a capture time have a NULL ordering, which
    ``min_by`` skips; digests with no timed capture at all drop out after
    the aggregate.  (Filtering on the parsed time before the aggregate would
    make Catalyst inline the URL parsing into the filter several times.)
    """
    best = F.min_by(F.struct(*[F.col(c) for c in payload]), _earliest_order())
    return (
        timed.groupBy("digest")
        .agg(best.alias("_best"))
        .where(F.col("_best").isNotNull())
        .select("digest", "_best.*")
    )


def unique_captures(captures: DataFrame) -> DataFrame:
    """Earliest capture of each digest among captures that have a capture time."""
    timed = with_capture_times(captures)
    payload = ["url", "original", "status", "capture_id", "capture_ts"]
    return earliest_per_digest(timed, payload).select(
        "digest", "url", "original", "status", "capture_id", "capture_ts"
    )


def capture_cap(unique: DataFrame, source: str, n: int = DEFAULT_CAP) -> DataFrame:
    """First ``n`` unique captures of ``source`` by time, url, digest, ranked 1..n.

    ``orderBy(...).limit(n)`` plans as a top-k (each task keeps n rows), so
    only ``n`` rows per task ever move; ranking the n survivors is trivial.
    """
    order = [F.col("capture_ts"), F.col("url"), F.col("digest")]
    top = unique.where(F.col("original") == F.lit(source)).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "capture_id", "capture_ts", "url", "digest", "status",
    )


def capture_fetch_list(
    captures: DataFrame,
    source: str,
    lo: dt.date | None,
    hi: dt.date | None,
    cap: int | None = DEFAULT_CAP,
    backfill: bool = False,
) -> DataFrame:
    """Captures of ``source`` a run downloads: window, unique content, cap, HTTP 200.

    Exact duplicate rows count once; the earliest capture per digest is kept;
    unless ``backfill``, only the first ``cap`` by time, url, digest; then
    failed and non-200 fetches drop out.
    """
    windowed = captures_in_window(captures, source, lo, hi)
    payload = ["url", "status", "capture_id", "capture_ts"]
    firsts = earliest_per_digest(windowed, payload)
    if not backfill and cap is not None:
        firsts = firsts.orderBy("capture_ts", "url", "digest").limit(cap)
    return firsts.where(F.col("status") == 200).select(
        "capture_id", "capture_ts", "url", "digest"
    )


def refetch_list(captures: DataFrame, lines: DataFrame, suffix: str = REPORT_SUFFIX) -> DataFrame:
    """Report contents that the archive lists but that never landed, with the capture to fetch.

    A content is a digest of one report URL; it has landed when any of its
    captures has report lines.  Output: ``source_url, digest, captures``
    (distinct archive URLs) and ``url, capture_id`` of the earliest capture that
    was fetched with HTTP 200, or of the earliest of all when none was.
    """
    timed = with_capture_times(captures.where(F.col("original").endswith(suffix))).where(
        F.col("capture_ts").isNotNull()
    )
    landed = lines.select(F.col("source_url").alias("original"), "capture_id").distinct()
    marked = timed.join(landed.withColumn("landed", F.lit(True)), ["original", "capture_id"], "left")
    failed = F.when(F.col("status") == 200, 0).otherwise(1)
    return (
        marked.groupBy("original", "digest")
        .agg(
            F.count_distinct("url").alias("captures"),
            F.min(F.struct(failed.alias("failed"), "capture_ts", "url", "capture_id")).alias("first"),
            F.max("landed").alias("landed"),
        )
        .where(F.col("landed").isNull())
        .select(F.col("original").alias("source_url"), "digest", "captures", "first.url", "first.capture_id")
    )


# Tracked URLs per sketch: a count is off by 1% of all captures at most.
TRACKED_URLS = 1000
# One URL is kept per bucket, for months in which none stands out.
URL_BUCKETS = 32


def site_summaries(captures: DataFrame) -> DataFrame:
    """Per site and month, a summary that can be merged with others.

    ``site, month, captures`` and three sketches: ``contents`` of distinct digests,
    ``urls`` of the most captured URLs, and ``some_urls``, a few of all URLs.
    Their size doesn't depend on the number of captures.
    """
    host = F.lower(F.regexp_extract("original", "://([^/?#]*)", 1))
    located = with_capture_times(captures).where("capture_ts is not null").select(
        F.when(F.contains("original", F.lit("://")), host).alias("site"),
        F.trunc(F.to_date("capture_ts"), "month").alias("month"),
        F.col("original").alias("url"),
        "digest",
    )
    bucket = F.pmod(F.xxhash64("url"), F.lit(URL_BUCKETS))
    return located.groupBy("site", "month").agg(
        F.count("*").alias("captures"),
        F.hll_sketch_agg("digest", 14).alias("contents"),
        F.expr(f"approx_top_k_accumulate(url, {TRACKED_URLS})").alias("urls"),
        F.array(*(F.min(F.when(bucket == i, F.col("url"))) for i in range(URL_BUCKETS))).alias("some_urls"),
    )


def site_profile(summaries: DataFrame, *periods: str, top: int = 10) -> DataFrame:
    """``site``, the ``periods`` columns, ``captures``, ``contents`` and ``top_urls``, from summaries alone.

    The number of contents is off by less than 5%.  Each URL listed has as many
    captures as the last of the true top, less 1% of all captures at most.
    """
    merged = summaries.groupBy("site", *periods).agg(
        F.sum("captures").alias("captures"),
        F.hll_sketch_estimate(F.hll_union_agg("contents")).alias("contents"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(urls, {TRACKED_URLS}), {top})").alias("often"),
        F.array(*(F.min(F.col("some_urls")[i]) for i in range(URL_BUCKETS))).alias("some_urls"),
    )
    often = F.transform("often", lambda url: url["item"])
    urls = F.slice(F.array_union(often, F.array_compact("some_urls")), 1, top)
    return merged.select("site", *periods, "captures", "contents", urls.alias("top_urls"))
