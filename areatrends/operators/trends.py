"""Gap-filled weekly rate series and quantile bands across ZIPs.

Each ZIP's series runs from its own first week to the last week of all ZIPs;
weeks without a row are filled with 0, while a NULL rate (unknown or zero
population) stays NULL and is left out of the quantiles.  Bands are per week,
over ZIPs, so the work splits by week; a week holds at most one value per
area, which bounds every group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BAND_FRACTIONS = (0.10, 0.25, 0.75, 0.90)
BAND_NAMES = ("q10", "q25", "q75", "q90")


def series_bounds(rates: DataFrame) -> DataFrame:
    """``zip, first_week, last_week``: each ZIP's first week and the global last week."""
    last = rates.agg(F.max("week")).scalar()
    return rates.groupBy("zip").agg(F.min("week").alias("first_week")).select(
        "zip", "first_week", last.alias("last_week")
    )


def weekly_spine(bounds: DataFrame) -> DataFrame:
    """``zip, week`` for every Monday from a ZIP's first week to the last week."""
    weeks = F.sequence(F.col("first_week"), F.col("last_week"), F.expr("INTERVAL 7 DAYS"))
    return bounds.where(F.col("first_week") <= F.col("last_week")).select(
        "zip", F.explode(weeks).alias("week")
    )


def weekly_gap_fill(rates: DataFrame) -> DataFrame:
    """``week, zip, cases_per_100k`` on each ZIP's full spine; absent weeks are 0."""
    spine = weekly_spine(series_bounds(rates))
    observed = rates.select("week", "zip", "cases_per_100k", F.lit(True).alias("_seen"))
    return spine.join(observed, ["zip", "week"], "left").select(
        "week",
        "zip",
        F.when(F.col("_seen").isNull(), F.lit(0.0)).otherwise(F.col("cases_per_100k"))
        .alias("cases_per_100k"),
    )


def exact_quantiles(
    values: DataFrame,
    group: str,
    value: str,
    fractions: Sequence[float] = BAND_FRACTIONS,
    names: Sequence[str] = BAND_NAMES,
) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per ``group`` (NULL values skipped).

    With the group's ``n`` values sorted as ``v0..v(n-1)``, quantile ``p`` is
    ``v(floor h) + (h - floor h) * (v(floor h + 1) - v(floor h))`` with
    ``h = p * (n - 1)``.  Values are ranked by a sort within each group, then
    the two neighbours of each position are picked by one aggregate, so no
    group is ever collected into a single array.  NULLs sort last and aren't
    counted, so groups without values get NULLs.
    """
    ascending = Window.partitionBy(group).orderBy(F.asc_nulls_last(value))
    ranked = values.select(
        group,
        F.col(value).alias("_v"),
        (F.row_number().over(ascending) - 1).alias("_i"),
        F.count(value).over(Window.partitionBy(group)).alias("_n"),
    )
    picks = []
    for p, name in zip(fractions, names):
        h = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        lo = F.floor(h)
        picks.append(F.max(F.when(F.col("_i") == lo, F.col("_v"))).alias(f"{name}_lo"))
        picks.append(F.max(F.when(F.col("_i") == lo + 1, F.col("_v"))).alias(f"{name}_hi"))
        picks.append(F.max(h - lo).alias(f"{name}_frac"))
    agg = ranked.groupBy(group).agg(*picks)
    outs = []
    for name in names:
        lo_v, hi_v, frac = F.col(f"{name}_lo"), F.col(f"{name}_hi"), F.col(f"{name}_frac")
        outs.append(
            F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(name)
        )
    return agg.select(group, *outs)


def weekly_quantile_bands(filled: DataFrame) -> DataFrame:
    """``week, q10, q25, q75, q90`` of the gap-filled rates, exact."""
    return exact_quantiles(filled, "week", "cases_per_100k").select("week", *BAND_NAMES)


def approx_weekly_quantile_bands(filled: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """``week, q10, q25, q75, q90`` from mergeable quantile sketches.

    Each returned value is one of the week's values whose rank is within
    ``rank_error * n`` of the exact position.  Sketches combine map-side, so
    memory per week is bounded whatever the number of areas.
    """
    accuracy = max(100, int(round(10.0 / rank_error)))
    qs = F.percentile_approx("cases_per_100k", list(BAND_FRACTIONS), accuracy)
    bands = filled.groupBy("week").agg(qs.alias("_q"))
    return bands.select("week", *[F.col("_q")[i].alias(n) for i, n in enumerate(BAND_NAMES)])


def selected_zip_series(filled: DataFrame, zips: int | Iterable[int] | None) -> DataFrame:
    """Gap-filled rows of the chosen ZIPs; ``None`` or an empty list selects nothing."""
    if zips is None:
        chosen: list[int] = []
    elif isinstance(zips, int):
        chosen = [zips]
    else:
        chosen = [int(z) for z in zips]
    cond = F.col("zip").isin(chosen) if chosen else F.lit(False)
    return filled.where(cond).select("week", "zip", "cases_per_100k")


def weekly_trend(bands: DataFrame, overall: DataFrame) -> DataFrame:
    """``week, q10, q25, overall_per_100k, q75, q90``: one row per week of the pooled rate."""
    return overall.select("week", F.col("cases_per_100k").alias("overall_per_100k")).join(
        bands, "week", "left"
    ).select("week", "q10", "q25", "overall_per_100k", "q75", "q90")


def zip_trend_with_bands(selected: DataFrame, trend: DataFrame) -> DataFrame:
    """Selected ZIP series beside each week's bands and pooled rate."""
    return selected.join(trend, "week", "left").select(
        "week", "zip", "cases_per_100k", "q10", "q25", "overall_per_100k", "q75", "q90"
    )


def weekly_zip_ranks(filled: DataFrame) -> DataFrame:
    """Each ZIP's place among the week's gap-filled rates.

    ``week, zip, cases_per_100k, rank, percent_rank``: rank 1 is the highest
    rate of the week (ties share a rank); percent_rank runs from 0 (highest)
    to 1 (lowest).  ZIPs with a NULL rate are left out.  The window is per
    week, which holds at most one row per area.
    """
    per_week = Window.partitionBy("week").orderBy(F.col("cases_per_100k").desc())
    rated = filled.where(F.col("cases_per_100k").isNotNull())
    return rated.select(
        "week", "zip", "cases_per_100k",
        F.rank().over(per_week).cast("int").alias("rank"),
        F.percent_rank().over(per_week).alias("percent_rank"),
    )


def outbreak_episodes(filled: DataFrame, last_week: Column, threshold: float) -> DataFrame:
    """Longest runs of consecutive weeks in which a ZIP's rate is above ``threshold``.

    ``zip, start_week, end_week, weeks, peak_week, peak_per_100k, ongoing``; the
    peak is the earliest of equally high weeks, and an episode is ongoing if it
    reaches ``last_week``.  The weeks of a run all have the same distance to the
    week that their number among the ZIP's high weeks points to.  A window holds
    one ZIP's weeks.
    """
    numbered = F.row_number().over(Window.partitionBy("zip").orderBy("week"))
    high = filled.where(F.col("cases_per_100k") > threshold)
    runs = high.withColumn("run", F.date_sub("week", 7 * numbered)).groupBy("zip", "run")
    peak = F.max_by("week", F.struct("cases_per_100k", -F.unix_date("week")))
    return runs.agg(
        F.min("week").alias("start_week"),
        F.max("week").alias("end_week"),
        F.count("*").alias("weeks"),
        peak.alias("peak_week"),
        F.max("cases_per_100k").alias("peak_per_100k"),
    ).select(
        "zip", "start_week", "end_week", "weeks", "peak_week", "peak_per_100k",
        (F.col("end_week") == last_week).alias("ongoing"),
    )
