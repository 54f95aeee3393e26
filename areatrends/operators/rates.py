"""Weekly rates per 100,000 residents over a cleaned set of ZIPs.

Cleaning removes PO-box ZIPs (a denylist) and inactive ZIPs (exactly one
weekly row, with 0 new cases).  Population is the sum of a ZIP's estimate
rows for one year.  A ZIP with no population, or a population of 0, gets a
NULL rate rather than an error or an infinity, unless strict mode asks for
the error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# PO-box ZIPs whose near-zero counts would distort rates.
DEFAULT_DENYLIST = (92092, 92168)
DEFAULT_POPULATION_YEAR = 2019
RATE_BASE = 100000.0


def population_for_year(estimates: DataFrame, year: int = DEFAULT_POPULATION_YEAR) -> DataFrame:
    """Estimate rows of one year, duplicates and NULL populations kept."""
    return estimates.where(F.col("year") == F.lit(int(year))).select(
        "year", "zip", "age_group", "sex", "population"
    )


def population_by_zip(estimates: DataFrame, year: int = DEFAULT_POPULATION_YEAR) -> DataFrame:
    """``zip, population``: residents per ZIP in ``year`` (NULL when all rows are NULL)."""
    return (
        population_for_year(estimates, year)
        .groupBy("zip")
        .agg(F.sum("population").cast("bigint").alias("population"))
    )


def zip_denylist(weekly: DataFrame, denylist: Sequence[int] = DEFAULT_DENYLIST) -> DataFrame:
    """Weekly rows of ZIPs not on the denylist."""
    if not denylist:
        return weekly
    return weekly.where(~F.col("zip").isin([int(z) for z in denylist]))


def inactive_zips(weekly: DataFrame) -> DataFrame:
    """``zip, week`` of ZIPs with exactly one weekly row, whose new cases are 0."""
    return (
        weekly.groupBy("zip")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max("cases").alias("_cases"),
            F.min("week").alias("week"),
        )
        .where((F.col("_n") == 1) & (F.col("_cases") == 0))
        .select("zip", "week")
    )


def drop_inactive_zips(weekly: DataFrame, denylist: Sequence[int] = DEFAULT_DENYLIST) -> DataFrame:
    """Weekly rows without denylisted and inactive ZIPs (inactive found before the denylist).

    Inactivity is a window count over each ZIP's weekly rows, so the weekly
    aggregate is computed once; a ZIP has at most one row per week, which
    bounds every window partition by the calendar.
    """
    per_zip = Window.partitionBy("zip")
    inactive = (F.count(F.lit(1)).over(per_zip) == 1) & (F.max("cases").over(per_zip) == 0)
    flagged = weekly.withColumn("_inactive", F.coalesce(inactive, F.lit(False)))
    return zip_denylist(flagged, denylist).where(~F.col("_inactive")).select(
        "week", "zip", "cases"
    )


class MissingPopulationError(ValueError):
    """Raised in strict mode when cleaned ZIPs have no population estimate."""


def attach_population(
    cleaned: DataFrame, population: DataFrame, strict: bool = False
) -> DataFrame:
    """``week, zip, cases, population``; NULL population when the ZIP has none.

    With ``strict``, fail naming the ZIPs that have no population instead.
    """
    joined = cleaned.join(population, "zip", "left").select(
        "week", "zip", "cases", "population"
    )
    if strict:
        missing = (
            joined.where(F.col("population").isNull()).select("zip").distinct().orderBy("zip")
        )
        # One row per area at most.
        zips = [r.zip for r in missing.collect()]
        if zips:
            raise MissingPopulationError(f"no population for ZIPs {zips}")
    return joined


def per_100k(cases, population):
    """``cases / (population / 100000)``; NULL when population is NULL or not positive."""
    return F.when(population > 0, cases / (population / F.lit(RATE_BASE)))


def cases_per_100k(counts: DataFrame, population: DataFrame) -> DataFrame:
    """``date, zip, cases, cases_per_100k`` for every stored row."""
    return counts.join(population, "zip", "left").select(
        "date", "zip", "cases",
        per_100k(F.col("cases"), F.col("population")).alias("cases_per_100k"),
    )


def weekly_rates(
    weekly: DataFrame,
    population: DataFrame,
    denylist: Sequence[int] = DEFAULT_DENYLIST,
    strict: bool = False,
) -> DataFrame:
    """``week, zip, cases, cases_per_100k`` over cleaned ZIPs."""
    with_pop = attach_population(drop_inactive_zips(weekly, denylist), population, strict)
    return with_pop.select(
        "week", "zip", "cases",
        per_100k(F.col("cases"), F.col("population")).alias("cases_per_100k"),
    )


def available_zips(rates: DataFrame) -> DataFrame:
    """Distinct ZIPs of the cleaned weekly series, ascending."""
    return rates.select("zip").distinct().orderBy("zip")


def covered_population(rates: DataFrame, population: DataFrame) -> DataFrame:
    """``zips, population``: cleaned ZIP count and their total population, each ZIP once."""
    zips = rates.select("zip").distinct()
    return zips.join(population, "zip", "left").agg(
        F.count(F.lit(1)).alias("zips"),
        F.sum("population").cast("bigint").alias("population"),
    )


def overall_weekly_rate(totals: DataFrame, covered: DataFrame) -> DataFrame:
    """``week, cases, cases_per_100k``: all-ZIP weekly cases over the covered population.

    The covered population is a one-row aggregate, used as a scalar subquery.
    """
    pop = covered.select("population").scalar()
    return totals.select(
        "week", "cases", per_100k(F.col("cases"), pop).alias("cases_per_100k")
    )


def seven_day_incidence(
    counts: DataFrame, population: DataFrame, denylist: Sequence[int] = DEFAULT_DENYLIST
) -> DataFrame:
    """``date, zip, base_date, new_cases, cases_per_100k``: growth over about seven days.

    Every stored total is compared with the ZIP's latest one that is at least
    seven days older.  When days are missing the span is longer, and the rate
    is scaled back to seven days.  Growth is negative after a downward
    revision.  Totals without an older one to compare with drop out.
    """
    known = zip_denylist(counts.where(F.col("cases").isNotNull()), denylist)
    a_week_before = (
        Window.partitionBy("zip").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -7)
    )
    base = F.max(F.struct("date", "cases")).over(a_week_before)
    grown = known.withColumn("base", base).where(F.col("base").isNotNull())
    grown = grown.withColumn("new_cases", F.col("cases") - F.col("base.cases"))
    weekly = F.col("new_cases") * 7 / F.datediff("date", "base.date")
    return grown.join(population, "zip", "left").select(
        "date", "zip", F.col("base.date").alias("base_date"), "new_cases",
        per_100k(weekly, F.col("population")).alias("cases_per_100k"),
    )


def rate_change_alerts(rates: DataFrame, factor: float = 2.0) -> DataFrame:
    """Weekly rates of more than ``factor`` times the ZIP's rate of the week before.

    ``week, zip, cases, cases_per_100k, previous_per_100k, ratio``.  A ZIP
    without a rate in the week before raises no alert, so a gap in reporting is
    never taken for a rise.  After a week without cases any case is a rise,
    with a NULL ratio.  Cases are compared rather than rates, because a ZIP's
    population is the same in both weeks and whole numbers compare exactly.
    """
    per_zip = Window.partitionBy("zip").orderBy("week")
    last = F.lag(F.struct("week", "cases", "cases_per_100k")).over(per_zip)
    paired = rates.where(F.col("cases_per_100k").isNotNull()).withColumn("last", last)
    before = F.col("last.cases_per_100k")
    return paired.where(
        (F.col("last.week") == F.date_sub("week", 7))
        & (F.col("cases") > F.lit(float(factor)) * F.col("last.cases"))
    ).select(
        "week", "zip", "cases", "cases_per_100k", before.alias("previous_per_100k"),
        F.when(before > 0, F.col("cases_per_100k") / before).alias("ratio"),
    )


def named_communities(boundaries: DataFrame) -> DataFrame:
    """``zip, community``: the communities of each ZIP's features, trimmed, in lower case, each once."""
    name = F.lower(F.regexp_replace("community", r"^\s+|\s+$", ""))
    named = boundaries.select("zip", name.alias("community"))
    return named.where("zip is not null and community <> ''").distinct()


def community_weekly_rates(
    rates: DataFrame, population: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """``community, week, zips, cases, population, cases_per_100k`` per named community.

    A community's members are the ZIPs of its boundary features that have
    weekly rates and residents; a ZIP whose features name several communities
    belongs to each.  Names are compared trimmed and in lower case.  The
    population is that of all members, also in weeks when some don't report.
    """
    populated = population.where(F.col("population") > 0)
    members = (
        rates.join(populated, "zip")
        .join(named_communities(boundaries), "zip")
        .select("community", "week", "zip", "cases", "population")
    )
    residents = (
        members.select("community", "zip", "population")
        .distinct()
        .groupBy("community")
        .agg(F.sum("population").alias("population"))
    )
    weekly = members.groupBy("community", "week").agg(
        F.count("*").alias("zips"), F.sum("cases").alias("cases")
    )
    return weekly.join(residents, "community").select(
        "community", "week", "zips", "cases", "population",
        per_100k(F.col("cases"), F.col("population")).alias("cases_per_100k"),
    )


def population_subtotals(estimates: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Residents by community, age group and sex, with all subtotals.

    ``community, age_group, sex`` (NULL where not grouped by), ``all_communities,
    all_ages, all_sexes`` (which tell a total from a NULL value), ``zips`` and
    ``population``.  A ZIP in several communities counts in each of them, but once
    in the totals over all communities, so these are made from the estimates alone.
    """
    communities = named_communities(boundaries)

    def subtotals(rows: DataFrame, named: bool) -> DataFrame:
        own = ["community"] if named else []
        sets = [[*own, *part] for part in (["age_group", "sex"], ["age_group"], ["sex"], [])]
        return rows.groupingSets(sets, *own, "age_group", "sex").agg(
            F.count_distinct("zip").alias("zips"),
            F.sum("population").alias("population"),
            (F.grouping("age_group") == 1).alias("all_ages"),
            (F.grouping("sex") == 1).alias("all_sexes"),
        ).select(
            F.col("community") if named else F.lit(None).cast("string").alias("community"),
            "age_group", "sex", F.lit(not named).alias("all_communities"), "all_ages", "all_sexes", "zips", "population",
        )

    placed = estimates.join(communities, "zip", "left")
    return subtotals(placed, True).unionByName(subtotals(estimates, False))
