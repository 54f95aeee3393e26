"""Jobs behind the weekly trend chart: gap-filled series and quantile bands."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatrends.operators import curves
from areatrends.operators import rates as rate_ops
from areatrends.operators import series
from areatrends.operators import trends as ops
from areatrends.plans.rates import RATES_CTES, population, rates, weekly
from areatrends.session import new_work_dir


def series_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned ZIP's first week and the global last week."""
    return ops.series_bounds(rates(spark, tables_dir))


def weekly_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every week of each ZIP's series, without holes."""
    return ops.weekly_spine(ops.series_bounds(rates(spark, tables_dir)))


def weekly_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ZIP's weekly rate on its full spine, missing weeks as 0."""
    return ops.weekly_gap_fill(rates(spark, tables_dir))


def weekly_quantile_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact weekly quantile bands of the gap-filled rates."""
    return ops.weekly_quantile_bands(ops.weekly_gap_fill(rates(spark, tables_dir)))


def approx_weekly_quantile_bands(
    spark: SparkSession, tables_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Weekly quantile bands from sketches, within ``rank_error`` in rank."""
    return ops.approx_weekly_quantile_bands(ops.weekly_gap_fill(rates(spark, tables_dir)), rank_error)


def weekly_zip_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ZIP's rank among the week's gap-filled rates per 100,000."""
    return ops.weekly_zip_ranks(ops.weekly_gap_fill(rates(spark, tables_dir)))


def outbreak_episodes(spark: SparkSession, tables_dir: str, threshold: float = 100.0) -> DataFrame:
    """Runs of weeks in which a ZIP has more than ``threshold`` new cases per 100,000 residents."""
    cleaned = rates(spark, tables_dir)
    last_week = cleaned.agg(F.max("week")).scalar()
    return ops.outbreak_episodes(ops.weekly_gap_fill(cleaned), last_week, threshold)


def similar_curves(spark: SparkSession, tables_dir: str, matches: int = 5) -> DataFrame:
    """For each ZIP the others whose weekly new cases rise and fall most like its own."""
    return curves.similar_curves(weekly(spark, tables_dir), matches)


def _staged(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back."""
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def staged_inputs(
    spark: SparkSession, weekly_cases: DataFrame, pop: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Weekly cases, population per ZIP and cleaned rates, each computed once.

    The trend needs the weekly aggregate in several branches (uncleaned
    totals, inactive ZIPs, the cleaned series); staging it means the fact
    table is scanned and aggregated once.  Both staged tables hold one row
    per week and ZIP at most.
    """
    weekly_once = _staged(spark, weekly_cases, "weekly-cases")
    cleaned = _staged(spark, rate_ops.weekly_rates(weekly_once, pop), "weekly-rates")
    return weekly_once, pop, cleaned


def trend_of(weekly_once: DataFrame, pop: DataFrame, cleaned: DataFrame) -> DataFrame:
    filled = ops.weekly_gap_fill(cleaned)
    covered = rate_ops.covered_population(cleaned, pop)
    overall = rate_ops.overall_weekly_rate(series.weekly_totals(weekly_once), covered)
    return ops.weekly_trend(ops.weekly_quantile_bands(filled), overall)


def weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: q10, q25, pooled rate, q75, q90 over all ZIPs."""
    return trend_of(*staged_inputs(spark, weekly(spark, tables_dir), population(spark, tables_dir)))


SMALLEST = "smallest"


def _chosen_zips(cleaned: DataFrame, zips: int | Iterable[int] | str | None):
    """``zips``, or the dashboard's first selection: the smallest selectable ZIP."""
    if zips != SMALLEST:
        return zips
    first = cleaned.agg(F.min("zip")).first()[0]
    return [] if first is None else [first]


def selected_zip_series(
    spark: SparkSession, tables_dir: str, zips: int | Iterable[int] | str | None = SMALLEST
) -> DataFrame:
    """Gap-filled series of chosen ZIPs (``None``: none); by default the smallest selectable one."""
    cleaned = rates(spark, tables_dir)
    chosen = _chosen_zips(cleaned, zips)
    return ops.selected_zip_series(ops.weekly_gap_fill(cleaned), chosen)


def zip_trend_with_bands(
    spark: SparkSession, tables_dir: str, zips: int | Iterable[int] | str | None = SMALLEST
) -> DataFrame:
    """Chosen ZIPs' series beside the all-ZIP bands; by default the smallest selectable ZIP."""
    weekly_once, pop, cleaned = staged_inputs(
        spark, weekly(spark, tables_dir), population(spark, tables_dir)
    )
    chosen = _chosen_zips(cleaned, zips)
    selected = ops.selected_zip_series(ops.weekly_gap_fill(cleaned), chosen)
    return ops.zip_trend_with_bands(selected, trend_of(weekly_once, pop, cleaned))


# Reference SQL (DuckDB), job defaults as in ``RATES_CTES``.

TREND_CTES = RATES_CTES + """,
bounds AS (
  SELECT zip, min(week) AS first_week, (SELECT max(week) FROM rates) AS last_week
  FROM rates GROUP BY zip
),
spine AS (
  SELECT zip, CAST(unnest(generate_series(first_week, last_week, INTERVAL 7 DAY)) AS DATE) AS week
  FROM bounds
),
filled AS (
  SELECT s.week, s.zip,
         CASE WHEN r.zip IS NULL THEN CAST(0 AS DOUBLE) ELSE r.cases_per_100k END AS cases_per_100k
  FROM spine s LEFT JOIN rates r ON r.zip = s.zip AND r.week = s.week
),
bands AS (
  SELECT week,
         quantile_cont(cases_per_100k, 0.10) AS q10, quantile_cont(cases_per_100k, 0.25) AS q25,
         quantile_cont(cases_per_100k, 0.75) AS q75, quantile_cont(cases_per_100k, 0.90) AS q90
  FROM filled GROUP BY week
),
trend AS (
  SELECT o.week, b.q10, b.q25, o.cases_per_100k AS overall_per_100k, b.q75, b.q90
  FROM overall o LEFT JOIN bands b USING (week)
),
chosen AS (SELECT min(zip) AS zip FROM rates)
"""

SERIES_BOUNDS_SQL = f"WITH {TREND_CTES} SELECT zip, first_week, last_week FROM bounds"

WEEKLY_SPINE_SQL = f"WITH {TREND_CTES} SELECT zip, week FROM spine"

GAP_FILLED_RATES_SQL = f"WITH {TREND_CTES} SELECT week, zip, cases_per_100k FROM filled"

EXACT_WEEKLY_BANDS_SQL = f"WITH {TREND_CTES} SELECT week, q10, q25, q75, q90 FROM bands"

WEEKLY_TREND_SQL = f"""WITH {TREND_CTES}
SELECT week, q10, q25, overall_per_100k, q75, q90 FROM trend"""

FIRST_ZIP_SERIES_SQL = f"""WITH {TREND_CTES}
SELECT week, zip, cases_per_100k FROM filled WHERE zip IN (SELECT zip FROM chosen)"""

FIRST_ZIP_SERIES_WITH_BANDS_SQL = f"""WITH {TREND_CTES}
SELECT f.week, f.zip, f.cases_per_100k, t.q10, t.q25, t.overall_per_100k, t.q75, t.q90
FROM filled f LEFT JOIN trend t USING (week)
WHERE f.zip IN (SELECT zip FROM chosen)"""

WEEKLY_ZIP_RANKS_SQL = f"""WITH {TREND_CTES}
SELECT week, zip, cases_per_100k,
       CAST(rank() OVER (PARTITION BY week ORDER BY cases_per_100k DESC) AS INTEGER) AS rank,
       percent_rank() OVER (PARTITION BY week ORDER BY cases_per_100k DESC) AS percent_rank
FROM filled WHERE cases_per_100k IS NOT NULL"""


WEEKS_ABOVE_100_SQL = f"""WITH {TREND_CTES},
marked AS (
  SELECT *, cases_per_100k IS NOT NULL AND cases_per_100k > 100 AS high FROM filled
),
grouped AS (
  SELECT *, count(*) FILTER (NOT high) OVER (PARTITION BY zip ORDER BY week) AS breaks FROM marked
)
SELECT zip, min(week) AS start_week, max(week) AS end_week, count(*) AS weeks,
       first(week ORDER BY cases_per_100k DESC, week) AS peak_week,
       max(cases_per_100k) AS peak_per_100k,
       max(week) = (SELECT max(week) FROM filled) AS ongoing
FROM grouped WHERE high GROUP BY zip, breaks"""

CLOSEST_FIVE_CURVES_SQL = """WITH weekly AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week, zip, max(cases) - min(cases) AS cases
  FROM case_counts GROUP BY ALL
),
weeks AS (
  SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM weekly
),
curves AS (
  SELECT z.zip, w.week, coalesce(c.cases, 0) AS cases
  FROM (SELECT DISTINCT zip FROM weekly) z CROSS JOIN weeks w
  LEFT JOIN weekly c ON c.zip = z.zip AND c.week = w.week
),
shaped AS (
  SELECT * FROM curves WHERE zip IN (SELECT zip FROM curves GROUP BY zip HAVING min(cases) < max(cases))
),
pairs AS (
  SELECT a.zip, b.zip AS match_zip, round(corr(a.cases, b.cases), 12) AS correlation
  FROM shaped a JOIN shaped b ON a.week = b.week AND a.zip <> b.zip GROUP BY ALL
)
SELECT zip, CAST(row_number() OVER closest AS INTEGER) AS rank, match_zip, correlation
FROM pairs WINDOW closest AS (PARTITION BY zip ORDER BY correlation DESC, match_zip)
QUALIFY rank <= 5"""
