"""Jobs behind the map: latest counts per boundary feature, coloured and labelled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatrends.operators import audit
from areatrends.operators import choropleth as ops
from areatrends.operators import series
from areatrends.plans.series import first_stored_date
from areatrends.sources import tables
from areatrends.sources.boundaries import normalize_boundaries


def boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The boundary features with an integer ZIP (and the trimmed raw text)."""
    return normalize_boundaries(tables.zip_boundaries(spark, tables_dir))


def latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.latest_snapshot(tables.case_counts(spark, tables_dir))


def snapshot_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date and largest count of the latest snapshot."""
    return ops.snapshot_max(latest(spark, tables_dir))


def boundary_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every boundary feature with its latest count."""
    return ops.boundary_cases(boundaries(spark, tables_dir), latest(spark, tables_dir)).select(
        "zip", "community", "cases", "matched"
    )


def scaled_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest counts scaled into [0, 1]."""
    return ops.scaled_counts(latest(spark, tables_dir))


def color_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill colour of every latest count."""
    return ops.color_scale(latest(spark, tables_dir))


def feature_styles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map style of every boundary feature."""
    return ops.feature_styles(boundaries(spark, tables_dir), latest(spark, tables_dir))


def feature_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hover label of every boundary feature."""
    return ops.feature_labels(boundaries(spark, tables_dir), latest(spark, tables_dir))


def choropleth_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map table for the latest stored date."""
    return ops.choropleth_table(boundaries(spark, tables_dir), latest(spark, tables_dir))


def choropleth_on_date(
    spark: SparkSession, tables_dir: str, day: dt.date | None = None
) -> DataFrame:
    """The map table for one report date; by default the first stored date."""
    counts = tables.case_counts(spark, tables_dir)
    if day is None:
        day = first_stored_date(counts)
    snapshot = (
        series.snapshot_on_date(counts, day) if day is not None else counts.where(F.lit(False))
    )
    return ops.choropleth_table(boundaries(spark, tables_dir), snapshot)


def area_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ZIP: counts, 2019 population and boundary features present or not."""
    return audit.area_coverage_audit(
        tables.case_counts(spark, tables_dir),
        tables.population_estimates(spark, tables_dir),
        boundaries(spark, tables_dir),
    )


# Reference SQL (DuckDB).  Colours follow the nine-stop yellow-orange-red
# scale with the same operation order as the jobs.

MAP_CTES = """
b AS (
  SELECT CASE WHEN regexp_full_match(trim(zip), '[0-9]+(\\.0+)?')
              THEN try_cast(regexp_extract(trim(zip), '^([0-9]+)', 1) AS INTEGER) END AS zip,
         trim(zip) AS zip_text, community, geometry
  FROM zip_boundaries
),
snap AS (SELECT date, zip, cases FROM case_counts WHERE date = (SELECT max(date) FROM case_counts)),
vmax AS (SELECT max(cases) AS v FROM snap),
scaled AS (
  SELECT s.zip, s.cases,
         CASE WHEN v.v > 0 THEN least(greatest(s.cases / v.v, 0.0), 1.0) ELSE 0.0 END AS scaled
  FROM snap s, vmax v WHERE s.cases IS NOT NULL
),
stops AS (
  SELECT [[255,255,204],[255,237,160],[254,217,118],[254,178,76],[253,141,60],
          [252,78,42],[227,26,28],[189,0,38],[128,0,38]] AS c
),
seg AS (
  SELECT zip, cases, scaled, greatest(1, CAST(ceil(scaled * 8.0) AS INTEGER)) AS i FROM scaled
),
colors AS (
  SELECT zip, cases,
    'rgb(' || array_to_string(list_transform([1, 2, 3], lambda ch: CAST(trunc(
        CAST(255 AS DOUBLE) * (c[i][ch] / CAST(255 AS DOUBLE)
          + ((scaled - (i - 1) / CAST(8 AS DOUBLE)) / (CAST(1 AS DOUBLE) / CAST(8 AS DOUBLE)))
            * (c[i + 1][ch] / CAST(255 AS DOUBLE) - c[i][ch] / CAST(255 AS DOUBLE)))
        + 0.5) AS BIGINT)), ', ') || ')' AS fill_color
  FROM seg, stops
),
joined AS (
  SELECT b.zip, b.zip_text, b.community, b.geometry, s.cases,
         s.cases IS NOT NULL AS matched, c.fill_color
  FROM b LEFT JOIN snap s ON s.zip = b.zip LEFT JOIN colors c ON c.zip = b.zip
)
"""

LATEST_SNAPSHOT_MAX_SQL = """
SELECT max(date) AS date, max(cases) AS max_cases
FROM case_counts WHERE date = (SELECT max(date) FROM case_counts)
"""

FEATURE_LATEST_CASES_SQL = f"WITH {MAP_CTES} SELECT zip, community, cases, matched FROM joined"

LATEST_SCALED_SQL = f"WITH {MAP_CTES} SELECT zip, cases, scaled FROM scaled"

LATEST_COLORS_SQL = f"WITH {MAP_CTES} SELECT zip, cases, fill_color FROM colors"

FEATURE_STYLE_SQL = f"""WITH {MAP_CTES}
SELECT zip, CASE WHEN matched THEN fill_color ELSE 'white' END AS fill_color,
       CASE WHEN matched THEN 0.8 ELSE 0.0 END::DOUBLE AS fill_opacity,
       'white' AS outline_color, 0 AS weight
FROM joined"""

_LABEL = """'<strong>' || COALESCE(CAST(zip AS VARCHAR), zip_text) || '</strong><br>'
       || COALESCE(community, 'None') || '<br>Cases: '
       || CAST(CAST(round_even(COALESCE(cases, 0), 0) AS HUGEINT) AS VARCHAR)"""

FEATURE_LABEL_SQL = f"WITH {MAP_CTES} SELECT zip, {_LABEL} AS label FROM joined"

LATEST_MAP_SQL = f"""WITH {MAP_CTES}
SELECT zip, community, CASE WHEN matched THEN cases END AS cases,
       CASE WHEN matched THEN fill_color ELSE 'white' END AS fill_color,
       CASE WHEN matched THEN 0.8 ELSE 0.0 END::DOUBLE AS fill_opacity,
       'white' AS outline_color, 0 AS weight, {_LABEL} AS label, geometry
FROM joined"""

FIRST_DATE_MAP_SQL = LATEST_MAP_SQL.replace(
    "WHERE date = (SELECT max(date) FROM case_counts)",
    "WHERE date = (SELECT min(date) FROM case_counts)",
)

AREA_COVERAGE_SQL = f"""WITH {MAP_CTES},
z AS (
  SELECT zip FROM case_counts UNION SELECT zip FROM population_estimates
  UNION SELECT zip FROM b WHERE zip IS NOT NULL
)
SELECT z.zip,
  EXISTS (SELECT 1 FROM case_counts c WHERE c.zip = z.zip) AS in_counts,
  EXISTS (SELECT 1 FROM population_estimates p
          WHERE p.zip = z.zip AND p.year = 2019 AND p.population IS NOT NULL) AS has_population_2019,
  (SELECT CAST(sum(population) AS BIGINT) FROM population_estimates p
   WHERE p.zip = z.zip AND p.year = 2019) AS population_2019,
  (SELECT count(*) FROM b WHERE b.zip = z.zip) AS features
FROM z"""
