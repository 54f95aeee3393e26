"""Jobs over the shapes of areas: neighbours, and rates that are high together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areatrends.operators import areas as ops
from areatrends.plans import trends
from areatrends.session import staged
from areatrends.sources import tables


def area_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of ZIPs whose areas touch or overlap."""
    return ops.area_neighbours(tables.area_outlines(spark, tables_dir))


def hot_spot_weeks(spark: SparkSession, tables_dir: str, min_score: float = 1.96) -> DataFrame:
    """Weeks in which a ZIP and its neighbours have significantly high rates together."""
    outlines = tables.area_outlines(spark, tables_dir)
    neighbours = staged(ops.area_neighbours(outlines), "neighbours")
    return ops.hot_spot_weeks(trends.weekly_gap_fill(spark, tables_dir), outlines, neighbours, min_score)
