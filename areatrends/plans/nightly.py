"""The nightly cycle: load new reports, then rebuild what the dashboard reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areatrends.operators import choropleth, series
from areatrends.operators import rates as rate_ops
from areatrends.plans import ingest, maps, rates, trends
from areatrends.session import new_work_dir
from areatrends.sources.counts import CountsTable


def nightly_refresh(
    spark: SparkSession,
    tables_dir: str,
    table: CountsTable | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest all landed reports, then write the weekly trend, the map and the ZIP list.

    All three come from one listing of the updated table's files, so they agree
    even if another job appends meanwhile.  They are written below ``out_dir`` as
    ``weekly_trend``, ``choropleth_table`` and ``available_zips``; each refresh
    takes a new folder, so a reader never meets half a table.  Returns the trend.
    """
    table = table or ingest.working_table(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "dashboard")
    ingest.ingest_reports(spark, tables_dir, table)
    counts = table.read(spark)
    weekly, population, cleaned = trends.staged_inputs(
        spark, series.weekly_cases_by_zip(counts), rates.population(spark, tables_dir)
    )
    map_rows = choropleth.choropleth_table(
        maps.boundaries(spark, tables_dir), series.latest_snapshot(counts)
    )
    trends.trend_of(weekly, population, cleaned).write.parquet(f"{out_dir}/weekly_trend")
    map_rows.write.parquet(f"{out_dir}/choropleth_table")
    rate_ops.available_zips(cleaned).write.parquet(f"{out_dir}/available_zips")
    return spark.read.parquet(f"{out_dir}/weekly_trend")


# Reference SQL (DuckDB): the weekly trend over the table as the ingest leaves it.

TREND_AFTER_INGEST_SQL = f"""WITH refreshed AS ({ingest.TABLE_AFTER_APPEND_SQL}),
{trends.TREND_CTES.replace("FROM case_counts", "FROM refreshed")}
SELECT week, q10, q25, overall_per_100k, q75, q90 FROM trend"""
