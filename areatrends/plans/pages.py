"""Jobs over the text of captured web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areatrends.operators import pages as ops
from areatrends.sources import tables


def site_boilerplate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the lines found on more than half of its pages."""
    return ops.site_boilerplate(tables.read_table(spark, tables_dir, "site_pages"))


# Reference SQL (DuckDB).

LINES_ON_MOST_PAGES_SQL = """
WITH lines AS (
  SELECT DISTINCT site, url, trim(line, chr(32) || chr(9) || chr(13)) AS line
  FROM (SELECT site, url, unnest(string_split(text, chr(10))) AS line FROM site_pages)
),
sizes AS (SELECT site, count(DISTINCT url) AS site_pages FROM site_pages GROUP BY site)
SELECT site, line, count(*) AS pages, site_pages, count(*) / site_pages AS share, min(url) AS example_url
FROM lines JOIN sizes USING (site) WHERE line <> ''
GROUP BY site, line, site_pages HAVING count(*) >= 2 AND 2 * count(*) > site_pages"""
