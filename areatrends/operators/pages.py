"""Lines that a site repeats on most of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def site_boilerplate(pages: DataFrame, min_share: float = 0.5) -> DataFrame:
    """``site, line, pages, site_pages, share, example_url`` of the lines on more than ``min_share`` of a site.

    ``pages`` has ``url``, ``site`` and ``text``; a page is a URL of a site, however
    often it was captured.  Lines are compared without white space at their ends
    and count once per page; a line on a single page is never boilerplate.  Pages
    are counted by partial aggregates, so a site with very many pages is shared
    out among tasks.
    """
    trimmed = F.regexp_replace("line", r"^[ \t\r]+|[ \t\r]+\z", "")
    lines = pages.select("site", "url", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.withColumn("line", trimmed).where("line <> ''").distinct()
    found = lines.groupBy("site", "line").agg(F.count("*").alias("pages"), F.min("url").alias("example_url"))
    sizes = pages.select("site", "url").distinct().groupBy("site").agg(F.count("*").alias("site_pages"))
    shared = found.where("pages >= 2").join(sizes, "site").withColumn("share", F.col("pages") / F.col("site_pages"))
    return shared.where(F.col("pages") > min_share * F.col("site_pages")).select(
        "site", "line", "pages", "site_pages", "share", "example_url"
    )
