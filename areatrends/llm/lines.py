"""Removing lines that a site repeats on many of its pages.

A line's frequency is relative to its site: the pages of the site that contain
it, divided by all pages of the site.  Menus, footers and licence lines reach
a high share on their own site, whatever their number on the whole web.  Lines
above the allowed share go, if they are on enough pages for the share to mean
something.

Lines are compared without surrounding white space, by a 64-bit hash.  A line
counts once per page.  Sites are counted by partial sums, so a site that holds
a third of all pages is no hot spot, and the few lines found per site are
joined to the pages without moving the texts.

Defined results: a null text stays null; blank lines stay; a null site is a
site of its own; repeated rows count as pages of their own; a page may end up
with an empty text but stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areatrends.llm.frames import staged, unused_name
from areatrends.llm.words import let

# Between the measured shares of ordinary lines, up to 5% of a site's pages, and
# those of boilerplate, from 8% on.
MAX_PAGE_SHARE = 0.065
MIN_PAGES = 5


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(F.translate(line, "\t\r", "  ")))


def boilerplate_lines(
    pages: DataFrame,
    site: Column,
    text: Column,
    max_page_share: float = MAX_PAGE_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Per ``site``, the hashes of its boilerplate lines as ``lines``.

    A site has at most (lines per page / ``max_page_share``) of them.
    """
    keys = F.array_distinct(F.transform(F.split(text, "\n"), _key))
    totals = pages.groupBy(site.alias("site")).agg(F.count("*").alias("pages"))
    on_pages = (
        pages.select(site.alias("of_site"), F.explode(keys).alias("line"))
        .where(F.col("line") != F.xxhash64(F.lit("")))
        .groupBy("of_site", "line")
        .agg(F.count("*").alias("with_line"))
        .where(F.col("with_line") >= min_pages)
    )
    return (
        on_pages.join(totals, F.col("of_site").eqNullSafe(F.col("site")))
        .where(F.col("with_line") > max_page_share * F.col("pages"))
        .groupBy("site")
        .agg(F.collect_set("line").alias("lines"))
    )


def drop_boilerplate(
    pages: DataFrame,
    site: str = "source",
    text: str = "text",
    max_page_share: float = MAX_PAGE_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``pages`` without the boilerplate lines of their sites, all columns kept."""
    found = staged(
        boilerplate_lines(pages, pages[site], pages[text], max_page_share, min_pages), "boilerplate"
    )
    key, lines = unused_name(pages, "of_site"), unused_name(pages, "lines")
    joined = pages.join(
        found.toDF(key, lines), pages[site].eqNullSafe(F.col(key)), "left"
    )
    kept = let(
        F.col(lines),
        lambda known: F.filter(F.split(F.col(text), "\n"), lambda x: ~F.array_contains(known, _key(x))),
    )
    cleaned = F.when(F.col(lines).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn(text, cleaned).select(*pages.columns)
