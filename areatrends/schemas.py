"""Fixed schemas of the tables this library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The stored table of running case totals; key (date, zip).
COUNTS = StructType([
    StructField("date", DateType()),
    StructField("zip", IntegerType()),
    StructField("cases", DoubleType()),
])

# Web-archive listing with the result of fetching each capture.
ARCHIVE_CAPTURES = StructType([
    StructField("url", StringType()),
    StructField("original", StringType()),
    StructField("mime", StringType()),
    StructField("status", IntegerType()),
    StructField("digest", StringType()),
    StructField("length", LongType()),
])

# Landed report files, one row per line of the extracted CSV table.
REPORT_LINES = StructType([
    StructField("capture_id", StringType()),
    StructField("source_url", StringType()),
    StructField("header_text", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

# Yearly population estimates by area, age group and sex.
POPULATION_ESTIMATES = StructType([
    StructField("year", IntegerType()),
    StructField("zip", IntegerType()),
    StructField("age_group", StringType()),
    StructField("sex", StringType()),
    StructField("population", LongType()),
])

# Area shapes, one row per GeoJSON feature, ZIP still as text.
ZIP_BOUNDARIES = StructType([
    StructField("zip", StringType()),
    StructField("community", StringType()),
    StructField("geometry", StringType()),
])

# Area shapes that tile the plane, one row per ZIP.
AREA_OUTLINES = StructType([
    StructField("zip", LongType()),
    StructField("geometry", StringType()),
])

# Text of captured web pages.
SITE_PAGES = StructType([
    StructField("url", StringType()),
    StructField("site", StringType()),
    StructField("text", StringType()),
])

# Invalid reports and the first check each one failed.
REJECTS = StructType([
    StructField("capture_id", StringType()),
    StructField("source_url", StringType()),
    StructField("reason", StringType()),
])

TABLES = {
    "case_counts": COUNTS,
    "archive_captures": ARCHIVE_CAPTURES,
    "report_lines": REPORT_LINES,
    "population_estimates": POPULATION_ESTIMATES,
    "zip_boundaries": ZIP_BOUNDARIES,
    "area_outlines": AREA_OUTLINES,
    "regional_reports": REPORT_LINES,
    "site_pages": SITE_PAGES,
}
