"""Small input builders shared by the tests."""

from __future__ import annotations

import datetime as dt

from areatrends import schemas

REPORT_URL = "https://health.example/daily-cases-by-zip.pdf"


def counts_df(spark, rows):
    """A counts table from ``(YYYY-MM-DD, zip, cases)`` tuples."""
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), z, None if c is None else float(c)) for d, z, c in rows],
        schemas.COUNTS,
    )


def lines_df(spark, reports, source=REPORT_URL):
    """Report lines from ``{capture_id: (header_text, [line, ...])}``."""
    rows = []
    for capture_id, (header, lines) in reports.items():
        for i, line in enumerate(lines):
            rows.append((capture_id, source, header, i, line))
    return spark.createDataFrame(rows, schemas.REPORT_LINES)


def as_set(df, *cols):
    return {tuple(r) for r in df.select(*cols).collect()}
