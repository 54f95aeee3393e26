"""Whole-report validation and the load rules, on small invented reports.

All report texts and capture ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import REPORT_URL, as_set, counts_df, lines_df

from areatrends import schemas
from areatrends.operators import audit, captures
from areatrends.operators.reports import ReportParse
from areatrends.plans import ingest
from areatrends.plans.staging import stage_reports

D = dt.date(2020, 6, 7)
HEADER = "Summary of cases. Data through 6/7/2020, updated 6/8/2020"
BASE = [
    ",Summary by area,,,",
    "0,Zip Code,Case Count,Zip Code,Case Count",
    '1,92101,"1,234",92103,56',
    "2,92102,8,Unknown,3",
    '3,,,Total,"1,301"',
]
EXPECTED = {(D, 92101, 1234.0), (D, 92102, 8.0), (D, 92103, 56.0)}


def replace_line(lines, i, text):
    out = list(lines)
    out[i] = text
    return out


VARIANTS_SAME_ROWS = {
    "count_marker": replace_line(BASE, 1, "0,Zip Code,Count,Zip Code,Count"),
    "one_rate_column": [
        ",Summary by area,,,",
        '0,Zip Code,Case Count,"Rate per 100,000*",Zip Code,Case Count',
        '1,92101,"1,234",12.5,92103,56',
        "2,92102,8,3.1,Unknown,3",
        '3,,,,Total,"1,301"',
    ],
    "extra_last_column": [line + "," for line in BASE],
    "row_number_header_12": replace_line(BASE, 1, "12,Zip Code,Case Count,Zip Code,Case Count"),
    "row_number_header_blank": replace_line(BASE, 1, ",Zip Code,Case Count,Zip Code,Case Count"),
    "zip_with_dot_zero": replace_line(BASE, 2, '1,92101.0,"1,234",92103,56'),
}

VARIANTS_REJECTED = {
    "two_rate_columns": ("layout", [
        ",Summary by area,,,",
        '0,Zip Code,Case Count,"Rate per 100,000*",Zip Code,Case Count,"Rate per 100,000*"',
        '1,92101,"1,234",12.5,92103,56,1.0',
    ], HEADER),
    "no_header": ("no_header", [BASE[0]] + BASE[2:], HEADER),
    "no_date": ("bad_date", BASE, "Summary of cases."),
    "impossible_date": ("bad_date", BASE, "Data through 2/30/2020, updated 3/1/2020"),
    "two_digit_year": ("bad_date", BASE, "Data through 6/7/20, updated 6/8/20"),
    "starred_zip": ("bad_value", replace_line(BASE, 2, '1,92101*,"1,234",92103,56'), HEADER),
    "blank_count": ("bad_value", replace_line(BASE, 3, "2,92102,,Unknown,3"), HEADER),
    "nan_count": ("bad_value", replace_line(BASE, 3, "2,92102,nan,Unknown,3"), HEADER),
    "zip_twice": ("duplicate_key", replace_line(BASE, 3, "2,92101,8,Unknown,3"), HEADER),
    "no_zip_rows": ("empty", BASE[:2] + ['3,,,Total,"1,301"'], HEADER),
}


@pytest.mark.parametrize("name", sorted(VARIANTS_SAME_ROWS))
def test_variants_yield_the_base_rows(spark, name):
    parse = ReportParse(lines_df(spark, {"20200608010000": (HEADER, VARIANTS_SAME_ROWS[name])}))
    assert parse.rejects().count() == 0
    assert as_set(parse.valid_rows(), "date", "zip", "cases") == EXPECTED


@pytest.mark.parametrize("name", sorted(VARIANTS_REJECTED))
def test_variants_are_rejected_with_their_first_reason(spark, name):
    reason, lines, header = VARIANTS_REJECTED[name]
    parse = ReportParse(lines_df(spark, {"20200608010000": (header, lines)}))
    assert as_set(parse.rejects(), "capture_id", "reason") == {("20200608010000", reason)}
    assert parse.valid_rows().count() == 0


def test_staged_reports_match_the_parse(spark):
    lines = lines_df(spark, {"20200608020000": (HEADER, BASE), "20200608030000": (HEADER, BASE[:2])})
    staged = stage_reports(spark, lines)
    assert as_set(staged.rejects(), "capture_id", "reason") == {("20200608030000", "empty")}
    assert as_set(staged.rows, "date", "zip", "cases") == EXPECTED
    assert as_set(staged.listed_ids([]).rows, "zip") == set()
    assert REPORT_URL in {r.source_url for r in staged.reports.collect()}


def test_correction_audit_shows_what_the_newest_report_changes(spark):
    later = ["0,Zip Code,Case Count,Zip Code,Case Count", '1,92101,"1,240",92103,56', "2,92104,9,Unknown,3"]
    staged = stage_reports(
        spark, lines_df(spark, {"20200608010101": (HEADER, BASE), "20200609010101": (HEADER, later)})
    )
    stored = counts_df(
        spark, [("2020-06-07", 92101, 1234), ("2020-06-07", 92102, 8), ("2020-06-07", 92103, None)]
    )
    found = audit.correction_audit(staged.valid_reports(), staged.rows, stored)
    assert as_set(found, "zip", "capture_id", "reported_cases", "stored_cases", "change", "kind") == {
        (92101, "20200609010101", 1240.0, 1234.0, 6.0, "changed"),
        (92103, "20200609010101", 56.0, None, None, "changed"),
        (92104, "20200609010101", 9.0, None, None, "missing"),
    }


def test_refetch_list_names_the_capture_to_fetch(spark):
    def capture(ts, digest, status, url=REPORT_URL):
        return (f"https://archive.example/web/{ts}/{url}", url, None, status, digest, None)

    other = REPORT_URL.replace("health", "other")
    rows = [
        capture("20200601000000", "A", 503), capture("20200602000000", "A", 200),  # landed below
        capture("20200603000000", "B", None), capture("20200604000000", "B", 200),
        capture("20200605000000", "C", 404), capture("20200606000000", "C", None),
        capture("20200602000000", "A", 200, other),  # the same content of another publisher
        capture("20200607000000", "D", 200, "https://health.example/index.html"),
        capture("2020", "E", 200),
    ]
    captures_listed = spark.createDataFrame(rows + rows[2:4], schemas.ARCHIVE_CAPTURES)
    found = captures.refetch_list(captures_listed, lines_df(spark, {"20200602000000": (HEADER, BASE)}))
    assert as_set(found, "source_url", "digest", "captures", "capture_id") == {
        (REPORT_URL, "B", 2, "20200604000000"),
        (REPORT_URL, "C", 2, "20200605000000"),
        (other, "A", 1, "20200602000000"),
    }
    assert found.count() == 3
