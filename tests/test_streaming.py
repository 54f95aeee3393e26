"""Streaming jobs: late rows, restarts from the checkpoint, replays."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import as_set, counts_df, lines_df
from pyspark.sql import functions as F

from areatrends.operators import series
from areatrends.operators.reports import ReportParse, parse_whole_reports
from areatrends.plans import ingest
from areatrends.streaming import aggregates

FIRST = [("2020-06-08", 92101, 25), ("2020-06-14", 92101, 40), ("2020-06-15", 92102, 20)]
# Arrives later, for old weeks: updates them instead of being dropped.
LATE = [("2020-06-01", 92101, 10), ("2020-06-09", 92101, 50), ("2020-06-16", 92102, None)]


def test_weekly_cases_stream_handles_late_rows_and_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    counts_df(spark, FIRST).repartition(2).write.mode("append").parquet(landing)
    first = aggregates.streaming_weekly_cases(spark, landing, out, ck, max_files_per_trigger=1)
    assert as_set(first, "week", "zip") == {
        (dt.date(2020, 6, 8), 92101), (dt.date(2020, 6, 15), 92102)
    }
    counts_df(spark, LATE).coalesce(1).write.mode("append").parquet(landing)
    resumed = aggregates.streaming_weekly_cases(spark, landing, out, ck, max_files_per_trigger=1)
    expected = series.weekly_cases_by_zip(counts_df(spark, FIRST + LATE))
    assert as_set(resumed, "week", "zip", "cases") == as_set(expected, "week", "zip", "cases")
    replay = aggregates.streaming_weekly_cases(spark, landing, out, ck)
    assert as_set(replay, "week", "zip", "cases") == as_set(expected, "week", "zip", "cases")
    totals = aggregates.streaming_daily_totals(
        spark, landing, os.path.join(scratch, "out2"), os.path.join(scratch, "ck2")
    )
    assert as_set(totals, "date", "case_sum") == as_set(
        series.daily_totals(counts_df(spark, FIRST + LATE)), "date", "case_sum"
    )


def test_long_streams_are_read_from_their_last_whole_result(spark, scratch, monkeypatch):
    monkeypatch.setattr(aggregates, "COMPACT_EVERY", 3)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    rows = [(f"2020-06-{d:02}", z, d * z) for d in range(1, 9) for z in (1, 2)]
    for i, row in enumerate(rows[::2] + rows[1::2]):
        counts_df(spark, [row]).coalesce(1).write.mode("append").parquet(landing)
        if i % 2:
            now = aggregates.streaming_daily_totals(spark, landing, out, os.path.join(scratch, "ck"))
    expected = as_set(series.daily_totals(counts_df(spark, rows)), "date", "case_sum")
    assert as_set(now, "date", "case_sum") == expected
    changed = spark.read.parquet(out).groupBy("batch_id").count()
    # Eight batches or more; the sixth one holds all days so far, not only its own.
    sizes = dict(changed.collect())
    assert sizes[5] > 2 and sizes[6] <= 2


HEADER = "Data through {d}, updated 7/1/2020"
GOOD = ["0,Zip Code,Case Count,Zip Code,Case Count", "1,92101,{a},92102,{b}"]


def test_whole_reports_parse_like_their_lines(spark):
    # Report texts and capture ids are made up for the test.
    day = HEADER.format(d="6/1/2020")
    rate = '0,Zip Code,Case Count,"Rate per 100,000*",Zip Code,Case Count'
    reports = {
        "rates": (day, ["note", rate, '1,92101,"1,234",9.5,92102,7', "2,92103,5,1.0,Total,12", "3,92104.0,6"]),
        "fallback": (day, ["Zip Code,Count", "92101,3", "Unknown,4"]),
        "both": (day, ["Zip Code,Count", "92101,3", "Zip Code,Case Count", "92102,4"]),
        "seven": (day, ["0,Zip Code,Case Count,a,b,c,d", "1,92101,2,,,,"]),
        "one cell": (day, ["Case Count", "92101,2"]),
        "no header": (day, ["1,92101,2"]),
        "no date": ("first page", ["Zip Code,Count", "92101,3"]),
        "bad date": (HEADER.format(d="2/30/2020"), ["Zip Code,Count", "92101,3"]),
        "empty": (day, ["Zip Code,Count", "Total,3"]),
        "nothing below": (day, ["92101,3", "Zip Code,Count"]),
        "bad value": (day, ["Zip Code,Count", "92101,3\r", "92101,4"]),
        "short": (day, ["Zip Code,Count", "92101"]),
        "twice": (day, ["Zip Code,Count", "92101,3", "92101,3"]),
    }
    parse = ReportParse(lines_df(spark, reports))
    rows = [(capture, "url", header, lines) for capture, (header, lines) in reports.items()]
    whole = parse_whole_reports(
        spark.createDataFrame(rows, "capture_id string, source_url string, header_text string, lines array<string>")
    )
    verdict = ("capture_id", "report_date", "reason")
    assert as_set(whole, *verdict) == as_set(parse.reports(), *verdict)
    valid = whole.where("reason is null").select("capture_id", "report_date", F.inline("counts"))
    expected = [tuple(r) for r in parse.valid_rows().select("capture_id", "date", "zip", "cases").collect()]
    assert sorted(map(tuple, valid.collect())) == sorted(expected)
    assert {r[0] for r in expected} == {"rates", "fallback", "both"}
