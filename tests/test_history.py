"""Corrections over time, outbreaks, and weekly tables that are refreshed in part."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from areatrends.operators import history, trends
from areatrends.plans import ingest, rates, refresh
from pyspark.sql import functions as F

D = dt.date


def test_history_of_corrections(spark):
    # Capture ids are made up for the test.
    rows = [
        ("20200602010000", 1, 5.0), ("20200602090000", 1, 6.0),  # the day's last report counts
        ("20200604010000", 1, 6.0),  # a repeat doesn't start a new run
        ("20200605010000", 1, 9.0), ("20200607010000", 1, 6.0),  # a correction, undone later
        ("20200603010000", 2, 3.0),
    ]
    table = spark.createDataFrame([(c, D(2020, 6, 1), z, n) for c, z, n in rows], "capture_id string, date date, zip int, cases double")
    found = history.counts_history(table)
    runs = sorted((r.zip, r.known_from, r.known_until, r.cases, r.capture_id) for r in found.collect())
    assert runs == [
        (1, D(2020, 6, 2), D(2020, 6, 5), 6.0, "20200602090000"),
        (1, D(2020, 6, 5), D(2020, 6, 7), 9.0, "20200605010000"),
        (1, D(2020, 6, 7), None, 6.0, "20200607010000"),
        (2, D(2020, 6, 3), None, 3.0, "20200603010000"),
    ]
    known = {d: {(r.zip, r.cases) for r in history.known_on(found, D(2020, 6, d)).collect()} for d in (1, 2, 6, 30)}
    assert known == {1: set(), 2: {(1, 6.0)}, 6: {(1, 9.0), (2, 3.0)}, 30: {(1, 6.0), (2, 3.0)}}

    asked = [(D(2020, 6, 1), z, D(2020, 6, d), f"{z}-{d}") for z in (1, 2, 3) for d in (1, 2, 3, 4, 5, 6, 7, 8)]
    questions = spark.createDataFrame(asked, "date date, zip int, day date, note string")
    answers = {r.note: r.cases for r in history.known_at(questions, found).collect()}
    assert len(answers) == len(asked)
    for _, z, day, note in asked:
        expected = [n for zip_code, a, b, n, _ in runs if zip_code == z and a <= day and (b is None or day < b)]
        assert answers[note] == (expected[0] if expected else None)


def test_outbreaks_are_longest_runs_above_the_threshold(spark):
    series = {1: [5, 11, 12, 12, 10, 11], 2: [None, 20, None, 30, 31, 0], 3: [0, 0, 0, 0, 0, 0]}
    monday = D(2020, 6, 1)
    rows = [(monday + dt.timedelta(weeks=i), z, None if v is None else float(v)) for z, vs in series.items() for i, v in enumerate(vs)]
    filled = spark.createDataFrame(rows, "week date, zip int, cases_per_100k double")
    got = trends.outbreak_episodes(filled, F.lit(monday + dt.timedelta(weeks=5)), 10).collect()
    weeks = {(r.zip, (r.start_week - monday).days // 7, r.weeks, (r.peak_week - monday).days // 7, r.peak_per_100k, r.ongoing) for r in got}
    assert weeks == {(1, 1, 3, 2, 12.0, False), (1, 5, 1, 5, 11.0, True), (2, 1, 1, 1, 20.0, False), (2, 3, 2, 4, 31.0, False)}
    assert all((r.end_week - r.start_week).days == 7 * (r.weeks - 1) for r in got)


def stored_rates(spark, weekly):
    return sorted(weekly.rates(spark).collect(), key=lambda r: (r.week, r.zip))


def all_rates(spark, sf_dir, table):
    return sorted(
        rates.ops.weekly_rates(rates.series.weekly_cases_by_zip(table.read(spark)), rates.population(spark, sf_dir)).collect(),
        key=lambda r: (r.week, r.zip),
    )


def test_a_refresh_leaves_the_weekly_tables_equal_to_a_rebuild(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.001")
    table = ingest.working_table(spark, sf)
    weekly = refresh.create_weekly_tables(spark, sf, table.read(spark), os.path.join(scratch, "weekly"))
    before = {f: os.path.getmtime(f) for f in week_files(scratch)}
    replaced = refresh.weekly_rates_refresh(spark, sf, table, weekly)
    assert stored_rates(spark, weekly) == all_rates(spark, sf, table)
    weeks = {str(r.week) for r in replaced.select("week").distinct().collect()}
    kept = {f for f in before if f.split("week=")[1][:10] not in weeks}
    assert kept and weeks and all(os.path.getmtime(f) == before[f] for f in kept)
    assert refresh.weekly_rates_refresh(spark, sf, table, weekly).count() == 0


def week_files(scratch):
    found = os.walk(os.path.join(scratch, "weekly", "rates"))
    return [os.path.join(d, f) for d, _, files in found for f in files if f.endswith(".parquet")]
