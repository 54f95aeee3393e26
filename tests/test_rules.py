"""Rules of the jobs that only show on rows made for them."""

from __future__ import annotations

import datetime as dt

import pytest

from areatrends.operators import ingest as ops
from areatrends.operators import rates
from areatrends.plans import ingest, trends


def test_strict_mode_names_every_zip_without_population(spark):
    weekly = spark.sql("select date'2021-01-04' week, cast(id as int) zip, 1D cases from range(10000, 11500)")
    population = spark.createDataFrame([(1, 5)], "zip int, population long")
    with pytest.raises(rates.MissingPopulationError) as error:
        rates.attach_population(weekly, population, strict=True)
    assert all(str(z) in str(error.value) for z in range(10000, 11500))


def test_a_report_loses_only_to_a_kept_one(spark):
    day = dt.date(2021, 1, 4)
    rows = [("1", day, 1), ("2", day, 1), ("2", day, 2), ("3", day, 2), ("3", day, 3), ("4", day, 3), ("5", day, 9)]
    kept = ops.drop_conflicts(spark.createDataFrame(rows, "capture_id string, date date, zip int"))
    assert {r[0] for r in kept.select("capture_id").collect()} == {"1", "3", "5"}


def test_no_zip_selects_nothing(spark, sf001):
    assert trends.selected_zip_series(spark, sf001, None).count() == 0
