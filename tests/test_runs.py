"""Multi-run ingest and approximate bands, checked against independent computations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from areatrends.plans import ingest, nightly, trends


def test_catch_up_equals_repeated_daily_runs(spark, data_root):
    sf = f"{data_root}/sf0.01"
    as_of = dt.date(2030, 1, 1)
    caught_up = ingest.catch_up_ingest(spark, sf, as_of=as_of, cap=40)
    got = {tuple(r) for r in caught_up.collect()}
    table = ingest.working_table(spark, sf)
    expected = set()
    while True:
        rows = {tuple(r) for r in ingest.daily_ingest_run(spark, sf, as_of=as_of, table=table, cap=40).collect()}
        if not rows:
            break
        assert not rows & expected
        expected |= rows
    assert got == expected
    assert len(got) == caught_up.count()


def test_approximate_bands_stay_within_the_rank_error(spark, sf001):
    rank_error = 0.01
    approx = {r.week: r for r in trends.approx_weekly_quantile_bands(spark, sf001, rank_error).collect()}
    filled = trends.weekly_gap_fill(spark, sf001).where(F.col("cases_per_100k").isNotNull())
    values: dict = {}
    for r in filled.collect():
        values.setdefault(r.week, []).append(r.cases_per_100k)
    assert set(approx) >= set(values)
    for week, vs in values.items():
        vs.sort()
        n = len(vs)
        row = approx[week]
        got = [row.q10, row.q25, row.q75, row.q90]
        assert got == sorted(got)
        for p, x in zip((0.10, 0.25, 0.75, 0.90), got):
            assert x in vs
            below = sum(v < x for v in vs)
            at_or_below = sum(v <= x for v in vs)
            assert below <= p * n + rank_error * n
            assert at_or_below >= p * n - rank_error * n


def test_daily_run_modes(spark, data_root):
    sf = f"{data_root}/sf0.001"
    as_of = dt.date(2030, 1, 15)
    window = ingest.ingest_window(spark, sf, as_of=as_of, backfill=True).first()
    assert window.to_date == dt.date(2030, 1, 1) and window.to_text == "20300101"
    assert window.from_text == window.from_date.strftime("%Y%m%d")
    table = ingest.working_table(spark, sf)
    before = table.read(spark).count()
    assert ingest.daily_ingest_run(spark, sf, as_of=as_of, seed_only=True, table=table).count() == 0
    assert table.read(spark).count() == before
    appended = ingest.daily_ingest_run(spark, sf, as_of=as_of, table=table)
    assert table.read(spark).count() == before + appended.count()
    assert ingest.daily_ingest_run(spark, sf, as_of=as_of, table=table).count() == 0


def test_nightly_refresh_again_gives_the_same_tables(spark, data_root, scratch):
    sf = f"{data_root}/sf0.001"
    table = ingest.working_table(spark, sf)
    first = nightly.nightly_refresh(spark, sf, table, f"{scratch}/first").collect()
    size = table.read(spark).count()
    second = nightly.nightly_refresh(spark, sf, table, f"{scratch}/second").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert table.read(spark).count() == size
    for name in ("choropleth_table", "available_zips"):
        one, two = (spark.read.parquet(f"{scratch}/{run}/{name}") for run in ("first", "second"))
        assert one.count() and one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()
