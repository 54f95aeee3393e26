"""Areas with similar weekly curves, against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt

import numpy as np

from areatrends.operators import curves

SCHEMA = "week date, zip int, cases double"


def weekly_df(spark, series):
    """Weekly rows from ``{zip: [cases or None, ...]}``."""
    monday = dt.date(2020, 6, 1)
    rows = [(monday + dt.timedelta(7 * i), z, n) for z, values in series.items() for i, n in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def test_small_table_by_hand(spark):
    series = {
        1: [0.0, 1.0, 3.0, 1.0],
        2: [0.0, 7.0, 21.0, 7.0],  # the shape of 1 at another scale
        3: [3.0, 1.0, 0.0, 1.0],
        4: [5.0, 5.0, 5.0, 5.0],  # constant: no shape
        5: [None, 2.0, 6.0],  # NULL and the missing last week count as 0
        6: [None, None],
    }
    found = curves.similar_curves(weekly_df(spark, series), matches=2).collect()
    got = {(r.zip, r["rank"]): (r.match_zip, r.correlation) for r in found}
    full = {z: [n or 0.0 for n in series[z]] + [0.0] * (4 - len(series[z])) for z in (1, 2, 3, 5)}
    want = {}
    for z in full:
        others = sorted((-round(float(np.corrcoef(full[z], full[o])[0, 1]), 9), o) for o in full if o != z)
        want |= {(z, i): (o, -c) for i, (c, o) in enumerate(others[:2], 1)}
    assert {k: (z, round(c, 9)) for k, (z, c) in got.items()} == want
    assert got[1, 1] == (2, 1.0) and got[2, 1] == (1, 1.0)


def test_few_or_no_areas(spark):
    assert curves.similar_curves(weekly_df(spark, {1: [0.0, 1.0]})).collect() == []
    assert curves.similar_curves(spark.createDataFrame([], SCHEMA)).collect() == []
    assert curves.similar_curves(weekly_df(spark, {1: [2.0, 2.0], 2: [0.0, 0.0]})).collect() == []


def test_many_parts_find_nearly_all(spark):
    rng = np.random.default_rng(1)
    waves = rng.gamma(2.0, 20.0, size=(12, 60))
    values = rng.dirichlet(np.full(12, 0.3), size=1500) @ waves + rng.gamma(1.0, 3.0, size=(1500, 60))
    values[:300] = values[0] * rng.integers(1, 9, size=(300, 1))  # more curves of one shape than a part holds
    series = {z: row.tolist() for z, row in enumerate(values)}
    found = curves.similar_curves(weekly_df(spark, series), part_rows=150).collect()
    exact = np.corrcoef(values)
    np.fill_diagonal(exact, -2)
    fifth = np.sort(exact, axis=1)[:, -5]
    assert len(found) == len({(r.zip, r.match_zip) for r in found}) == 5 * len(values)
    assert all(abs(exact[r.zip, r.match_zip] - r.correlation) < 1e-9 for r in found)
    assert np.mean([r.correlation >= fifth[r.zip] - 1e-9 for r in found]) >= 0.9
