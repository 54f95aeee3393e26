"""Neighbouring areas and hot spots against plain Python versions."""

from __future__ import annotations

import json
import math
import random
from decimal import Decimal
from itertools import combinations

import pytest

from areatrends.operators import areas
from areatrends.plans import areas as plans
from areatrends.plans import trends
from areatrends.sources import tables


def polygons(geometry: str) -> list:
    shape = json.loads(geometry, parse_float=Decimal, parse_int=Decimal)
    return [shape["coordinates"]] if shape["type"] == "Polygon" else shape["coordinates"]


def side(a, b, p) -> int:
    turn = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
    return (turn > 0) - (turn < 0)


def between(a, b, p) -> bool:
    return min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])


def segments_meet(a, b, c, d) -> bool:
    s = side(a, b, c), side(a, b, d), side(c, d, a), side(c, d, b)
    if s[0] * s[1] < 0 and s[2] * s[3] < 0:
        return True
    on = ((s[0], a, b, c), (s[1], a, b, d), (s[2], c, d, a), (s[3], c, d, b))
    return any(turn == 0 and between(p, q, r) for turn, p, q, r in on)


def inside(point, polygon) -> bool:
    odd = False
    for ring in polygon:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if (y1 > point[1]) != (y2 > point[1]) and point[0] < x1 + (point[1] - y1) * (x2 - x1) / (y2 - y1):
                odd = not odd
    return odd


def share_a_point(first: str, second: str) -> bool:
    a, b = polygons(first), polygons(second)
    for p in a:
        for q in b:
            if inside(p[0][0], q) or inside(q[0][0], p):
                return True
            edges = ([e for ring in shape for e in zip(ring, ring[1:])] for shape in (p, q))
            first_edges, second_edges = edges
            if any(segments_meet(*e, *f) for e in first_edges for f in second_edges):
                return True
    return False


def box(x, y, w, h, *holes) -> list:
    right, top = round(x + w, 6), round(y + h, 6)
    rings = [[[x, y], [right, y], [right, top], [x, top], [x, y]]]
    return rings + [ring for hole in holes for ring in box(*hole)]


SHAPES = {
    1: [box(0, 0, 10, 10, (2, 2, 6, 6))],
    2: [box(3, 3, 1, 1)],  # in the hole of 1
    3: [box(10, 10, 5, 5)],  # a corner in common with 1
    4: [box(15.000001, 10, 5, 5)],  # a millionth away from 3
    5: [box(0.5, 0.5, 0.25, 0.25), box(40, 40, 1, 1)],  # one part inside 1
    6: [box(-100, 30, 200, 50)],  # around a part of 5
    7: [box(2, 2, 6, 6)],  # fills the hole of 1
    8: [box(4, 5, 0, 2)],  # flat, inside 7 and the hole of 1
}


def test_neighbours_of_odd_shapes(spark):
    rows = [
        (zip_code, json.dumps({"type": "MultiPolygon", "coordinates": shape}) if len(shape) > 1
         else json.dumps({"type": "Polygon", "coordinates": shape[0]}))
        for zip_code, shape in SHAPES.items()
    ]
    got = {tuple(r) for r in areas.area_neighbours(spark.createDataFrame(rows, "zip long, geometry string")).collect()}
    assert got == {(1, 3), (1, 5), (5, 6), (1, 7), (2, 7), (7, 8)}
    assert got == {(a, b) for (a, s), (b, t) in combinations(rows, 2) if share_a_point(s, t)}


def test_neighbours_of_random_triangles(spark):
    rng = random.Random(4)
    rows = []
    for i in range(60):
        x, y, size = rng.randint(0, 40), rng.randint(0, 40), rng.choice([2, 4, 30])
        ring = [[x + rng.randint(0, size), y + rng.randint(0, size)] for _ in range(3)]
        rows.append((i, json.dumps({"type": "Polygon", "coordinates": [ring + ring[:1]]})))
    got = areas.area_neighbours(spark.createDataFrame(rows, "zip long, geometry string"))
    expected = {(a, b) for (a, s), (b, t) in combinations(rows, 2) if share_a_point(s, t)}
    assert {tuple(r) for r in got.collect()} == expected


def test_too_fine_coordinates_are_refused(spark):
    geometry = '{"type":"Polygon","coordinates":[[[0,0],[1,0.1234567],[1,1],[0,0]]]}'
    with pytest.raises(Exception, match="too many places"):
        areas.area_neighbours(spark.createDataFrame([(1, geometry)], "zip long, geometry string")).collect()


def test_neighbours_and_hot_spots_of_the_tables(spark, sf001):
    outlines = [tuple(r) for r in tables.area_outlines(spark, sf001).collect()]
    pairs = {(min(a, b), max(a, b)) for (a, s), (b, t) in combinations(outlines, 2) if share_a_point(s, t)}
    assert {tuple(r) for r in plans.area_neighbours(spark, sf001).collect()} == pairs

    known = {zip_code for zip_code, _ in outlines}
    weeks: dict = {}
    for r in trends.weekly_gap_fill(spark, sf001).collect():
        if r.cases_per_100k is not None and r.zip in known:
            weeks.setdefault(r.week, {})[r.zip] = r.cases_per_100k
    expected = {}
    for week, rates in weeks.items():
        n, mean = len(rates), sum(rates.values()) / len(rates)
        spread = math.sqrt(sum((x - mean) ** 2 for x in rates.values()) / n)
        for zip_code in rates:
            group = [zip_code] + [z for z in rates if (min(z, zip_code), max(z, zip_code)) in pairs and z != zip_code]
            k, total = len(group), sum(rates[z] for z in group)
            if k in (1, n) or len(set(rates.values())) == 1:
                continue
            score = (total - k * mean) / (spread * math.sqrt((n * k - k * k) / (n - 1)))
            if score >= 1.96:
                expected[week, zip_code] = (rates[zip_code], k - 1, total / k, score)
    got = {(r.week, r.zip): tuple(r)[2:] for r in plans.hot_spot_weeks(spark, sf001).collect()}
    assert got.keys() == expected.keys() and len(got) > 5
    for key, values in expected.items():
        assert got[key] == pytest.approx(values)
