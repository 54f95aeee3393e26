"""Scans and sinks: CSV exports, GeoJSON, landed report files, the counts table."""

from __future__ import annotations

import os

import pytest
from helpers import counts_df

from areatrends.plans import ingest
from areatrends.sources import boundaries, population


def test_population_export_is_read_by_header_name(spark, scratch):
    path = os.path.join(scratch, "population.csv")
    with open(path, "w") as fh:
        fh.write("ZIP,POPULATION,SEX,YEAR,AGE_GROUP\n")
        fh.write("92101,40,F,2019,0-4\n92101,40,F,2019,0-4\n92102,,M,2019,85+\n92101,7,M,2018,5-9\n")
    df = population.population_scan(spark, path)
    assert df.columns == ["year", "zip", "population"]
    assert sorted(df.collect(), key=lambda r: (r.year, r.zip, r.population or 0)) == [
        (2018, 92101, 7), (2019, 92101, 40), (2019, 92101, 40), (2019, 92102, None)
    ]


def test_geojson_features_keep_geometry_text(spark, scratch):
    polygon = '{"type":"Polygon","coordinates":[[[0,0],[1,0.50],[0,1],[0,0]]]}'
    multi = '{"type":"MultiPolygon","coordinates":[[[[0,0],[1,0],[0,1],[0,0]]]]}'
    features = [
        ('{"ZIP":"92101","COMMUNITY":"Peñasco"}', polygon),
        ('{"ZIP":92102.0,"COMMUNITY":null}', multi),
        ('{"ZIP":" 92103 ","COMMUNITY":"MARROW BEND"}', polygon),
        ('{"ZIP":"n/a","COMMUNITY":"Nowhere"}', polygon),
    ]
    text = '{"type":"FeatureCollection","features":[' + ",".join(
        f'{{"type":"Feature","properties":{p},"geometry":{g}}}' for p, g in features
    ) + "]}"
    os.makedirs(os.path.join(scratch, "geo"))
    with open(os.path.join(scratch, "geo", "areas.geojson"), "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = boundaries.boundary_scan(spark, os.path.join(scratch, "geo")).collect()
    assert {(r.zip, r.community) for r in rows} == {
        (92101, "Peñasco"), (92102, None), (92103, "MARROW BEND"), (None, "Nowhere")
    }
    assert {r.geometry for r in rows} == {polygon, multi}


def test_table_bootstrap_seeds_only_on_creation_and_not_in_backfill(spark, scratch):
    seed = os.path.join(scratch, "seed.csv")
    with open(seed, "w") as fh:
        fh.write("2020-06-01,92101,10.0\n2020-06-01,92102,\n")
    table = os.path.join(scratch, "t1")
    first = ingest.table_bootstrap(spark, table, seed)
    assert first.count() == 2
    with open(seed, "a") as fh:
        fh.write("2020-06-02,92101,11.0\n")
    assert ingest.table_bootstrap(spark, table, seed).count() == 2
    assert ingest.table_bootstrap(spark, os.path.join(scratch, "t2"), seed, backfill=True).count() == 0


@pytest.mark.parametrize("written", [[], ["date=2020-06-01"]])
def test_a_seeding_that_died_is_finished_by_the_next_run(spark, scratch, written):
    seed = os.path.join(scratch, "seed.csv")
    with open(seed, "w") as fh:
        fh.write("2020-06-01,92101,10.0\n2020-06-01,92102,\n2020-06-02,92101,11.0\n")
    table = os.path.join(scratch, "table")
    os.makedirs(os.path.join(table, "_temporary", "0"))
    for folder in written:
        rows = counts_df(spark, [("2020-06-01", 92101, 10), ("2020-06-01", 92102, None)])
        path = os.path.join(table, folder)
        rows.drop("date").coalesce(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(path)
    assert ingest.table_bootstrap(spark, table, seed).count() == 3
    with open(seed, "a") as fh:
        fh.write("2020-06-03,92101,12.0\n")
    assert ingest.table_bootstrap(spark, table, seed).count() == 3

