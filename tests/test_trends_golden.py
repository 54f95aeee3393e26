"""Hand-worked series, rates, bands and colours for five ZIPs in June 2020.

June 1st 2020 is a Monday.  92101 is ordinary, 92102 misses a week and falls
once, 92103 starts late and stops early, 92104 has a single zero week
(inactive) and 92092 is a PO box.
"""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import as_set, counts_df

from areatrends.operators import choropleth, rates, series, trends

D = dt.date

ROWS = [
    ("2020-06-01", 92101, 10), ("2020-06-03", 92101, 14), ("2020-06-07", 92101, 20),
    ("2020-06-08", 92101, 25), ("2020-06-14", 92101, 40), ("2020-06-15", 92101, 41),
    ("2020-06-16", 92101, 45),
    ("2020-06-01", 92102, 5), ("2020-06-07", 92102, 8), ("2020-06-15", 92102, 20),
    ("2020-06-16", 92102, 18),
    ("2020-06-08", 92103, 100), ("2020-06-14", 92103, 150),
    ("2020-06-16", 92104, 7),
    ("2020-06-01", 92092, 1), ("2020-06-07", 92092, 3),
]

POPULATION = [(92101, 50000), (92102, 25000), (92103, 100000), (92104, 10000)]

W1, W2, W3 = D(2020, 6, 1), D(2020, 6, 8), D(2020, 6, 15)


@pytest.fixture(scope="module")
def counts(spark):
    return counts_df(spark, ROWS)


@pytest.fixture(scope="module")
def population(spark):
    estimates = spark.createDataFrame(
        [(2019, z, "0-4", "F", p // 2) for z, p in POPULATION]
        + [(2019, z, "0-4", "M", p - p // 2) for z, p in POPULATION]
        + [(2018, 92101, "0-4", "F", 999)],
        "year INT, zip INT, age_group STRING, sex STRING, population BIGINT",
    )
    return rates.population_by_zip(estimates)


def test_weekly_cases_are_max_minus_min_within_monday_weeks(counts):
    weekly = series.weekly_cases_by_zip(counts)
    assert as_set(weekly, "week", "zip", "cases") == {
        (W1, 92092, 2.0), (W1, 92101, 10.0), (W1, 92102, 3.0),
        (W2, 92101, 15.0), (W2, 92103, 50.0),
        (W3, 92101, 4.0), (W3, 92102, 2.0), (W3, 92104, 0.0),
    }


def test_weekly_totals_sum_and_sample_deviation(counts):
    totals = {r.week: r for r in series.weekly_totals(series.weekly_cases_by_zip(counts)).collect()}
    assert totals[W1].cases == 15 and totals[W1].cases_stddev == pytest.approx(4.358899, abs=1e-6)
    assert totals[W2].cases == 65 and totals[W2].cases_stddev == pytest.approx(24.748737, abs=1e-6)
    assert totals[W3].cases == 6 and totals[W3].cases_stddev == pytest.approx(2.0)


def test_gap_fill_quantiles_and_pooled_rate(counts, population):
    weekly = series.weekly_cases_by_zip(counts)
    assert as_set(rates.inactive_zips(weekly), "zip") == {(92104,)}
    cleaned = rates.weekly_rates(weekly, population)
    filled = trends.weekly_gap_fill(cleaned)
    assert as_set(filled, "week", "zip", "cases_per_100k") == {
        (W1, 92101, 20.0), (W1, 92102, 12.0),
        (W2, 92101, 30.0), (W2, 92102, 0.0), (W2, 92103, 50.0),
        (W3, 92101, 8.0), (W3, 92102, 8.0), (W3, 92103, 0.0),
    }
    bands = {r.week: r for r in trends.weekly_quantile_bands(filled).collect()}
    assert (bands[W1].q10, bands[W1].q25, bands[W1].q75, bands[W1].q90) == pytest.approx(
        (12.8, 14, 18, 19.2)
    )
    assert (bands[W2].q10, bands[W2].q25, bands[W2].q75, bands[W2].q90) == pytest.approx(
        (6, 15, 40, 46)
    )
    assert (bands[W3].q10, bands[W3].q25, bands[W3].q75, bands[W3].q90) == pytest.approx(
        (1.6, 4, 8, 8)
    )
    covered = rates.covered_population(cleaned, population).first()
    assert (covered.zips, covered.population) == (3, 175000)
    overall = rates.overall_weekly_rate(series.weekly_totals(weekly), rates.covered_population(cleaned, population))
    pooled = {r.week: r.cases_per_100k for r in overall.collect()}
    assert pooled[W1] == pytest.approx(8.571429, abs=1e-6)
    assert pooled[W2] == pytest.approx(37.142857, abs=1e-6)
    assert pooled[W3] == pytest.approx(3.428571, abs=1e-6)


def test_selected_series_ends_at_global_last_week(counts, population):
    cleaned = rates.weekly_rates(series.weekly_cases_by_zip(counts), population)
    filled = trends.weekly_gap_fill(cleaned)
    assert as_set(trends.selected_zip_series(filled, 92103), "week", "zip") == {
        (W2, 92103), (W3, 92103)
    }
    assert trends.selected_zip_series(filled, None).count() == 0
    assert trends.selected_zip_series(filled, []).count() == 0


def test_daily_totals_deltas_and_weekday_profile(counts):
    totals = series.daily_totals(counts)
    assert [r.case_sum for r in totals.orderBy("date").collect()] == [16, 14, 31, 125, 190, 61, 70]
    delta = series.daily_delta(totals)
    assert [r.cases for r in delta.orderBy("date").collect()] == [None, -2, 17, 94, 65, -129, 9]
    profile = {r.dow: r.cases for r in series.weekday_profile(delta).collect()}
    assert profile == {0: 41.0, 1: -17.5, 2: 9.0, 3: -2.0}


def test_snapshots(counts):
    latest = series.latest_snapshot(counts)
    assert as_set(latest, "zip", "cases") == {(92101, 45.0), (92102, 18.0), (92104, 7.0)}
    assert series.snapshot_on_date(counts, D(2020, 6, 2)).count() == 0


def test_map_colours_styles_and_labels(spark, counts):
    boundaries = spark.createDataFrame(
        [(92101, "92101", "Downtown", "{}"), (92102, "92102", None, "{}"),
         (92103, "92103", "Hillcrest", "{}"), (92104, "92104", "North Park", "{}"),
         (None, "9210x", "Unparsed", "{}")],
        "zip INT, zip_text STRING, community STRING, geometry STRING",
    )
    latest = series.latest_snapshot(counts)
    colours = {r.zip: r.fill_color for r in choropleth.color_scale(latest).collect()}
    assert colours == {
        92101: "rgb(128, 0, 38)", 92102: "rgb(254, 171, 73)", 92104: "rgb(255, 232, 150)"
    }
    table = {r.zip: r for r in choropleth.choropleth_table(boundaries, latest).collect()}
    assert table[92103].fill_color == "white" and table[92103].fill_opacity == 0.0
    assert table[92103].cases is None
    assert table[92103].label == "<strong>92103</strong><br>Hillcrest<br>Cases: 0"
    assert table[92102].label == "<strong>92102</strong><br>None<br>Cases: 18"
    assert table[92101].fill_opacity == 0.8 and table[92101].weight == 0
    assert table[None].label == "<strong>9210x</strong><br>Unparsed<br>Cases: 0"
    assert {r.outline_color for r in table.values()} == {"white"}
    top = choropleth.snapshot_max(latest).first()
    assert (top.date, top.max_cases) == (D(2020, 6, 16), 45.0)


def test_empty_table_gives_empty_snapshot_and_null_mark(spark):
    empty = counts_df(spark, [])
    assert series.latest_snapshot(empty).count() == 0
    assert series.high_water_mark(empty).first().latest_date is None
    top = choropleth.snapshot_max(series.latest_snapshot(empty)).first()
    assert top.date is None and top.max_cases is None


def test_revision_audit_and_weekly_ranks(counts, population):
    drops = series.revision_audit(counts)
    assert as_set(drops, "zip", "prev_date", "date", "drop") == {
        (92102, D(2020, 6, 15), D(2020, 6, 16), 2.0)
    }
    filled = trends.weekly_gap_fill(rates.weekly_rates(series.weekly_cases_by_zip(counts), population))
    ranks = as_set(trends.weekly_zip_ranks(filled), "week", "zip", "rank", "percent_rank")
    assert (W2, 92103, 1, 0.0) in ranks and (W2, 92102, 3, 1.0) in ranks
    assert {(w, z, r) for w, z, r, _ in ranks if w == W3} == {(W3, 92101, 1), (W3, 92102, 1), (W3, 92103, 3)}


def test_ordered_outputs(spark, sf001):
    from areatrends.plans import series as series_jobs

    keys = [(r.week, r.zip) for r in series_jobs.ordered_series(spark, sf001).collect()]
    assert keys == sorted(keys) and len(keys) > 0
    days = [r.date for r in series.daily_delta(series.daily_totals(counts_df(spark, ROWS))).orderBy("date").collect()]
    assert days == sorted(days)


def test_seven_day_incidence_compares_with_the_latest_total_a_week_old(counts, population):
    found = rates.seven_day_incidence(counts, population)
    got = {(r.date.day, r.zip): (r.base_date.day, r.new_cases, r.cases_per_100k) for r in found.collect()}
    assert got == {
        (8, 92101): (1, 15.0, 30.0),
        (14, 92101): (7, 20.0, 40.0),
        (15, 92101): (8, 16.0, 32.0),
        (16, 92101): (8, 20.0, 35.0),  # eight days, scaled back to seven
        (15, 92102): (7, 12.0, 42.0),
        (16, 92102): (7, 10.0, pytest.approx(280 / 9)),
    }


def test_seven_day_incidence_keeps_revisions_and_unknown_populations(spark, population):
    counts = counts_df(
        spark,
        [("2020-06-01", 92101, 50), ("2020-06-02", 92101, None), ("2020-06-08", 92101, 40),
         ("2020-06-09", 92101, None), ("2020-06-01", 7, 1), ("2020-06-08", 7, 2)],
    )
    found = rates.seven_day_incidence(counts, population)
    assert as_set(found, "zip", "new_cases", "cases_per_100k") == {(92101, -10.0, -20.0), (7, 1.0, None)}


def test_rate_alerts_need_a_rise_above_the_factor_in_adjoining_weeks(spark, counts, population):
    weekly = rates.weekly_rates(series.weekly_cases_by_zip(counts), population)
    assert rates.rate_change_alerts(weekly, 1.5).count() == 0  # 92101 rises by exactly 1.5
    alert = rates.rate_change_alerts(weekly, 1.4).collect()
    assert [tuple(r) for r in alert] == [(W2, 92101, 15.0, 30.0, 20.0, 1.5)]
    after_zero = spark.createDataFrame(
        [(W1, 1, 0.0, 0.0), (W2, 1, 1.0, 2.0), (W1, 2, 1.0, 1.0), (W3, 2, 9.0, 9.0), (W2, 2, 5.0, None)],
        "week DATE, zip INT, cases DOUBLE, cases_per_100k DOUBLE",
    )
    assert as_set(rates.rate_change_alerts(after_zero), "week", "zip", "ratio") == {(W2, 1, None)}


def test_communities_pool_their_zips_once(spark, counts, population):
    weekly = rates.weekly_rates(series.weekly_cases_by_zip(counts), population)
    features = spark.createDataFrame(
        [(92101, " Old Town "), (92101, "OLD TOWN"), (92102, "old town"), (92104, "Old Town"),
         (92102, "Río"), (92103, " "), (92103, None), (None, "Old Town"), (5, "Nowhere")],
        "zip INT, community STRING",
    )
    found = rates.community_weekly_rates(weekly, population, features)
    got = {(r.community, r.week): (r.zips, r.cases, r.population) for r in found.collect()}
    assert got == {
        ("old town", W1): (2, 13.0, 75000), ("old town", W2): (1, 15.0, 75000),
        ("old town", W3): (2, 6.0, 75000),
        ("río", W1): (1, 3.0, 25000), ("río", W3): (1, 2.0, 25000),
    }
    assert found.where("community = 'old town' and week = '2020-06-08'").first().cases_per_100k == 20.0
