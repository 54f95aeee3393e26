"""Every job with reference SQL equals that SQL run by DuckDB on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from areatrends.plans import captures, history, ingest, maps, nightly, pages, rates, refresh, reports, series, trends
from areatrends.streaming import alerts

TABLES = (
    "archive_captures", "report_lines", "case_counts", "population_estimates", "zip_boundaries", "regional_reports",
    "site_pages",
)

CASES = {
    "capture_timestamps": (captures.capture_timestamps, captures.CAPTURE_IDS_SQL),
    "captures_in_window": (captures.captures_in_window, captures.CAPTURES_OF_REPORT_URL_SQL),
    "fetched_captures": (captures.fetched_captures, captures.CAPTURES_FETCHED_OK_SQL),
    "unique_captures": (captures.unique_captures, captures.EARLIEST_CAPTURE_PER_DIGEST_SQL),
    "capture_cap": (captures.capture_cap, captures.FIRST_100_UNIQUE_CAPTURES_SQL),
    "capture_fetch_list": (captures.capture_fetch_list, captures.REPORT_URL_FETCH_LIST_SQL),
    "report_cells": (reports.report_cells, reports.REPORT_LINE_CELLS_SQL),
    "header_locate": (reports.header_locate, reports.HEADER_LINE_PER_REPORT_SQL),
    "layout_reject": (reports.layout_reject, reports.SEVEN_WIDE_HEADERS_SQL),
    "column_cleanup": (reports.column_cleanup, reports.COLUMN_CLEANUP_SQL),
    "report_dates": (reports.report_dates, reports.REPORT_DATE_SQL),
    "stack_column_pairs": (reports.stack_column_pairs, reports.COLUMN_PAIRS_SQL),
    "valid_zip_rows": (reports.valid_zip_rows, reports.ZIP_PAIRS_SQL),
    "clean_counts": (reports.clean_counts, reports.COUNT_CELLS_WITHOUT_SEPARATORS_SQL),
    "typed_report_rows": (reports.typed_report_rows, reports.TYPED_PAIRS_SQL),
    "duplicate_keys": (reports.duplicate_keys, reports.REPEATED_ZIPS_SQL),
    "report_rejects": (reports.report_rejects, reports.REJECTED_REPORTS_SQL),
    "first_report_per_date": (reports.first_report_per_date, reports.EARLIEST_VALID_REPORT_SQL),
    "new_dates_only": (reports.new_dates_only, reports.UNSTORED_WINNING_REPORTS_SQL),
    "ingest_rejects_summary": (reports.ingest_rejects_summary, reports.REJECTS_BY_PUBLISHER_AND_REASON_SQL),
    "fact_scan": (series.fact_scan, series.STORED_ROWS_SQL),
    "calendar_keys": (series.calendar_keys, series.CALENDAR_KEYS_SQL),
    "weekly_cases_by_zip": (series.weekly_cases_by_zip, series.WEEKLY_NEW_CASES_SQL),
    "weekly_totals": (series.weekly_totals, series.WEEKLY_TOTALS_SQL),
    "daily_totals": (series.daily_totals, series.DAILY_TOTALS_SQL),
    "daily_delta": (series.daily_delta, series.DAILY_DELTA_SQL),
    "weekday_profile": (series.weekday_profile, series.WEEKDAY_MEAN_DELTA_SQL),
    "snapshot_on_date": (series.snapshot_on_date, series.FIRST_DATE_SNAPSHOT_SQL),
    "latest_snapshot": (series.latest_snapshot, series.LATEST_DATE_SNAPSHOT_SQL),
    "high_water_mark": (series.high_water_mark, series.LATEST_STORED_DATE_SQL),
    "missing_report_dates": (series.missing_report_dates, series.DAYS_WITHOUT_ROWS_SQL),
    "population_for_year": (rates.population_for_year, rates.POPULATION_2019_ROWS_SQL),
    "population_by_zip": (rates.population_by_zip, rates.POPULATION_2019_BY_ZIP_SQL),
    "zip_denylist": (rates.zip_denylist, rates.WEEKLY_WITHOUT_PO_BOXES_SQL),
    "inactive_zips": (rates.inactive_zips, rates.INACTIVE_ZIPS_SQL),
    "drop_inactive_zips": (rates.drop_inactive_zips, rates.CLEANED_WEEKLY_SQL),
    "attach_population": (rates.attach_population, rates.CLEANED_WEEKLY_WITH_POPULATION_SQL),
    "cases_per_100k": (rates.cases_per_100k, rates.RUNNING_TOTALS_PER_100K_SQL),
    "weekly_rates": (rates.weekly_rates, rates.WEEKLY_RATES_SQL),
    "available_zips": (rates.available_zips, rates.SELECTABLE_ZIPS_SQL),
    "covered_population": (rates.covered_population, rates.COVERED_POPULATION_SQL),
    "overall_weekly_rate": (rates.overall_weekly_rate, rates.POOLED_WEEKLY_RATE_SQL),
    "series_bounds": (trends.series_bounds, trends.SERIES_BOUNDS_SQL),
    "weekly_spine": (trends.weekly_spine, trends.WEEKLY_SPINE_SQL),
    "weekly_gap_fill": (trends.weekly_gap_fill, trends.GAP_FILLED_RATES_SQL),
    "weekly_quantile_bands": (trends.weekly_quantile_bands, trends.EXACT_WEEKLY_BANDS_SQL),
    "weekly_trend": (trends.weekly_trend, trends.WEEKLY_TREND_SQL),
    "selected_zip_series": (trends.selected_zip_series, trends.FIRST_ZIP_SERIES_SQL),
    "zip_trend_with_bands": (trends.zip_trend_with_bands, trends.FIRST_ZIP_SERIES_WITH_BANDS_SQL),
    "snapshot_max": (maps.snapshot_max, maps.LATEST_SNAPSHOT_MAX_SQL),
    "boundary_cases": (maps.boundary_cases, maps.FEATURE_LATEST_CASES_SQL),
    "scaled_counts": (maps.scaled_counts, maps.LATEST_SCALED_SQL),
    "color_scale": (maps.color_scale, maps.LATEST_COLORS_SQL),
    "feature_styles": (maps.feature_styles, maps.FEATURE_STYLE_SQL),
    "feature_labels": (maps.feature_labels, maps.FEATURE_LABEL_SQL),
    "choropleth_table": (maps.choropleth_table, maps.LATEST_MAP_SQL),
    "choropleth_on_date": (maps.choropleth_on_date, maps.FIRST_DATE_MAP_SQL),
    "area_coverage_audit": (maps.area_coverage_audit, maps.AREA_COVERAGE_SQL),
    "ingest_window": (ingest.ingest_window, ingest.RUN_WINDOW_SQL),
    "ingest_reports": (ingest.ingest_reports, ingest.APPENDED_ROWS_SQL),
    "atomic_append": (ingest.atomic_append, ingest.TABLE_AFTER_APPEND_SQL),
    "late_report_ingest": (ingest.late_report_ingest, ingest.LATE_APPENDED_ROWS_SQL),
    "backfill_ingest": (ingest.backfill_ingest, ingest.BACKFILL_TABLE_SQL),
    "single_day_replay": (ingest.single_day_replay, ingest.LATEST_DAY_REPLAY_SQL),
    "daily_ingest_run": (ingest.daily_ingest_run, ingest.DAILY_RUN_APPENDED_SQL),
    "snapshot_export": (ingest.snapshot_export, series.STORED_ROWS_SQL),
    "revision_audit": (series.revision_audit, series.FALLING_TOTALS_SQL),
    "weekly_zip_ranks": (trends.weekly_zip_ranks, trends.WEEKLY_ZIP_RANKS_SQL),
    "publisher_ingest_health": (ingest.publisher_ingest_health, ingest.INGEST_HEALTH_SQL),
    "seven_day_incidence": (rates.seven_day_incidence, rates.GROWTH_OVER_SEVEN_DAYS_SQL),
    "rate_change_alerts": (rates.rate_change_alerts, rates.DOUBLED_WEEKLY_RATES_SQL),
    "community_weekly_rates": (rates.community_weekly_rates, rates.COMMUNITY_WEEKLY_RATES_SQL),
    "refetch_list": (captures.refetch_list, captures.REPORTS_NEVER_LANDED_SQL),
    "correction_audit": (ingest.correction_audit, ingest.CORRECTED_COUNTS_SQL),
    "counts_as_of": (history.counts_as_of, history.COUNTS_HISTORY_SQL),
    "outbreak_episodes": (trends.outbreak_episodes, trends.WEEKS_ABOVE_100_SQL),
    "similar_curves": (trends.similar_curves, trends.CLOSEST_FIVE_CURVES_SQL),
    "weekly_rates_refresh": (refresh.weekly_rates_refresh, refresh.AFFECTED_WEEKS_SQL),
    "population_subtotals": (rates.population_subtotals, rates.POPULATION_SUBTOTALS_SQL),
    "silent_publisher_alarms": (alerts.silent_publisher_alarms, alerts.SILENCES_SQL),
    "unlanded_capture_alerts": (alerts.unlanded_capture_alerts, alerts.NEVER_LANDED_IN_TIME_SQL),
    "site_boilerplate_report": (pages.site_boilerplate_report, pages.LINES_ON_MOST_PAGES_SQL),
    "nightly_refresh": (nightly.nightly_refresh, nightly.TREND_AFTER_INGEST_SQL),
}


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        return (2, "nan" if math.isnan(v) else f"{v:.9g}")
    if isinstance(v, int):
        return (2, f"{float(v):.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, repr([_norm(x) for x in v]))
    return (5, str(v))


def _rows(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf001, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, sf001, duck, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    got = df.collect()
    cursor = duck.execute(sql)
    want = cursor.fetchall()
    assert df.columns == [d[0] for d in cursor.description]
    assert _rows(got) == _rows(want)
