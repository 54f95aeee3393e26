"""Conflicts between publishers, archive profiles and alerts, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

from areatrends.operators import captures as capture_ops
from areatrends.plans import captures, ingest
from areatrends.sources import tables
from areatrends.streaming import alerts


def exact_profiles(rows, period):
    found = defaultdict(lambda: [0, set(), Counter()])
    for r in rows:
        site = r.original.split("://", 1)[1] if "://" in r.original else None
        for sign in "/?#":
            site = site and site.split(sign)[0]
        entry = found[site and site.lower(), period(r.capture_ts)]
        entry[0] += 1
        entry[1].add(r.digest)
        entry[2][r.original] += 1
    return found


def check_profiles(rows, exact, period):
    assert len(rows) == len(exact)
    for r in rows:
        n, digests, urls = exact[r.site, period(r)]
        assert r.captures == n
        assert abs(r.contents - len(digests)) <= max(1, 0.05 * len(digests))
        assert len(set(r.top_urls)) == len(r.top_urls) == min(10, len(urls))
        tenth = urls.most_common(10)[-1][1]
        assert all(urls[u] >= tenth - 0.01 * n for u in r.top_urls)


def test_site_profiles_stay_within_their_errors_also_when_merged(spark, sf001):
    archive = tables.archive_captures(spark, sf001)
    rows = capture_ops.with_capture_times(archive).where("capture_ts is not null").collect()
    monthly = captures.archive_site_profile(spark, sf001).collect()
    check_profiles(monthly, exact_profiles(rows, lambda t: t.date().replace(day=1)), lambda r: r.month)
    whole = capture_ops.site_profile(capture_ops.site_summaries(archive)).collect()
    check_profiles(whole, exact_profiles(rows, lambda t: None), lambda r: None)


def test_sites_without_a_common_url_still_list_ten(spark):
    # URLs and digests are made up for the test.
    rows = [(f"https://archive.example/web/20200601{i // 3600:02}{i // 60 % 60:02}{i % 60:02}/x", f"a://h/{i}", f"d{i}") for i in range(5000)]
    archive = spark.createDataFrame(rows, "url string, original string, digest string")
    got = capture_ops.site_profile(capture_ops.site_summaries(archive), "month").first()
    assert len(set(got.top_urls)) == 10 and abs(got.contents - 5000) <= 250


def test_alarms_resume_and_are_taken_back_by_late_reports(spark, scratch):
    # Capture ids are made up for the test.
    def land(name, *reports):
        rows = [(c, f"https://{p}.example/daily-cases-by-zip.pdf", "", 0, "") for p, c in reports]
        lines = spark.createDataFrame(rows, tables.schemas.REPORT_LINES)
        lines.coalesce(1).write.mode("append").parquet(os.path.join(scratch, f"{name}.parquet"))

    def alarms():
        found = alerts.silent_publisher_alarms(spark, scratch, 3, os.path.join(scratch, "work"), 1)
        return {(r.capture_id, r.alarm_at) for r in found.collect()}

    land("regional_reports", ("a", "20200601000000"), ("b", "20200610000000"))
    land("regional_reports", ("a", "20200601000000"), ("a", "20200605000000"))
    first = ("20200601000000", dt.datetime(2020, 6, 4))
    assert alarms() == {first, ("20200605000000", dt.datetime(2020, 6, 8))}
    land("regional_reports", ("a", "20200604000000"), ("a", "20200607000000"))
    assert alarms() == alarms() == set()
    land("regional_reports", ("b", "20200611000000"))
    assert alarms() == {("20200607000000", dt.datetime(2020, 6, 10))}
