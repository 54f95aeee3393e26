"""Physical plans: pruning, pushdown, one shuffle for validation, no Python evaluation."""

from __future__ import annotations

import datetime as dt
import io
import os
from contextlib import redirect_stdout

from areatrends.operators import captures as capture_ops
from areatrends.operators import series
from areatrends.operators.reports import ReportParse
from areatrends.plans import trends
from areatrends.sources import tables


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_url_filter_reaches_the_scan(spark, sf001):
    df = capture_ops.captures_in_window(
        tables.archive_captures(spark, sf001), "https://x.example/r.pdf", None, None
    )
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(original), EqualTo(original,https://x.example/r.pdf)]" in plan
    assert "ReadSchema: struct<url:string,original:string,mime:string,status:int,digest:string,length:bigint>" in plan


def test_report_validation_uses_partial_aggregates_not_report_windows(spark, sf001):
    parse = ReportParse(tables.report_lines(spark, sf001))
    tree = plan_text(parse.reports()).split("\n\n")[0]
    assert "Window" not in tree
    plan = plan_text(parse.reports())
    assert "partial_min_by" in plan and "partial_count" in plan


def test_flagship_plan_has_no_python_evaluation(spark, sf001):
    plan = plan_text(trends.weekly_trend(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
