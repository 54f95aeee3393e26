"""Column expressions on odd inputs: URLs, CSV cells, dates, ZIPs, counts, colours."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from areatrends.functions import captures, maps, reports
from areatrends.sources.boundaries import zip_from_text


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_capture_id_and_time(spark):
    urls = [
        "https://archive.example/web/20200316000345/https://x.example/a.pdf",
        "https://archive.example/web/20200316064547id_/https://x.example/a.pdf",
        "https://archive.example/web/20200230000000/https://x.example/a.pdf",
        "https://archive.example/web/2020031600034/https://x.example/a.pdf",
        "https://archive.example/web/20200316240000/https://x.example/web/20200101000000/b",
        None,
    ]
    ids = one_column(spark, urls, captures.capture_id)
    assert ids == ["20200316000345", None, "20200230000000", "2020031600034",
                   "20200316240000", None]
    times = one_column(spark, ids, captures.capture_time)
    assert times == [dt.datetime(2020, 3, 16, 0, 3, 45), None, None, None, None, None]


def test_split_cells_honours_quotes_and_keeps_empties(spark):
    lines = [',a,"1,234",', '1,92101,"1,234",92103,56', '', '"a,b"']
    cells = one_column(spark, lines, reports.split_cells)
    assert cells == [["", "a", "1,234", ""], ["1", "92101", "1,234", "92103", "56"], [""], ["a,b"]]


def test_split_cells_of_a_very_long_line(spark):
    lines = ['"1,234",' * 100_000, '\x010,"\x011,\x01",\x01']
    long, marked = one_column(spark, lines, reports.split_cells)
    assert len(long) == 100_001 and set(long[:-1]) == {"1,234"} and long[-1] == ""
    assert marked == ["\x010", "\x011,\x01", "\x01"]


def test_numbers_with_a_trailing_line_end_do_not_count(spark):
    cells = ["56", "56\r", "56\n", "5.5\r"]
    assert one_column(spark, cells, reports.parse_count) == [56.0, None, None, None]
    assert one_column(spark, ["92101", "92101.0", "92101\r", "92101.0\n"], reports.parse_zip) == [92101, 92101, None, None]


@pytest.mark.parametrize("text,expected", [
    ("Data through 6/7/2020, updated 6/8/2020", dt.date(2020, 6, 7)),
    ("x Data through 12/31/2021 y", dt.date(2021, 12, 31)),
    ("Data through 2/31/2021", None),
    ("Data through 6/7/20", None),
    ("Data as of 6/7/2020", None),
    ("updated 6/8/2020", None),
    ("Data through  6/7/2020", None),
])
def test_report_date(spark, text, expected):
    assert one_column(spark, [text], reports.report_date) == [expected]


def test_zip_and_count_parsing(spark):
    zips = one_column(spark, ["92101", "92101.0", "92101*", " 92101", "", None, "99999999999"],
                      reports.parse_zip)
    assert zips == [92101, 92101, None, None, None, None, None]
    counts = one_column(
        spark, ["1,234", "56", "nan", "<5", "", "12d", "3.5", None],
        lambda c: reports.parse_count(reports.clean_count(c)),
    )
    assert counts == [1234.0, 56.0, None, None, None, None, 3.5, None]
    starts = one_column(spark, ["92101", "Unknown", " 9", "", None], reports.starts_with_digit)
    assert starts == [True, False, False, False, False]


def test_boundary_zip_text(spark):
    parsed = one_column(spark, ["92101", "92101.0", " 92101 ", "92101.", "9210x", None],
                        zip_from_text)
    assert parsed == [92101, 92101, 92101, None, None, None]


def test_colour_scale_end_points_and_palette_checks(spark):
    colours = one_column(spark, [0.0, 1.0, 0.4], maps.color_for, "double")
    assert colours == ["rgb(255, 255, 204)", "rgb(128, 0, 38)", "rgb(254, 171, 73)"]
    with pytest.raises(ValueError):
        maps.check_palette([(255, 255, 255)])
    with pytest.raises(ValueError):
        maps.check_palette([(255, 255, 256), (0, 0, 0)])


def test_scale_clamps_and_handles_empty_range(spark):
    df = spark.createDataFrame([(5.0, 10.0), (20.0, 10.0), (-1.0, 10.0), (3.0, 0.0)], "v double, m double")
    got = [r[0] for r in df.select(maps.scale_to_unit(F.col("v"), F.col("m"))).collect()]
    assert got == [0.5, 1.0, 0.0, 0.0]


def test_label_rounds_half_to_even(spark):
    df = spark.createDataFrame(
        [(1, "1", "A", 2.5), (2, "2", None, 3.5), (None, " x ", "C", None)],
        "zip INT, zip_text STRING, community STRING, cases DOUBLE",
    )
    labels = [r[0] for r in df.select(
        maps.hover_label(F.col("zip"), F.col("zip_text"), F.col("community"), F.col("cases"))
    ).collect()]
    assert labels == [
        "<strong>1</strong><br>A<br>Cases: 2",
        "<strong>2</strong><br>None<br>Cases: 4",
        "<strong> x </strong><br>C<br>Cases: 0",
    ]
