"""Work folders and their removal."""

from __future__ import annotations

import os

import pytest

from areatrends.session import new_work_dir, staged, temporary_work


def test_temporary_work_deletes_only_its_own_folders(spark, scratch):
    kept = staged(spark.range(5), "kept")
    with temporary_work(spark):
        inner = staged(spark.range(7), "inner")
        unwritten = new_work_dir(spark, "unwritten")
        inner.write.parquet(f"{scratch}/result")
        folder = os.path.dirname(inner.inputFiles()[0].removeprefix("file://"))
        assert os.path.exists(folder)
    assert not os.path.exists(folder) and not os.path.exists(unwritten)
    assert kept.count() == 5 and spark.read.parquet(f"{scratch}/result").count() == 7
    assert staged(spark.range(3), "later").count() == 3


def test_temporary_work_deletes_after_an_error(spark):
    with pytest.raises(ZeroDivisionError), temporary_work(spark):
        folder = os.path.dirname(staged(spark.range(7), "inner").inputFiles()[0].removeprefix("file://"))
        1 / 0
    assert not os.path.exists(folder)
