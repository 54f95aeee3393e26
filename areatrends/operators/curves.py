"""Areas whose weekly case curves resemble each other.

Comparing every pair of areas takes time with the square of their number, so
candidates come from hashing.  A curve's hash says on which side of random
planes it lies; similar curves agree on most planes.  All curves are sorted by
their hashes and cut into parts of about ``PART_ROWS`` neighbours, and only the
curves of one part are compared, exactly.  Similar curves that one plane tells
apart meet in another of the ``PASSES`` orders, each of which has planes of its
own.  The work grows in proportion to the number of areas, and no number of
equal curves can fill a part: their order is broken by area.

With up to ``PART_ROWS`` areas there is one part, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areatrends.session import staged

PART_ROWS = 4096
PASSES = 12
PLANES = 30
# Correlations are rounded, so that curves of one shape tie whatever their scale.
DIGITS = 12
ROWS_AT_ONCE = 256


def weekly_curves(weekly: DataFrame) -> DataFrame:
    """``zip, curve``: each area's cases in every week of the table, centred and scaled to length 1.

    Weeks without a row or with NULL cases count as 0.  Areas with the same
    number in every week have no shape to compare and are left out.  A curve
    has one value per calendar week.
    """
    weeks = F.sequence(F.min("week"), F.max("week"), F.expr("INTERVAL 7 DAYS"))
    seen = F.map_from_entries(F.collect_list(F.struct("week", "cases")))
    filled = F.transform("weeks", lambda week: F.coalesce(F.try_element_at("seen", week), F.lit(0.0)))
    by_zip = weekly.groupBy("zip").agg(seen.alias("seen"))
    # One row with all weeks beside every area.
    curves = by_zip.crossJoin(weekly.agg(weeks.alias("weeks"))).select("zip", filled.alias("curve"))
    curves = curves.where(F.array_min("curve") < F.array_max("curve"))

    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda sum_, x: sum_ + x)

    # Divided by the largest value first, so that no square overflows.
    curves = curves.withColumn("top", F.array_max(F.transform("curve", F.abs)))
    curves = curves.withColumn("curve", F.transform("curve", lambda x: x / F.col("top")))
    curves = curves.withColumn("mean", total(F.col("curve")) / F.size("curve"))
    curves = curves.withColumn("curve", F.transform("curve", lambda x: x - F.col("mean")))
    curves = curves.withColumn("length", F.sqrt(total(F.transform("curve", lambda x: x * x))))
    return curves.select("zip", F.transform("curve", lambda x: x / F.col("length")).alias("curve"))


def _matrix(curves: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(curves.to_pylist(), dtype=np.float64)


def _hashed(curves: DataFrame, centre: list[float], passes: int) -> DataFrame:
    """Every curve once per pass, with its hash in that pass.

    The planes go through the mean curve: all areas share the large waves, which
    would otherwise put them on the same side.
    """
    planes = np.random.default_rng(0).normal(size=(len(centre), passes * PLANES))
    bits = 1 << np.arange(PLANES, dtype=np.int64)[::-1]

    @F.arrow_udf("array<long>")
    def hashes(values: pa.Array) -> pa.Array:
        above = (_matrix(values) - centre) @ planes > 0 if len(values) else np.zeros((0, passes * PLANES), bool)
        return pa.array((above.reshape(-1, passes, PLANES) @ bits).tolist(), pa.list_(pa.int64()))

    return curves.select("zip", "curve", F.posexplode(hashes("curve")).alias("pass", "hash"))


def _closest(zips: np.ndarray, curves: np.ndarray, matches: int) -> Iterator[pa.RecordBatch]:
    """The ``matches`` most similar other curves of each, all against all in blocks of rows."""
    order = np.argsort(zips)
    zips, curves = zips[order], curves[order]
    for at in range(0, len(zips), ROWS_AT_ONCE):
        alike = np.round(curves[at : at + ROWS_AT_ONCE] @ curves.T, DIGITS)
        rows = np.arange(len(alike))
        alike[rows, at + rows] = -np.inf
        for _ in range(min(matches, len(zips) - 1)):
            best = alike.argmax(axis=1)  # the first of equals, which has the smallest zip
            found = [zips[at + rows], zips[best], alike[rows, best]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["zip", "match_zip", "correlation"])
            alike[rows, best] = -np.inf


def similar_curves(
    weekly: DataFrame, matches: int = 5, part_rows: int = PART_ROWS, passes: int = PASSES
) -> DataFrame:
    """``zip, rank, match_zip, correlation``: the areas with the most similar weekly curves.

    Similarity is the Pearson correlation over all weeks of ``weekly`` (``week``,
    ``zip``, ``cases``).  Ranks start at 1; of equally similar areas the smaller
    ``zip`` comes first.  With more than ``part_rows`` areas a match can be
    missed in favour of a less similar one, but each correlation is exact.
    """
    curves = staged(weekly_curves(weekly), "curves")
    parts = -(-curves.count() // part_rows)
    passes = passes if parts > 1 else 1
    by_week = curves.select(F.posexplode("curve").alias("week", "value")).groupBy("week")
    centre = [r.value for r in by_week.agg(F.avg("value").alias("value")).orderBy("week").collect()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = [batch for batch in batches if batch.num_rows]
        rows = pa.Table.from_batches(part) if part else None
        for number in rows["pass"].unique() if part else ():
            own = rows.filter(pc.equal(rows["pass"], number))
            yield from _closest(own["zip"].to_numpy(), _matrix(own["curve"]), matches)

    hashed = _hashed(curves, centre, passes)
    sorted_parts = hashed.repartitionByRange(max(parts, 1) * passes, "pass", "hash", F.xxhash64("zip"))
    found = sorted_parts.mapInArrow(compare, "zip int, match_zip int, correlation double")
    found = found.groupBy("zip", "match_zip").agg(F.max("correlation").alias("correlation"))
    # One area has at most ``matches`` candidates per pass.
    rank = F.row_number().over(Window.partitionBy("zip").orderBy(F.desc("correlation"), "match_zip"))
    return found.select("zip", rank.alias("rank"), "match_zip", "correlation").where(F.col("rank") <= matches)
