"""Areas as shapes: which ones touch, and where neighbours have high rates together.

Shapes are compared exactly: coordinates are read as decimals and counted in
units of the sixth place, so every test is integer arithmetic.  Two areas have
a point in common exactly if an edge of one meets an edge of the other, or if a
polygon of one lies wholly inside a polygon of the other.  Both tests look only
at edges and corners that share a cell of a grid, so their work grows with the
number of edges and no shape is ever compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areatrends.session import staged

PLACES = 6
RINGS = f"array<array<array<array<decimal(20,{PLACES})>>>>"
# Cells are this many times as wide and high as an average edge or polygon.
CELLS_PER_EDGE = 8


def outline_edges(outlines: DataFrame) -> DataFrame:
    """``zip, polygon, x1, y1, x2, y2``: the edges of all rings of GeoJSON outlines.

    ``outlines`` has ``zip`` and ``geometry``, a Polygon or MultiPolygon.  More
    than six decimal places are refused instead of being rounded.
    """
    shape = F.from_json("geometry", "type string, coordinates string")
    rings = F.when(shape["type"] == "Polygon", F.concat(F.lit("["), shape["coordinates"], F.lit("]")))
    exact = F.when(F.col("geometry").rlike(rf"\.[0-9]{{{PLACES + 1}}}"), F.raise_error(F.lit("coordinates have too many places")))
    polygons = outlines.select(
        "zip", F.posexplode(F.from_json(F.coalesce(exact, rings, shape["coordinates"]), RINGS)).alias("polygon", "rings")
    )
    ring = polygons.select("zip", "polygon", F.explode("rings").alias("ring"))

    def unit(point: Column, axis: int) -> Column:
        return (point[axis] * 10**PLACES).cast("long")

    def edge(point: Column, i: Column) -> Column:
        after = F.get("ring", i + 1)
        ends = (unit(point, 0).alias("x1"), unit(point, 1).alias("y1"), unit(after, 0).alias("x2"), unit(after, 1).alias("y2"))
        return F.struct(*ends)

    edges = F.transform(F.slice("ring", F.lit(1), F.size("ring") - 1), edge)
    return ring.where(F.size("ring") > 1).select("zip", "polygon", F.inline(edges))


def _boxed(edges: DataFrame) -> DataFrame:
    low, high = (lambda a, b: F.least(a, b)), (lambda a, b: F.greatest(a, b))
    return edges.withColumns(
        {"left": low("x1", "x2"), "right": high("x1", "x2"), "bottom": low("y1", "y2"), "top": high("y1", "y2")}
    )


def _in_cells(boxes: DataFrame, width: Column, height: Column) -> DataFrame:
    """``boxes`` once per grid cell that they reach into."""
    columns = F.sequence(F.floor(F.col("left") / width), F.floor(F.col("right") / width))
    rows = F.sequence(F.floor(F.col("bottom") / height), F.floor(F.col("top") / height))
    return boxes.withColumn("column", F.explode(columns)).withColumn("row", F.explode(rows))


def _side(ax: str, ay: str, bx: str, by: str, px: str, py: str) -> Column:
    """On which side of the line from a to b the point p lies: 1, -1 or 0 on the line."""
    ax, ay, bx, by, px, py = map(F.col, (ax, ay, bx, by, px, py))
    return F.signum((bx - ax) * (py - ay) - (by - ay) * (px - ax))


def _overlap(a: str, b: str) -> Column:
    return (
        (F.col(f"{a}.left") <= F.col(f"{b}.right"))
        & (F.col(f"{b}.left") <= F.col(f"{a}.right"))
        & (F.col(f"{a}.bottom") <= F.col(f"{b}.top"))
        & (F.col(f"{b}.bottom") <= F.col(f"{a}.top"))
    )


def _cell_size(boxes: DataFrame, times: int) -> tuple[Column, Column]:
    """Width and height of the cells: ``times`` the boxes' average, one row for the whole table."""
    width = F.greatest(F.lit(1.0), times * F.avg(F.col("right") - F.col("left")))
    height = F.greatest(F.lit(1.0), times * F.avg(F.col("top") - F.col("bottom")))
    return boxes.agg(width).scalar(), boxes.agg(height).scalar()


def _meeting_edges(edges: DataFrame) -> DataFrame:
    """Pairs of areas of which an edge of one meets or touches an edge of the other."""
    celled = _in_cells(edges, *_cell_size(edges, CELLS_PER_EDGE))
    a, b = celled.alias("a"), celled.alias("b")
    same_cell = (F.col("a.column") == F.col("b.column")) & (F.col("a.row") == F.col("b.row"))
    met = a.join(b, same_cell & (F.col("a.zip") < F.col("b.zip")) & _overlap("a", "b"))
    across = _side("a.x1", "a.y1", "a.x2", "a.y2", "b.x1", "b.y1") * _side("a.x1", "a.y1", "a.x2", "a.y2", "b.x2", "b.y2")
    back = _side("b.x1", "b.y1", "b.x2", "b.y2", "a.x1", "a.y1") * _side("b.x1", "b.y1", "b.x2", "b.y2", "a.x2", "a.y2")
    return met.where((across <= 0) & (back <= 0)).select(F.col("a.zip").alias("zip"), F.col("b.zip").alias("neighbour")).distinct()


def _enclosed(edges: DataFrame) -> DataFrame:
    """Pairs of areas of which a polygon of one has a corner inside a polygon of the other.

    A corner is inside if a line from it to the right crosses the polygon's
    edges, holes included, an odd number of times.
    """
    polygons = edges.groupBy("zip", "polygon").agg(
        *(F.min(c).alias(c) for c in ("left", "bottom")), *(F.max(c).alias(c) for c in ("right", "top")),
        F.min(F.struct("x1", "y1")).alias("corner"),
    )
    polygons = staged(polygons, "polygons")
    size = _cell_size(polygons, 1)
    corner = {side: F.col(f"corner.{axis}") for side, axis in (("left", "x1"), ("right", "x1"), ("bottom", "y1"), ("top", "y1"))}
    points = _in_cells(polygons.withColumns(corner), *size).alias("a")
    boxes = _in_cells(polygons, *size).alias("b")
    same_cell = (F.col("a.column") == F.col("b.column")) & (F.col("a.row") == F.col("b.row"))
    near = points.join(boxes, same_cell & (F.col("a.zip") != F.col("b.zip")) & _overlap("a", "b")).select(
        F.col("a.zip").alias("inner"), "a.corner", F.col("b.zip").alias("zip"), F.col("b.polygon").alias("polygon")
    )
    x, y = F.col("corner.x1"), F.col("corner.y1")
    spans = (F.col("y1") <= y) != (F.col("y2") <= y)
    # The edge passes the point's height to its right, told without dividing.
    upward = F.col("y2") > F.col("y1")
    turn = (F.col("x2") - F.col("x1")) * (y - F.col("y1")) - (F.col("y2") - F.col("y1")) * (x - F.col("x1"))
    crossed = near.join(edges.select("zip", "polygon", "x1", "y1", "x2", "y2"), ["zip", "polygon"]).where(
        spans & F.when(upward, turn > 0).otherwise(turn < 0)
    )
    inside = crossed.groupBy("inner", "corner", "zip", "polygon").count().where("count % 2 = 1")
    return inside.select(F.least("inner", "zip").alias("zip"), F.greatest("inner", "zip").alias("neighbour"))


def area_neighbours(outlines: DataFrame) -> DataFrame:
    """``zip, neighbour`` (the larger): areas with at least one point in common, each pair once."""
    edges = staged(_boxed(outline_edges(outlines)), "edges")
    return _meeting_edges(edges).unionByName(_enclosed(edges)).distinct()


def hot_spot_weeks(filled: DataFrame, outlines: DataFrame, neighbours: DataFrame, min_score: float) -> DataFrame:
    """Weeks in which a ZIP and its neighbours together have high rates.

    ``week, zip, cases_per_100k, neighbours, group_per_100k, score``.  The score
    (Getis-Ord Gi* with equal weights) tells by how many standard deviations the
    sum of the group's rates exceeds that of as many areas drawn at random.  Only
    rated areas with an outline count.
    """
    rated = staged(
        filled.where("cases_per_100k is not null").join(outlines.select("zip"), "zip", "left_semi"), "rated-weeks"
    )
    both = neighbours.unionByName(neighbours.select(F.col("neighbour").alias("zip"), F.col("zip").alias("neighbour")))
    near = rated.withColumnRenamed("zip", "neighbour").join(both, "neighbour")
    around = near.groupBy("week", "zip").agg(F.count("*").alias("neighbours"), F.sum("cases_per_100k").alias("around"))
    weeks = rated.groupBy("week").agg(
        F.count("*").alias("n"),
        F.avg("cases_per_100k").alias("mean"),
        F.stddev_pop("cases_per_100k").alias("spread"),
        (F.max("cases_per_100k") > F.min("cases_per_100k")).alias("differ"),
    )
    n, k, total = F.col("n"), F.col("neighbours") + 1, F.col("around") + F.col("cases_per_100k")
    chance = F.col("spread") * F.sqrt((n * k - k * k) / (n - 1))
    scored = rated.join(around, ["week", "zip"]).join(weeks, "week").where((k < n) & F.col("differ"))
    return scored.select(
        "week", "zip", "cases_per_100k", "neighbours", (total / k).alias("group_per_100k"),
        ((total - k * F.col("mean")) / chance).alias("score"),
    ).where(F.col("score") >= min_score)
