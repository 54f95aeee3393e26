"""Map table: one styled, labelled row per boundary feature.

A snapshot (one date of stored counts, one row per ZIP) is joined onto the
boundary features.  The snapshot is bounded by the number of areas, so Spark
mostly finds it small enough to broadcast; then the features, whose geometry
text can be hundreds of kilobytes each, are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatrends.functions.maps import (
    MATCHED_OPACITY,
    OUTLINE_COLOR,
    OUTLINE_WEIGHT,
    UNMATCHED_FILL,
    YL_OR_RD,
    check_palette,
    color_for,
    hover_label,
    scale_to_unit,
)


def snapshot_max(snapshot: DataFrame) -> DataFrame:
    """``date, max_cases``: the snapshot's date and largest non-NULL count (one row)."""
    return snapshot.agg(F.max("date").alias("date"), F.max("cases").alias("max_cases"))


def scaled_counts(snapshot: DataFrame) -> DataFrame:
    """``zip, cases, scaled``: non-NULL counts scaled into [0, 1] by the snapshot max.

    The maximum is taken over the whole snapshot, so ZIPs without a boundary
    still top the scale.
    """
    vmax = snapshot.agg(F.max("cases")).scalar()
    return snapshot.where(F.col("cases").isNotNull()).select(
        "zip", "cases", scale_to_unit(F.col("cases"), vmax).alias("scaled")
    )


def color_scale(
    snapshot: DataFrame, palette: Sequence[Sequence[int]] = YL_OR_RD
) -> DataFrame:
    """``zip, cases, fill_color``: each count's colour on the interpolated scale."""
    check_palette(palette)
    return scaled_counts(snapshot).select(
        "zip", "cases", color_for(F.col("scaled"), palette).alias("fill_color")
    )


def boundary_cases(boundaries: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every feature with its snapshot count; ``matched`` when the count is non-NULL.

    Keeps ``zip_text`` and ``geometry`` of the features for the later steps.
    """
    return boundaries.join(snapshot.drop("date"), "zip", "left").withColumn(
        "matched", F.col("cases").isNotNull()
    )


def _styled(boundaries: DataFrame, snapshot: DataFrame, palette) -> DataFrame:
    check_palette(palette)
    highest = snapshot.agg(F.max("cases")).scalar()
    color = color_for(scale_to_unit(F.col("cases"), highest), palette)
    colored = snapshot.select("zip", "cases", color.alias("fill_color"))
    return boundary_cases(boundaries, colored).select(
        "zip", "zip_text", "community", "geometry",
        F.when(F.col("matched"), F.col("cases")).alias("cases"),
        F.col("matched"),
        F.when(F.col("matched"), F.col("fill_color")).otherwise(F.lit(UNMATCHED_FILL))
        .alias("fill_color"),
        F.when(F.col("matched"), F.lit(MATCHED_OPACITY)).otherwise(F.lit(0.0))
        .alias("fill_opacity"),
        F.lit(OUTLINE_COLOR).alias("outline_color"),
        F.lit(OUTLINE_WEIGHT).cast("int").alias("weight"),
    )


def feature_styles(
    boundaries: DataFrame, snapshot: DataFrame, palette: Sequence[Sequence[int]] = YL_OR_RD
) -> DataFrame:
    """``zip, fill_color, fill_opacity, outline_color, weight`` per feature."""
    return _styled(boundaries, snapshot, palette).select(
        "zip", "fill_color", "fill_opacity", "outline_color", "weight"
    )


def feature_labels(boundaries: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``zip, label``: the hover label of every feature."""
    matched = boundary_cases(boundaries, snapshot)
    return matched.select(
        "zip",
        hover_label(F.col("zip"), F.col("zip_text"), F.col("community"), F.col("cases"))
        .alias("label"),
    )


def choropleth_table(
    boundaries: DataFrame, snapshot: DataFrame, palette: Sequence[Sequence[int]] = YL_OR_RD
) -> DataFrame:
    """One map row per feature: count, fill, opacity, outline, label and geometry."""
    styled = _styled(boundaries, snapshot, palette)
    return styled.select(
        "zip", "community", "cases", "fill_color", "fill_opacity", "outline_color", "weight",
        hover_label(F.col("zip"), F.col("zip_text"), F.col("community"), F.col("cases"))
        .alias("label"),
        "geometry",
    )
