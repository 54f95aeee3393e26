"""Column expressions for the choropleth map: colour scale, styles, labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nine-class yellow-orange-red colour stops (ColorBrewer "YlOrRd"), light to dark,
# as (red, green, blue).
YL_OR_RD = (
    (255, 255, 204),
    (255, 237, 160),
    (254, 217, 118),
    (254, 178, 76),
    (253, 141, 60),
    (252, 78, 42),
    (227, 26, 28),
    (189, 0, 38),
    (128, 0, 38),
)

MATCHED_OPACITY = 0.8
UNMATCHED_FILL = "white"
OUTLINE_COLOR = "white"
OUTLINE_WEIGHT = 0


def check_palette(palette: Sequence[Sequence[int]]) -> None:
    """Reject palettes that are not at least two RGB triples in 0..255."""
    if len(palette) < 2:
        raise ValueError("a colour scale needs at least two stops")
    for stop in palette:
        if len(stop) != 3 or not all(isinstance(v, int) and 0 <= v <= 255 for v in stop):
            raise ValueError(f"colour stop {stop!r} is not an RGB triple of 0..255 integers")


def scale_to_unit(value: Column, vmax: Column, vmin: float = 0.0) -> Column:
    """``(value - vmin) / (vmax - vmin)`` clamped to [0, 1]; 0 when the range is empty."""
    lo = F.lit(float(vmin))
    span = vmax - lo
    scaled = (value - lo) / span
    return F.when(span > 0, F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.0))


def color_for(scaled: Column, palette: Sequence[Sequence[int]] = YL_OR_RD) -> Column:
    """Linear interpolation of ``scaled`` (in [0, 1]) between evenly spaced stops.

    With ``k = len(palette) - 1`` segments, the segment is the smallest
    ``i >= 1`` with ``v <= i / k``; each channel is
    ``255 * (a/255 + t * (b/255 - a/255)) + 0.5`` truncated, giving ``rgb(r, g, b)``.
    """
    check_palette(palette)
    k = len(palette) - 1
    seg = F.greatest(F.lit(1), F.ceil(scaled * F.lit(float(k))).cast("int"))
    width = F.lit(1.0) / F.lit(float(k))
    t = (scaled - (seg - 1).cast("double") / F.lit(float(k))) / width
    stops = F.array(*[F.array(*[F.lit(v) for v in stop]) for stop in palette])
    channels = []
    for ch in range(3):
        a = F.get(F.get(stops, seg - 1), ch).cast("double")
        b = F.get(F.get(stops, seg), ch).cast("double")
        c255 = F.lit(255.0)
        value = c255 * (a / c255 + t * (b / c255 - a / c255)) + F.lit(0.5)
        channels.append(value.cast("int").cast("string"))
    return F.concat(F.lit("rgb("), F.concat_ws(", ", *channels), F.lit(")"))


def hover_label(zip_code: Column, zip_text: Column, community: Column, cases: Column) -> Column:
    """``<strong>ZIP</strong><br>COMMUNITY<br>Cases: N`` for one map feature.

    The ZIP is printed as an integer, or as the trimmed raw text when it did
    not parse; a missing community prints ``None``; the count is rounded half
    to even and is 0 for an unmatched feature.
    """
    z = F.coalesce(zip_code.cast("string"), zip_text)
    c = F.coalesce(community, F.lit("None"))
    n = F.bround(F.coalesce(cases, F.lit(0.0)), 0).cast("decimal(38,0)").cast("string")
    return F.concat(F.lit("<strong>"), z, F.lit("</strong><br>"), c, F.lit("<br>Cases: "), n)
