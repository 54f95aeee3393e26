"""Column expressions for web-archive capture URLs.

An archive URL looks like ``https://archive.example/web/<ts><mod>/<original>``
where ``<ts>`` is the 14-digit capture time ``yyyyMMddHHmmss``.  The capture
id is the digit run of the first ``/web/<digits>/`` segment; URLs whose
timestamp carries a modifier (``/web/<digits>id_/``) have no capture id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first "/web/<one or more ASCII digits>/" segment of an archive URL.
CAPTURE_ID_PATTERN = r"/web/([0-9]+)/"


def _digits(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def capture_id(url: Column) -> Column:
    """Digits of the first ``/web/<digits>/`` segment, NULL when there is none."""
    return F.nullif(F.regexp_extract(url, CAPTURE_ID_PATTERN, 1), F.lit(""))


def capture_time(capture_id_col: Column) -> Column:
    """Parse a capture id as ``yyyyMMddHHmmss`` into TIMESTAMP_NTZ.

    NULL unless the id has exactly 14 ASCII digits that form a real calendar
    date and time of day.  Parsing is wall-clock (no time zone), so the result
    does not depend on the session time zone.
    """
    c = capture_id_col
    well_formed = c.rlike(r"^[0-9]{14}$")
    return F.when(
        well_formed
        & (_digits(c, 9, 2) <= 23)
        & (_digits(c, 11, 2) <= 59)
        & (_digits(c, 13, 2) <= 59),
        F.try_make_timestamp_ntz(
            _digits(c, 1, 4), _digits(c, 5, 2), _digits(c, 7, 2),
            _digits(c, 9, 2), _digits(c, 11, 2), _digits(c, 13, 2),
        ),
    )


def capture_day(capture_id_col: Column) -> Column:
    """Calendar day of a capture id: its first eight digits read as yyyyMMdd."""
    c = capture_id_col
    return F.when(
        F.substring(c, 1, 8).rlike(r"^[0-9]{8}$"),
        F.to_date(F.try_make_timestamp_ntz(
            _digits(c, 1, 4), _digits(c, 5, 2), _digits(c, 7, 2),
            F.lit(0), F.lit(0), F.lit(0),
        )),
    )
