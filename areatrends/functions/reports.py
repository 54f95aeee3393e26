"""Column expressions for the text of landed case reports.

A report is a CSV table extracted from a publisher's PDF plus the text of its
first page.  These helpers work on one line or one cell at a time and stay
inside Spark's code-generated expressions (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header markers: the table header is the first line containing the primary
# marker; only when no line does, the first containing the fallback marker.
HEADER_MARKER = "Case Count"
HEADER_FALLBACK_MARKER = "Zip Code,Count"

# Header cell of a per-capita rate column, dropped before pairing ZIP/count cells.
RATE_COLUMN_HEADER = "Rate per 100,000*"

# Report date phrase on the first page: "Data through M/D/YYYY".
REPORT_DATE_PATTERN = r"Data through ([0-9]+)/([0-9]+)/([0-9]+)"

# Stands for a comma inside quotes while a line is split; the character itself
# is written as two, so that a line may hold it.
_MARK = "\x01"


def split_cells(line: Column) -> Column:
    """Split a CSV line at commas outside double quotes; unquote quoted cells.

    A comma is outside when an even number of quotes follows it.  Nothing is
    trimmed and empty cells are kept, so ``,a,"1,234",`` gives
    ``['', 'a', '1,234', '']``.  The time grows with the length of the line.
    """
    escaped = F.replace(line, F.lit(_MARK), F.lit(_MARK + "0"))
    # Counted from the end, every other piece between quotes lies inside them.
    pieces = F.transform(
        F.reverse(F.split(escaped, '"', -1)),
        lambda piece, i: F.when(i % 2 == 1, F.replace(piece, F.lit(","), F.lit(_MARK + "1"))).otherwise(piece),
    )
    cells = F.transform(F.split(F.array_join(F.reverse(pieces), '"'), ",", -1), _restored)
    return F.when(line.contains('"'), F.transform(cells, _unquote)).otherwise(F.split(line, ",", -1))


def _restored(cell: Column) -> Column:
    commas = F.replace(cell, F.lit(_MARK + "1"), F.lit(","))
    return F.replace(commas, F.lit(_MARK + "0"), F.lit(_MARK))


def _unquote(cell: Column) -> Column:
    """Drop one pair of enclosing double quotes, if the cell has them."""
    return F.regexp_replace(cell, r'^"(.*)"$', "$1")


def report_date(header_text: Column) -> Column:
    """Report date from the first ``Data through M/D/YYYY`` in the page text.

    NULL when the phrase is absent or worded differently, when the year does
    not have exactly four digits, or when the day does not exist.
    """
    month = F.regexp_extract(header_text, REPORT_DATE_PATTERN, 1)
    day = F.regexp_extract(header_text, REPORT_DATE_PATTERN, 2)
    year = F.regexp_extract(header_text, REPORT_DATE_PATTERN, 3)
    stamp = F.try_make_timestamp_ntz(
        year.try_cast("int"), month.try_cast("int"), day.try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    )
    return F.when(F.length(year) == 4, F.to_date(stamp))


def clean_count(count_text: Column) -> Column:
    """Remove every comma (thousands separator) from a count cell."""
    return F.translate(count_text, ",", "")


def parse_zip(zip_text: Column) -> Column:
    """ZIP cell as an integer: ASCII digits optionally followed by ``.0``, and nothing else."""
    return F.when(
        zip_text.rlike(r"^[0-9]+(\.0)?\z"),
        F.regexp_replace(zip_text, r"\.0\z", "").try_cast("int"),
    )


def parse_count(count_clean: Column) -> Column:
    """Count cell as a number: ASCII digits with an optional fraction, and nothing else.

    A trailing carriage return makes it NULL, like any other character.
    """
    return F.when(
        count_clean.rlike(r"^[0-9]+(\.[0-9]+)?\z"),
        count_clean.try_cast("double"),
    )


def starts_with_digit(text: Column) -> Column:
    """True when the text begins with an ASCII digit; NULL text gives false."""
    return F.coalesce(text.rlike(r"^[0-9]"), F.lit(False))
