"""Words of a text: maximal runs of characters other than space, tab and line ends.

Only the six ASCII white-space characters separate words, so a no-break space
or any other Unicode space belongs to its word.  The pattern means the same in
Java's and Python's regular expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_array(text: Column) -> Column:
    """The words in order; an empty array for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Optimizer rules may copy a column's expression into every place that uses
    it, and inside a lambda it would then run once per array element.  A value
    bound as the argument of a one-element ``transform`` cannot be copied.
    """
    return F.transform(F.array(value), body)[0]
