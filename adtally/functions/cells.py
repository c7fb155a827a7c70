"""Cell-level cleaning and lenient number parsing for raw text logs.

Raw logs arrive as tab-separated text. An empty cell reads as NULL, the two
characters ``\\N`` are a null marker that the jobs turn into an empty string
(not NULL), and values may carry stray spaces, signs, letters or fractions.
Every helper here is a Spark built-in expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The null marker written by the upstream log writers.
NULL_MARKER = "\\N"

# Optional sign and digits, then an optional fraction that is dropped.
_LENIENT_INT = r"^([+-]?[0-9]+)(\.[0-9]*)?$"

# Decimal notation only: no NaN, infinity, type suffix or hexadecimal.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_cell(c: Column | str) -> Column:
    """An empty text cell is NULL, as a TSV reader returns it."""
    c = _col(c)
    return F.when(c != "", c)


def unmark(c: Column | str) -> Column:
    """Empty cell to NULL, then the ``\\N`` marker to ``''``; no trimming."""
    c = _col(c)
    return F.when(c == NULL_MARKER, F.lit("")).when(c != "", c)


def clean_text(c: Column | str) -> Column:
    """Bid-log cell rule: empty cell is NULL, ``\\N`` becomes ``''``, then trim spaces."""
    return F.trim(unmark(c))


def trimmed(c: Column | str) -> Column:
    """Ad-log cell rule: empty cell is NULL, then trim spaces (no marker rule)."""
    return F.trim(empty_cell(c))


def lenient_int(c: Column | str) -> Column:
    """Integer from an optional sign, digits and a dropped fraction.

    ``' 12 '`` is 12, ``'12.9'`` is 12, ``'+7'`` is 7; anything else, including
    an overflowing value, is NULL.
    """
    return F.regexp_extract(F.trim(_col(c)), _LENIENT_INT, 1).try_cast("int")


def first_digits_int(c: Column | str) -> Column:
    """The first run of digits as an int: ``'b5'`` and ``'-5'`` both give 5."""
    return F.regexp_extract(_col(c), r"(\d+)", 1).try_cast("int")


def lenient_double(c: Column | str) -> Column:
    """A double from decimal text such as ``-2.5``, ``.5`` or ``1e3``; anything else is NULL."""
    text = F.trim(_col(c))
    number = F.when(text.rlike(_DECIMAL), text).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    d = _col(denominator)
    return F.when(d != 0, _col(numerator).cast("double") / d)
