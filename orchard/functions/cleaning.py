"""Cleaning expressions for text cells.

Raw tables arrive as text: values may carry blanks, tabs or carriage
returns around them, and missing values are written as ``?``, as an empty
cell or as ``NaN``. These expressions normalise such cells without
throwing under ANSI mode: numbers are parsed with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around values: blank, tab, carriage return, line feed,
# vertical tab and form feed.
_EDGE_CHARS = " \t\r\n\x0b\f"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: str | Column) -> Column:
    """Remove white space (blanks, tabs, CR, LF) at both ends."""
    return F.btrim(_col(c), F.lit(_EDGE_CHARS))


def missing_as_null(
    c: str | Column,
    tokens: tuple[str, ...] = ("?",),
    empty: bool = True,
    nan_text: bool = False,
    stripped: bool = False,
) -> Column:
    """Strip the cell and turn missing-value markers into NULL.

    ``tokens`` are whole-cell markers compared after stripping; ``empty``
    also treats an empty cell as missing; ``nan_text`` treats ``nan`` in any
    case as missing. Pass ``stripped=True`` for a column that was already
    stripped (strip once in a projection, then derive from it, so the
    regular expression runs once per cell)."""
    s = _col(c) if stripped else strip_blanks(c)
    missing = s.isin(list(tokens)) if tokens else F.lit(False)
    if empty:
        missing = missing | (s == "")
    if nan_text:
        missing = missing | (F.lower(s) == "nan")
    return F.when(missing, F.lit(None).cast("string")).otherwise(s)


def decimal_only(c: Column) -> Column:
    """Whether the text holds nothing but the characters of decimal numbers. Casts
    also accept type suffixes and hexadecimal digits, as in ``12d`` or ``0x1p3``."""
    return ~c.rlike("[^0-9eE.+-]")


def parse_number(c: str | Column, stripped: bool = False) -> Column:
    """Parse decimal text as double; unparsable, infinite or NaN text gives
    NULL. ``.28`` parses as 0.28."""
    text = _col(c) if stripped else strip_blanks(c)
    x = text.try_cast("double")
    # x * 0 is 0 exactly for finite x (NaN for NaN and infinities).
    return F.when((x * 0.0 == 0.0) & decimal_only(text), x)


def strip_columns(df, key: str, columns: list[str]):
    """Project ``key`` and the listed text columns stripped of surrounding
    white space (one regular-expression pass per cell)."""
    return df.select(F.col(key), *[strip_blanks(c).alias(c) for c in columns])
