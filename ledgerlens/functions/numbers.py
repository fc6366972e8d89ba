"""Tolerant text-to-number casts.

Text is a number when it is a plain decimal or exponent literal, optionally
signed and surrounded by spaces (``54.9``, ``-0.9``, `` 5.40e+01 ``). Anything
else (``unknown``, ``N/A``, blank, ``NaN``, ``Infinity``, Java suffixes such as
``1d``) is null, and so is a value outside the target type's range. Integers
are read through a double and truncated toward zero, so ``54.9`` gives 54 and
``1e2`` gives 100.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent literal with optional sign and surrounding spaces.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_double(c: Column | str) -> Column:
    """Parse number text to a double; junk and non-finite values give null."""
    c = _col(c)
    d = F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))
    return F.when(F.abs(d) != F.lit(float("inf")), d)


def text_to_int(c: Column | str) -> Column:
    """Parse number text to a 32-bit int, truncating toward zero; null outside
    the int range."""
    return text_to_double(c).try_cast("int")


def text_to_float(c: Column | str) -> Column:
    """Parse number text to a 32-bit float; null when it overflows a float."""
    c = _col(c)
    f = F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("float"))
    return F.when(~F.isnan(f) & (F.abs(f) != F.lit(float("inf"))), f)


def text_to_long(c: Column | str) -> Column:
    """Parse number text to a 64-bit integer, through a double when the text
    is not a plain integer; null outside the range."""
    c = _col(c)
    return F.when(
        c.rlike(NUMBER_PATTERN),
        F.coalesce(F.trim(c).try_cast("bigint"), F.trim(c).try_cast("double").try_cast("bigint")),
    )
