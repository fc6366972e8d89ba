"""Day-first date text.

The order export writes dates as day/month/year: day and month of one or two
digits, a four-digit year and '/' separators (``03/04/2017`` and ``3/4/2017``
are both 3 April 2017). Text of any other shape (``2016-07-14``, ``n/a``,
``TBD``, blank) and impossible dates (``31/02/2017``) are bad values: the
tolerant parser turns them into null, the strict one fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
DAY_FIRST_FORMAT = "d/M/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: Column | str) -> Column:
    """Tolerant parse of day-first date text; bad values give null."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, DAY_FIRST_FORMAT))


def parse_day_first_strict(c: Column | str, name: str = "date") -> Column:
    """Strict parse: the first non-null value that is not a valid day-first
    date fails the job with an error naming the value."""
    c = _col(c)
    parsed = parse_day_first(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"bad {name}: "), c)).cast("date"),
    ).otherwise(parsed)


def month_text(d: Column | str) -> Column:
    """The calendar month of a date as 'yyyy-MM'."""
    return F.date_format(_col(d), "yyyy-MM")


def year_text(d: Column | str) -> Column:
    """The calendar year of a date as 'yyyy'."""
    return F.date_format(_col(d), "yyyy")
