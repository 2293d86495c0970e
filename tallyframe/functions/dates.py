"""Date parsing for the record layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATE = "MM/dd/yyyy"
ISO_DATE = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str, pattern: str) -> Column:
    """Strictly parse a date; NULL when the text is not a valid date in the pattern."""
    return F.try_to_date(_col(text), pattern)


def week_start(date: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(date)
    return F.date_sub(F.next_day(d, "Mon"), 7)


def us_date_text(date: Column | str) -> Column:
    """Render a date as MM/dd/yyyy."""
    return F.date_format(_col(date), US_DATE)
