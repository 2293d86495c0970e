"""Shares and their dashboard text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_text(pct: Column | str) -> Column:
    """Dashboard text of a percentage: ``50 %``, ``12.5 %``, ``66.666 %``, ``0.0001 %``.

    The number is written with 12 fraction digits (never in exponent form,
    whatever the session's settings), trailing zeros and then a bare point are
    removed, and the first six characters are kept without rounding.
    """
    fixed = F.when(_col(pct).isNotNull(), F.format_string("%.12f", _col(pct).cast("double")))
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", "")
    return F.concat(F.substring(trimmed, 1, 6), F.lit(" %"))
