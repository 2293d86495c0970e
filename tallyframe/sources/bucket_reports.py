"""Rendered bucket reports back into rows.

A report body holds records ``total<TAB>members`` separated by ``<>`` or a
newline.  Members follow the tab, each preceded by ``, `` (sometimes
``, , ``); a record with no member stands for the blank category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RECORD = r"(?s)^([^\t]*)\t(.*)$"


def report_entries(body: Column) -> Column:
    """All members of one report as an array of ``(n, member)``.

    Empty records are ignored; records whose total is not an integer are left out.
    """
    def members(record: Column) -> Column:
        n = F.regexp_extract(record, _RECORD, 1).try_cast("bigint")
        found = F.array_remove(F.split(F.regexp_extract(record, _RECORD, 2), ", ", -1), "")
        named = F.when(F.size(found) == 0, F.array(F.lit(""))).otherwise(found)
        return F.transform(named, lambda member: F.struct(n.alias("n"), member.alias("member")))

    records = F.filter(F.split(body, "<>|\n", -1), lambda record: record.rlike(_RECORD))
    return F.filter(F.flatten(F.transform(records, members)), lambda entry: entry["n"].isNotNull())


def parse_bucket_reports(reports: DataFrame, body: str = "body", keep: tuple[str, ...] = ("report_id", "section")) -> DataFrame:
    """One row per report member: the ``keep`` columns, ``n`` and ``member`` (see ``report_entries``)."""
    return reports.select(*keep, F.inline(report_entries(F.col(body))))
