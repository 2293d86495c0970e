"""Record readers over tables of raw lines.

A line table has ``line_id, file_name, line_no, received_at, line``; line 1
of every file is a header.  Readers cut each line into fields, name the
fields a job needs by position, and apply an error policy to records that
lack them:

* ``on_error="fail"`` stops the job at the first such record (the default)
* ``on_error="drop"`` leaves it out

The checks run in the JVM, so a failure surfaces from the task that met the
record, and each line is parsed once (see :func:`emit_where`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.fields import fields_well_formed, raw_csv_fields, split_plain, unquote

# Column names of the four record layouts, in field order.
TORONTO_FIELDS = (
    "case_id", "outbreak", "age_group", "neighbourhood", "fsa", "infection_source", "classification",
    "episode_date", "reported_date", "gender", "outcome", "in_hospital", "in_icu", "intubated",
    "ever_in_hospital", "ever_in_icu", "ever_intubated",
)
ONTARIO_FIELDS = (
    "row_id", "episode_date", "reported_date", "test_date", "specimen_date", "age_group", "gender",
    "acquisition", "outcome", "outbreak", "unit_id", "unit_name", "unit_address", "city",
    "postal_code", "website", "latitude", "longitude",
)
PLAYER_FIELDS = {  # the player layout has 89 fields; these are the ones the jobs read
    "row_index": 0, "player_id": 1, "name": 2, "age": 3, "nationality": 5, "club": 9, "value": 11,
}
PRICE_FIELDS = ("trade_date", "open", "high", "low", "last", "change", "volume")

META = ("line_id", "file_name", "line_no", "received_at")


def positions(layout: tuple[str, ...], names: tuple[str, ...] | list[str]) -> dict[str, int]:
    """Map the chosen column names to their field positions in a layout."""
    return {name: layout.index(name) for name in names}


def emit_where(df: DataFrame, ok: Column, columns: Mapping[str, Column], keep: tuple[str, ...] = (),
               on_error: str = "drop", what: str = "bad record", ident: Column | None = None) -> DataFrame:
    """Emit ``columns`` (plus ``keep``) for the rows where ``ok`` holds, zero rows otherwise.

    The record is produced by a generator that yields zero or one row per
    input row, like a mapper's optional output.  A plain filter on ``ok``
    would be pushed below the projection that parses the line, so the parse
    would run twice (once to filter, once to project) and, under a
    repartition, before the exchange in the scan tasks.  Through the
    generator each line is parsed once, after any exchange.
    ``on_error="fail"`` raises on the first row where ``ok`` is false,
    naming it by ``ident`` (default: its ``line_id``).
    """
    record = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    if on_error == "drop":
        out = F.when(F.coalesce(ok, F.lit(False)), record)
    elif on_error == "fail":
        who = F.col("line_id") if ident is None else ident
        message = F.concat(F.lit(f"{what}: "), F.coalesce(who.cast("string"), F.lit("?")))
        out = F.when(F.coalesce(ok, F.lit(False)), record).otherwise(F.raise_error(message))
    else:
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    return df.select(*keep, F.inline(out))


def body_lines(lines: DataFrame, header: bool = True) -> DataFrame:
    """Drop header lines (``line_no = 1``); with ``header=False`` the files have none."""
    return lines.where(F.col("line_no") > 1) if header else lines


def plain_records(lines: DataFrame, fields: Mapping[str, int], on_error: str = "fail",
                  min_fields: int | None = None, keep: tuple[str, ...] = META, header: bool = True) -> DataFrame:
    """Records split on every comma, with the named fields; short records follow ``on_error``."""
    need = min_fields if min_fields is not None else max(fields.values()) + 1
    split = body_lines(lines, header).select(*keep, split_plain("line").alias("__f"))
    return emit_where(split, F.size("__f") >= need, {name: F.get(F.col("__f"), i) for name, i in fields.items()},
                      keep, on_error, f"record with fewer than {need} fields")


def quoted_records(lines: DataFrame, fields: Mapping[str, int], on_error: str = "fail",
                   min_fields: int | None = None, keep: tuple[str, ...] = META, header: bool = True) -> DataFrame:
    """Records parsed as quoted CSV, with the named fields.

    A record with an unterminated quote, or too short for the fields,
    follows ``on_error``.
    """
    need = min_fields if min_fields is not None else max(fields.values()) + 1
    parsed = body_lines(lines, header).select(*keep, "line", raw_csv_fields("line").alias("__f"))
    ok = fields_well_formed(F.col("__f"), "line") & (F.size("__f") >= need)
    # only the fields a job reads are unquoted, as plain column expressions
    named = {name: unquote(F.get(F.col("__f"), i)) for name, i in fields.items()}
    return emit_where(parsed, ok, named, keep, on_error, f"malformed record or fewer than {need} fields")


def typed_fields(df: DataFrame, types: Mapping[str, str], on_error: str = "fail",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Convert text columns to the given types (``{"value": "bigint"}``).

    A row where a non-NULL text does not convert follows ``on_error``:
    ``fail`` stops the job, ``drop`` leaves the row out.
    """
    converted = {c: F.col(c).try_cast(t) for c, t in types.items()}
    ok = F.lit(True)
    for c, v in converted.items():
        ok = ok & (F.col(c).isNull() | v.isNotNull())
    return emit_where(df, ok, converted, keep, on_error, "value does not convert")


def plain_field_count(line: Column | str) -> Column:
    """Number of comma-separated fields (an empty line has 1)."""
    return F.size(split_plain(line))


__all__ = [
    "TORONTO_FIELDS", "ONTARIO_FIELDS", "PLAYER_FIELDS", "PRICE_FIELDS", "META",
    "positions", "emit_where", "typed_fields", "body_lines", "plain_records", "quoted_records",
    "plain_field_count",
]
