"""Column expressions that cut a record line into fields.

Two layouts exist.  Plain lines split on every comma with no quoting
(trailing empty fields are kept).  Quoted lines follow CSV rules: a field
that starts with a double quote runs to its closing quote, a doubled quote
inside it stands for one quote, and the quotes are removed.  Both are
column expressions evaluated in the JVM, so they run the same in batch and
in streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# While a line is cut into fields, a NUL is written as NUL z and a comma inside quotes as NUL c.
_NUL, _HELD_NUL, _HELD_COMMA = "\u0000", "\u0000z", "\u0000c"
# The one-span quote repair of older outputs: text before the first quote,
# between the first and second quote, and after the second quote.
LEGACY_SPAN = r'(?s)^([^"]*)"([^"]*)"(.*)$'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_plain(line: Column | str) -> Column:
    """Split on every comma, quotes not special, trailing empty fields kept."""
    return F.split(_col(line), ",", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (zero-based) of an array, NULL when the array is too short."""
    return F.get(fields, index)


def raw_csv_fields(line: Column | str) -> Column:
    """Fields of a CSV line with their quotes still on.

    A quote opens a quoted field at the start of a field only; elsewhere it is text.
    Lines are first cut by quote parity: at every quote, then at the commas outside
    the odd pieces.  No regular expression is involved, so neither the number of fields
    nor of escaped quotes can exhaust the matcher's stack.  Where that cut leaves a
    quote out of place, the line is put together comma by comma.  An unterminated quote
    runs to the end of the line.
    """
    line = _col(line)
    pieces = F.split(F.replace(line, F.lit(_NUL), F.lit(_HELD_NUL)), '"', -1)
    held = F.transform(pieces, lambda p, i: F.when(i % 2 == 1, F.replace(p, F.lit(","), F.lit(_HELD_COMMA))).otherwise(p))
    restored = F.transform(F.split(F.array_join(held, '"'), ",", -1), lambda f: F.replace(
        F.replace(f, F.lit(_HELD_COMMA), F.lit(",")), F.lit(_HELD_NUL), F.lit(_NUL)))
    by_parity = F.transform(F.array(restored), lambda fields: F.when(
        F.forall(fields, lambda f: ~f.contains('"') | _closed(f)), fields).otherwise(_joined_pieces(split_plain(line))))
    # lines without a quote (most of them) are a plain split
    return F.when(line.contains('"'), F.get(by_parity, 0)).otherwise(split_plain(line))


def _joined_pieces(pieces: Column) -> Column:
    """Put the comma-separated pieces of quoted fields back together.

    A field that starts with a quote ends at the first comma before which it has an even number of quotes.
    """
    def add(done: Column, piece: Column) -> Column:
        field = F.when(done["open"].isNotNull(), F.concat(done["open"], F.lit(","), piece)).otherwise(piece)
        quotes = F.length(field) - F.length(F.replace(field, F.lit('"'), F.lit("")))
        is_open = field.startswith('"') & (quotes % 2 == 1)
        return F.struct(F.when(is_open, done["fields"]).otherwise(F.array_append(done["fields"], field)).alias("fields"),
                        F.when(is_open, field).alias("open"))

    start = F.struct(F.array().cast("array<string>").alias("fields"), F.lit(None).cast("string").alias("open"))
    return F.aggregate(pieces, start, add, lambda done: F.when(
        done["open"].isNotNull(), F.array_append(done["fields"], done["open"])).otherwise(done["fields"]))


def _closed(raw: Column) -> Column:
    inner = F.substr(raw, F.lit(2), F.length(raw) - 2)
    return (raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
            & ~F.replace(inner, F.lit('""'), F.lit("")).contains('"'))


def _field_ok(raw: Column) -> Column:
    return ~raw.startswith('"') | _closed(raw)


def fields_well_formed(raw_fields: Column, line: Column | str | None = None) -> Column:
    """True when every raw field does not start with a quote, or is fully quoted with only
    doubled quotes inside.  Given the ``line``, a line without quotes is
    accepted without looking at its fields."""
    check = F.forall(raw_fields, _field_ok)
    if line is None:
        return check
    return F.when(~_col(line).contains('"'), F.lit(True)).otherwise(check)


def csv_well_formed(line: Column | str) -> Column:
    """True when every quoted field of the line is closed and ends at a comma."""
    return fields_well_formed(raw_csv_fields(line), line)


def unquote(raw: Column) -> Column:
    """A raw field's value: outer quotes removed, ``""`` read as ``"`` inside them.

    An unterminated field (no closing quote) keeps everything after its opening quote.
    """
    opened = raw.startswith('"')
    closed = opened & raw.endswith('"') & (F.length(raw) >= 2)
    return (F.when(closed, F.replace(F.substr(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')))
            .when(opened, F.replace(F.substr(raw, F.lit(2), F.length(raw) - 1), F.lit('""'), F.lit('"')))
            .otherwise(raw))


def csv_fields(line: Column | str) -> Column:
    """Fields of a quoted CSV line with quotes removed.

    Well-formed lines give their exact fields.  A line with an unterminated
    quote gives the lenient reading, where the open field runs to the end.
    """
    return F.transform(raw_csv_fields(line), unquote)


def csv_field(line: Column | str, index: int) -> Column:
    """Field ``index`` of a quoted CSV line, unquoted; NULL if the line is malformed or too short."""
    raw = raw_csv_fields(line)
    return F.when(fields_well_formed(raw, line), unquote(F.get(raw, index)))


def csv_field_count(line: Column | str) -> Column:
    """Number of CSV fields found (an empty line has 1), lenient about bad quotes."""
    return F.size(raw_csv_fields(line))


def legacy_repaired(line: Column | str) -> Column:
    """Apply the one-span quote repair: the first quoted span loses its quotes and commas.

    Lines without a quote pass unchanged; a line with a lone quote gives NULL.
    """
    line = _col(line)
    before = F.regexp_extract(line, LEGACY_SPAN, 1)
    span = F.regexp_extract(line, LEGACY_SPAN, 2)
    after = F.regexp_extract(line, LEGACY_SPAN, 3)
    return (F.when(~line.contains('"'), line)
            .when(line.rlike(LEGACY_SPAN), F.concat(before, F.translate(span, ",", ""), after)))


def legacy_fields(line: Column | str) -> Column:
    """Fields after the one-span repair, split on every comma; NULL for a lone quote."""
    return split_plain(legacy_repaired(line))


def label(template: str, *cols: Column | str) -> Column:
    """Compose a text label from fields, e.g. ``label('%s : %s', a, b)``; NULLs become ''."""
    return F.format_string(template, *[F.coalesce(_col(c), F.lit("")) for c in cols])
