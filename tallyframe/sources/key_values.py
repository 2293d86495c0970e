"""``key<TAB>value`` text files: the layout of counts and totals between job stages.

Keys are written exactly (unquoted, untrimmed, empty allowed), so the text
source is used rather than CSV, which would quote, trim or null them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.records import emit_where

_SPLIT = r"(?s)^([^\t]*)\t(.*)$"


def key_value_lines(df: DataFrame, key: str, value: Column | str, line: str = "line") -> DataFrame:
    """Render ``key<TAB>value`` lines in key order; a key holding a tab, CR or LF fails the job."""
    v = F.col(value) if isinstance(value, str) else value
    bad = F.col(key).rlike("[\t\r\n]")
    text = F.concat(F.coalesce(F.col(key), F.lit("")), F.lit("\t"), v.cast("string"))
    checked = F.when(bad, F.raise_error(F.concat(F.lit("key holds a tab or line break: "), F.col(key))).cast("string")) \
        .otherwise(text)
    return df.orderBy(key).select(checked.alias(line))


def write_key_values(df: DataFrame, path: str, key: str, value: Column | str) -> None:
    """Write ``key<TAB>value`` lines to a new folder, in key order across its files.

    Fails if the folder exists.  The global sort range-partitions the rows,
    so part files follow each other in key order.
    """
    key_value_lines(df, key, value).write.mode("errorifexists").text(path)


def parse_key_values(lines: DataFrame, value_type: str = "bigint", on_error: str = "fail",
                     line: str = "line") -> DataFrame:
    """Split lines at their first tab into ``key`` and a typed ``value``.

    A line without a tab or with a value that does not parse follows
    ``on_error`` (``fail`` or ``drop``).
    """
    src = F.col(line)
    parts = lines.select(
        src.alias("__line"),
        F.regexp_extract(src, _SPLIT, 1).alias("key"),
        F.regexp_extract(src, _SPLIT, 2).try_cast(value_type).alias("value"),
        src.rlike(_SPLIT).alias("__tab"))
    ok = F.col("__tab") & F.col("value").isNotNull()
    return emit_where(parts, ok, {"key": F.col("key"), "value": F.col("value")}, on_error=on_error,
                      what="key/value line without a tab or a number", ident=F.col("__line"))


def read_key_values(spark: SparkSession, path: str, value_type: str = "bigint", on_error: str = "fail") -> DataFrame:
    """Read a folder of ``key<TAB>value`` lines back into ``key, value``."""
    return parse_key_values(spark.read.text(path).withColumnRenamed("value", "line"), value_type, on_error)


def bucket_text_lines(buckets: DataFrame, total: str = "n", members: str = "members") -> DataFrame:
    """Render ``total<TAB>m1, m2, ...`` lines in total order."""
    return buckets.orderBy(total).select(
        F.concat(F.col(total).cast("string"), F.lit("\t"), F.array_join(members, ", ")).alias("line"))
