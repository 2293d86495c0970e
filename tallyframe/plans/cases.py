"""Case-count building blocks shared by the Toronto and Ontario jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.percent import percent_text
from tallyframe.operators import aggregate


def ranked_counts(records: DataFrame, key: Column | str) -> DataFrame:
    """Count records per key, then group keys by equal count, ascending: ``n, members``."""
    keyed = records.select((F.col(key) if isinstance(key, str) else key).alias("__key"))
    counts = aggregate.count_by(keyed, "__key")
    return aggregate.bucket_by_total(counts, "__key", "n").orderBy("n")


def profile(records: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """Counts per ``(dimension, category)`` for several columns in one scan.

    ``dimensions`` maps a dimension name to its column.  The rows are
    unpivoted in place (one Expand) and counted with a single two-phase
    aggregation.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("category"))
                      for d, c in dimensions.items()])
    long = records.select(F.inline(pairs))
    return aggregate.count_by(long, ["dimension", "category"])


def shares_within(counts: DataFrame, group: str = "dimension", value: str = "n") -> DataFrame:
    """Add ``pct``: each row's share of its group's total."""
    return aggregate.share_of_total(counts, value, within=group)


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Remove the blank category of ``column`` (other values, UNKNOWN included, stay)."""
    return df.where(F.col(column) != "")


def dashboard_table(counts: DataFrame, no_share: str = "age_group") -> DataFrame:
    """Shares and their text per dimension; the ``no_share`` dimension drops its blank
    category and carries NULL shares, as the dashboard's age panel does."""
    kept = counts.where(~((F.col("dimension") == no_share) & (F.col("category") == "")))
    shared = shares_within(kept)
    pct = F.when(F.col("dimension") == no_share, F.lit(None).cast("double")).otherwise(F.col("pct"))
    return shared.select("dimension", "category", "n", pct.alias("pct"),
                         percent_text(pct).alias("pct_text"))
