"""Reusable aggregations: counts, sums, means, buckets of tied keys and shares.

All of them are single ``groupBy`` plans.  Spark aggregates each input
partition before the shuffle (partial aggregation), so a key holding a large
part of the rows costs one row per map task in the exchange, not one row per
input row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key as BIGINT; NULL keys form their own group."""
    return df.groupBy(*_names(keys)).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: str | Sequence[str], value: str, name: str = "total") -> DataFrame:
    """Sum of ``value`` per key (decimal values stay exact)."""
    return df.groupBy(*_names(keys)).agg(F.sum(value).alias(name))


def mean_by(df: DataFrame, keys: str | Sequence[str], value: str, name: str = "mean") -> DataFrame:
    """Unrounded arithmetic mean of ``value`` per key."""
    return df.groupBy(*_names(keys)).agg(F.avg(value).alias(name))


def bucket_by_total(df: DataFrame, key: str, total: str, members: str = "members") -> DataFrame:
    """Invert a per-key total: one row per distinct total with the sorted keys having it.

    The array of a bucket holds every key with that total, so its size is
    bounded by the number of distinct keys, not by the input rows.  Use
    :func:`bucket_rows` for the same result in long form when a bucket may
    hold more keys than one row should carry.
    """
    return df.groupBy(total).agg(F.sort_array(F.collect_list(key)).alias(members))


def bucket_rows(df: DataFrame, key: str, total: str, member: str = "member") -> DataFrame:
    """Long form of :func:`bucket_by_total`: one ``(total, member)`` row per key, in bucket order."""
    return df.select(F.col(total), F.col(key).alias(member)).orderBy(total, member)


def concat_by(df: DataFrame, keys: str | Sequence[str], value: Column, order: Column,
              sep: str = "", name: str = "joined") -> DataFrame:
    """Concatenate each group's values in ``order``, duplicates kept."""
    pairs = F.sort_array(F.collect_list(F.struct(order.alias("o"), value.alias("v"))))
    return df.groupBy(*_names(keys)).agg(F.array_join(F.transform(pairs, lambda p: p["v"]), sep).alias(name))


def share_of_total(df: DataFrame, value: str, within: str | Sequence[str] = (),
                   name: str = "pct") -> DataFrame:
    """Add ``value * 100 / total`` where total sums ``value`` over all rows or per ``within`` group.

    The grand total is a scalar subquery: computed once (partial sums per
    task), then used as a constant, with no join.  Group totals are joined on
    the group key; adaptive execution broadcasts them when their measured
    size is small and falls back to a shuffle join otherwise.  A zero total
    (possible for money) gives NULL shares instead of failing the job.
    """
    groups = _names(within)
    if not groups:
        total = df.agg(F.sum(value)).scalar()
        return df.withColumn(name, F.try_divide(F.col(value) * 100, total).cast("double"))
    totals = df.groupBy(*[F.col(g).alias(f"__{g}") for g in groups]).agg(F.sum(value).alias("__total"))
    same = reduce(and_, [F.col(g).eqNullSafe(F.col(f"__{g}")) for g in groups])  # NULL groups have shares too
    joined = df.join(totals, on=same, how="inner").drop(*[f"__{g}" for g in groups])
    share = F.try_divide(F.col(value) * 100, F.col("__total")).cast("double")
    return joined.withColumn(name, share).drop("__total")


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    Spark keeps a k-row heap per partition and merges them, so only
    ``k`` rows per partition move; the rank is numbered on the k survivors.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
