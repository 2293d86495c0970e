"""Approximate aggregates: count-min frequency sketches, heavy hitters and quantiles.

The count-min sketch (Cormode and Muthukrishnan, 2005) is a ``depth x width``
table of counters.  Every occurrence of a key adds one to a counter in each
row, chosen by a per-row hash.  A key's estimate is the smallest of its
counters: never below the true count, and above it by at most
``epsilon * N`` except with probability ``delta``, for
``width = ceil(e / epsilon)`` and ``depth = ceil(ln(1 / delta))``.

Here the sketch is a grouped count over ``(row, cell)``.  Map-side partial
aggregation keeps at most ``depth * width`` rows per task in the shuffle,
however skewed the keys are, and the finished sketch has a size fixed by
its parameters, never by the data, so it is safe to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sketch_shape(epsilon: float, delta: float) -> tuple[int, int]:
    """``(depth, width)`` of a count-min sketch for the given error and failure probability."""
    return max(1, math.ceil(math.log(1.0 / delta))), max(1, math.ceil(math.e / epsilon))


def _cells(df: DataFrame, key: str, depth: int, width: int, *keep: str) -> DataFrame:
    rows = df.select(key, *keep, F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("sketch_row"))
    return rows.select(key, *keep, "sketch_row",
                       F.pmod(F.xxhash64("sketch_row", key), F.lit(width)).alias("sketch_cell"))


def count_min_sketch(df: DataFrame, key: str, depth: int, width: int) -> DataFrame:
    """The sketch of a table of counts (``key``, ``n``) as ``(sketch_row, sketch_cell, count)``;
    at most ``depth * width`` rows."""
    cells = _cells(df, key, depth, width, "n")
    return cells.groupBy("sketch_row", "sketch_cell").agg(F.sum("n").alias("count"))


def estimate_frequencies(df: DataFrame, key: str, epsilon: float, delta: float,
                         name: str = "est_n") -> DataFrame:
    """Count-min estimate of every distinct key's occurrences in ``df``.

    Estimates never fall below the true count and exceed it by at most
    ``epsilon`` times the row count, except with probability ``delta`` per key.
    """
    depth, width = sketch_shape(epsilon, delta)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))  # one sketch update per distinct key
    sketch = count_min_sketch(counts, key, depth, width)
    keys = _cells(counts.select(key), key, depth, width)
    joined = keys.join(F.broadcast(sketch), on=["sketch_row", "sketch_cell"], how="inner")
    return joined.groupBy(key).agg(F.min("count").alias(name))


def heavy_hitters(df: DataFrame, key: str, support: float, tolerance: float, name: str = "est_n") -> DataFrame:
    """Keys whose share of all rows is at least ``support``, with estimated counts.

    One pass with Spark's mergeable frequent-items summary.  It tracks so many keys that an
    estimate is off by less than half the ``tolerance`` of all rows.  Keys are kept from
    half the tolerance below the support on, so none that reaches it is missed, and none
    below ``support - tolerance`` is returned.
    """
    least = support - tolerance / 2
    tracked = math.ceil(8 / tolerance)
    found = df.agg(F.expr(f"approx_top_k({key}, {math.ceil(1.5 / least)}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select("total", F.inline("top")).where(F.col("count") >= F.lit(least) * F.col("total"))
            .select(F.col("item").alias(key), F.col("count").alias(name)))


def approx_quantiles(df: DataFrame, keys: str | Sequence[str], value: str,
                     probabilities: Sequence[float], names: Sequence[str],
                     accuracy: int = 1000, count_name: str | None = None) -> DataFrame:
    """Per-group quantiles from Spark's mergeable quantile summaries (Greenwald-Khanna).

    Each quantile is a value of the group whose rank is within
    ``1 / accuracy`` of the group size from the exact rank (0.1% by default).
    A summary holds O(accuracy) entries however large its group grows, and
    per-task summaries merge before the shuffle.
    """
    group = [keys] if isinstance(keys, str) else list(keys)
    q = F.percentile_approx(F.col(value).cast("double"), list(probabilities), accuracy)
    aggs = [q.alias("__q")]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*group).agg(*aggs)
    cols = [*group] + ([count_name] if count_name else [])
    return out.select(*cols, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
