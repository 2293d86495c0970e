"""Keep the latest version of each keyed record, loading batches idempotently.

The table lives in one Parquet folder partitioned by ``version``.  Each load
appends a new version in a single write job, holding both the full new
state (``kind = 'state'``) and the ids of the lines it merged
(``kind = 'line'``).  Lines already merged by an earlier version are
skipped, so loading the same input twice leaves the state unchanged.
Because one Spark job writes the state and its line ledger together, a
failed load leaves no half-committed version behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(records: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                   copies: str = "copies") -> DataFrame:
    """Per key, the record greatest by ``order`` (lexicographic) and the number of records.

    One hash aggregation with map-side partial results, so a key with
    many copies costs one row per map task in the shuffle.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("__best")
    agg = records.groupBy(key).agg(best, F.count(F.lit(1)).alias(copies))
    return agg.select(key, *[F.col(f"__best.{c}").alias(c) for c in (*order, *values)], copies)


def merge_latest(state: DataFrame, incoming: DataFrame, key: str, order: Sequence[str],
                 values: Sequence[str], copies: str = "copies") -> DataFrame:
    """Merge per-key latest rows: keep the later version of each key and add the copy counts."""
    cols = [*order, *values]
    s = state.select(key, F.struct(*cols).alias("__s"), F.col(copies).alias("__sc"))
    i = incoming.select(key, F.struct(*cols).alias("__i"), F.col(copies).alias("__ic"))
    j = s.join(i, on=key, how="full_outer")
    pick = F.when(F.col("__s").isNull(), F.col("__i")).when(F.col("__i").isNull(), F.col("__s")) \
        .when(F.col("__i") > F.col("__s"), F.col("__i")).otherwise(F.col("__s"))
    total = F.coalesce(F.col("__sc"), F.lit(0)) + F.coalesce(F.col("__ic"), F.lit(0))
    return j.select(key, pick.alias("__p"), total.alias(copies)) \
        .select(key, *[F.col(f"__p.{c}").alias(c) for c in cols], copies)


def _read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise  # a table that exists but cannot be read must not be loaded as a new one


def upsert_latest(spark: SparkSession, path: str, records: DataFrame, key: str, line_id: str,
                  order: Sequence[str], values: Sequence[str], copies: str = "copies") -> DataFrame:
    """Load ``records`` into the versioned table at ``path`` and return the new state.

    ``records`` must carry ``key``, ``line_id``, ``order`` and ``values``,
    with line ids unique within the load (as in a line table).  Lines whose
    id is already in the table are skipped; when nothing is new the table is
    left as it is.
    """
    cols = [key, *order, *values, copies]
    existing = _read_existing(spark, path)
    fresh = records.select(key, line_id, *[c for c in (*order, *values) if c != line_id])
    if existing is None:
        version, state = 0, None
    else:
        version = existing.agg(F.max("version")).first()[0]
        state = existing.where((F.col("kind") == "state") & (F.col("version") == version)).select(*cols)
        seen = existing.where(F.col("kind") == "line").select(F.col("line_id").alias(line_id))
        fresh = fresh.join(seen, on=line_id, how="left_anti")
    # the new lines feed both the state and the ledger; keep them (narrow rows,
    # spilled to disk as needed) so the input is read and parsed once per load
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        incoming = latest_per_key(fresh, key, order, values, copies)
        if fresh.isEmpty():
            return state if state is not None else incoming.select(*cols)
        merged = incoming if state is None else merge_latest(state, incoming, key, order, values, copies)
        new_version = version + 1
        state_rows = merged.select(*cols, F.lit("state").alias("kind"))
        line_rows = fresh.select(F.col(key), F.col(line_id).alias("line_id"), F.lit("line").alias("kind"))
        out = state_rows.unionByName(line_rows, allowMissingColumns=True).withColumn("version", F.lit(new_version))
        out.write.mode("append").partitionBy("version").parquet(path)
    finally:
        fresh.unpersist()
    table = spark.read.parquet(path)
    return table.where((F.col("kind") == "state") & (F.col("version") == new_version)).select(*cols)
