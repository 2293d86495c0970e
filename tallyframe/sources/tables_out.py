"""Writing result and side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table (failing if ``path`` exists) and return it read back.

    Reading the written table back cuts the lineage: later steps start from
    the stored files instead of recomputing the input.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
