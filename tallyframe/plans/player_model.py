"""A model of player value, to find players priced above or below their like.

The logarithm of the value is fitted by least squares to a player's overall rating and age.
Players form five groups, and each group is priced by a model that has not seen its values.
A fit needs only sums of products, which Spark adds up per group in one pass; so the driver
receives five short rows, whatever the number of players.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe import tables
from tallyframe.plans.prices import INTEGER
from tallyframe.sources import records as rec

GROUPS = 5
# Terms of the fit, for a rating r and age a in hundreds.  The plain fit uses the first three.
TERMS = ("1D", "r", "a", "r * r", "r * a", "a * a")
PLAIN = 3


def valued_players(lines: DataFrame) -> DataFrame:
    """The latest record of each player with a value in euros above 0: ``player_id, age, overall, value_k``."""
    recs = rec.plain_records(lines, {"player_id": 1, "age": 3, "overall": 7, "value": 11}, on_error="drop")
    pattern = r"\A€([0-9]+(?:\.[0-9]+)?)([KM])\z"
    amount = F.regexp_extract("value", pattern, 1).try_cast("double") * F.when(F.col("value").endswith("M"), 1000).otherwise(1)
    whole = {c: F.when(F.col(c).rlike(INTEGER), F.col(c).try_cast("bigint")).alias(c) for c in ("player_id", "age", "overall")}
    typed = recs.select("line_id", *whole.values(), amount.alias("value_k")).where(
        "player_id is not null and age is not null and overall is not null and value_k > 0")
    latest = typed.groupBy("player_id").agg(F.max_by(F.struct("age", "overall", "value_k"), "line_id").alias("p"))
    return latest.select("player_id", "p.*")


def _fit(sums: np.ndarray, terms: int) -> np.ndarray:
    """Least-squares weights from the sums of products of all terms and, last, the logarithm of the value."""
    weights = np.zeros(len(TERMS))
    weights[:terms] = np.linalg.lstsq(sums[:terms, :terms], sums[:terms, -1], rcond=None)[0]
    return weights


def _error(sums: np.ndarray, weights: np.ndarray) -> float:
    """Sum of squared errors of ``weights`` on the players behind ``sums``."""
    difference = np.append(weights, -1.0)
    return float(difference @ sums @ difference)


def fit_groups(sums: np.ndarray) -> np.ndarray:
    """Weights for each group, fitted to the other groups.

    Curved terms are used where they predict better than the plain fit among those other groups.
    """
    weights = []
    for group in range(GROUPS):
        others = [k for k in range(GROUPS) if k != group]
        total = sums[others].sum(axis=0)
        errors = {terms: sum(_error(sums[k], _fit(total - sums[k], terms)) for k in others) for terms in (PLAIN, len(TERMS))}
        weights.append(_fit(total, min(errors, key=errors.get)))
    return np.array(weights)


def predict_values(players: DataFrame) -> DataFrame:
    """``player_id``, ``value_k`` and ``predicted_k`` of each player."""
    terms = players.select("player_id", "value_k", F.pmod("player_id", F.lit(GROUPS)).cast("int").alias("group"),
                           (F.col("overall") / 100).alias("r"), (F.col("age") / 100).alias("a"))
    factors = [*TERMS, "ln(value_k)"]
    products = [F.expr(f"sum({x} * {y})").alias(f"s{i}_{j}") for i, x in enumerate(factors) for j, y in enumerate(factors) if i <= j]
    sums = np.zeros((GROUPS, len(factors), len(factors)))
    for row in terms.groupBy("group").agg(*products).collect():  # one row per group
        for i in range(len(factors)):
            for j in range(i, len(factors)):
                sums[row["group"], i, j] = sums[row["group"], j, i] = row[f"s{i}_{j}"]
    weights = F.array(*[F.array(*map(F.lit, w)) for w in fit_groups(sums).tolist()])
    logarithm = sum(F.get(F.get(weights, F.col("group")), i) * F.expr(term) for i, term in enumerate(TERMS))
    return terms.select("player_id", "value_k", F.exp(logarithm).alias("predicted_k"))


def player_value_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value and estimated value of every player in the player lines."""
    return predict_values(valued_players(tables.player_lines(spark, tables_dir)))
