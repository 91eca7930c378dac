"""Cheap sizing estimates for planning a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.005) -> DataFrame:
    """One row, ``estimate``: a HyperLogLog++ estimate of the distinct non-null values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias("estimate"))


def hot_keys(df: DataFrame, col: str, min_share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``min_share`` of the rows with a non-null ``col``: key and ``share``.

    A grouped count combined map-side, so each partition ships at most one
    row per key however skewed the keys are. The total is one scalar.
    """
    filled = df.where(F.col(col).isNotNull())
    total = filled.count()
    if total == 0:
        return filled.select(col, F.lit(None).cast("double").alias("share")).where(F.lit(False))
    counts = filled.groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        counts.withColumn("share", F.col("_rows") / F.lit(float(total)))
        .where(F.col("share") >= min_share)
        .select(col, "share")
    )


def approx_quantiles(
    df: DataFrame, col: str, probabilities: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """``q`` and ``value`` per probability, from one ``percentile_approx`` aggregate.

    The rank error is at most 1/``accuracy`` of the row count.
    """
    probs = [float(p) for p in probabilities]
    est = df.agg(F.percentile_approx(col, probs, accuracy).alias("_values"))
    return est.select(F.posexplode("_values").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("q"),
        "value",
    )
