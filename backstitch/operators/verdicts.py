"""Building blocks of the runbook's checks: existence tests, scalar comparisons and counts."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstitch.functions.text import verdict

_OPS = {"=": operator.eq, "!=": operator.ne, ">": operator.gt, "<": operator.lt, ">=": operator.ge, "<=": operator.le}


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``rows``: ``COUNT(*)``, every repeated row counted."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def none_exist(violations: DataFrame, name: str) -> DataFrame:
    """One row, ``name``: 'True' when ``violations`` has no row (``NOT EXISTS``), else 'False'.

    Only the first row is looked for, so the check stops as soon as one is found.
    """
    found = violations.limit(1).agg(F.count(F.lit(1)).alias("_found"))
    return found.select(verdict(F.col("_found") == 0).alias(name))


def compare_scalars(left: DataFrame, right: DataFrame, op: str, name: str, value: str | None = None) -> DataFrame:
    """One row, ``name``: 'True' when ``left op right`` holds for two one-row results.

    Both sides are unioned and aggregated into one row, without a join; a
    null on either side gives 'False', like the runbook's ``CASE WHEN``.
    """
    value_l = value or left.columns[0]
    value_r = value or right.columns[0]
    both = left.select(F.col(value_l).alias("_v"), F.lit(0).alias("_side")).unionByName(
        right.select(F.col(value_r).alias("_v"), F.lit(1).alias("_side"))
    )
    sides = both.agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("l"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("r"),
    )
    return sides.select(verdict(_OPS[op](F.col("l"), F.col("r"))).alias(name))


def join_snapshot(current: DataFrame, snapshot: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join a table to its snapshot; snapshot columns other than the keys get a ``backup_`` prefix."""
    keys = [on] if isinstance(on, str) else list(on)
    renamed = snapshot.select(*keys, *[F.col(c).alias(f"backup_{c}") for c in snapshot.columns if c not in keys])
    return current.join(renamed, keys, how)


def groups_with_count_other_than(df: DataFrame, key: str, n: int = 1) -> DataFrame:
    """``key, count`` for groups whose row count is not ``n`` (``HAVING COUNT(*) != n``)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") != n)


def groups_with_unequal_counts(df: DataFrame, key: str, a: str, b: str) -> DataFrame:
    """``key, count_a, count_b`` for groups where the non-null counts of ``a`` and ``b`` differ."""
    return (
        df.groupBy(key)
        .agg(F.count(a).alias(f"count_{a}"), F.count(b).alias(f"count_{b}"))
        .where(F.col(f"count_{a}") != F.col(f"count_{b}"))
    )
