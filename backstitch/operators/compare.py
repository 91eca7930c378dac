"""Comparisons of two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_difference(left: DataFrame, right: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: ``extra`` (rows of ``left`` without a partner in ``right``) and ``missing``.

    Rows are compared on every column as multisets; nulls are equal. This is a
    single aggregation keyed by the whole row, combined map-side, so repeated
    rows collapse before the shuffle.
    """
    cols = list(cols or left.columns)
    tagged = left.select(*cols, F.lit(1).alias("_side")).unionByName(
        right.select(*cols, F.lit(-1).alias("_side"))
    )
    balance = tagged.groupBy(*cols).agg(F.sum("_side").alias("_balance"))
    return balance.agg(
        F.coalesce(F.sum(F.when(F.col("_balance") > 0, F.col("_balance"))), F.lit(0)).cast("long").alias("extra"),
        F.coalesce(F.sum(F.when(F.col("_balance") < 0, -F.col("_balance"))), F.lit(0)).cast("long").alias("missing"),
    )


def tables_equal(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row, ``equal``: true when both tables hold the same rows as multisets."""
    diff = multiset_difference(left, right)
    return diff.select(((F.col("extra") == 0) & (F.col("missing") == 0)).alias("equal"))


def changed_columns(before: DataFrame, after: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Full outer join on ``key`` with a presence flag per side and ``changed``.

    ``changed`` lists the columns of ``cols`` whose values differ (null equals
    null), in the given order, joined by ','.
    """
    b = before.select(F.col(key), *[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_in_before"))
    a = after.select(F.col(key), *[F.col(c).alias(f"_a_{c}") for c in cols], F.lit(True).alias("_in_after"))
    joined = b.join(a, key, "full_outer")
    diffs = [F.when(~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}")), F.lit(c)) for c in cols]
    return joined.select(
        key,
        F.coalesce(F.col("_in_before"), F.lit(False)).alias("in_before"),
        F.coalesce(F.col("_in_after"), F.lit(False)).alias("in_after"),
        F.concat_ws(",", *diffs).alias("changed"),
    )


def change_set(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Inserts, updates and deletes that turn ``before`` into ``after``.

    One row per key whose rows differ: ``op`` is 'insert', 'delete' or
    'update'; ``changed`` lists the differing columns in table order ('' for
    inserts and deletes).
    """
    cols = [c for c in after.columns if c != key]
    cmp = changed_columns(before, after, key, cols)
    op = (
        F.when(~F.col("in_before"), F.lit("insert"))
        .when(~F.col("in_after"), F.lit("delete"))
        .otherwise(F.lit("update"))
    )
    return (
        cmp.withColumn("op", op)
        .where((F.col("op") != "update") | (F.col("changed") != ""))
        .select(
            key,
            "op",
            F.when(F.col("op") == "update", F.col("changed")).otherwise(F.lit("")).alias("changed"),
        )
    )
