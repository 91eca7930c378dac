"""Key-list membership with SQL semantics, planned as equi-joins.

``x NOT IN (subquery)`` is true when the list is empty; otherwise it is false
when x is listed, unknown when x is null or the list holds a null, and true
else. Spark plans an uncorrelated ``NOT IN`` as a null-aware anti join that
always broadcasts the list, however large it is. These operators summarise the
list into two scalars (is it empty, does it hold a null) and otherwise use
plain equi-joins against the distinct non-null keys: broadcast when the key
set is counted under a fixed bound, a shuffle join above it, with hot keys
split off when the joined column can hold one (``operators.skew``).
"""

from __future__ import annotations

import weakref
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstitch.operators.skew import BROADCAST_ROW_LIMIT, join_dimension


@dataclass(frozen=True)
class KeyListSummary:
    """Whether a key list is empty and whether it holds a null."""

    empty: bool
    has_null: bool


def summarize_keys(keys: DataFrame, col: str) -> KeyListSummary:
    """One aggregation over the list; only two scalars reach the driver."""
    row = keys.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.col(col)).alias("filled"),
    ).first()
    return KeyListSummary(empty=row["n"] == 0, has_null=row["filled"] < row["n"])


def distinct_nonnull(keys: DataFrame, col: str, alias: str) -> DataFrame:
    """The distinct non-null values of ``keys[col]`` as one column ``alias``."""
    return keys.select(F.col(col).alias(alias)).where(F.col(alias).isNotNull()).distinct()


_COUNTS: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def _key_count(keys: DataFrame, key_col: str, ids: DataFrame) -> int:
    """Distinct keys; remembered per key DataFrame for its lifetime."""
    seen = _COUNTS.setdefault(keys, {})
    if key_col not in seen:
        seen[key_col] = ids.count()
    return seen[key_col]


def join_key_set(
    df: DataFrame,
    col: str,
    keys: DataFrame,
    key_col: str,
    how: str,
    skewed: bool = False,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
    **sampling,
) -> DataFrame:
    """Semi or anti join (``how``) of ``df[col]`` against the distinct non-null ``keys[key_col]``.

    The key set is counted first (only the count reaches the driver) and
    broadcast under ``broadcast_limit`` keys, so ``df`` is not shuffled.
    Above it, a column that may be skewed (a parent or buyer id, not a
    unique row id) has its hot keys split off and joined to a broadcast of
    just those keys (``operators.skew``).
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError("how must be 'left_semi' or 'left_anti'")
    ids = distinct_nonnull(keys, key_col, "_key")
    rows = _key_count(keys, key_col, ids)
    return join_dimension(df, col, ids, "_key", how, skewed=skewed, broadcast_limit=broadcast_limit,
                          dim_rows=rows, **sampling)


def filter_by_keys(
    df: DataFrame, col: str, keys, key_col: str | None = None, skewed: bool = False
) -> DataFrame:
    """Rows whose ``col`` is in the key list (``IN`` semantics: nulls never match).

    ``keys`` is a DataFrame, or a short Python list of literals, which becomes
    an ``IN`` filter that reaches the Parquet scan.
    """
    if isinstance(keys, (list, tuple, set, frozenset)):
        return df.where(F.col(col).isin([k for k in keys if k is not None]))
    return join_key_set(df, col, keys, key_col or col, "left_semi", skewed=skewed)


def exclude_keys(
    df: DataFrame, col: str, keys: DataFrame, key_col: str | None = None, skewed: bool = False
) -> DataFrame:
    """Rows whose ``col`` is not in the key list, null ``col`` included (anti join, not ``NOT IN``)."""
    return join_key_set(df, col, keys, key_col or col, "left_anti", skewed=skewed)


def not_in_flag(df: DataFrame, col: str, keys: DataFrame, key_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag`` = ``col NOT IN keys`` under three-valued logic (true, false or null)."""
    summary = summarize_keys(keys, key_col)
    if summary.empty:
        return df.withColumn(flag, F.lit(True))
    marker = f"_{flag}_listed"
    listed = distinct_nonnull(keys, key_col, f"{marker}_key").withColumn(marker, F.lit(True))
    rows = _key_count(keys, key_col, distinct_nonnull(keys, key_col, "_key"))
    joined = join_dimension(df, col, listed, f"{marker}_key", "left", skewed=True, dim_rows=rows)
    unknown = F.lit(None).cast("boolean")
    value = (
        F.when(F.col(marker).isNotNull(), F.lit(False))
        .when(F.col(col).isNull() | F.lit(summary.has_null), unknown)
        .otherwise(F.lit(True))
    )
    return joined.withColumn(flag, value).drop(marker, f"{marker}_key")


def not_in(df: DataFrame, col: str, keys: DataFrame, key_col: str | None = None) -> DataFrame:
    """Rows for which ``col NOT IN (keys)`` is true under SQL semantics."""
    key_col = key_col or col
    summary = summarize_keys(keys, key_col)
    if summary.empty:
        return df
    if summary.has_null:
        return df.where(F.lit(False))
    return exclude_keys(df.where(F.col(col).isNotNull()), col, keys, key_col)


def any_not_in(df: DataFrame, cols: Sequence[str], keys: DataFrame, key_col: str) -> DataFrame:
    """Rows where ``c1 NOT IN keys OR c2 NOT IN keys ...`` is true under SQL semantics.

    A null value makes its own test unknown, so it can only qualify through
    another column; a null in the list makes every test false or unknown.
    """
    summary = summarize_keys(keys, key_col)
    if summary.empty:
        return df
    if summary.has_null:
        return df.where(F.lit(False))
    out = df
    tests = []
    rows = _key_count(keys, key_col, distinct_nonnull(keys, key_col, "_key"))
    for i, c in enumerate(cols):
        marker = f"_listed_{i}"
        side = distinct_nonnull(keys, key_col, f"{marker}_key").withColumn(marker, F.lit(True))
        out = join_dimension(out, c, side, f"{marker}_key", "left", skewed=True, dim_rows=rows).drop(
            f"{marker}_key"
        )
        tests.append(F.col(c).isNotNull() & F.col(marker).isNull())
    qualifies = tests[0]
    for t in tests[1:]:
        qualifies = qualifies | t
    return out.where(qualifies).drop(*[f"_listed_{i}" for i in range(len(cols))])
