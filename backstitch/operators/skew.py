"""Joins that stay balanced when one key holds a large share of the rows.

``join_dimension`` joins a large table to a table with at most one row per
key (a dimension or a key set):

* a dimension counted under ``broadcast_limit`` rows is broadcast, and the
  large side is not shuffled at all;
* otherwise, when the large side's column may be skewed, a sample of that
  column finds the hot keys (each holding at least ``hot_share`` of the
  sampled rows, so there are at most ``1 / hot_share`` of them). Rows with a
  hot key join a broadcast of the dimension rows for those keys only; all
  other rows take an ordinary shuffle join, in which no key is hot;
* otherwise it is an ordinary shuffle join.

Both halves see every row exactly once, so the answer is the same as a plain
join whatever the sample finds.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every executor (rows of a few columns).
BROADCAST_ROW_LIMIT = 1_000_000
# A key is hot when it holds at least this share of the sampled rows.
HOT_SHARE = 0.01
# Share of the large side sampled to find hot keys, and the smallest sample
# worth acting on (smaller inputs have no task worth splitting).
SAMPLE_FRACTION = 0.01
MIN_SAMPLE = 10_000

_COUNTS: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def remembered_count(df: DataFrame) -> int:
    """Rows of ``df``; remembered per DataFrame for its lifetime."""
    if df not in _COUNTS:
        _COUNTS[df] = df.count()
    return _COUNTS[df]


def hot_keys(df: DataFrame, col: str, hot_share: float = HOT_SHARE,
             fraction: float = SAMPLE_FRACTION, min_sample: int = MIN_SAMPLE) -> list:
    """Keys of ``df[col]`` holding at least ``hot_share`` of a sample; at most ``1 / hot_share`` keys."""
    sample = df.select(F.col(col).alias("_k")).where(F.col("_k").isNotNull()).sample(fraction=fraction, seed=7)
    total = sample.count()
    if total < min_sample:
        return []
    counts = sample.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    return [r["_k"] for r in counts.where(F.col("_n") >= hot_share * total).collect()]


def join_dimension(
    big: DataFrame,
    col: str,
    dim: DataFrame,
    dim_col: str,
    how: str,
    skewed: bool = False,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
    dim_rows: int | None = None,
    **sampling,
) -> DataFrame:
    """``big`` joined (``how``) to ``dim`` on ``big[col] == dim[dim_col]``; ``dim`` has one row per key.

    ``dim_rows`` passes a count the caller already has; ``sampling`` passes
    ``hot_share``, ``fraction`` or ``min_sample`` on to ``hot_keys``.
    """
    cond = big[col] == dim[dim_col]
    rows = dim_rows if dim_rows is not None else remembered_count(dim)
    if rows <= broadcast_limit:
        return big.join(F.broadcast(dim), cond, how)
    hot = hot_keys(big, col, **sampling) if skewed else []
    if not hot:
        return big.join(dim, cond, how)
    is_hot = F.coalesce(F.col(col).isin(hot), F.lit(False))
    hot_big = big.where(is_hot)
    cold_big = big.where(~is_hot)
    hot_dim = dim.where(F.col(dim_col).isin(hot))
    cold_dim = dim.where(~F.col(dim_col).isin(hot))
    hot_part = hot_big.join(F.broadcast(hot_dim), hot_big[col] == hot_dim[dim_col], how)
    cold_part = cold_big.join(cold_dim, cold_big[col] == cold_dim[dim_col], how)
    return hot_part.unionByName(cold_part)
