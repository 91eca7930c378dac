"""First and last row per key, in an explicit order.

Both are hash aggregations of ``min``/``max`` over a struct that starts with
the order column. Unlike a window partitioned by the key, the aggregation is
combined map-side, so a key holding a third of all rows is reduced to one row
per input partition before the shuffle and never lands whole in one task.
``dropDuplicates`` is not used: it keeps an arbitrary row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _pick(df: DataFrame, key, order: str, pick) -> DataFrame:
    keys = _as_list(key)
    rest = [c for c in df.columns if c not in keys and c != order]
    best = pick(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*")


def keep_first(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """The row with the lowest ``order`` for each key (the order must be unique per key).

    Columns come back as: key columns, the order column, then the rest in
    their original order.
    """
    return _pick(df, key, order, F.min)


def keep_last(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """The row with the highest ``order`` for each key."""
    return _pick(df, key, order, F.max)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct values of one column, in no defined order."""
    return df.select(key).distinct()
