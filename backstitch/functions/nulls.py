"""Null tokens of the feed and the customer export."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts that stand for a missing value in the feed and the export. Matching is
# exact: 'null', a single space and padded variants are data.
NULL_TOKENS = ("NULL", "")


def null_if_token(value: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """``value``, or null when it is exactly one of ``tokens``. Nothing is trimmed."""
    return F.when(~value.isin(*tokens), value)


def normalize_nulls(
    df: DataFrame, cols: Iterable[str], tokens: Iterable[str] = NULL_TOKENS
) -> DataFrame:
    """Turn the null tokens of ``cols`` into SQL nulls, keeping every other column."""
    tokens = tuple(tokens)
    return df.withColumns({c: null_if_token(F.col(c), tokens) for c in cols})
