"""Column-level steps of a migration: renames, constants, fallbacks and required fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename: keeps only the mapped columns, as ``{source: target}``, in mapping order."""
    return df.select(*[F.col(f"`{source}`").alias(target) for source, target in mapping.items()])


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add or overwrite columns with literal values (folded into the plan as constants)."""
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def fill_from_fallback(df: DataFrame, out: str, *cols: str) -> DataFrame:
    """``out`` = the first non-null of ``cols`` (apply null tokens first)."""
    return df.withColumn(out, F.coalesce(*[F.col(c) for c in cols]))


def missing_fields(cols: Sequence[str]) -> Column:
    """The names of the null columns among ``cols``, in order, joined by ','; '' when none is null."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])


def split_required(df: DataFrame, cols: Sequence[str], reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """(rows with every column of ``cols`` set, rows missing any, with ``reason`` listing them)."""
    flagged = df.withColumn(reason, missing_fields(cols))
    ok = flagged.where(F.col(reason) == "").drop(reason)
    rejected = flagged.where(F.col(reason) != "")
    return ok, rejected
