"""Where two versions of a table differ, found from digests of id ranges.

Each range of ids has a row count and a digest that does not depend on the rows'
order. Digests are computed where the rows are read, and only they are compared,
so rows of ranges that agree are never exchanged between machines. Digests add up:
``coarser`` merges them into wider ranges, to compare large tables from saved
digests step by step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backstitch.functions.text import row_text
from backstitch.operators.membership import filter_by_keys

# Ids in a range: small enough that few unchanged rows share a range with a changed one.
RANGE_IDS = 64


def range_of(key: str, width: int = RANGE_IDS) -> Column:
    return F.floor(F.col(key) / width)


def range_digests(df: DataFrame, key: str, width: int = RANGE_IDS) -> DataFrame:
    """Per range of ``width`` ids: id_range, rows and digest."""
    row = F.xxhash64(row_text(df)).cast("decimal(38,0)")
    return df.groupBy(range_of(key, width).alias("id_range")).agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("digest"))


def coarser(digests: DataFrame, factor: int) -> DataFrame:
    """The digests of ranges ``factor`` times as wide."""
    return digests.groupBy(range_of("id_range", factor).alias("id_range")).agg(
        F.sum("rows").alias("rows"), F.sum("digest").alias("digest"))


def differing_ranges(before: DataFrame, after: DataFrame) -> DataFrame:
    """The id ranges whose digests differ, or that only one side has."""
    b = before.select("id_range", F.struct("rows", "digest").alias("_before"))
    a = after.select("id_range", F.struct("rows", "digest").alias("_after"))
    return b.join(a, "id_range", "full_outer").where(~F.col("_before").eqNullSafe(F.col("_after"))).select("id_range")


def narrowed(before: DataFrame, after: DataFrame, steps: int, factor: int = RANGE_IDS) -> DataFrame:
    """``differing_ranges`` of saved digests, from ranges ``factor ** steps`` times as wide down to their own.

    Each step looks only into the ranges that differed in the one above, so two
    large tables with one change compare a few rows per step.
    """
    found = None
    for step in range(steps, -1, -1):
        sides = []
        for digests in (before, after):
            if found is not None:
                parent = digests.withColumn("_parent", range_of("id_range", factor ** (step + 1)))
                digests = filter_by_keys(parent, "_parent", found, "id_range").drop("_parent")
            sides.append(coarser(digests, factor**step) if step else digests)
        found = differing_ranges(*sides)
    return found


def changed_rows(before: DataFrame, after: DataFrame, key: str, width: int = RANGE_IDS) -> DataFrame:
    """What turns ``before`` into ``after``: key, op and the other columns.

    ``op`` is 'put' for a new or changed row, with all its values, and 'gone' for
    a key that ``after`` lacks, with nulls. Null equals null. Keys must be unique
    and not null.
    """
    before = before.select(*after.columns)
    ranges = differing_ranges(range_digests(before, key, width), range_digests(after, key, width)).checkpoint()
    old, new = (filter_by_keys(df.withColumn("_range", range_of(key, width)), "_range", ranges, "id_range").drop("_range")
                for df in (before, after))
    old = old.select(key, F.struct(*after.columns).alias("_old"))
    new = new.select(key, F.struct(*after.columns).alias("_new"))
    changed = old.join(new, key, "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
    return changed.select(key, F.when(F.col("_new").isNull(), F.lit("gone")).otherwise(F.lit("put")).alias("op"),
                          *[F.col("_new")[c].alias(c) for c in after.columns if c != key])
