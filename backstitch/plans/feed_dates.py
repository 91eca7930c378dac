"""Late feed rows: dated days before the rows around them in the file.

The first feed row of a buyer wins, so a late row can pass on an outdated
address. Rows are compared with their neighbours in file order over the whole
feed: dated rows are numbered densely, cut into ranges of equal length, and each
range borrows the neighbours of its first and last rows from the ranges next to
it, so no task sees more than one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backstitch.operators.ids import assign_dense_ids

# Dated rows looked at on either side, and the days by which more than half of them must be later.
NEIGHBOURS = 10
LATE_DAYS = 2
RANGE_ROWS = 100_000


def order_day(text: Column) -> Column:
    """The date written as 'YYYY-MM-DD' or 'DD/MM/YYYY', else null."""
    turned = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    return F.when(turned.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), turned.try_cast("date"))


def with_neighbours(df: DataFrame, order: str, value: str, out: str, each_side: int = NEIGHBOURS,
                    range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add ``out``: the values of up to ``each_side`` rows before and after each row in ``order``, which must be unique."""
    placed = assign_dense_ids(df, order, 0, "_at")
    own = F.floor(F.col("_at") / range_rows)
    first, last = (F.floor((F.col("_at") + d) / range_rows) for d in (-each_side, each_side))
    lent = placed.withColumn("_range", F.explode(F.sequence(F.greatest(first, F.lit(0)), last)))
    rows = Window.partitionBy("_range").orderBy("_at")
    around = F.concat(F.collect_list(value).over(rows.rowsBetween(-each_side, -1)),
                      F.collect_list(value).over(rows.rowsBetween(1, each_side)))
    return lent.withColumn(out, around).where(F.col("_range") == own).drop("_at", "_range")


def late_rows(feed: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """One row per late feed row: source_ordinal, buyer_id, order_date, wins, newer_rows.

    ``wins`` tells whether it is its buyer's first row in the file, and
    ``newer_rows`` how many of the buyer's rows have a later date. Buyers are
    summed up by day before they are joined, so a buyer with a large share of the
    feed is a few rows.
    """
    rows = feed.select("source_ordinal", "buyer_id", order_day(F.col("order_date")).alias("order_date"))
    near = with_neighbours(rows.where(F.col("order_date").isNotNull()), "source_ordinal", "order_date", "_near",
                           range_rows=range_rows)
    later = F.size(F.filter("_near", lambda day: day >= F.date_add("order_date", LATE_DAYS)))
    late = near.where(later * 2 > F.size("_near")).drop("_near")
    of_buyer = Window.partitionBy("buyer_id")
    newer = of_buyer.orderBy(F.desc_nulls_last("order_date")).rowsBetween(Window.unboundedPreceding, -1)
    days = (
        rows.where(F.col("buyer_id").isNotNull()).groupBy("buyer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("source_ordinal").alias("_first"))
        .select("buyer_id", "order_date", F.min("_first").over(of_buyer).alias("_first"),
                F.coalesce(F.sum("_rows").over(newer), F.lit(0)).alias("newer_rows"))
    )
    return late.join(days, ["buyer_id", "order_date"], "left").select(
        "source_ordinal", "buyer_id", "order_date",
        F.coalesce(F.col("source_ordinal") == F.col("_first"), F.lit(False)).alias("wins"),
        F.coalesce("newer_rows", F.lit(0)).alias("newer_rows"))
