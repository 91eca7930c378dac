"""Dense, ordered id assignment without a single-partition window.

A global ``row_number()`` sorts every row in one task. Instead the rows are
range-partitioned on the order columns and sorted inside each partition; a
row's position inside its partition comes from ``monotonically_increasing_id``
(partition index in the upper bits, record number in the lower 33 bits), and a
running sum over the per-partition counts - one row per partition, so its size
is bounded by the partition count - gives each partition its offset.

The positions depend on how the rows were partitioned, so the ranked rows are
materialised once (written or checkpointed) before the counts are taken; every
consumer then sees the same ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backstitch.session import shuffle_partitions

Materialize = Callable[[DataFrame], DataFrame]


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def assign_dense_ids(
    df: DataFrame,
    order: str | Sequence[str],
    start: int,
    out: str = "entity_id",
    materialize: Materialize | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` in ascending ``order``.

    ``order`` must be unique per row. ``materialize`` persists the ranked rows
    (for example by writing them to a run table); it defaults to a reliable
    checkpoint in the session's checkpoint folder.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    parts = partitions or shuffle_partitions(df.sparkSession)
    ranked = (
        df.repartitionByRange(parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id()
            - F.shiftleft(F.col("_part").cast("long"), 33),
        )
    )
    saved = (materialize or _checkpoint)(ranked)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        saved.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .drop("_rows")
    )
    return (
        saved.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.lit(start).cast("long") + F.col("_offset") + F.col("_pos"))
        .drop("_part", "_pos", "_offset")
    )
