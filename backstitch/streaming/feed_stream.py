"""The address feed as a stream: running counts, first rows, unmatched buyers, quarantine, migration.

Rows arrive in ascending ``source_ordinal``, in micro-batches of any size.
Aggregations keep their state in Spark's state store (checkpointed with the
query) and emit the keys a batch touched, in update mode; a ``foreachBatch``
sink writes those updates per batch, so the latest update of each key is
the running answer. The migration handles the buyers whose first row lies in
the batch, and new ids continue after the last id an earlier batch used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from backstitch.functions.ids import DIGITS_PATTERN
from backstitch.plans.migration import COUNTRY_ID, choose_rows, new_address_rows, next_start_id
from backstitch.sources.export import latest_export
from backstitch.streaming.sinks import BATCH, latest_per_key, read_batches, write_batch

FEED_SCHEMA = (
    "source_ordinal long, buyer_id string, street string, city string, postcode string, "
    "buyer_phone string, order_ref string, order_date string"
)


def read_feed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed rows landing as Parquet files in ``folder``, as a streaming DataFrame."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(df: DataFrame, handler: Callable, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _upserts(path: str) -> Callable:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    return handle


def start_buyer_row_counts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of rows per buyer id text (null is its own group)."""
    counts = stream.groupBy("buyer_id").agg(F.count(F.lit(1)).alias("feed_rows"))
    return _start(counts, _upserts(out), checkpoint, "update", available_now)


def buyer_row_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, "buyer_id", "buyer_id string, feed_rows long")


def start_first_rows(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each buyer's first row; the state keeps the lowest ordinal seen per buyer across batches."""
    cols = ["street", "city", "postcode", "buyer_phone"]
    first = (
        stream.where(F.col("buyer_id").isNotNull())
        .groupBy("buyer_id")
        .agg(F.min(F.struct("source_ordinal", *cols)).alias("_first"))
        .select("buyer_id", "_first.*")
    )
    return _start(first, _upserts(out), checkpoint, "update", available_now)


def first_rows(spark: SparkSession, out: str) -> DataFrame:
    schema = "buyer_id string, source_ordinal long, street string, city string, postcode string, buyer_phone string"
    return latest_per_key(spark, out, "buyer_id", schema)


def start_unmatched_buyers(stream: DataFrame, export: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Buyer ids equal to no exported id, with rows and first ordinal.

    Rows are counted before the join, so a hot buyer meets the export as one row.
    """
    ids = export.select(F.col("entity_id").alias("_exported")).distinct()
    counts = stream.where(F.col("buyer_id").isNotNull()).groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("feed_rows"), F.min("source_ordinal").alias("first_ordinal")
    )
    unmatched = counts.join(ids, F.col("buyer_id") == F.col("_exported"), "left_anti")
    return _start(unmatched, _upserts(out), checkpoint, "update", available_now)


def unmatched_buyers(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, "buyer_id", "buyer_id string, feed_rows long, first_ordinal long")


def id_problem(buyer_id) -> "F.Column":
    """'null_id', 'bad_id' (anything but a run of digits) or null for a usable id."""
    return F.when(buyer_id.isNull(), F.lit("null_id")).when(~buyer_id.rlike(DIGITS_PATTERN), F.lit("bad_id"))


def start_quarantine(stream: DataFrame, quarantine: str, passed: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Divert rows with unusable buyer ids to ``quarantine``; pass the rest on unchanged to ``passed``."""
    flagged = stream.withColumn("reason", id_problem(F.col("buyer_id")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.where(F.col("reason").isNotNull()).select("source_ordinal", "buyer_id", "reason"),
                    quarantine, batch_id)
        write_batch(batch.where(F.col("reason").isNull()).drop("reason"), passed, batch_id)
        batch.unpersist()

    return _start(flagged, handle, checkpoint, "append", available_now)


def quarantined(spark: SparkSession, quarantine: str) -> DataFrame:
    rows = read_batches(spark, quarantine, "source_ordinal long, buyer_id string, reason string")
    return rows.drop("batch")


def buyers_by_batch(stream: DataFrame) -> DataFrame:
    """For each buyer of a micro-batch: its first row ever, and its lowest and highest ordinal in the batch.

    The aggregates are combined before the shuffle, so a buyer costs one row a
    task however many it has. All rows of a micro-batch carry one time, later
    than that of the batches before, so the latest time marks the batch's rows.
    """
    cols = ["street", "city", "postcode", "buyer_phone"]
    arrived = stream.where(F.col("buyer_id").isNotNull()).withColumn("arrived", F.current_timestamp())
    return arrived.groupBy("buyer_id").agg(
        F.min(F.struct("source_ordinal", *cols)).alias("_first"),
        F.max(F.struct("arrived", (-F.col("source_ordinal")).alias("back"))).alias("_latest"),
        F.max("source_ordinal").alias("batch_last"),
    ).select("buyer_id", "_first.*", (-F.col("_latest.back")).alias("batch_first"), "batch_last")


PROGRESS_SCHEMA = "first_id long, next_id long, last_ordinal long"
ADDRESS_SCHEMA = (
    "entity_id long, parent_id long, street string, city string, postcode string, country_id string, "
    "firstname string, lastname string, telephone string, source_ordinal long, buyer_id string, phone_source string"
)


class StreamingMigration:
    """The address migration run per micro-batch, appending addresses, ledger and default updates.

    Rows arrive in file order, so a buyer is new when its first row ever comes
    after every row of earlier batches; a buyer rejected on its first row is
    never migrated from a later one, and each batch only handles its own new
    buyers. A batch with a row from before those is refused. ``out`` holds the
    run's tables: ``chosen``, ``addresses``, ``ledger``, ``rejected``,
    ``defaults`` (customer id and its new default address) and ``progress``
    (the run's first id, the next free id and the last ordinal handled, so ids
    continue densely after a restart). A replayed batch rewrites only its own
    partitions.
    """

    def __init__(self, export: DataFrame, addresses: DataFrame, out: str, country_id: str = COUNTRY_ID):
        self.export = latest_export(export)
        self.base_start = next_start_id(addresses)
        self.out = out.rstrip("/")
        self.country_id = country_id

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def progress(self, spark: SparkSession, batch_id: int | None = None) -> tuple[int, int, int | None]:
        """The run's first address id, the next free one, and the highest ordinal so far.

        All come from the run's own table once a batch is done, so a restarted
        job goes on as the first one began, whatever the live table holds by
        then. The batch before ``batch_id`` has them all; without it, or to
        ask for the whole run, every batch is read.
        """
        done = None
        if batch_id:
            done = read_batches(spark, f"{self.path('progress')}/{BATCH}={batch_id - 1}", PROGRESS_SCHEMA)
        if done is None:
            done = read_batches(spark, self.path("progress"), PROGRESS_SCHEMA, before=batch_id)
        top = None if done is None else done.agg(F.min("first_id"), F.max("next_id"), F.max("last_ordinal")).first()
        return (self.base_start, self.base_start, None) if top is None or top[0] is None else tuple(top)

    def handle(self, buyers: DataFrame, batch_id: int) -> None:
        """Migrate the new ones among the ``buyers_by_batch`` of one micro-batch."""
        spark = buyers.sparkSession
        first_id, start, last_ordinal = self.progress(spark, batch_id)
        buyers = buyers.checkpoint(eager=True)
        seen = buyers.agg(F.min("batch_first"), F.max("batch_last")).first()
        if last_ordinal is not None and seen[0] is not None and seen[0] <= last_ordinal:
            raise ValueError(f"feed row {seen[0]} arrived after row {last_ordinal}; rows must arrive in file order")
        new = buyers if last_ordinal is None else buyers.where(F.col("source_ordinal") > last_ordinal)
        new = new.drop("batch_first", "batch_last")
        chosen = choose_rows(new.withColumn("order_ref", F.lit(None).cast("string")), self.export)
        chosen = chosen.checkpoint(eager=True)
        new_rows = new_address_rows(chosen, start, self.country_id,
                                    materialize=lambda df: df.checkpoint(eager=True)).checkpoint(eager=True)
        write_batch(chosen.select("buyer_id", "source_ordinal", "reason"), self.path("chosen"), batch_id)
        write_batch(new_rows, self.path("addresses"), batch_id)
        write_batch(new_rows.select("entity_id"), self.path("ledger"), batch_id)
        write_batch(chosen.where(F.col("reason") != "").select("source_ordinal", "buyer_id", "reason"),
                    self.path("rejected"), batch_id)
        write_batch(new_rows.groupBy("parent_id").agg(F.max("entity_id").alias("new_default")),
                    self.path("defaults"), batch_id)
        ordinals = [n for n in (last_ordinal, seen[1]) if n is not None]
        state = (first_id, start + new_rows.count(), max(ordinals) if ordinals else None)
        write_batch(spark.createDataFrame([state], PROGRESS_SCHEMA), self.path("progress"), batch_id)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return _start(buyers_by_batch(stream), self.handle, checkpoint, "update", available_now)

    def addresses(self, spark: SparkSession) -> DataFrame:
        """Every address created so far; an empty table if there is none."""
        rows = read_batches(spark, self.path("addresses"), ADDRESS_SCHEMA)
        return spark.createDataFrame([], ADDRESS_SCHEMA) if rows is None else rows.drop("batch")

    def ledger(self, spark: SparkSession) -> DataFrame:
        """``id`` from 1 in ascending address id, ``address_entity_id``."""
        first_id = self.progress(spark)[0]
        return self.addresses(spark).select((F.col("entity_id") - first_id + 1).alias("id"),
                                            F.col("entity_id").alias("address_entity_id"))

    def customers(self, customers: DataFrame) -> DataFrame:
        """The customer table with every batch's default updates applied."""
        updates = latest_per_key(customers.sparkSession, self.path("defaults"), "parent_id")
        if updates is None:
            return customers
        j = customers.join(updates, customers["entity_id"] == updates["parent_id"], "left")
        hit = F.col("parent_id").isNotNull()
        return j.select(*[
            F.when(hit, F.col("new_default")).otherwise(F.col(c)).alias(c)
            if c in ("default_billing", "default_shipping") else F.col(c)
            for c in customers.columns
        ])
