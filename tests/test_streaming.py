"""Streaming jobs give the batch answer whatever the micro-batch boundaries, across restarts."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from backstitch.plans import jobs
from backstitch.session import shared_dir
from backstitch.streaming import feed_stream
from tests.conftest import as_multiset


def land_in_waves(spark, feed, waves):
    base = f"{shared_dir(spark)}/stream_tests/{uuid.uuid4().hex}"
    bounds = feed.agg(F.min("source_ordinal"), F.max("source_ordinal")).first()
    lo, hi = int(bounds[0]), int(bounds[1])
    step = (hi - lo + waves) // waves
    for i in range(waves):
        yield base, feed.where(F.col("source_ordinal").between(lo + i * step, lo + (i + 1) * step - 1))


@pytest.mark.parametrize("waves", [1, 3])
def test_stream_jobs_equal_batch_jobs(spark, data_root, waves):
    folder = f"{data_root}/sf0.001"
    feed = spark.read.parquet(f"{folder}/address_feed.parquet")
    export = spark.read.parquet(f"{folder}/customer_export.parquet")
    addresses = spark.read.parquet(f"{folder}/customer_address_entity.parquet")
    migration = None
    for base, wave in land_in_waves(spark, feed, waves):
        wave.repartition(6).write.mode("append").parquet(f"{base}/landing")
        stream = feed_stream.read_feed_stream(spark, f"{base}/landing")
        feed_stream.start_first_rows(stream, f"{base}/first", f"{base}/ck_first").awaitTermination()
        feed_stream.start_buyer_row_counts(stream, f"{base}/counts", f"{base}/ck_counts").awaitTermination()
        migration = feed_stream.StreamingMigration(export, addresses, f"{base}/migration")
        migration.start(stream, f"{base}/ck_migration").awaitTermination()
    assert as_multiset(feed_stream.first_rows(spark, f"{base}/first").collect()) == as_multiset(
        jobs.first_feed_row_per_buyer(spark, folder).collect()
    )
    counts = feed.groupBy("buyer_id").count()
    assert as_multiset(feed_stream.buyer_row_counts(spark, f"{base}/counts").collect()) == as_multiset(counts.collect())
    batch = jobs.migrate_new_addresses(spark, folder)
    streamed = migration.addresses(spark).select(*batch.columns)
    assert as_multiset(streamed.collect()) == as_multiset(batch.collect())


def test_quarantine_and_unmatched_streams(spark, data_root):
    folder = f"{data_root}/odd"
    feed = spark.read.parquet(f"{folder}/address_feed.parquet")
    export = spark.read.parquet(f"{folder}/customer_export.parquet")
    for base, wave in land_in_waves(spark, feed, 2):
        wave.repartition(6).write.mode("append").parquet(f"{base}/landing")
        stream = feed_stream.read_feed_stream(spark, f"{base}/landing")
        feed_stream.start_quarantine(stream, f"{base}/q", f"{base}/passed", f"{base}/ck_q").awaitTermination()
        feed_stream.start_unmatched_buyers(stream, export, f"{base}/u", f"{base}/ck_u").awaitTermination()
    rows = feed.collect()
    digits = {str(i) for i in range(10)}

    def problem(b):
        if b is None:
            return "null_id"
        return None if b and set(b) <= digits else "bad_id"

    want_q = [(r["source_ordinal"], r["buyer_id"], problem(r["buyer_id"])) for r in rows if problem(r["buyer_id"])]
    assert as_multiset(feed_stream.quarantined(spark, f"{base}/q").collect()) == as_multiset(want_q)
    passed = spark.read.parquet(f"{base}/passed").drop("batch")
    assert passed.count() + len(want_q) == len(rows)

    exported = {r["entity_id"] for r in export.collect()}
    stats = {}
    for r in rows:
        b = r["buyer_id"]
        if b is not None and b not in exported:
            n, first = stats.get(b, (0, r["source_ordinal"]))
            stats[b] = (n + 1, min(first, r["source_ordinal"]))
    want_u = [(b, n, first) for b, (n, first) in stats.items()]
    assert as_multiset(feed_stream.unmatched_buyers(spark, f"{base}/u").collect()) == as_multiset(want_u)


def test_migration_without_matches_is_empty_and_late_rows_are_refused(spark, data_root):
    folder = f"{data_root}/sf0.001"
    feed = spark.read.parquet(f"{folder}/address_feed.parquet")
    export = spark.read.parquet(f"{folder}/customer_export.parquet")
    addresses = spark.read.parquet(f"{folder}/customer_address_entity.parquet")
    (base, early), (_, late) = land_in_waves(spark, feed, 2)
    late.write.parquet(f"{base}/landing")
    stream = feed_stream.read_feed_stream(spark, f"{base}/landing")
    nobody = feed_stream.StreamingMigration(export.limit(0), addresses, f"{base}/none")
    assert nobody.addresses(spark).count() == 0
    nobody.start(stream, f"{base}/ck_none").awaitTermination()
    assert nobody.addresses(spark).count() == 0 and nobody.ledger(spark).count() == 0
    job = feed_stream.StreamingMigration(export, addresses, f"{base}/late")
    job.start(stream, f"{base}/ck_late").awaitTermination()
    made = job.addresses(spark).count()
    # One early row among a buyer's later ones is enough to refuse the batch.
    top = late.agg(F.max("source_ordinal")).first()[0]
    mixed = early.limit(1).union(early.limit(1).withColumn("source_ordinal", F.lit(top + 1)))
    mixed.withColumn("buyer_id", F.lit("late buyer")).write.mode("append").parquet(f"{base}/landing")
    with pytest.raises(StreamingQueryException, match="file order"):
        job.start(stream, f"{base}/ck_late").awaitTermination()
    assert job.addresses(spark).count() == made > 0
