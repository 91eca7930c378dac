"""Delivering to the address table in use: repeated and interrupted deliveries leave every row once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from backstitch.plans import delivery
from backstitch.sources.catalog import RunCatalog, write_table
from backstitch.tables import ADDRESSES, ADDRESS_COLUMNS
from tests import golden
from tests.conftest import as_multiset


def test_repeated_and_interrupted_deliveries(spark):
    feed, export, _, addresses = golden.tables(spark)
    shop, run = RunCatalog(spark), RunCatalog(spark)
    shop.save(ADDRESSES, addresses)
    target = shop.qualified(ADDRESSES)
    rows = delivery.prepare_delivery(run, feed, export, target, dt.datetime(2025, 4, 1))
    assert sorted(r["entity_id"] for r in rows.collect()) == [42, 43, 44]
    # As when a delivery stops after some of its files are in place.
    write_table(rows.where(F.col("entity_id") == 43), target, mode="append")
    assert delivery.deliver(run, target) == 2
    assert delivery.deliver(RunCatalog.reopen(spark.newSession(), run.name), target) == 0
    assert delivery.deliver(RunCatalog.reopen(spark, run.name), target) == 0
    after = spark.table(target)
    assert tuple(after.columns) == ADDRESS_COLUMNS
    assert as_multiset(after.collect()) == as_multiset(addresses.collect() + rows.collect())
    assert [run.table(f"delivery_{i}").count() for i in (1, 2, 3)] == [2, 0, 0]
