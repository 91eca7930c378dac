"""Batched migration against a file-by-file simulation in plain Python."""

from __future__ import annotations

import pytest

from backstitch.plans import jobs, runbook
from backstitch.sources.catalog import RunCatalog

NULLS = ("NULL", "")


def clean(v):
    return None if v in NULLS else v


def simulate(feed_rows, export_rows, start):
    latest = {}
    for r in sorted(export_rows, key=lambda r: r["export_row"]):
        latest[r["entity_id"]] = r
    migrated, out, next_id = set(), [], start
    by_file = {}
    for r in feed_rows:
        by_file.setdefault(r["file_name"], []).append(r)
    for name in sorted(by_file):
        seen, earlier = set(), set(migrated)
        for r in sorted(by_file[name], key=lambda r: r["source_ordinal"]):
            b = r["buyer_id"]
            if b is None or b in seen or b not in latest:
                continue
            seen.add(b)
            ex = latest[b]
            parent = int(b)
            phone = clean(ex["phone_number"]) or clean(r["buyer_phone"])
            if parent in earlier or clean(ex["firstname"]) is None or clean(ex["lastname"]) is None or phone is None:
                continue
            migrated.add(parent)
            out.append((name, next_id, parent, r["source_ordinal"]))
            next_id += 1
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_batches_match_sequential_simulation(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    feed_rows = jobs.read_address_feed(spark, folder).collect()
    export_rows = spark.read.parquet(f"{folder}/customer_export.parquet").collect()
    start = spark.read.parquet(f"{folder}/customer_address_entity.parquet").agg({"entity_id": "max"}).first()[0] + 1
    got = sorted(tuple(r) for r in jobs.migrate_in_batches(spark, folder).collect())
    assert got == sorted(simulate(feed_rows, export_rows, start))


def test_two_spellings_in_one_file_and_a_stopped_run(spark):
    feed = spark.createDataFrame(
        [("a", "7", 1, "s", "c", "p", "1"), ("a", "07", 2, "t", "c", "p", "1"), ("b", "007", 1, "u", "c", "p", "1"),
         ("b", "8", 2, "v", "c", "p", "1")],
        "file_name string, buyer_id string, source_ordinal long, street string, city string, postcode string, buyer_phone string")
    export = spark.createDataFrame([(i, b, "A", "B", "") for i, b in enumerate(("7", "07", "007", "8"))],
                                   "export_row long, entity_id string, firstname string, lastname string, phone_number string")
    addresses = spark.createDataFrame([(41,)], "entity_id long")
    run = RunCatalog(spark)
    want = [("a", 42, 7, 1), ("a", 43, 7, 2), ("b", 44, 8, 2)]
    for dropped in ([], ["batch_ledger"], []):
        run.drop(dropped)
        got = runbook.migrate_in_batches(run, feed, export, addresses)
        assert sorted(tuple(r)[:4] for r in got.collect()) == want
        assert sorted(tuple(r) for r in run.table("batch_ledger").select("id", "address_entity_id").collect()) == [(1, 42), (2, 43), (3, 44)]
