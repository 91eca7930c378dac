"""The whole update from feed files, against a plain Python pass over the same rows."""

from __future__ import annotations

import pytest

from backstitch.plans import jobs
from backstitch.plans.feed_update import update_from_feed_files
from backstitch.sources.catalog import RunCatalog, new_run_name


def clean(value):
    return None if value in ("NULL", "") else value


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_update_matches_a_plain_pass(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    refused = {r["file_name"] for r in jobs.feed_header_check(spark, folder).collect() if not r["has_required"]}
    rows = sorted(jobs.read_address_feed(spark, folder).collect(), key=lambda r: (r["file_name"], r["source_ordinal"]))
    customers = {str(r["entity_id"]): r for r in spark.read.parquet(f"{folder}/customer_entity.parquet").collect()}
    top = spark.read.parquet(f"{folder}/customer_address_entity.parquet").agg({"entity_id": "max"}).first()[0]
    want, seen = [], set()
    for row in rows:
        customer = customers.get(row["buyer_id"])
        if row["file_name"] in refused or customer is None or row["buyer_id"] in seen:
            continue
        seen.add(row["buyer_id"])
        first, last = clean(customer["firstname"]), clean(customer["lastname"])
        phone = clean(customer["phone_number"])
        phone = clean(row["buyer_phone"]) if phone is None else phone
        if None in (first, last, phone):
            continue
        top += 1
        want.append((customer["entity_id"], customer["default_billing"], customer["default_shipping"], top, clean(row["street"]),
                     clean(row["city"]), clean(row["postcode"]), "AR", first, last, phone, row["file_name"], row["source_ordinal"]))
    assert want
    assert sorted(map(tuple, jobs.update_from_feed_files(spark, folder).collect())) == sorted(want)


def test_other_rows_stay_and_refused_files_are_listed(spark):
    header = "Buyer ID;Street Number;City;Postal Code;Buyer Phone Number"
    files = {"a": ["Buyer ID;City", "1;Lost"], "b": [header, "1;First 1;C;9;", "2;No phone;C;9;"], "c": [header, "1;Second 2;C;9;5"]}
    lines = spark.createDataFrame([(name, i, line) for name, rows in files.items() for i, line in enumerate(rows, 1)],
                                  "file_name string, line_no long, line string")
    customers = spark.createDataFrame([(1, 10, None, "A", "B", "77"), (2, 11, 11, "C", "D", None), (3, 12, 12, "E", "F", "1")],
                                      "entity_id long, default_billing long, default_shipping long, firstname string, "
                                      "lastname string, phone_number string")
    columns = ["parent_id long", *(f"{c} string" for c in "street city postcode country_id firstname lastname telephone".split())]
    addresses = spark.createDataFrame([(i, i - 9, *"scpzabt") for i in (10, 11, 12)], f"entity_id long, {', '.join(columns)}")
    run, shop = RunCatalog(spark), new_run_name("shop")
    got = update_from_feed_files(run, lines, customers, addresses, shop).collect()
    assert [tuple(r) for r in got] == [(1, 10, None, 13, "First 1", "C", "9", "AR", "A", "B", "77", "b", 1)]
    assert [r["file_name"] for r in run.table("refused_files").collect()] == ["a"]
    assert [r["buyer_id"] for r in run.table("rejected_rows").collect()] == ["2"]
    published = {tuple(r) for r in spark.table(f"{shop}.customer_entity").collect()}
    assert published == {(1, 13, 13, "A", "B", "77"), *(tuple(r) for r in customers.where("entity_id > 1").collect())}
    assert spark.table(f"{shop}.customer_address_entity").where("entity_id < 13").exceptAll(addresses).count() == 0
