"""Properties of the migration over small random shops, made up for the test."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from backstitch.operators.compare import tables_equal
from backstitch.plans import migration, rollback
from backstitch.sources.catalog import RunCatalog
from tests import golden

BUYER_IDS = st.sampled_from(["1", "2", "3", "4", "007", " 7", "", "x", None])
VALUES = st.sampled_from(["NULL", "", " ", "null", "Calle 1", "Rosario", None])
PHONES = st.sampled_from(["NULL", "", "111", None])


@st.composite
def shops(draw):
    feed = [
        (i + 1, draw(BUYER_IDS), draw(VALUES), draw(VALUES), draw(VALUES), draw(PHONES))
        for i in range(draw(st.integers(0, 12)))
    ]
    export = [
        (i + 1, draw(st.sampled_from(["1", "2", "3", "7", "007"])), draw(VALUES), draw(VALUES), draw(PHONES))
        for i in range(draw(st.integers(0, 6)))
    ]
    customers = [(c, f"n{c}", f"l{c}", draw(PHONES), draw(st.sampled_from([None, 10 * c])), 10 * c)
                 for c in (1, 2, 3, 4, 7)]
    owners = [(10 * c + k, c) for c in (1, 2, 3, 4) for k in range(draw(st.integers(0, 2)))]
    return feed, export, customers, owners


def frames(spark, shop, parts=None):
    feed, export, customers, owners = shop
    feed_df = spark.createDataFrame(
        feed, "source_ordinal long, buyer_id string, street string, city string, postcode string, buyer_phone string"
    )
    export_df = spark.createDataFrame(
        export, "export_row long, entity_id string, firstname string, lastname string, phone_number string"
    )
    customers_df = spark.createDataFrame(customers, golden.CUSTOMER_SCHEMA)
    addresses_df = spark.createDataFrame([golden.address_row(a, p) for a, p in owners], golden.ADDRESS_SCHEMA)
    if parts:
        feed_df, export_df = feed_df.repartition(parts), export_df.repartition(parts)
    return feed_df, export_df, customers_df, addresses_df


STAMP = dt.datetime(2025, 3, 11, 8, 0, 0)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(shop=shops())
def test_migration_properties(spark, shop):
    feed, export, customers, addresses = frames(spark, shop)
    m = migration.migrate_addresses(RunCatalog(spark), feed, export, customers, addresses, run_time=STAMP)
    rows = sorted((r["source_ordinal"], r["entity_id"]) for r in m.new_addresses.collect())
    start = max([a for a, _ in shop[3]], default=0) + 1
    assert [e for _, e in rows] == list(range(start, start + len(rows)))
    migrated = {r["parent_id"] for r in m.new_addresses.collect()}
    before = {r["entity_id"]: tuple(r) for r in customers.collect()}
    for r in m.next_customers.collect():
        if r["entity_id"] not in migrated:
            assert tuple(r) == before[r["entity_id"]]
    back = rollback.rollback_migration(m.run, m.next_customers, m.next_addresses, m.customers_snapshot,
                                       m.ledger, m.scope)
    assert tables_equal(back.customers, customers).first()["equal"]
    assert tables_equal(back.addresses, addresses).first()["equal"]

    again = migration.migrate_addresses(RunCatalog(spark), *frames(spark, shop, parts=3), run_time=STAMP)
    assert tables_equal(again.new_addresses, m.new_addresses).first()["equal"]
