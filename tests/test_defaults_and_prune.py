"""Default, prune and rollback jobs against a plain Python reading of their rules."""

from __future__ import annotations

from collections import Counter

import pytest

from backstitch.plans import audits, jobs
from backstitch.sources.catalog import RunCatalog
from backstitch.tables import ShopTables
from tests import golden


def not_in(value, listed) -> bool:
    """SQL's NOT IN, with unknown read as false."""
    if not listed:
        return True
    return value is not None and None not in listed and value not in listed


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def shop(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    t = ShopTables(spark, folder)
    scope = {r[0] for r in t.scope.collect()}
    customers = t.customers.select("entity_id", "default_billing", "default_shipping").collect()
    addresses = [tuple(r) for r in t.addresses.select("entity_id", "parent_id").collect()]
    return folder, t, scope, customers, addresses


def test_incorrect_defaults(spark, shop):
    folder, t, scope, customers, _ = shop
    ledger = {r[0] for r in t.ledger.select("address_entity_id").collect()}
    wrong = [tuple(c) for c in customers if c[0] in scope and (not_in(c[1], ledger) or not_in(c[2], ledger))]
    assert Counter(map(tuple, jobs.incorrect_defaults(spark, folder).collect())) == Counter(wrong)


def test_prune(spark, shop):
    folder, _, scope, customers, addresses = shop
    protected = {c[1] for c in customers if c[0] in scope}
    kept = [a for a in addresses if not (a[1] in scope and not_in(a[0], protected))]
    pruned = jobs.prune_addresses(spark, folder)
    assert Counter(map(tuple, pruned.select("entity_id", "parent_id").collect())) == Counter(kept)
    held = Counter(parent for _, parent in kept if parent in scope)
    single = str(all(n == 1 for n in held.values()))
    assert tuple(jobs.prune_checks(spark, folder).first()) == ("True", len(addresses) - len(kept), single)


def test_counts_per_customer(spark, shop):
    folder, t, scope, _, addresses = shop
    held = Counter(parent for _, parent in addresses if parent in scope)
    assert jobs.all_have_one_address(spark, folder).first()[0] == str(all(n == 1 for n in held.values()))
    before = {r[0] for r in t.addresses_backup.select("parent_id").collect()}
    assert jobs.addresses_restored(spark, folder).first()[0] == str(all(parent in before for parent in held))


def test_shipping_at_risk_lists_only_unprotected_shipping_defaults(spark):
    _, _, customers, addresses = golden.tables(spark)
    scope = spark.createDataFrame([(1,), (2,)], "entity_id long")
    at_risk = audits.prune_shipping_at_risk(addresses, customers, scope)
    assert [tuple(r) for r in at_risk.collect()] == [(2, 21)]


def test_rollback_publishes_both_tables(spark, data_root):
    folder = f"{data_root}/odd"
    customers = jobs.rollback_migration_customers(spark, folder)
    published = spark.table(f"{jobs.PUBLISHED_DB}.customer_entity").select(*customers.columns)
    assert Counter(map(tuple, published.collect())) == Counter(map(tuple, customers.collect()))
    ledger = {r[0] for r in ShopTables(spark, folder).ledger.select("address_entity_id").collect()}
    left = {r[0] for r in spark.table(f"{jobs.PUBLISHED_DB}.customer_address_entity").select("entity_id").collect()}
    assert left and not left & ledger


def test_a_run_can_be_reopened_and_dropped(spark):
    run = RunCatalog(spark)
    run.save("migration_scope", spark.range(3))
    again = RunCatalog.reopen(spark.newSession(), run.name)
    assert again.table("migration_scope").count() == 3
    assert again.drop(["migration_scope", "other"]) == ["migration_scope"]
    assert not run.exists("migration_scope")
