"""Undoing a saved run in later sessions."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from backstitch.plans import migration, rollback
from backstitch.sources.catalog import RunCatalog
from backstitch.tables import ADDRESSES, CUSTOMERS
from tests import golden
from tests.conftest import as_multiset


def test_undo_by_name_then_again_then_sign_off(spark):
    feed, export, customers, addresses = golden.tables(spark)
    run = RunCatalog(spark)
    shop = f"{run.name}_shop"
    migration.migrate_addresses(run, feed, export, customers, addresses, publish_to=shop)
    live = {t: f"{shop}.{t}" for t in (CUSTOMERS, ADDRESSES)}

    with pytest.raises(AnalysisException):
        rollback.undo_saved_run(spark.newSession(), "no_such_run", shop)
    assert spark.table(live[ADDRESSES]).count() == addresses.count() + 3

    undone = rollback.undo_saved_run(spark.newSession(), run.name, shop)
    assert as_multiset(undone.changes.collect()) == as_multiset([
        (CUSTOMERS, 1, "update", 10, 10), (CUSTOMERS, 2, "update", 20, 21), (CUSTOMERS, 3, "update", None, None),
        *[(ADDRESSES, i, "delete", None, None) for i in (42, 43, 44)]])
    assert tuple(undone.checks.first()) == ("True", "True")
    assert as_multiset(spark.table(live[CUSTOMERS]).collect()) == as_multiset(customers.collect())
    assert as_multiset(spark.table(live[ADDRESSES]).collect()) == as_multiset(addresses.collect())

    assert rollback.undo_saved_run(spark.newSession(), run.name, shop).changes.count() == 0
    assert len(rollback.sign_off(spark.newSession(), run.name)) == 4
    assert run.exists("new_addresses") and not run.exists("migration_scope")
    assert spark.table(live[CUSTOMERS]).count() == customers.count()


def test_lost_edits(spark):
    schema = "entity_id long, default_billing long, default_shipping long"
    before = [(1, 10, 10), (2, 20, 20), (3, None, 30), (4, 40, 40), (5, 50, 50), (6, 60, 60)]
    # 100 and 101 are the batch's addresses.
    now = [(1, 100, 100), (2, 100, 21), (3, 31, None), (4, 40, None), (5, 51, 51), (7, 70, 70)]
    got = rollback.lost_edits(
        spark.createDataFrame(now, schema), spark.createDataFrame(before, schema),
        spark.createDataFrame([(1, 100), (2, 101)], "id long, address_entity_id long"),
        spark.createDataFrame([(i,) for i in (1, 2, 2, 3, 4, 6, 7)], "entity_id long"))
    assert {tuple(r) for r in got.collect()} == {
        (2, "default_shipping"), (3, "default_billing,default_shipping"), (4, "default_shipping")}


def test_customer_with_one_accepted_spelling_is_in_scope_and_restored(spark):
    feed, export, customers, addresses = golden.tables(spark)
    # Customer 3 is exported twice; the row of '3' has no last name, so only '03' can be migrated.
    export = export.where("entity_id <> '3'").unionByName(spark.createDataFrame(
        [(3, "3", "Carla", "", ""), (4, "03", "Carla", "Ruiz", "")], export.schema))
    feed = feed.unionByName(spark.createDataFrame([(6, "03", "Calle 3", "Salta", "4400", "333")], feed.schema))
    run = RunCatalog(spark)
    m = migration.migrate_addresses(run, feed, export, customers, addresses)
    assert m.rejected.count() == 1 and sorted(r[0] for r in m.scope.collect()) == [1, 2, 3]
    back = rollback.rollback_migration(run, m.next_customers, m.next_addresses, m.customers_snapshot, m.ledger, m.scope)
    assert as_multiset(back.customers.collect()) == as_multiset(customers.collect())
