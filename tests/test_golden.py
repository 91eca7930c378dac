"""The hand-worked migration, prune and rollback of a four-customer shop."""

from __future__ import annotations

from pyspark.sql import functions as F

from backstitch.operators import checks
from backstitch.plans import migration, prune, rollback
from backstitch.sources.catalog import RunCatalog
from backstitch.tables import MIGRATED_ADDRESS_COLUMNS
from tests import golden
from tests.conftest import as_multiset


def one(df, col):
    return df.first()[col]


def test_migration_round(spark):
    feed, export, customers, addresses = golden.tables(spark)
    run = RunCatalog(spark)
    m = migration.migrate_addresses(run, feed, export, customers, addresses)
    got = m.new_addresses.select(*MIGRATED_ADDRESS_COLUMNS).collect()
    assert as_multiset(got) == as_multiset([
        (42, 2, "Calle 2", "Rosario", "2000", "AR", "Bruno", "Diaz", "222"),
        (43, 1, "Av. 1; piso 3", "CABA", None, "AR", "Ana", "O'Neil", "111"),
        (44, 3, "Calle 3", None, "0500", "AR", "Carla", "Ruiz", "333"),
    ])
    assert as_multiset(m.ledger.collect()) == as_multiset([(1, 42), (2, 43), (3, 44)])
    assert sorted(r[0] for r in m.scope.collect()) == [1, 2, 3]
    assert m.rejected.count() == 0
    assert one(checks.default_checksum(customers), "checksum") == "88ee721dc86188643cf1742a187ca05a"
    assert one(checks.default_checksum(m.next_customers), "checksum") == "ee99422887adb4e4a3fbfe5dec69b943"
    assert one(checks.checksums_match(m.next_customers, customers), "checksums_match") == "False"
    assert one(checks.counts_match(m.next_addresses, addresses), "counts_match") == "False"
    assert checks.incorrect_defaults(m.next_customers, m.ledger, m.scope).count() == 0
    assert one(checks.new_addresses_added(m.next_addresses, addresses), "new_addresses_added") == "True"
    assert one(checks.all_have_one_address(m.next_addresses, m.scope), "all_have_one_address") == "False"
    assert m.checks["published"] is True

    back = rollback.rollback_migration(run, m.next_customers, m.next_addresses, m.customers_snapshot, m.ledger, m.scope)
    assert one(checks.checksums_match(back.customers, customers), "checksums_match") == "True"
    assert one(checks.counts_match(back.addresses, addresses), "counts_match") == "True"
    restored = {r["entity_id"]: (r["default_billing"], r["default_shipping"]) for r in back.customers.collect()}
    assert restored[3] == (None, None)

    pruned = prune.prune_addresses(run, m.next_addresses, m.next_customers, m.scope, snapshot_name="after_migration")
    assert sorted(r[0] for r in pruned.deleted.select("entity_id").collect()) == [10, 20, 21, 30]
    assert pruned.all_have_one_address == "True"
    assert one(checks.addresses_restored(pruned.survivors, pruned.snapshot, m.scope), "addresses_restored") == "True"
    assert one(checks.addresses_restored_strict(pruned.survivors, pruned.snapshot, m.scope), "passed") is False

    undo = prune.rollback_prune(run, pruned.survivors, pruned.snapshot, m.next_customers, m.scope, name="after_migration")
    assert undo.next_id == 45
    assert as_multiset(undo.restored.collect()) == as_multiset(pruned.snapshot.collect())
    again = prune.rollback_prune(run, undo.restored, pruned.snapshot, m.next_customers, m.scope, name="second_try")
    assert again.restored.count() == undo.restored.count()


def test_prune_without_migration_follows_not_in(spark):
    _, _, customers, addresses = golden.tables(spark)
    run = RunCatalog(spark)
    scope_all = spark.createDataFrame([(1,), (2,), (3,)], "entity_id long")
    nothing = prune.prune_addresses(run, addresses, customers, scope_all, snapshot_name="all_scope")
    assert nothing.deleted.count() == 0
    scope_two = spark.createDataFrame([(1,), (2,)], "entity_id long")
    some = prune.prune_addresses(run, addresses, customers, scope_two, snapshot_name="two_scope")
    assert [r[0] for r in some.deleted.select("entity_id").collect()] == [21]
    empty = spark.createDataFrame([], "entity_id long")
    untouched = prune.prune_addresses(run, addresses, customers, empty, snapshot_name="empty_scope")
    assert untouched.deleted.count() == 0


def test_fail_mode_publishes_nothing_when_a_row_is_rejected(spark):
    feed, export, customers, addresses = golden.tables(spark)
    export = export.withColumn("phone_number", F.when(F.col("entity_id") == "2", F.lit("NULL")).otherwise(F.col("phone_number")))
    feed = feed.withColumn("buyer_phone", F.when(F.col("buyer_id") == "2", F.lit("")).otherwise(F.col("buyer_phone")))
    target = "golden_live"
    before = RunCatalog(spark)
    before.save("customer_entity", customers)
    before.save("customer_address_entity", addresses)
    before.publish(target, [("customer_address_entity", "customer_address_entity"), ("customer_entity", "customer_entity")])
    run = RunCatalog(spark)
    m = migration.migrate_addresses(run, feed, export, customers, addresses, on_invalid="fail", publish_to=target)
    assert m.checks["no_rejects"] is False and m.checks["published"] is False
    assert as_multiset(spark.table(f"{target}.customer_entity").collect()) == as_multiset(customers.collect())
    assert spark.table(f"{target}.customer_address_entity").count() == addresses.count()
    assert as_multiset(m.rejected.collect()) == as_multiset([(1, "2", "telephone")])

    passing = RunCatalog(spark)
    feed, export, customers, addresses = golden.tables(spark)
    ok = migration.migrate_addresses(passing, feed, export, customers, addresses, on_invalid="fail", publish_to=target)
    assert ok.published is True
    assert spark.table(f"{target}.customer_address_entity").count() == addresses.count() + 3


def test_resume_is_idempotent(spark, data_root):
    from backstitch.plans import runbook
    from backstitch.tables import ShopTables

    t = ShopTables(spark, f"{data_root}/odd")
    run = RunCatalog(spark)
    pending = runbook.resume_migration(t.customers, t.ledger, t.addresses, t.scope)
    assert pending.count() > 0
    repaired = runbook.repair_defaults(run, t.customers, pending)
    assert repaired.count() == t.customers.count()
    assert runbook.resume_migration(repaired, t.ledger, t.addresses, t.scope).count() == 0
