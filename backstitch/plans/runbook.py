"""Whole runbooks: gated publishing, round trips, batched and resumed migrations.

These compose the migration, prune and rollback plans the way an operator
runs them, with every verdict computed on Spark and only scalars reaching the
driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstitch.concurrency import run_together
from backstitch.functions.ids import customer_number
from backstitch.functions.nulls import normalize_nulls
from backstitch.operators.changes import repoint_defaults
from backstitch.operators.checks import (
    addresses_restored,
    addresses_restored_strict,
    checksums_match,
    counts_match,
    incorrect_defaults,
)
from backstitch.operators.compare import tables_equal
from backstitch.operators.dedup import keep_first
from backstitch.operators.ids import assign_dense_ids
from backstitch.operators.membership import distinct_nonnull, filter_by_keys
from backstitch.plans.migration import COUNTRY_ID, Migration, migrate_addresses, next_start_id
from backstitch.plans.prune import Prune, PruneRollback, prune_addresses, rollback_prune
from backstitch.plans.rollback import rollback_migration
from backstitch.sources.catalog import RunCatalog
from backstitch.sources.export import latest_export
from backstitch.tables import ADDRESSES, CUSTOMERS, FEED_VALUE_COLUMNS, LEDGER, SCOPE

POST_MIGRATION = "migrated_addresses"


def gate_rows(spark, checks: dict) -> DataFrame:
    """The gate's verdicts as rows: check, passed."""
    order = ["no_rejects", "ledger_matches", "ids_fresh", "defaults_own_new_address", "published"]
    return spark.createDataFrame([(k, bool(checks[k])) for k in order], "check string, passed boolean")


def gated_migration(run: RunCatalog, tables, publish_to: str) -> Migration:
    """Migrate in fail mode; publish addresses, then customers, only if every strict check passes."""
    return migrate_addresses(
        run, tables.feed, tables.export, tables.customers, tables.addresses,
        on_invalid="fail", publish_to=publish_to,
    )


@dataclass
class MigrateThenPrune:
    migration: Migration
    scope: DataFrame
    prune: Prune


def migrate_then_prune(run: RunCatalog, tables) -> MigrateThenPrune:
    """Migrate, then leave each migrated customer with only its new default address.

    The prune's scope is the parents of the new addresses and it works on the
    next tables, so the new addresses are the protected billing defaults.
    """
    m = migrate_addresses(run, tables.feed, tables.export, tables.customers, tables.addresses)
    scope = run.save("prune_scope", distinct_nonnull(m.new_addresses, "parent_id", "entity_id"))
    pruned = prune_addresses(run, m.next_addresses, m.next_customers, scope, snapshot_name=POST_MIGRATION)
    return MigrateThenPrune(migration=m, scope=scope, prune=pruned)


def undo_prune(run: RunCatalog, mp: MigrateThenPrune) -> PruneRollback:
    """Restore what ``migrate_then_prune`` pruned, from its post-migration snapshot."""
    return rollback_prune(
        run, mp.prune.survivors, mp.prune.snapshot, mp.migration.next_customers, mp.scope, name=POST_MIGRATION
    )


def prune_rollback_verdicts(mp: MigrateThenPrune, restored: DataFrame) -> DataFrame:
    """One row: the runbook's ``addresses_restored`` and the strict row comparison."""
    ref, strict = run_together(
        lambda: addresses_restored(restored, mp.prune.snapshot, mp.scope).first()["addresses_restored"],
        lambda: addresses_restored_strict(restored, mp.prune.snapshot, mp.scope).first()["passed"],
    )
    return restored.sparkSession.createDataFrame(
        [(ref, bool(strict))], "addresses_restored string, restored_strict boolean"
    )


def round_trip_verdicts(customers: DataFrame, addresses: DataFrame, original_customers: DataFrame,
                        original_addresses: DataFrame) -> DataFrame:
    """One row: whether both tables equal the originals as multisets over all columns."""
    c, a = run_together(
        lambda: tables_equal(customers, original_customers.select(*customers.columns)).first()["equal"],
        lambda: tables_equal(addresses, original_addresses.select(*addresses.columns)).first()["equal"],
    )
    return customers.sparkSession.createDataFrame(
        [(bool(c), bool(a))], "customers_equal boolean, addresses_equal boolean"
    )


def migration_round_trip(run: RunCatalog, tables) -> DataFrame:
    """Migrate, roll back with the run's own ledger, scope and snapshot, and compare with the inputs."""
    m = migrate_addresses(run, tables.feed, tables.export, tables.customers, tables.addresses)
    back = rollback_migration(run, m.next_customers, m.next_addresses, m.customers_snapshot, m.ledger, m.scope)
    return round_trip_verdicts(back.customers, back.addresses, m.customers_snapshot, m.addresses_snapshot)


def undo_migrate_and_prune(run: RunCatalog, tables) -> DataFrame:
    """Migrate and prune, then undo the prune and then the migration, validating each undo."""
    mp = migrate_then_prune(run, tables)
    restored = undo_prune(run, mp)
    check = prune_rollback_verdicts(mp, restored.restored).first()
    if not check["restored_strict"]:
        raise RuntimeError("prune rollback did not restore the post-migration addresses")
    m = mp.migration
    back = rollback_migration(run, m.next_customers, restored.restored, m.customers_snapshot, m.ledger, m.scope)
    return round_trip_verdicts(back.customers, back.addresses, m.customers_snapshot, m.addresses_snapshot)


def runbook_report(run: RunCatalog, tables, publish_to: str | None = None, signed_off: bool = False) -> DataFrame:
    """Back up, verify the backup, migrate, validate and report every verdict (step, verdict).

    The migration publishes only when both backup checks are 'True' and its
    own checks pass. The ledger, scope and snapshots are dropped only when
    ``signed_off``.
    """
    customers_snapshot, addresses_snapshot = run_together(
        lambda: run.snapshot(CUSTOMERS, tables.customers),
        lambda: run.snapshot(ADDRESSES, tables.addresses),
    )
    backup_sums, backup_counts = run_together(
        lambda: checksums_match(tables.customers, customers_snapshot).first()["checksums_match"],
        lambda: counts_match(tables.addresses, addresses_snapshot).first()["counts_match"],
    )
    backups_ok = backup_sums == "True" and backup_counts == "True"
    m = migrate_addresses(
        run, tables.feed, tables.export, tables.customers, tables.addresses,
        publish_to=publish_to if backups_ok else None,
        snapshots=(customers_snapshot, addresses_snapshot),
    )
    after, before, wrong, rejected = run_together(
        m.next_addresses.count,
        addresses_snapshot.count,
        lambda: incorrect_defaults(m.next_customers, m.ledger, m.scope).count(),
        m.rejected.count,
    )
    grew = after > before
    if signed_off:
        run.drop([LEDGER, SCOPE, f"backup_{CUSTOMERS}", f"backup_{ADDRESSES}"])
    steps = [
        ("backup_checksums_match", backup_sums),
        ("backup_counts_match", backup_counts),
        ("new_addresses_added", "True" if grew else "False"),
        ("incorrect_default_customers", str(wrong)),
        ("rejected_rows", str(rejected)),
    ]
    return run.spark.createDataFrame(steps, "step string, verdict string")


def migrate_in_batches(run: RunCatalog, feed_rows: DataFrame, export: DataFrame, addresses: DataFrame,
                       country_id: str = COUNTRY_ID) -> DataFrame:
    """Apply the migration file by file in ascending file name, as one distributed job.

    Each file chooses, per buyer, its own first row; a customer migrated by
    an earlier file is skipped, while one rejected earlier may still migrate
    from a later file. So a customer migrates from the first file with a
    usable chosen row for it, once per spelling of its id there, and ids follow
    (file_name, source_ordinal) from 1 + the address table's largest id, without
    gaps across files.

    Each batch's ledger is written as its own partition of the run's batch
    ledger. Re-running under the same run name resumes: tables that are
    complete are kept, and the missing ones are written.
    """
    if not run.exists("batch_addresses"):
        run.save("batch_addresses", batch_addresses(feed_rows, export, next_start_id(addresses), country_id))
    batch = run.table("batch_addresses")
    if not run.exists("batch_ledger"):
        before = next_start_id(addresses) - 1
        run.save(
            "batch_ledger",
            batch.select("file_name", (F.col("entity_id") - F.lit(before)).alias("id"),
                         F.col("entity_id").alias("address_entity_id")),
            partition_by=["file_name"],
        )
    return batch


def batch_addresses(feed_rows: DataFrame, export: DataFrame, start: int, country_id: str) -> DataFrame:
    """The new addresses of all files, numbered from ``start``."""
    ex = latest_export(export).select(F.col("entity_id").alias("buyer_id"), "firstname", "lastname", "phone_number")
    rows = feed_rows.select("file_name", "buyer_id", "source_ordinal", *FEED_VALUE_COLUMNS).where(
        F.col("buyer_id").isNotNull()
    )
    firsts = keep_first(rows, ["file_name", "buyer_id"], "source_ordinal")
    chosen = normalize_nulls(firsts, FEED_VALUE_COLUMNS).join(ex, "buyer_id")
    telephone = F.coalesce(F.col("phone_number"), F.col("buyer_phone"))
    usable = chosen.where(F.col("firstname").isNotNull() & F.col("lastname").isNotNull() & telephone.isNotNull())
    candidates = usable.select(
        customer_number(F.col("buyer_id")).alias("parent_id"),
        "file_name", "source_ordinal", "street", "city", "postcode",
        "firstname", "lastname", telephone.alias("telephone"),
    )
    first_file = candidates.groupBy("parent_id").agg(F.min("file_name").alias("file_name"))
    winners = candidates.join(first_file, ["parent_id", "file_name"])
    numbered = assign_dense_ids(
        winners.withColumn("country_id", F.lit(country_id)),
        ["file_name", "source_ordinal"], start, "entity_id",
        materialize=lambda df: df.checkpoint(eager=True),
    )
    return numbered.select(
        "file_name", "entity_id", "parent_id", "source_ordinal", "street", "city", "postcode",
        "country_id", "firstname", "lastname", "telephone",
    )


def resume_targets(ledger: DataFrame, addresses: DataFrame, scope: DataFrame) -> DataFrame:
    """Per in-scope parent, the address of its highest-id ledger entry that still exists: parent_id, target."""
    owners = addresses.select(F.col("entity_id").alias("address_entity_id"), "parent_id")
    applicable = filter_by_keys(ledger.join(owners, "address_entity_id"), "parent_id", scope, "entity_id")
    best = keep_first(
        applicable.select("parent_id", (-F.col("id")).alias("_rank"), "address_entity_id"), "parent_id", "_rank"
    )
    return best.select("parent_id", F.col("address_entity_id").alias("target"))


def resume_migration(customers: DataFrame, ledger: DataFrame, addresses: DataFrame, scope: DataFrame) -> DataFrame:
    """Customers whose defaults a stopped run never repointed: entity_id, old values, new_default.

    Applying the result (see ``repair_defaults``) and running again gives no rows.
    """
    targets = resume_targets(ledger, addresses, scope)
    j = customers.join(targets, customers["entity_id"] == targets["parent_id"])
    pending = ~F.col("default_billing").eqNullSafe(F.col("target")) | ~F.col("default_shipping").eqNullSafe(
        F.col("target")
    )
    return j.where(pending).select(
        "entity_id",
        F.col("default_billing").alias("old_billing"),
        F.col("default_shipping").alias("old_shipping"),
        F.col("target").alias("new_default"),
    )


def repair_defaults(run: RunCatalog, customers: DataFrame, pending: DataFrame) -> DataFrame:
    """Write the customer table with the pending defaults applied; no address is created."""
    as_rows = pending.select(F.col("entity_id").alias("parent_id"), F.col("new_default").alias("entity_id"))
    return run.save(f"repaired_{CUSTOMERS}", repoint_defaults(customers, as_rows))


__all__ = [
    "gate_rows",
    "gated_migration",
    "migrate_in_batches",
    "migrate_then_prune",
    "migration_round_trip",
    "prune_rollback_verdicts",
    "repair_defaults",
    "resume_migration",
    "runbook_report",
    "undo_migrate_and_prune",
    "undo_prune",
]
