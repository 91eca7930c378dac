"""Undoing a migration: restore the scoped customers' defaults, then delete the ledger's addresses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backstitch.concurrency import run_together
from backstitch.operators.changes import delete_by_keys, restore_columns
from backstitch.operators.checks import checksums_match, counts_match
from backstitch.operators.membership import distinct_nonnull, exclude_keys, filter_by_keys
from backstitch.operators.skew import join_dimension
from backstitch.plans.migration import Migration
from backstitch.sources.catalog import RunCatalog, drop_run_tables, new_run_name
from backstitch.tables import ADDRESSES, CUSTOMERS, LEDGER, SCOPE

DEFAULT_COLUMNS = ("default_billing", "default_shipping")
# What a rollback publishes, in this order.
ROLLED_BACK = [(CUSTOMERS, f"rolled_back_{CUSTOMERS}"), (ADDRESSES, f"rolled_back_{ADDRESSES}")]


def rollback_customers(customers: DataFrame, snapshot: DataFrame, scope: DataFrame) -> DataFrame:
    """Scoped customers present in the snapshot take back its defaults, nulls included."""
    return restore_columns(customers, snapshot, "entity_id", DEFAULT_COLUMNS, scope, "entity_id")


def rollback_addresses(addresses: DataFrame, ledger: DataFrame) -> DataFrame:
    """The address table without the ledger's addresses; ledger ids naming no address remove nothing."""
    return delete_by_keys(addresses, "entity_id", ledger, "address_entity_id")


def rollback_verdicts(
    customers: DataFrame, addresses: DataFrame, customers_backup: DataFrame, addresses_backup: DataFrame
) -> DataFrame:
    """One row: ``checksums_match`` and ``counts_match`` of rolled-back tables against the backups."""
    cs, cn = run_together(
        lambda: checksums_match(customers, customers_backup).first()["checksums_match"],
        lambda: counts_match(addresses, addresses_backup).first()["counts_match"],
    )
    return customers.sparkSession.createDataFrame([(cs, cn)], "checksums_match string, counts_match string")


@dataclass
class Rollback:
    customers: DataFrame
    addresses: DataFrame


def rollback_migration(
    run: RunCatalog,
    customers: DataFrame,
    addresses: DataFrame,
    customers_snapshot: DataFrame,
    ledger: DataFrame,
    scope: DataFrame,
    publish_to: str | None = None,
) -> Rollback:
    """Write the rolled-back tables under ``run``; publish customers before addresses."""
    restored_customers, restored_addresses = run_together(
        lambda: run.save(f"rolled_back_{CUSTOMERS}", rollback_customers(customers, customers_snapshot, scope)),
        lambda: run.save(f"rolled_back_{ADDRESSES}", rollback_addresses(addresses, ledger)),
    )
    if publish_to is not None:
        run.publish(publish_to, ROLLED_BACK)
    return Rollback(customers=restored_customers, addresses=restored_addresses)


@dataclass
class SavedRunUndo:
    """What undoing a saved run changed, and the checks against its backups."""

    run: RunCatalog
    changes: DataFrame
    checks: DataFrame


def undo_saved_run(spark: SparkSession, name: str, live_db: str) -> SavedRunUndo:
    """Undo the batch saved as run ``name`` on the tables published in ``live_db``, in any later session.

    The run's backups, ledger and scope are opened by name; an unknown name is an
    error before anything is written. Both tables are written under a run of
    their own and published, customers first. ``changes`` has a row per customer
    whose defaults changed ('update', with both defaults afterwards) and per
    address removed ('delete'), so undoing the run again gives no rows.
    """
    saved = RunCatalog.reopen(spark, name)
    snapshot, ledger, scope = (saved.table(t) for t in (f"backup_{CUSTOMERS}", LEDGER, SCOPE))
    customers, addresses = (spark.table(f"`{live_db}`.`{t}`") for t in (CUSTOMERS, ADDRESSES))
    run = RunCatalog(spark, new_run_name("undo"))
    back = rollback_migration(run, customers, addresses, snapshot, ledger, scope)
    before = filter_by_keys(customers, "entity_id", scope, "entity_id").select(
        "entity_id", F.struct(*DEFAULT_COLUMNS).alias("_before"))
    updated = back.customers.join(before, "entity_id").where(
        ~F.struct(*DEFAULT_COLUMNS).eqNullSafe(F.col("_before"))
    ).select(F.lit(CUSTOMERS).alias("table_name"), "entity_id", F.lit("update").alias("op"), *DEFAULT_COLUMNS)
    changes = run.save("undone_changes", updated.unionByName(_deletions(addresses, ledger)))
    run.publish(live_db, ROLLED_BACK)
    checks = run.save("undo_checks", rollback_verdicts(
        back.customers, back.addresses, snapshot, saved.table(f"backup_{ADDRESSES}")))
    return SavedRunUndo(run=run, changes=changes, checks=checks)


def undo_older_batch(
    run: RunCatalog,
    newer: Migration,
    snapshot: DataFrame,
    ledger: DataFrame,
    scope: DataFrame,
    publish_to: str | None = None,
) -> DataFrame:
    """Undo an earlier batch below a ``newer`` migration, whose customers and addresses stay as they are.

    For other scoped customers in ``snapshot``, each default that is one of the
    batch's addresses takes the snapshot's value; other defaults were edited
    since and stay. The batch's addresses are deleted. Returns the changes, as
    ``undo_saved_run`` does.
    """
    mine = newer.new_addresses
    theirs = exclude_keys(ledger.select("address_entity_id"), "address_entity_id", mine, "entity_id")
    saved = exclude_keys(filter_by_keys(snapshot, "entity_id", scope, "entity_id"), "entity_id", mine, "parent_id")
    listed = distinct_nonnull(theirs, "address_entity_id", "_listed")
    undone = newer.next_customers.select("entity_id", *DEFAULT_COLUMNS).join(
        saved.select("entity_id", *[F.col(c).alias(f"_saved_{c}") for c in DEFAULT_COLUMNS]), "entity_id")
    for column in DEFAULT_COLUMNS:
        undone = join_dimension(undone, column, listed, "_listed", "left").withColumn(
            f"_next_{column}", F.when(F.col("_listed").isNotNull(), F.col(f"_saved_{column}")).otherwise(F.col(column))
        ).drop("_listed")
    differs = [~F.col(f"_next_{c}").eqNullSafe(F.col(c)) for c in DEFAULT_COLUMNS]
    undone = undone.where(differs[0] | differs[1]).select("entity_id", *[F.col(f"_next_{c}").alias(c) for c in DEFAULT_COLUMNS])
    updated = undone.select(F.lit(CUSTOMERS).alias("table_name"), "entity_id", F.lit("update").alias("op"), *DEFAULT_COLUMNS)
    changes = run.save("undone_changes", updated.unionByName(_deletions(newer.next_addresses, theirs)))
    updated = changes.where(F.col("op") == "update")
    run.save(f"rolled_back_{CUSTOMERS}", restore_columns(newer.next_customers, updated, "entity_id", DEFAULT_COLUMNS, updated))
    run.save(f"rolled_back_{ADDRESSES}", rollback_addresses(newer.next_addresses, theirs))
    if publish_to is not None:
        run.publish(publish_to, ROLLED_BACK)
    return changes


def _deletions(addresses: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger's addresses that exist, as rows of a list of changes."""
    none = F.lit(None).cast("long")
    return filter_by_keys(addresses, "entity_id", ledger, "address_entity_id").select(
        F.lit(ADDRESSES).alias("table_name"), "entity_id", F.lit("delete").alias("op"), *[none.alias(c) for c in DEFAULT_COLUMNS])


def sign_off(spark: SparkSession, name: str) -> list[str]:
    """Drop the backups, ledger and scope of a saved run, once it needs no undoing; returns what was dropped."""
    return drop_run_tables(RunCatalog.reopen(spark, name), [LEDGER, SCOPE, f"backup_{CUSTOMERS}", f"backup_{ADDRESSES}"])


def lost_edits(customers: DataFrame, snapshot: DataFrame, ledger: DataFrame, scope: DataFrame) -> DataFrame:
    """Scoped customers with a default that was edited after the batch: entity_id, changed.

    A default is such an edit if it differs from the snapshot's and is none of
    the ledger's addresses, which the batch itself set. ``changed`` lists the
    edited columns. Only customers that differ from the snapshot are looked up
    in the ledger.
    """
    now = filter_by_keys(customers.select("entity_id", *DEFAULT_COLUMNS), "entity_id", scope, "entity_id")
    then = snapshot.select("entity_id", *[F.col(c).alias(f"_{c}") for c in DEFAULT_COLUMNS])
    values = F.array(*[F.struct(F.lit(i).alias("at"), F.col(c).alias("now"), F.col(f"_{c}").alias("then"))
                       for i, c in enumerate(DEFAULT_COLUMNS)])
    edits = now.join(then, "entity_id").select("entity_id", F.explode(values).alias("_v")).select("entity_id", "_v.*")
    edits = exclude_keys(edits.where(~F.col("now").eqNullSafe(F.col("then"))), "now", ledger, "address_entity_id")
    at = F.sort_array(F.collect_list("at"))
    names = F.array(*[F.lit(c) for c in DEFAULT_COLUMNS])
    return edits.groupBy("entity_id").agg(at.alias("_at")).select(
        "entity_id", F.array_join(F.transform("_at", lambda i: names[i]), ",").alias("changed"))


def scope_changes(customers: DataFrame, snapshot: DataFrame, scope: DataFrame) -> DataFrame:
    """Scoped customers in both tables whose other columns changed since the snapshot.

    A defaults rollback would not undo those changes. ``changed`` lists the
    columns other than the defaults and ``updated_at``, in table order.
    """
    ignored = {"entity_id", "default_billing", "default_shipping", "updated_at"}
    cols = [c for c in customers.columns if c not in ignored]
    ids = scope.select("entity_id").where(F.col("entity_id").isNotNull()).distinct()
    now = customers.join(ids, "entity_id", "left_semi").select("entity_id", *[F.col(c).alias(f"n_{c}") for c in cols])
    then = snapshot.join(ids, "entity_id", "left_semi").select("entity_id", *[F.col(c).alias(f"b_{c}") for c in cols])
    diffs = [F.when(~F.col(f"n_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in cols]
    return (
        now.join(then, "entity_id")
        .select("entity_id", F.concat_ws(",", *diffs).alias("changed"))
        .where(F.col("changed") != "")
    )
