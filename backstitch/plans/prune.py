"""Pruning scoped customers' non-default addresses, and restoring them.

The prune deletes in-scope addresses whose id is ``NOT IN`` the in-scope
customers' billing defaults, with SQL semantics: one null default protects
everything, an empty list deletes every in-scope address, and a separate
shipping default is not protected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from backstitch.concurrency import run_together
from backstitch.operators.changes import prune_non_default, restore_pruned
from backstitch.operators.checks import all_have_one_address, counts_match, next_id
from backstitch.sources.catalog import RunCatalog
from backstitch.tables import ADDRESSES


@dataclass
class Prune:
    snapshot: DataFrame
    survivors: DataFrame
    deleted: DataFrame
    counts_match_before: str
    all_have_one_address: str


def prune_addresses(
    run: RunCatalog,
    addresses: DataFrame,
    customers: DataFrame,
    scope: DataFrame,
    publish_to: str | None = None,
    snapshot_name: str = ADDRESSES,
) -> Prune:
    """Snapshot, check the copy, prune, write the survivors and check one address per scoped customer.

    The survivors are published only when the snapshot's count matched and
    every scoped customer is left with one address.
    """
    snapshot = run.snapshot(snapshot_name, addresses)
    survivors, deleted = prune_non_default(snapshot, customers, scope)
    before, deleted, survivors = run_together(
        lambda: counts_match(addresses, snapshot).first()["counts_match"],
        lambda: run.save(f"pruned_{snapshot_name}", deleted),
        lambda: run.save(f"kept_{snapshot_name}", survivors),
    )
    after = all_have_one_address(survivors, scope).first()["all_have_one_address"]
    if publish_to is not None and before == "True" and after == "True":
        run.publish(publish_to, [(ADDRESSES, f"kept_{snapshot_name}")])
    return Prune(snapshot=snapshot, survivors=survivors, deleted=deleted,
                 counts_match_before=before, all_have_one_address=after)


@dataclass
class PruneRollback:
    restored: DataFrame
    next_id: int | None


def rollback_prune(
    run: RunCatalog,
    addresses: DataFrame,
    snapshot: DataFrame,
    customers: DataFrame,
    scope: DataFrame,
    name: str = ADDRESSES,
) -> PruneRollback:
    """Re-insert the pruned rows from the snapshot and report the next free address id."""
    restored = run.save(f"restored_{name}", restore_pruned(addresses, snapshot, customers, scope))
    top = next_id(restored).first()["next_id"]
    return PruneRollback(restored=restored, next_id=top)
