"""Incremental backups: what changed since the last full backup, stored on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstitch.operators.ranges import changed_rows, differing_ranges, range_digests
from backstitch.sources.catalog import RunCatalog


def restore_changes(full_backup: DataFrame, changes: DataFrame, key: str = "entity_id") -> DataFrame:
    """The table as it was when ``changes`` were stored: the full backup with its changed rows replaced."""
    kept = full_backup.join(changes.select(key), key, "left_anti")
    return kept.select(*full_backup.columns).unionByName(changes.where(F.col("op") == "put").select(*full_backup.columns))


def back_up_changes(run: RunCatalog, table: str, full_backup: DataFrame, current: DataFrame,
                    key: str = "entity_id") -> DataFrame:
    """Store the rows of ``current`` that differ from ``full_backup`` as ``changes_<table>`` of ``run``.

    Fails if the run has that table already. What is stored is read back, put
    on top of the full backup and compared with ``current`` by range digests;
    a backup that doesn't restore it is an error.
    """
    changes = run.save(f"changes_{table}", changed_rows(full_backup, current, key))
    restored = restore_changes(full_backup.select(*current.columns), changes, key)
    if not differing_ranges(range_digests(restored, key), range_digests(current, key)).isEmpty():
        raise RuntimeError(f"{run.name}: the backups don't restore {table}")
    return changes
