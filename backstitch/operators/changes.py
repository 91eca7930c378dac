"""Table changes as pure functions that return the table's next state.

Parquet tables have no UPDATE, DELETE or MERGE, and a job must never
overwrite a table it is reading, so every change is a new DataFrame that the
caller writes to a fresh location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backstitch.operators.membership import distinct_nonnull, exclude_keys, filter_by_keys, summarize_keys
from backstitch.operators.skew import join_dimension


def rows_like(table: DataFrame, rows: DataFrame, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """``rows`` with ``table``'s columns, order and types; columns they lack take ``defaults`` or null."""
    defaults = dict(defaults or {})
    filled = []
    for field in table.schema.fields:
        if field.name in rows.columns:
            filled.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            filled.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            filled.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rows.select(*filled)


def append_rows(table: DataFrame, rows: DataFrame, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """``table`` plus ``rows``; columns ``rows`` lacks take ``defaults`` or null.

    The result keeps ``table``'s column order and types.
    """
    return table.unionByName(rows_like(table, rows, defaults))


def repoint_defaults(
    customers: DataFrame,
    new_rows: DataFrame,
    key: str = "entity_id",
    parent: str = "parent_id",
    address_id: str = "entity_id",
    columns: Sequence[str] = ("default_billing", "default_shipping"),
) -> DataFrame:
    """Point the default columns of each customer with a new row at that row's id.

    A customer with several new rows takes the highest id. Every other
    customer, and every other column, is unchanged.
    """
    targets = new_rows.groupBy(F.col(parent).alias("_target_of")).agg(
        F.max(address_id).alias("_target")
    )
    joined = customers.join(targets, customers[key] == targets["_target_of"], "left")
    matched = F.col("_target_of").isNotNull()
    return joined.select(
        *[
            F.when(matched, F.col("_target")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in customers.columns
        ]
    )


def restore_columns(
    table: DataFrame,
    snapshot: DataFrame,
    key: str,
    cols: Sequence[str],
    scope: DataFrame,
    scope_key: str = "entity_id",
) -> DataFrame:
    """Reset ``cols`` of in-scope rows that are present in ``snapshot`` to the snapshot's values.

    Nulls in the snapshot are restored too (a match flag, not ``coalesce``).
    A key listed twice in ``scope`` acts once.
    """
    scoped = filter_by_keys(snapshot.select(key, *cols), key, scope, scope_key)
    saved = scoped.select(
        F.col(key).alias("_saved_key"), *[F.col(c).alias(f"_saved_{c}") for c in cols]
    ).withColumn("_restore", F.lit(True))
    joined = table.join(saved, table[key] == saved["_saved_key"], "left")
    hit = F.col("_restore").isNotNull()
    return joined.select(
        *[
            F.when(hit, F.col(f"_saved_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
            for c in table.columns
        ]
    )


def delete_by_keys(table: DataFrame, key: str, keys: DataFrame, key_col: str) -> DataFrame:
    """``table`` without the rows whose ``key`` is listed (keys naming no row remove nothing)."""
    return exclude_keys(table, key, keys, key_col)


def prune_flags(
    addresses: DataFrame,
    customers: DataFrame,
    scope: DataFrame,
    scope_key: str = "entity_id",
    flag: str = "_deleted",
) -> DataFrame:
    """``addresses`` with boolean ``flag``: does the prune delete the row?

    A row is deleted when its parent is in scope and its id is ``NOT IN`` the
    in-scope customers' billing defaults, under SQL semantics: a null among
    those defaults makes every test unknown, so nothing is deleted; an empty
    list deletes every in-scope address. Rows whose test is unknown survive.
    Both flags come from left joins against key sets (broadcast under a
    counted bound), so the table is read once and never anti-joined with its
    own deletions.
    """
    billing = filter_by_keys(customers.select("entity_id", "default_billing"), "entity_id", scope, scope_key)
    summary = summarize_keys(billing, "default_billing")
    scoped = distinct_nonnull(scope, scope_key, "_scope_key").withColumn("_in_scope", F.lit(True))
    flagged = join_dimension(addresses, "parent_id", scoped, "_scope_key", "left", skewed=True).drop("_scope_key")
    in_scope = F.col("_in_scope").isNotNull()
    if summary.empty:
        deleted = in_scope
    elif summary.has_null:
        deleted = F.lit(False)
    else:
        listed = distinct_nonnull(billing, "default_billing", "_billing_key").withColumn("_is_billing", F.lit(True))
        flagged = join_dimension(flagged, "entity_id", listed, "_billing_key", "left").drop("_billing_key")
        deleted = in_scope & F.col("entity_id").isNotNull() & F.col("_is_billing").isNull()
    return flagged.withColumn(flag, deleted).select(*addresses.columns, flag)


def prune_candidates(
    addresses: DataFrame,
    customers: DataFrame,
    scope: DataFrame,
    scope_key: str = "entity_id",
) -> DataFrame:
    """Addresses a prune deletes (see ``prune_flags``), all columns unchanged."""
    flagged = prune_flags(addresses, customers, scope, scope_key)
    return flagged.where(F.col("_deleted")).drop("_deleted")


def prune_non_default(
    addresses: DataFrame,
    customers: DataFrame,
    scope: DataFrame,
    scope_key: str = "entity_id",
) -> tuple[DataFrame, DataFrame]:
    """Split ``addresses`` into (survivors, deleted): complementary filters of one flagged table."""
    flagged = prune_flags(addresses, customers, scope, scope_key)
    survivors = flagged.where(~F.col("_deleted")).drop("_deleted")
    deleted = flagged.where(F.col("_deleted")).drop("_deleted")
    return survivors, deleted


def restore_pruned(
    addresses: DataFrame,
    snapshot: DataFrame,
    customers: DataFrame,
    scope: DataFrame,
    scope_key: str = "entity_id",
) -> DataFrame:
    """Re-insert the snapshot rows a prune deleted, with their original ids and all columns.

    The rows picked are the snapshot's in-scope rows whose id is ``NOT IN`` the
    in-scope customers' current billing defaults; ids already present are
    skipped, so a second run adds nothing.
    """
    picked = prune_candidates(snapshot, customers, scope, scope_key)
    missing = picked.join(addresses.select(F.col("entity_id").alias("_present")),
                          F.col("entity_id") == F.col("_present"), "left_anti")
    return addresses.unionByName(missing.select(*addresses.columns))


def prune_superseded(addresses: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Addresses to delete so that each customer with a new row keeps only its new rows.

    One row per address whose ``parent_id`` has a new row and whose id is not
    one of the new rows.
    """
    of_migrated = filter_by_keys(addresses, "parent_id", new_rows, "parent_id", skewed=True)
    return exclude_keys(of_migrated, "entity_id", new_rows, "entity_id")
