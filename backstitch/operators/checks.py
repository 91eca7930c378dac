"""Validations around a migration, a prune and their rollbacks.

By default a check answers what the runbook's SQL check answers, under its
column name, even where that SQL tests less than its name promises. The
``*_strict`` forms test what the name promises; publishing gates on those.

Counts per customer are aggregated over the address table first (combined
map-side, so a house account holding a third of the rows costs one row per
partition) and only then joined to the scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstitch.concurrency import run_together
from backstitch.functions.text import default_pair_text, verdict
from backstitch.operators.compare import multiset_difference
from backstitch.operators.digest import ordered_checksum
from backstitch.operators.ids import assign_dense_ids
from backstitch.operators.membership import any_not_in, distinct_nonnull, filter_by_keys
from backstitch.operators.skew import join_dimension, remembered_count


def _scope_ids(scope: DataFrame, key: str = "entity_id") -> DataFrame:
    return distinct_nonnull(scope, key, "parent_id")


def _two_sided(left: DataFrame, right: DataFrame, value: str) -> DataFrame:
    """Put two one-row results side by side without a join: ``l`` and ``r``."""
    both = left.select(F.col(value).alias("_v"), F.lit(0).alias("_side")).unionByName(
        right.select(F.col(value).alias("_v"), F.lit(1).alias("_side"))
    )
    return both.agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("l"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("r"),
    )


def default_checksum(customers: DataFrame) -> DataFrame:
    """One row, ``checksum``: the ordered checksum of the customers' default pairs.

    MD5 of billing-then-shipping texts of rows with both defaults set, in
    ascending ``entity_id`` order, joined by ','. The id is not part of the
    text, and there is no length cap.
    """
    return ordered_checksum(customers, default_pair_text(), "entity_id")


def checksums_match(customers: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One row, ``checksums_match``: 'True' if both ordered checksums are equal and non-null.

    The checksums are equal exactly if the n-th texts of both tables are, for
    every n. So the texts are numbered in id order and compared number by
    number, which any number of tasks can share.
    """

    def numbered(table: DataFrame, name: str) -> DataFrame:
        texts = table.select("entity_id", default_pair_text().alias(name)).where(F.col(name).isNotNull())
        return assign_dense_ids(texts, ["entity_id", name], 1, "n").select("n", name)

    left, right = run_together(lambda: numbered(customers, "l"), lambda: numbered(snapshot, "r"))
    same = F.count(F.lit(1)) == F.count(F.when(F.col("l") == F.col("r"), F.lit(1)))
    return left.join(right, "n", "full_outer").agg(
        verdict(same & (F.count(F.lit(1)) > 0)).alias("checksums_match"))


def checksums_match_strict(customers: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One row: ``checksums_match`` (boolean) and ``differing``, the ids whose pairs differ.

    Ids present in only one table count as differing; nulls equal nulls.
    """
    cols = ["default_billing", "default_shipping"]
    a = customers.select("entity_id", *[F.col(c).alias(f"a_{c}") for c in cols], F.lit(1).alias("a_in"))
    b = snapshot.select("entity_id", *[F.col(c).alias(f"b_{c}") for c in cols], F.lit(1).alias("b_in"))
    j = a.join(b, "entity_id", "full_outer")
    same = F.col("a_in").isNotNull() & F.col("b_in").isNotNull()
    for c in cols:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    differing = j.agg(F.count(F.when(~same, F.lit(1))).alias("differing"))
    return differing.select((F.col("differing") == 0).alias("checksums_match"), "differing")


def _row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def counts_match(table: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One row, ``counts_match``: 'True' if both tables have the same number of rows."""
    sides = _two_sided(_row_count(table), _row_count(snapshot), "n")
    return sides.select(verdict(F.col("l") == F.col("r")).alias("counts_match"))


def new_addresses_added(table: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One row, ``new_addresses_added``: 'True' if ``table`` has more rows than ``snapshot``."""
    sides = _two_sided(_row_count(table), _row_count(snapshot), "n")
    return sides.select(verdict(F.col("l") > F.col("r")).alias("new_addresses_added"))


def incorrect_defaults(customers: DataFrame, ledger: DataFrame, scope: DataFrame) -> DataFrame:
    """Scoped customers for which ``billing NOT IN L OR shipping NOT IN L`` is true.

    L is every ledger address id, under SQL three-valued logic: a null
    default is flagged only when the ledger is empty, and any ledger id
    passes, even another customer's.
    """
    scoped = filter_by_keys(customers, "entity_id", scope, "entity_id").select(
        "entity_id", "default_billing", "default_shipping"
    )
    return any_not_in(scoped, ["default_billing", "default_shipping"], ledger, "address_entity_id")


def _default_slots(customers: DataFrame) -> DataFrame:
    """One row per customer and default column: entity_id, column, address_id."""
    return customers.select(
        "entity_id",
        F.explode(
            F.array(
                F.struct(F.lit("default_billing").alias("column"), F.col("default_billing").alias("address_id")),
                F.struct(F.lit("default_shipping").alias("column"), F.col("default_shipping").alias("address_id")),
            )
        ).alias("_slot"),
    ).select("entity_id", "_slot.column", "_slot.address_id")


def incorrect_defaults_strict(
    customers: DataFrame, ledger: DataFrame, scope: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Per scoped customer and default column that is not its own ledger address: the problem.

    ``problem`` is the first of 'null', 'not_in_ledger', 'missing' (no such
    address) and 'other_customer' (the address's parent is someone else or null).
    """
    scoped = filter_by_keys(customers, "entity_id", scope, "entity_id")
    slots = _default_slots(scoped)
    listed = distinct_nonnull(ledger, "address_entity_id", "_ledger_id").withColumn("_listed", F.lit(True))
    owners = addresses.select(F.col("entity_id").alias("_addr_id"), F.col("parent_id").alias("_owner"),
                              F.lit(True).alias("_exists"))
    with_listed = join_dimension(slots, "address_id", listed, "_ledger_id", "left", skewed=True)
    j = join_dimension(with_listed, "address_id", owners, "_addr_id", "left", skewed=True,
                       dim_rows=remembered_count(addresses))
    problem = (
        F.when(F.col("address_id").isNull(), F.lit("null"))
        .when(F.col("_listed").isNull(), F.lit("not_in_ledger"))
        .when(F.col("_exists").isNull(), F.lit("missing"))
        .when(~F.col("_owner").eqNullSafe(F.col("entity_id")), F.lit("other_customer"))
    )
    return j.select("entity_id", "column", "address_id", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def addresses_per_parent(addresses: DataFrame) -> DataFrame:
    """``parent_id, addresses``: rows per non-null parent, aggregated map-side first."""
    return (
        addresses.where(F.col("parent_id").isNotNull())
        .groupBy("parent_id")
        .agg(F.count(F.lit(1)).alias("addresses"))
    )


def scoped_address_counts(addresses: DataFrame, scope: DataFrame) -> DataFrame:
    """``parent_id, addresses`` for every distinct scope id, 0 included."""
    counts = addresses_per_parent(addresses)
    return _scope_ids(scope).join(counts, "parent_id", "left").select(
        "parent_id", F.coalesce(F.col("addresses"), F.lit(0)).cast("long").alias("addresses")
    )


def address_count_violations(addresses: DataFrame, scope: DataFrame) -> DataFrame:
    """Scoped customers with a number of addresses other than one (0 included)."""
    return scoped_address_counts(addresses, scope).where(F.col("addresses") != 1)


def all_have_one_address(addresses: DataFrame, scope: DataFrame) -> DataFrame:
    """One row, ``all_have_one_address``: the runbook's check after a prune.

    'True' unless some scoped parent has a number of addresses other than 1;
    customers with no address form no group and pass.
    """
    counts = filter_by_keys(addresses_per_parent(addresses), "parent_id", scope, "entity_id")
    bad = counts.agg(F.count(F.when(F.col("addresses") != 1, F.lit(1))).alias("bad"))
    return bad.select(verdict(F.col("bad") == 0).alias("all_have_one_address"))


def all_have_one_address_strict(addresses: DataFrame, scope: DataFrame) -> DataFrame:
    """One row: ``passed`` when every scope id has exactly one address; ``failing`` counts the rest."""
    failing = scoped_address_counts(addresses, scope).agg(
        F.count(F.when(F.col("addresses") != 1, F.lit(1))).alias("failing")
    )
    return failing.select((F.col("failing") == 0).alias("passed"), "failing")


def address_count_mismatch(addresses: DataFrame, snapshot: DataFrame, scope: DataFrame) -> DataFrame:
    """Scoped customers whose number of addresses differs from the snapshot's."""
    now = addresses_per_parent(addresses).withColumnRenamed("addresses", "current")
    then = addresses_per_parent(snapshot).withColumnRenamed("addresses", "backup")
    return (
        _scope_ids(scope)
        .join(now, "parent_id", "left")
        .join(then, "parent_id", "left")
        .select(
            "parent_id",
            F.coalesce(F.col("current"), F.lit(0)).cast("long").alias("current"),
            F.coalesce(F.col("backup"), F.lit(0)).cast("long").alias("backup"),
        )
        .where(F.col("current") != F.col("backup"))
    )


def addresses_restored(addresses: DataFrame, snapshot: DataFrame, scope: DataFrame) -> DataFrame:
    """One row, ``addresses_restored``: the runbook's check after a prune rollback.

    Its join on parent id multiplies both counts alike, so it fails only when
    a scoped parent has rows now and none in the snapshot. Computed as an
    anti join of distinct parents, without the fan-out.
    """
    now = filter_by_keys(distinct_nonnull(addresses, "parent_id", "parent_id"), "parent_id", scope, "entity_id")
    then = distinct_nonnull(snapshot, "parent_id", "parent_id")
    lost = now.join(then, "parent_id", "left_anti")
    return lost.agg(verdict(F.count(F.lit(1)) == 0).alias("addresses_restored"))


def addresses_restored_strict(addresses: DataFrame, snapshot: DataFrame, scope: DataFrame) -> DataFrame:
    """One row: ``passed``, ``extra`` and ``missing`` over the scoped rows of both tables."""
    now = filter_by_keys(addresses, "parent_id", scope, "entity_id", skewed=True)
    then = filter_by_keys(snapshot, "parent_id", scope, "entity_id", skewed=True)
    diff = multiset_difference(now, then.select(*now.columns))
    return diff.select(((F.col("extra") == 0) & (F.col("missing") == 0)).alias("passed"), "extra", "missing")


def next_id(table: DataFrame, key: str = "entity_id") -> DataFrame:
    """One row, ``next_id``: 1 + the largest key; null for an empty table."""
    return table.agg((F.max(key) + 1).cast("long").alias("next_id"))
