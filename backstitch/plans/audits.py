"""Audits of the inputs a migration relies on.

Each one is a report a data team reads before a run: rows the migration or
the prune would silently skip, stale or conflicting inputs, and sizing
estimates. Per-key counts are aggregated before any join, so a hot key (the
house account) is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstitch.functions.ids import digits_value, is_digits
from backstitch.functions.nulls import normalize_nulls, null_if_token
from backstitch.operators.approx import approx_distinct, approx_quantiles, hot_keys
from backstitch.operators.changes import prune_candidates
from backstitch.operators.checks import addresses_per_parent
from backstitch.operators.membership import distinct_nonnull, exclude_keys, filter_by_keys
from backstitch.operators.skew import join_dimension, remembered_count
from backstitch.sources.export import EXPORT_VALUE_COLUMNS, latest_export


def orphan_addresses(addresses: DataFrame, customers: DataFrame) -> DataFrame:
    """Addresses whose parent is null or names no customer: entity_id, parent_id."""
    return exclude_keys(addresses, "parent_id", customers, "entity_id", skewed=True).select("entity_id", "parent_id")


def customers_without_address(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Customers no address points at: entity_id and their (possibly dangling) defaults."""
    parents = distinct_nonnull(addresses, "parent_id", "entity_id")
    return customers.join(parents, "entity_id", "left_anti").select(
        "entity_id", "default_billing", "default_shipping"
    )


def dangling_defaults(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per customer and non-null default column: 'missing' address or 'other_customer''s address."""
    slots = customers.select(
        "entity_id",
        F.explode(
            F.array(
                F.struct(F.lit("default_billing").alias("column"), F.col("default_billing").alias("address_id")),
                F.struct(F.lit("default_shipping").alias("column"), F.col("default_shipping").alias("address_id")),
            )
        ).alias("_slot"),
    ).select("entity_id", "_slot.column", "_slot.address_id").where(F.col("address_id").isNotNull())
    owners = addresses.select(F.col("entity_id").alias("_addr"), F.col("parent_id").alias("_owner"),
                              F.lit(True).alias("_exists"))
    j = join_dimension(slots, "address_id", owners, "_addr", "left", skewed=True,
                       dim_rows=remembered_count(addresses))
    problem = (
        F.when(F.col("_exists").isNull(), F.lit("missing"))
        .when(~F.col("_owner").eqNullSafe(F.col("entity_id")), F.lit("other_customer"))
    )
    return j.select("entity_id", "column", "address_id", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def duplicate_feed_rows(feed: DataFrame) -> DataFrame:
    """Groups of feed rows equal in every column but ``source_ordinal``: first_ordinal, copies, buyer_id."""
    cols = [c for c in feed.columns if c != "source_ordinal"]
    groups = feed.groupBy(*cols).agg(
        F.min("source_ordinal").alias("first_ordinal"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") >= 2).select(
        "first_ordinal", F.col("copies").cast("long"), "buyer_id"
    )


def conflicting_feed_rows(feed: DataFrame) -> DataFrame:
    """Buyers whose rows give two or more distinct (street, city, postcode): variants, feed_rows."""
    cleaned = normalize_nulls(
        feed.where(F.col("buyer_id").isNotNull()).select("buyer_id", "street", "city", "postcode"),
        ["street", "city", "postcode"],
    )
    per_variant = cleaned.groupBy("buyer_id", "street", "city", "postcode").agg(F.count(F.lit(1)).alias("_rows"))
    per_buyer = per_variant.groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_rows").alias("feed_rows")
    )
    return per_buyer.where(F.col("variants") >= 2).select(
        "buyer_id", F.col("variants").cast("long"), F.col("feed_rows").cast("long")
    )


def export_drift(export: DataFrame, customers: DataFrame) -> DataFrame:
    """Exported ids (latest row, all digits) that name no customer or disagree with it.

    ``changed`` is 'missing', or the differing columns among firstname,
    lastname and phone_number in that order; null tokens count as null on
    both sides and nothing is trimmed.
    """
    latest = latest_export(export).where(is_digits(F.col("entity_id"))).select(
        digits_value(F.col("entity_id")).alias("entity_id"),
        *[F.col(c).alias(f"x_{c}") for c in EXPORT_VALUE_COLUMNS],
    )
    live = customers.select(
        "entity_id",
        *[null_if_token(F.col(c)).alias(f"c_{c}") for c in EXPORT_VALUE_COLUMNS],
        F.lit(True).alias("_live"),
    )
    j = latest.join(live, "entity_id", "left")
    diffs = F.concat_ws(
        ",", *[F.when(~F.col(f"x_{c}").eqNullSafe(F.col(f"c_{c}")), F.lit(c)) for c in EXPORT_VALUE_COLUMNS]
    )
    changed = F.when(F.col("_live").isNull(), F.lit("missing")).otherwise(diffs)
    return j.select("entity_id", changed.alias("changed")).where(F.col("changed") != "")


def ledger_orphans(ledger: DataFrame, addresses: DataFrame, scope: DataFrame) -> DataFrame:
    """Ledger entries whose address is gone ('missing') or not an in-scope customer's ('out_of_scope')."""
    owners = addresses.select(F.col("entity_id").alias("_addr"), F.col("parent_id").alias("_owner"),
                              F.lit(True).alias("_exists"))
    scoped = distinct_nonnull(scope, "entity_id", "_scoped").withColumn("_in_scope", F.lit(True))
    owned = join_dimension(ledger, "address_entity_id", owners, "_addr", "left",
                           dim_rows=remembered_count(addresses))
    j = join_dimension(owned, "_owner", scoped, "_scoped", "left", skewed=True)
    reason = (
        F.when(F.col("_exists").isNull(), F.lit("missing"))
        .when(F.col("_in_scope").isNull(), F.lit("out_of_scope"))
    )
    return j.select("id", "address_entity_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def distinct_buyers_estimate(feed: DataFrame) -> DataFrame:
    """One row, ``buyers``: estimated distinct non-null buyer id texts."""
    return approx_distinct(feed, "buyer_id").select(F.col("estimate").alias("buyers"))


def hot_buyers(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Buyer ids with at least ``min_share`` of the rows that have an id: buyer_id, share."""
    return hot_keys(feed, "buyer_id", min_share)


def address_count_quantiles(customers: DataFrame, addresses: DataFrame,
                            probabilities=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Approximate quantiles of addresses per customer (0 included): q, addresses."""
    counts = customers.select("entity_id").join(
        addresses_per_parent(addresses).withColumnRenamed("parent_id", "entity_id"), "entity_id", "left"
    ).select(F.coalesce(F.col("addresses"), F.lit(0)).alias("addresses"))
    return approx_quantiles(counts, "addresses", probabilities).select(
        "q", F.col("value").cast("long").alias("addresses")
    )


def prune_shipping_at_risk(addresses: DataFrame, customers: DataFrame, scope: DataFrame) -> DataFrame:
    """Scoped customers whose shipping default is an address the prune would delete.

    The prune protects only billing defaults, so a separate shipping default
    is left dangling; this lists them before the prune runs.
    """
    deleted = prune_candidates(addresses, customers, scope).select(F.col("entity_id").alias("_deleted"))
    scoped = filter_by_keys(customers, "entity_id", scope, "entity_id").select("entity_id", "default_shipping")
    return scoped.join(deleted, scoped["default_shipping"] == deleted["_deleted"], "left_semi")


def default_pair_changes(customers: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Customers whose (billing, shipping) pair differs from the snapshot's, or who are in only one table.

    The detail behind a failed checksum check: entity_id, the snapshot's pair
    and the current pair (null where a side is absent or null).
    """
    now = customers.select(
        "entity_id", F.col("default_billing").alias("billing"), F.col("default_shipping").alias("shipping"),
        F.lit(True).alias("_now"),
    )
    then = snapshot.select(
        "entity_id", F.col("default_billing").alias("backup_billing"),
        F.col("default_shipping").alias("backup_shipping"), F.lit(True).alias("_then"),
    )
    j = then.join(now, "entity_id", "full_outer")
    same = (
        F.col("_now").isNotNull() & F.col("_then").isNotNull()
        & F.col("billing").eqNullSafe(F.col("backup_billing"))
        & F.col("shipping").eqNullSafe(F.col("backup_shipping"))
    )
    return j.where(~same).select("entity_id", "backup_billing", "backup_shipping", "billing", "shipping")


def repeat_migrations(new_addresses: DataFrame, addresses: DataFrame, ledger: DataFrame) -> DataFrame:
    """New addresses of customers who already have one from an earlier batch: entity_id, parent_id, earlier_address_id.

    Only addresses of the earlier batch's ``ledger`` that still exist count; of several, the highest id is named.
    """
    earlier = filter_by_keys(addresses.select("entity_id", "parent_id"), "entity_id", ledger, "address_entity_id")
    newest = earlier.groupBy("parent_id").agg(F.max("entity_id").alias("earlier_address_id"))
    return new_addresses.select("entity_id", "parent_id").join(newest, "parent_id").select(
        "entity_id", "parent_id", "earlier_address_id"
    )


def published_changes(published: dict[str, DataFrame], customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """How published tables differ from the given ones: table_name, rows and changed.

    ``changed`` counts customers with another default, and addresses with a new id.
    """
    pair = F.struct("default_billing", "default_shipping")
    now = published["customer_entity"].select("entity_id", pair.alias("_now"))
    moved = now.join(customers.select("entity_id", pair.alias("_then")), "entity_id", "left").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("_now").eqNullSafe(F.col("_then"))).alias("changed"))
    known = addresses.select("entity_id", F.lit(True).alias("_known"))
    added = published["customer_address_entity"].select("entity_id").join(known, "entity_id", "left").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_known").isNull()).alias("changed"))
    return moved.select(F.lit("customer_entity").alias("table_name"), "*").unionByName(
        added.select(F.lit("customer_address_entity").alias("table_name"), "*"))
