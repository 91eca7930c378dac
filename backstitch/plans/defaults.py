"""Repair of customers whose default address doesn't exist or belongs to someone else."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backstitch.operators.changes import restore_columns
from backstitch.operators.membership import filter_by_keys
from backstitch.plans.rollback import DEFAULT_COLUMNS
from backstitch.sources.catalog import RunCatalog
from backstitch.tables import CUSTOMERS


def broken_defaults(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per customer with a broken default: entity_id, old_billing, old_shipping and both defaults repaired.

    A default is broken if no address has its id, or that address is not the
    customer's own. The customer's other default takes its place if that is
    sound, else its address with the highest id, else null.
    """
    slots = customers.select("entity_id", F.explode(F.array(*DEFAULT_COLUMNS)).alias("_address")).where(
        F.col("_address").isNotNull())
    owners = addresses.select(F.col("entity_id").alias("_address"), "parent_id")
    wrong = slots.join(owners, "_address", "left").where(~F.col("entity_id").eqNullSafe(F.col("parent_id")))
    wrong = wrong.groupBy("entity_id").agg(F.collect_set("_address").alias("_wrong"))
    own = filter_by_keys(addresses.select("entity_id", "parent_id"), "parent_id", wrong, "entity_id", skewed=True)
    highest = own.groupBy(F.col("parent_id").alias("entity_id")).agg(F.max("entity_id").alias("_highest"))
    found = customers.select("entity_id", *DEFAULT_COLUMNS).join(wrong, "entity_id").join(highest, "entity_id", "left")
    billing, shipping = (F.when(~F.array_contains("_wrong", F.col(c)), F.col(c)) for c in DEFAULT_COLUMNS)

    def repaired(column: str, other: Column) -> Column:
        broken = F.col(column).isNotNull() & F.array_contains("_wrong", F.col(column))
        return F.when(broken, F.coalesce(other, F.col("_highest"))).otherwise(F.col(column)).alias(column)

    return found.select("entity_id", F.col("default_billing").alias("old_billing"), F.col("default_shipping").alias("old_shipping"),
                        repaired("default_billing", shipping), repaired("default_shipping", billing))


def repair_defaults(run: RunCatalog, customers: DataFrame, addresses: DataFrame, publish_to: str | None = None) -> DataFrame:
    """Write the customer table with broken defaults repaired, and publish it.

    Returns the repairs, which the run keeps with the old values as ``repaired_defaults``.
    """
    repairs = run.save("repaired_defaults", broken_defaults(customers, addresses))
    run.save(f"repaired_{CUSTOMERS}", restore_columns(customers, repairs, "entity_id", DEFAULT_COLUMNS, repairs))
    if publish_to is not None:
        run.publish(publish_to, [(CUSTOMERS, f"repaired_{CUSTOMERS}")])
    return repairs
