"""Publishing a migration that was prepared earlier onto tables that have changed since.

Customers whose defaults were edited in the meantime, or who are gone, keep what
they have: their prepared addresses are held back for review. The others get
final ids after the address table's current largest one, since the prepared ids
may have been taken.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstitch.operators.changes import append_rows, repoint_defaults
from backstitch.operators.ids import assign_dense_ids
from backstitch.plans.migration import address_defaults, ledger_of, next_start_id
from backstitch.plans.rollback import DEFAULT_COLUMNS
from backstitch.sources.catalog import RunCatalog
from backstitch.tables import ADDRESSES, CUSTOMERS, LEDGER


def outcomes(prepared: DataFrame, customers_then: DataFrame, customers_now: DataFrame) -> DataFrame:
    """``prepared`` with ``outcome``: 'missing' customer, 'edited' defaults, or 'applied'."""
    pair = F.struct(*DEFAULT_COLUMNS)
    both = customers_then.select("entity_id", pair.alias("_then")).join(
        customers_now.select("entity_id", pair.alias("_now")), "entity_id")
    state = both.select(F.col("entity_id").alias("parent_id"), F.col("_then").eqNullSafe(F.col("_now")).alias("_same"))
    outcome = F.when(F.col("_same").isNull(), "missing").when(F.col("_same"), "applied").otherwise("edited")
    return prepared.join(state, "parent_id", "left").withColumn("outcome", outcome).drop("_same")


def publish_prepared(run: RunCatalog, prepared: DataFrame, customers_then: DataFrame, customers: DataFrame,
                     addresses: DataFrame, run_time: dt.datetime, publish_to: str | None = None) -> DataFrame:
    """Apply ``prepared`` addresses to the current tables and publish them, addresses first.

    The run keeps the held-back addresses, and a ledger with the final ids.
    Returns prepared_id, parent_id, outcome and entity_id, the final id (null if held back).
    """
    judged = run.save("judged_addresses", outcomes(prepared.withColumnRenamed("entity_id", "prepared_id"), customers_then, customers))
    held = run.save("held_back_addresses", judged.where(F.col("outcome") != "applied"))
    start = next_start_id(addresses)
    applied = run.save("applied_addresses", assign_dense_ids(judged.where(F.col("outcome") == "applied"), "prepared_id", start))
    run.save(LEDGER, ledger_of(applied, start))
    run.save(ADDRESSES, append_rows(addresses, applied, address_defaults(run_time)))
    run.save(CUSTOMERS, repoint_defaults(customers, applied))
    if publish_to is not None:
        run.publish(publish_to, [(ADDRESSES, ADDRESSES), (CUSTOMERS, CUSTOMERS)])
    columns = ["prepared_id", "parent_id", "outcome"]
    return applied.select(*columns, "entity_id").unionByName(held.select(*columns, F.lit(None).cast("long").alias("entity_id")))
