"""Adding a migration's new addresses to the address table that is in use.

The rows are fixed first, as a table of the run. A delivery then appends those
whose ids the target lacks, so it can be repeated after any interruption. The
target must have a single writer, as ids are looked up before rows are added.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstitch.operators.changes import rows_like
from backstitch.operators.membership import exclude_keys
from backstitch.plans.migration import address_defaults, plan_new_addresses
from backstitch.sources.catalog import RunCatalog, write_table

DELIVERY = "rows_to_deliver"


def prepare_delivery(run: RunCatalog, feed: DataFrame, export: DataFrame, target: str, run_time: dt.datetime) -> DataFrame:
    """Fix the new addresses that ``target``, a table of addresses, will get, with all its columns."""
    addresses = run.spark.table(target)
    new_rows = plan_new_addresses(run, feed, export, addresses)
    return run.save(DELIVERY, rows_like(addresses, new_rows, address_defaults(run_time)))


def deliver(run: RunCatalog, target: str, key: str = "entity_id") -> int:
    """Append the run's fixed rows to ``target`` unless they are there already; returns how many were missing.

    Each delivery is recorded in the run as ``delivery_<number>``. Only the part
    of ``target`` with ids in the rows' range is read.
    """
    run.spark.catalog.refreshTable(target)
    rows = run.table(DELIVERY)
    low, high = rows.agg(F.min(key), F.max(key)).first()
    there = run.spark.table(target).where(F.col(key).between(F.lit(low), F.lit(high))).select(key)
    number = sum(name.startswith("delivery_") for name in run.created) + 1
    missing = run.save(f"delivery_{number}", exclude_keys(rows, key, there, key))
    count = missing.count()
    if count:
        write_table(missing, target, mode="append")
    return count
