"""Customer lookup: which existing customers does the feed name?

A feed id names customer n when, read as a number, it equals n (as an
unquoted SQL literal would): leading zeros, spaces and tabs at both ends and
an all-zero fraction still match. The migration itself matches ids as text,
so ids that only match as numbers are looked up but never migrated;
``id_format_mismatches`` lists them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstitch.concurrency import run_together
from backstitch.functions.ids import customer_number
from backstitch.sources.catalog import RunCatalog
from backstitch.sources.export import export_customer_csv, export_keys
from backstitch.tables import FEED_HEADERS

LOOKUP_COLUMNS = ("entity_id", "firstname", "lastname", "phone_number")


def require_columns(df: DataFrame, cols, what: str = "input") -> None:
    """Fail early when ``df`` lacks any of ``cols``."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def named_customers(feed: DataFrame) -> DataFrame:
    """Distinct customer numbers the feed's buyer ids name (``entity_id``)."""
    return (
        feed.select(customer_number(F.col("buyer_id")).alias("entity_id"))
        .where(F.col("entity_id").isNotNull())
        .distinct()
    )


def lookup_customers(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Customers named by at least one feed row: id, names and phone, copied unchanged."""
    return customers.join(named_customers(feed), "entity_id", "left_semi").select(*LOOKUP_COLUMNS)


@dataclass
class Lookup:
    customers: DataFrame
    csv_path: str
    ids: DataFrame


def fetch_customer_details(run: RunCatalog, feed: DataFrame, customers: DataFrame) -> Lookup:
    """Look the feed's customers up, save them as ',' CSV and save their ids, all under ``run``."""
    require_columns(feed, [c for _, c in FEED_HEADERS], "address feed")
    found = run.save("customer_details", lookup_customers(customers, feed))
    csv_path = run.path("customer_details_csv")
    _, ids = run_together(
        lambda: export_customer_csv(found, csv_path),
        lambda: export_keys(found, "entity_id", run.path("customer_ids")),
    )
    return Lookup(customers=found, csv_path=csv_path, ids=ids)


def id_format_mismatches(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyer id texts that name a customer as a number without being its decimal text.

    One row per such text: ``buyer_id``, ``entity_id`` and ``feed_rows``.
    Rows are counted per text first (combined map-side), then matched.
    """
    per_text = feed.where(F.col("buyer_id").isNotNull()).groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("feed_rows")
    )
    named = per_text.withColumn("entity_id", customer_number(F.col("buyer_id"))).where(
        F.col("entity_id").isNotNull() & (F.col("buyer_id") != F.col("entity_id").cast("string"))
    )
    return named.join(customers.select("entity_id"), "entity_id", "left_semi").select(
        "buyer_id", "entity_id", F.col("feed_rows").cast("long")
    )
