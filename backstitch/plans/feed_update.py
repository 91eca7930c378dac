"""The whole update as one job: from raw feed files to published new default addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstitch.concurrency import run_together
from backstitch.operators.ids import assign_dense_ids
from backstitch.plans.lookup import fetch_customer_details
from backstitch.plans.migration import migrate_addresses
from backstitch.sources.catalog import RunCatalog
from backstitch.sources.feed_csv import feed_records, header_check, read_bound_rows
from backstitch.tables import ADDRESSES, CUSTOMERS, FEED_VALUE_COLUMNS


def one_feed(run: RunCatalog, lines: DataFrame) -> DataFrame:
    """All files' rows as one feed: ``feed_ordinal`` counts them by file name, then position in the file.

    A file whose header lacks a required name takes no part; it is listed in the run's ``refused_files``.
    """
    records = run.save("feed_records", feed_records(lines))
    files = run.save("feed_files", header_check(lines, records))
    refused, numbered = run_together(
        lambda: run.save("refused_files", files.where(~F.col("has_required"))),
        lambda: assign_dense_ids(
            read_bound_rows(records).join(files.where("has_required"), "file_name", "left_semi"),
            ["file_name", "source_ordinal"], 1, "feed_ordinal"),
    )
    return run.save("feed_rows", numbered)


def update_from_feed_files(run: RunCatalog, lines: DataFrame, customers: DataFrame, addresses: DataFrame,
                           publish_to: str) -> DataFrame:
    """Give every customer named in the files its first address there, publish both tables and list what changed.

    Names and phones come from the live customers. Rows that cannot become an
    address stay in the run's ``rejected_rows`` and do not stop it. One row per
    customer with a new address: its former defaults, the address as published,
    and the feed row that it came from. Raises if a check fails; nothing is
    published then.
    """
    rows = one_feed(run, lines)
    feed = rows.select(F.col("feed_ordinal").alias("source_ordinal"), "buyer_id", *FEED_VALUE_COLUMNS)
    found = fetch_customer_details(run, feed, customers).customers
    export = found.withColumns({"entity_id": F.col("entity_id").cast("string"), "export_row": F.lit(1).cast("long")})
    m = migrate_addresses(run, feed, export, customers, addresses, publish_to=publish_to)
    if not m.published:
        raise RuntimeError(f"checks failed, nothing was published: {m.checks}")
    now = run.spark.table(f"`{publish_to}`.`{CUSTOMERS}`").select("entity_id", F.col("default_billing").alias("address_id"))
    before = m.customers_snapshot.select(
        "entity_id", F.col("default_billing").alias("old_billing"), F.col("default_shipping").alias("old_shipping"))
    address = run.spark.table(f"`{publish_to}`.`{ADDRESSES}`").select(
        F.col("entity_id").alias("address_id"), "street", "city", "postcode", "country_id", "firstname", "lastname", "telephone")
    origin = m.new_addresses.select(F.col("entity_id").alias("address_id"), F.col("source_ordinal").alias("feed_ordinal")).join(
        rows.select("feed_ordinal", "file_name", "source_ordinal"), "feed_ordinal")
    changed = now.join(origin, "address_id").join(address, "address_id").join(before, "entity_id")
    return changed.select("entity_id", "old_billing", "old_shipping", "address_id", "street", "city", "postcode", "country_id",
                          "firstname", "lastname", "telephone", "file_name", "source_ordinal")
