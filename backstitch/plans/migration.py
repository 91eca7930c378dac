"""The address migration: one new default address per known feed buyer.

For each buyer id that equals an exported customer id as text, the buyer's
first feed row (lowest ``source_ordinal``, even if incomplete) becomes a new
address with the export's names and phone (the feed's phone when the
export has none). New ids continue after the address table's largest id, in
feed order. The customer's billing and shipping defaults then point at the
new address. Rows missing a name or phone are quarantined; in 'fail' mode
any such row stops the run from publishing.

The run snapshots both tables first and computes from the snapshots, writes
every output under its run name, validates the next tables and publishes
them only if the checks pass.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstitch.concurrency import run_together
from backstitch.functions.ids import customer_number, digits_value, is_digits
from backstitch.functions.nulls import normalize_nulls
from backstitch.operators.changes import append_rows, repoint_defaults
from backstitch.operators.columns import fill_from_fallback, missing_fields, with_constants
from backstitch.operators.checks import incorrect_defaults, incorrect_defaults_strict
from backstitch.operators.dedup import keep_first
from backstitch.operators.ids import assign_dense_ids
from backstitch.operators.membership import exclude_keys
from backstitch.sources.catalog import RunCatalog
from backstitch.sources.export import latest_export
from backstitch.tables import ADDRESSES, CUSTOMERS, FEED_VALUE_COLUMNS, LEDGER, SCOPE

# Country code set on every new address.
COUNTRY_ID = "AR"
# Fields a new address cannot lack.
REQUIRED_FIELDS = ("firstname", "lastname", "telephone")
FEED_COLUMNS = ("buyer_id", "source_ordinal", *FEED_VALUE_COLUMNS)


def first_rows(feed: DataFrame) -> DataFrame:
    """Each non-null buyer id's first feed row in file order, values raw."""
    rows = feed.select(*FEED_COLUMNS).where(F.col("buyer_id").isNotNull())
    return keep_first(rows, "buyer_id", "source_ordinal").select(*FEED_COLUMNS)


def enrich_feed(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Feed rows joined to the customers they name (by ``buyer_id`` text); address fields stay the feed's."""
    return feed.join(customers, "buyer_id")


def choose_rows(feed: DataFrame, export: DataFrame) -> DataFrame:
    """The chosen feed row of every buyer that is an exported customer, with what it becomes.

    Columns: the feed row (null tokens turned into nulls), the export's names
    and phone, ``telephone`` (export phone, else the row's), ``phone_source``,
    ``parent_id`` and ``reason`` (missing fields, '' when the row is usable).
    Later rows of the same buyer are never used as a substitute.
    """
    customers = latest_export(export).select(
        F.col("entity_id").alias("buyer_id"), "firstname", "lastname", "phone_number"
    )
    chosen = enrich_feed(normalize_nulls(first_rows(feed), FEED_VALUE_COLUMNS), customers)
    chosen = fill_from_fallback(chosen, "telephone", "phone_number", "buyer_phone")
    return chosen.select(
        *FEED_COLUMNS,
        "firstname",
        "lastname",
        "phone_number",
        "telephone",
        F.when(F.col("phone_number").isNotNull(), F.lit("export")).otherwise(F.lit("feed")).alias("phone_source"),
        customer_number(F.col("buyer_id")).alias("parent_id"),
        missing_fields(REQUIRED_FIELDS).alias("reason"),
    )


def unmatched_feed_rows(feed: DataFrame, export: DataFrame) -> DataFrame:
    """Feed rows whose buyer id equals no exported id as text, null ids included."""
    return exclude_keys(feed, "buyer_id", export, "entity_id", skewed=True)


def scope_of(export: DataFrame, chosen: DataFrame) -> DataFrame:
    """The customers a run covers: all-digit exported ids as numbers, minus customers of whom every chosen row was rejected.

    '7' and '07' name the same customer, who stays in when one of them has an
    accepted row, since that customer gets a new address.

    Exported customers without any feed row stay in, so later checks,
    prunes and rollbacks see them; quarantined customers leave, so a prune
    cannot take their addresses.
    """
    ids = export.where(is_digits(F.col("entity_id"))).select(digits_value(F.col("entity_id")).alias("entity_id"))
    left = (
        chosen.select(digits_value(F.col("buyer_id")).alias("entity_id"), (F.col("reason") == "").alias("_accepted"))
        .where(F.col("entity_id").isNotNull())
        .groupBy("entity_id").agg(F.max("_accepted").alias("_accepted")).where(~F.col("_accepted"))
    )
    return ids.distinct().join(left, "entity_id", "left_anti")


def next_start_id(addresses: DataFrame) -> int:
    """1 + the largest address id, or 1 for an empty table (a scalar)."""
    top = addresses.agg(F.max("entity_id").alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def new_address_rows(chosen: DataFrame, start_id: int, country_id: str = COUNTRY_ID, materialize=None) -> DataFrame:
    """Accepted chosen rows with dense ids from ``start_id`` in feed order."""
    accepted = with_constants(chosen.where(F.col("reason") == ""), {"country_id": country_id}).select(
        "parent_id",
        "street",
        "city",
        "postcode",
        "country_id",
        "firstname",
        "lastname",
        "telephone",
        "source_ordinal",
        "buyer_id",
        "phone_source",
    )
    numbered = assign_dense_ids(accepted, "source_ordinal", start_id, "entity_id", materialize=materialize)
    return numbered.select(
        "entity_id",
        "parent_id",
        "street",
        "city",
        "postcode",
        "country_id",
        "firstname",
        "lastname",
        "telephone",
        "source_ordinal",
        "buyer_id",
        "phone_source",
    )


def ledger_of(new_addresses: DataFrame, start_id: int) -> DataFrame:
    """``id`` from 1 in ascending address id (ids are dense from ``start_id``), ``address_entity_id``."""
    return new_addresses.select(
        (F.col("entity_id") - F.lit(start_id) + 1).cast("long").alias("id"),
        F.col("entity_id").cast("long").alias("address_entity_id"),
    )


def address_defaults(run_time: dt.datetime) -> dict:
    """Values for the address columns a migration does not set."""
    stamp = F.lit(run_time.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return {"created_at": stamp, "updated_at": stamp, "is_active": F.lit(1)}


def plan_new_addresses(run: RunCatalog, feed: DataFrame, export: DataFrame, addresses: DataFrame) -> DataFrame:
    """The addresses a migration would create, saved under ``run`` with their final ids; no table changes."""
    chosen, start = run_together(
        lambda: run.save("chosen_rows", choose_rows(feed, export)), lambda: next_start_id(addresses)
    )
    return run.save(
        "new_addresses", new_address_rows(chosen, start, materialize=lambda df: df.checkpoint(eager=True))
    )


@dataclass
class Migration:
    """Everything a migration run wrote, and its verdicts."""

    run: RunCatalog
    start_id: int
    customers_snapshot: DataFrame
    addresses_snapshot: DataFrame
    chosen: DataFrame
    new_addresses: DataFrame
    rejected: DataFrame
    ledger: DataFrame
    scope: DataFrame
    next_customers: DataFrame
    next_addresses: DataFrame
    checks: dict = field(default_factory=dict)
    published: bool = False


def migrate_addresses(
    run: RunCatalog,
    feed: DataFrame,
    export: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    country_id: str = COUNTRY_ID,
    on_invalid: str = "quarantine",
    start_id: int | None = None,
    publish_to: str | None = None,
    run_time: dt.datetime | None = None,
    snapshots: tuple[DataFrame, DataFrame] | None = None,
) -> Migration:
    """Run the migration under ``run`` and publish to ``publish_to`` if every check passes.

    ``on_invalid`` is 'quarantine' (migrate the usable rows, keep the rest in
    ``rejected_rows``) or 'fail' (publish nothing if any row is rejected).
    """
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError("on_invalid must be 'quarantine' or 'fail'")
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    # The run assumes a single writer, so the starting id can be read from the
    # input while the snapshots of that same input are written.
    steps = [
        lambda: run.save("chosen_rows", choose_rows(feed, export)),
        lambda: start_id if start_id is not None else next_start_id(addresses),
    ]
    if snapshots is None:
        steps += [lambda: run.snapshot(CUSTOMERS, customers), lambda: run.snapshot(ADDRESSES, addresses)]
        chosen, start, customers_snapshot, addresses_snapshot = run_together(*steps)
    else:
        chosen, start = run_together(*steps)
        customers_snapshot, addresses_snapshot = snapshots
    new_addresses = run.save(
        "new_addresses",
        new_address_rows(chosen, start, country_id, materialize=lambda df: df.checkpoint(eager=True)),
    )
    rejected, ledger, scope, next_addresses, next_customers = run_together(
        lambda: run.save(
            "rejected_rows", chosen.where(F.col("reason") != "").select("source_ordinal", "buyer_id", "reason")
        ),
        lambda: run.save(LEDGER, ledger_of(new_addresses, start)),
        lambda: run.save(SCOPE, scope_of(export, chosen)),
        lambda: run.save(ADDRESSES, append_rows(addresses_snapshot, new_addresses, address_defaults(run_time))),
        lambda: run.save(CUSTOMERS, repoint_defaults(customers_snapshot, new_addresses)),
    )
    migration = Migration(
        run=run,
        start_id=start,
        customers_snapshot=customers_snapshot,
        addresses_snapshot=addresses_snapshot,
        chosen=chosen,
        new_addresses=new_addresses,
        rejected=rejected,
        ledger=ledger,
        scope=scope,
        next_customers=next_customers,
        next_addresses=next_addresses,
    )
    migration.checks = publish_checks(migration, on_invalid)
    if publish_to is not None and migration.checks["published"]:
        run.publish(publish_to, [(ADDRESSES, ADDRESSES), (CUSTOMERS, CUSTOMERS)])
        migration.published = True
    return migration


def publish_checks(m: Migration, on_invalid: str = "fail") -> dict:
    """The strict gate: no rejects (in fail mode), ledger equals the new ids, ids fresh, defaults own.

    The four verdicts are one-row aggregates unioned into a single job; only
    four numbers reach the driver.
    """
    ids = m.new_addresses.select(F.col("entity_id").alias("_id"), F.lit(1).alias("_new"))
    listed = m.ledger.select(F.col("address_entity_id").alias("_id"), F.lit(1).alias("_ledger"))
    ledger_gaps = ids.join(listed, "_id", "full_outer").agg(
        F.count(F.when(F.col("_new").isNull() | F.col("_ledger").isNull(), F.lit(1))).alias("bad")
    )
    clashes = m.addresses_snapshot.join(ids, m.addresses_snapshot["entity_id"] == ids["_id"], "left_semi").agg(
        F.count(F.lit(1)).alias("bad")
    )
    own = m.new_addresses.groupBy("parent_id").agg(F.max("entity_id").alias("_own"))
    migrated = m.next_customers.join(own, m.next_customers["entity_id"] == own["parent_id"])
    wrong = migrated.agg(
        F.count(
            F.when(
                ~F.col("default_billing").eqNullSafe(F.col("_own"))
                | ~F.col("default_shipping").eqNullSafe(F.col("_own")),
                F.lit(1),
            )
        ).alias("bad")
    )
    rejects = m.rejected.agg(F.count(F.lit(1)).alias("bad"))
    parts = [rejects, ledger_gaps, clashes, wrong]
    tagged = [p.select(F.lit(i).alias("check"), "bad") for i, p in enumerate(parts)]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    bad = {r["check"]: r["bad"] for r in union.collect()}
    checks = {
        "no_rejects": on_invalid == "quarantine" or bad[0] == 0,
        "ledger_matches": bad[1] == 0,
        "ids_fresh": bad[2] == 0,
        "defaults_own_new_address": bad[3] == 0,
    }
    checks["published"] = all(checks.values())
    return checks


def migration_verdicts(m: Migration) -> DataFrame:
    """One row: ``new_addresses_added`` and ``incorrect_default_customers`` for the next tables."""
    after, before, wrong = run_together(
        m.next_addresses.count,
        m.addresses_snapshot.count,
        lambda: incorrect_defaults(m.next_customers, m.ledger, m.scope).count(),
    )
    grew = after > before
    spark = m.run.spark
    return spark.createDataFrame(
        [("True" if grew else "False", wrong)],
        "new_addresses_added string, incorrect_default_customers long",
    )


def strict_default_problems(m: Migration) -> DataFrame:
    """The strict default check over the next tables."""
    return incorrect_defaults_strict(m.next_customers, m.ledger, m.scope, m.next_addresses)


def plan_summary(feed: DataFrame, export: DataFrame, addresses: DataFrame) -> DataFrame:
    """A dry run: what a migration of ``feed`` would do, without writing anything.

    One row: feed rows, distinct buyer ids, buyers matching the export,
    accepted and rejected chosen rows, feed rows matching no exported id, and
    the id range the new addresses would take (null when none is accepted).
    """
    chosen = choose_rows(feed, export)
    ids = export.select(F.col("entity_id").alias("_exported")).distinct().withColumn("_matched", F.lit(1))
    per_buyer = feed.groupBy("buyer_id").agg(F.count(F.lit(1)).alias("_rows"))
    flagged = per_buyer.join(ids, F.col("buyer_id") == F.col("_exported"), "left")
    feed_stats = flagged.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("feed_rows"),
        F.count("buyer_id").alias("buyers"),
        F.coalesce(F.sum(F.when(F.col("_matched").isNull(), F.col("_rows"))), F.lit(0)).alias("unmatched_rows"),
    )
    chosen_stats = chosen.agg(
        F.count(F.lit(1)).alias("matched_buyers"),
        F.count(F.when(F.col("reason") == "", F.lit(1))).alias("accepted"),
        F.count(F.when(F.col("reason") != "", F.lit(1))).alias("rejected"),
    )
    start = next_start_id(addresses)
    row = feed_stats.first().asDict() | chosen_stats.first().asDict()
    first_id = start if row["accepted"] else None
    last_id = start + row["accepted"] - 1 if row["accepted"] else None
    spark = feed.sparkSession
    return spark.createDataFrame(
        [(row["feed_rows"], row["buyers"], row["matched_buyers"], row["accepted"], row["rejected"],
          row["unmatched_rows"], first_id, last_id)],
        "feed_rows long, buyers long, matched_buyers long, accepted long, rejected long, "
        "unmatched_rows long, first_id long, last_id long",
    )
