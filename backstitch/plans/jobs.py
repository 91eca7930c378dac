"""Ready-to-run jobs over a folder of shop tables.

Every function here takes a SparkSession and the folder holding the tables
(one ``<name>.parquet`` per table) and returns a DataFrame. Jobs that write
(snapshots, ledgers, quarantine, CSV exports, next table versions) do so
under a fresh run database in the shared folder named by
``spark.checkpoint.dir``. Where a job's answer can also be stated as plain
SQL, the statement lives in ``plans/sql/<job>.sql`` and the tests compare
the two.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backstitch.concurrency import run_together
from backstitch.functions.nulls import normalize_nulls
from backstitch.operators import checks
from backstitch.operators.changes import prune_superseded as superseded_rows
from backstitch.operators.compare import change_set as change_set_of
from backstitch.operators.digest import ordered_concat, table_digest as digest_of
from backstitch.plans import (
    audits, backup, defaults, feed_dates, feed_update, late_publish, lookup, migration, prune, rollback, runbook,
)
from backstitch.sources.catalog import RunCatalog
from backstitch.sources.export import export_customer_csv as export_csv
from backstitch.sources.export import latest_export
from backstitch.sources.feed_csv import feed_records, header_check, malformed_records, read_bound_rows, read_feed_lines
from backstitch.tables import (
    ADDRESSES,
    ADDRESS_COLUMNS,
    ADDRESSES_BACKUP,
    ALL_TABLES,
    CUSTOMERS,
    CUSTOMERS_BACKUP,
    FEED_HEADERS,
    FEED_VALUE_COLUMNS,
    LEDGER,
    SCOPE,
    ShopTables,
)

# The database whose views name the live customer and address tables.
PUBLISHED_DB = "shop"

NEW_ADDRESS_COLUMNS = (
    "entity_id", "parent_id", "street", "city", "postcode", "country_id",
    "firstname", "lastname", "telephone", "source_ordinal",
)


def answer_sql(name: str) -> str:
    """The plain-SQL statement of a job's answer, over views named like the tables."""
    return resources.files("backstitch.plans").joinpath("sql", f"{name}.sql").read_text()


def _tables(spark: SparkSession, folder: str) -> ShopTables:
    return ShopTables(spark, folder)


def _run(spark: SparkSession) -> RunCatalog:
    return RunCatalog(spark)


# Checksums, digests and counts ------------------------------------------------


def ordered_default_checksum(spark: SparkSession, folder: str) -> DataFrame:
    """The runbook's ordered checksum of default pairs, for the live and backup customers."""
    t = _tables(spark, folder)
    live = checks.default_checksum(t.customers).select(F.lit(CUSTOMERS).alias("table_name"), "checksum")
    backup = checks.default_checksum(t.customers_backup).select(
        F.lit(CUSTOMERS_BACKUP).alias("table_name"), "checksum"
    )
    return live.unionByName(backup)


def table_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Order-free fingerprints of the live and backup address tables."""
    t = _tables(spark, folder)
    live = digest_of(t.addresses).select(F.lit(ADDRESSES).alias("table_name"), "rows", "digest")
    backup = digest_of(t.addresses_backup.select(*t.addresses.columns)).select(
        F.lit(ADDRESSES_BACKUP).alias("table_name"), "rows", "digest"
    )
    return live.unionByName(backup)


def next_address_id(spark: SparkSession, folder: str) -> DataFrame:
    """The next free address id."""
    return checks.next_id(_tables(spark, folder).addresses)


def concat_ledger_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger's address ids, ascending, as one ','-joined text."""
    ledger = _tables(spark, folder).ledger
    return ordered_concat(ledger, F.col("address_entity_id").cast("string"), "address_entity_id").select(
        F.col("text").alias("ids")
    )


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the nine input tables, for reconciliation."""
    t = _tables(spark, folder)
    parts = [t[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name in ALL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Validations ------------------------------------------------------------------


def checksums_match(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return checks.checksums_match(t.customers, t.customers_backup)


def checksums_match_strict(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return checks.checksums_match_strict(t.customers, t.customers_backup)


def counts_match(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return checks.counts_match(t.addresses, t.addresses_backup)


def new_addresses_added(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return checks.new_addresses_added(t.addresses, t.addresses_backup)


def incorrect_defaults(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return checks.incorrect_defaults(t.customers, t.ledger, t.scope)


def incorrect_defaults_strict(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return checks.incorrect_defaults_strict(t.customers, t.ledger, t.scope, t.addresses)


def all_have_one_address(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return checks.all_have_one_address(t.addresses, t.scope)


def all_have_one_address_strict(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return checks.all_have_one_address_strict(t.addresses, t.scope)


def addresses_restored(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return checks.addresses_restored(t.addresses, t.addresses_backup, t.scope)


def addresses_restored_strict(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return checks.addresses_restored_strict(t.addresses, t.addresses_backup, t.scope)


def address_count_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return checks.address_count_violations(t.addresses, t.scope)


def address_count_mismatch_vs_backup(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return checks.address_count_mismatch(t.addresses, t.addresses_backup, t.scope)


# Sources and sinks --------------------------------------------------------------


def read_address_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw feed files (held as lines) into rows bound by header name.

    The per-file header check is written next to the rows, so a file
    lacking a required column is visible before its null columns are used;
    the parsed rows are persisted with their ordinals under the run.
    """
    t = _tables(spark, folder)
    run = _run(spark)
    records = run.save("feed_records", feed_records(t.feed_lines))
    _, rows = run_together(
        lambda: run.save("feed_header_check", header_check(t.feed_lines, records)),
        lambda: run.save("feed_rows", read_bound_rows(records)),
    )
    return rows


def feed_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed file: are the five required column names in its header, and how many data records."""
    return header_check(_tables(spark, folder).feed_lines)


def feed_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records whose field count differs from their header's, written to a quarantine table."""
    t = _tables(spark, folder)
    run = _run(spark)
    return run.save("malformed_feed_records", malformed_records(t.feed_lines))


def read_customer_export_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The customer export with the last row winning per id text."""
    return latest_export(_tables(spark, folder).export).select(
        "entity_id", "export_row", "firstname", "lastname", "phone_number"
    )


def export_customer_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The customer lookup saved as ',' CSV in a new folder and read back."""
    t = _tables(spark, folder)
    run = _run(spark)
    found = lookup.lookup_customers(t.customers, t.feed)
    return export_csv(found, run.path("customer_details_csv"))


def snapshot_table(spark: SparkSession, folder: str) -> DataFrame:
    """A run-named copy of the address table, read back from its own files."""
    t = _tables(spark, folder)
    run = _run(spark)
    return run.snapshot(ADDRESSES, t.addresses).select("entity_id", "parent_id", "street", "created_at")


def incremental_backup(spark: SparkSession, folder: str) -> DataFrame:
    """The address rows that changed since the last full backup, stored on their own and checked by restoring from both."""
    t = _tables(spark, folder)
    return backup.back_up_changes(_run(spark), ADDRESSES, t.addresses_backup, t.addresses)


def change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts, updates and deletes from the customer backup to the live table, written for review."""
    t = _tables(spark, folder)
    run = _run(spark)
    return run.save("customer_change_set", change_set_of(t.customers_backup, t.customers, "entity_id"))


def drop_run_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Take a run's snapshots, ledger and scope, sign off, drop exactly those, and list what remains.

    One row per table the run wrote: ``table_name`` and ``dropped``.
    """
    t = _tables(spark, folder)
    run = _run(spark)
    run_together(
        lambda: run.snapshot(CUSTOMERS, t.customers),
        lambda: run.snapshot(ADDRESSES, t.addresses),
        lambda: run.save(LEDGER, t.ledger),
        lambda: run.save(SCOPE, t.scope),
        lambda: run.save("row_counts", row_counts(spark, folder)),
    )
    written = list(run.created)
    dropped = set(run.drop([LEDGER, SCOPE, f"backup_{CUSTOMERS}", f"backup_{ADDRESSES}"]))
    remaining = {row.name for row in spark.catalog.listTables(run.name)}
    rows = [(name, name in dropped and name not in remaining) for name in written]
    return spark.createDataFrame(rows, "table_name string, dropped boolean")


# Feed preparation -------------------------------------------------------------------


def clean_address_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's address columns with exact null tokens turned into nulls."""
    feed = _tables(spark, folder).feed.select("source_ordinal", "buyer_id", *FEED_VALUE_COLUMNS)
    return normalize_nulls(feed, FEED_VALUE_COLUMNS)


def feed_order_date_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows dated days before the rows around them, and whether their buyer's first row is one of them."""
    return feed_dates.late_rows(_tables(spark, folder).feed)


def first_feed_row_per_buyer(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer id's first feed row in file order, raw."""
    return migration.first_rows(_tables(spark, folder).feed)


# The migration -------------------------------------------------------------------------


def _migrate(spark: SparkSession, folder: str, publish_to: str | None = PUBLISHED_DB) -> migration.Migration:
    """Run the migration; its tables are published, addresses first, if all its checks pass. Reports don't publish."""
    t = _tables(spark, folder)
    return migration.migrate_addresses(_run(spark), t.feed, t.export, t.customers, t.addresses, publish_to=publish_to)


def _planned(spark: SparkSession, folder: str) -> DataFrame:
    """The next migration's new addresses, without migrating."""
    t = _tables(spark, folder)
    return migration.plan_new_addresses(_run(spark), t.feed, t.export, t.addresses)


def migrate_new_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The new addresses a migration creates (quarantine mode)."""
    return _migrate(spark, folder).new_addresses.select(*NEW_ADDRESS_COLUMNS)


def migrate_customer_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """The next customer table's defaults after a migration."""
    return _migrate(spark, folder).next_customers.select("entity_id", "default_billing", "default_shipping")


def migrate_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The migration run's ledger."""
    return _migrate(spark, folder).ledger.select("id", "address_entity_id")


def migrate_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen feed rows that lack a name or phone, written to a quarantine table."""
    t = _tables(spark, folder)
    rejected = migration.choose_rows(t.feed, t.export).where(F.col("reason") != "")
    return _run(spark).save("rejected_rows", rejected.select("source_ordinal", "buyer_id", "reason"))


def migrate_unmatched_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows whose buyer id matches no exported id as text."""
    t = _tables(spark, folder)
    return migration.unmatched_feed_rows(t.feed, t.export).select("source_ordinal", "buyer_id")


def phone_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per new address, whether its phone came from the export or the feed."""
    return _planned(spark, folder).select("entity_id", F.col("phone_source").alias("source"))


def repeat_migrations(spark: SparkSession, folder: str) -> DataFrame:
    """New addresses of customers who already got one from the earlier batch."""
    t = _tables(spark, folder)
    return audits.repeat_migrations(_planned(spark, folder), t.addresses, t.ledger)


def customer_scope(spark: SparkSession, folder: str) -> DataFrame:
    """The customers a run covers, written as a one-column table under the run name."""
    t = _tables(spark, folder)
    run = _run(spark)
    return run.save(SCOPE, migration.scope_of(t.export, migration.choose_rows(t.feed, t.export)))


def fetch_customer_details(spark: SparkSession, folder: str) -> DataFrame:
    """The existing customers the feed names, saved as CSV with their ids, for the migration."""
    t = _tables(spark, folder)
    return lookup.fetch_customer_details(_run(spark), t.feed, t.customers).customers


def id_format_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return lookup.id_format_mismatches(t.feed, t.customers)


def migration_checks(spark: SparkSession, folder: str) -> DataFrame:
    """After a migration: were addresses added, and how many scoped customers miss a ledger default."""
    return migration.migration_verdicts(_migrate(spark, folder, publish_to=None))


def gated_migration_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Fail-mode migration published only when every strict check passes: check, passed."""
    m = runbook.gated_migration(_run(spark), _tables(spark, folder), PUBLISHED_DB)
    return runbook.gate_rows(spark, m.checks)


def prune_superseded(spark: SparkSession, folder: str) -> DataFrame:
    """The optional step: each migrated customer's other addresses, recorded for rollback."""
    m = _migrate(spark, folder, publish_to=None)
    rows = superseded_rows(m.addresses_snapshot, m.new_addresses)
    return m.run.save("superseded_addresses", rows).select("entity_id", "parent_id")


def migrate_in_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the raw feed files one after another, continuing ids across files."""
    t = _tables(spark, folder)
    run = _run(spark)
    rows = run.save("feed_rows", read_feed_lines(t.feed_lines))
    return runbook.migrate_in_batches(run, rows, t.export, t.addresses).select(
        "file_name", "entity_id", "parent_id", "source_ordinal"
    )


def update_from_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The whole update: raw feed files and live customers to published new default addresses."""
    t = _tables(spark, folder)
    return feed_update.update_from_feed_files(_run(spark), t.feed_lines, t.customers, t.addresses, PUBLISHED_DB)


def resume_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose defaults the stopped batch never repointed, and the repaired customer table."""
    t = _tables(spark, folder)
    run = _run(spark)
    pending = run.save("pending_defaults", runbook.resume_migration(t.customers, t.ledger, t.addresses, t.scope))
    runbook.repair_defaults(run, t.customers, pending)
    return pending


def migration_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return runbook.migration_round_trip(_run(spark), _tables(spark, folder))


def migration_runbook_report(spark: SparkSession, folder: str) -> DataFrame:
    return runbook.runbook_report(_run(spark), _tables(spark, folder), publish_to=PUBLISHED_DB)


def undo_migrate_and_prune(spark: SparkSession, folder: str) -> DataFrame:
    return runbook.undo_migrate_and_prune(_run(spark), _tables(spark, folder))


# Rollbacks ----------------------------------------------------------------------------


def _roll_back(spark: SparkSession, folder: str) -> rollback.Rollback:
    """Write both rolled-back tables and publish them, customers first."""
    t = _tables(spark, folder)
    return rollback.rollback_migration(_run(spark), t.customers, t.addresses, t.customers_backup, t.ledger, t.scope,
                                       publish_to=PUBLISHED_DB)


def rollback_migration_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table after undoing the saved migration."""
    return _roll_back(spark, folder).customers.select("entity_id", "default_billing", "default_shipping")


def rollback_migration_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The address table after undoing the saved migration."""
    return _roll_back(spark, folder).addresses.select("entity_id", "parent_id")


def rollback_migration_checks(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    back = rollback.rollback_migration(_run(spark), t.customers, t.addresses, t.customers_backup, t.ledger, t.scope)
    return rollback.rollback_verdicts(back.customers, back.addresses, t.customers_backup, t.addresses_backup)


def scope_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return rollback.scope_changes(t.customers, t.customers_backup, t.scope)


def publish_onto_changed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """What became of each address prepared on the backups when it was applied to the current tables."""
    t = _tables(spark, folder)
    prepared = migration.plan_new_addresses(_run(spark), t.feed, t.export, t.addresses_backup)
    return late_publish.publish_prepared(_run(spark), prepared, t.customers_backup, t.customers, t.addresses,
                                         dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), publish_to=PUBLISHED_DB)


def undo_older_batch(spark: SparkSession, folder: str) -> DataFrame:
    """What undoing the saved batch changes after a newer migration has run on top of it."""
    t = _tables(spark, folder)
    newer = _migrate(spark, folder)
    return rollback.undo_older_batch(_run(spark), newer, t.customers_backup, t.ledger, t.scope, publish_to=PUBLISHED_DB)


def repair_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose default address was missing or someone else's, with their old and repaired defaults."""
    t = _tables(spark, folder)
    return defaults.repair_defaults(_run(spark), t.customers, t.addresses, publish_to=PUBLISHED_DB)


def rollback_lost_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Scoped customers whose defaults were edited after the saved batch, which its rollback would overwrite."""
    t = _tables(spark, folder)
    return rollback.lost_edits(t.customers, t.customers_backup, t.ledger, t.scope)


# Prune ------------------------------------------------------------------------------


def prune_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The address table after pruning scoped customers' non-default addresses."""
    t = _tables(spark, folder)
    p = prune.prune_addresses(_run(spark), t.addresses, t.customers, t.scope)
    return p.survivors.select(*ADDRESS_COLUMNS)


def prune_checks(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    p = prune.prune_addresses(_run(spark), t.addresses, t.customers, t.scope)
    deleted = p.deleted.count()
    return spark.createDataFrame(
        [(p.counts_match_before, deleted, p.all_have_one_address)],
        "counts_match_before string, deleted long, all_have_one_address string",
    )


def migrate_then_prune(spark: SparkSession, folder: str) -> DataFrame:
    mp = runbook.migrate_then_prune(_run(spark), _tables(spark, folder))
    return mp.prune.deleted.select("entity_id", "parent_id")


def rollback_prune(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark)
    mp = runbook.migrate_then_prune(run, _tables(spark, folder))
    undone = runbook.undo_prune(run, mp)
    run.save("next_address_id", spark.createDataFrame([(undone.next_id,)], "next_id long"))
    return undone.restored.select("entity_id", "parent_id")


def rollback_prune_next_id(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark)
    mp = runbook.migrate_then_prune(run, _tables(spark, folder))
    return checks.next_id(runbook.undo_prune(run, mp).restored)


def rollback_prune_check(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark)
    mp = runbook.migrate_then_prune(run, _tables(spark, folder))
    return runbook.prune_rollback_verdicts(mp, runbook.undo_prune(run, mp).restored)


# Audits ----------------------------------------------------------------------------------


def orphan_addresses(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audits.orphan_addresses(t.addresses, t.customers)


def customers_without_address(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audits.customers_without_address(t.customers, t.addresses)


def dangling_defaults(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audits.dangling_defaults(t.customers, t.addresses)


def duplicate_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_feed_rows(_tables(spark, folder).feed)


def conflicting_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.conflicting_feed_rows(_tables(spark, folder).feed)


def ledger_orphans(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audits.ledger_orphans(t.ledger, t.addresses, t.scope)


def export_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audits.export_drift(t.export, t.customers)


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return audits.distinct_buyers_estimate(_tables(spark, folder).feed)


def approx_hot_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return audits.hot_buyers(_tables(spark, folder).feed)


def approx_address_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audits.address_count_quantiles(t.customers, t.addresses)


def prune_shipping_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Scoped customers whose separate shipping default the prune would delete."""
    t = _tables(spark, folder)
    return audits.prune_shipping_at_risk(t.addresses, t.customers, t.scope)


def default_pair_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose default pair differs from the backup's (the detail of the checksum check)."""
    t = _tables(spark, folder)
    return audits.default_pair_changes(t.customers, t.customers_backup)


def migration_plan_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run counts and id range of the next migration, before anything is written."""
    t = _tables(spark, folder)
    return migration.plan_summary(t.feed, t.export, t.addresses)
