"""Names and column layouts of the shop tables, and a folder-backed loader."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

CUSTOMERS = "customer_entity"
ADDRESSES = "customer_address_entity"
CUSTOMERS_BACKUP = "backup_customer_entity"
ADDRESSES_BACKUP = "backup_customer_address_entity"
LEDGER = "new_address_ids"
SCOPE = "migration_scope"
FEED = "address_feed"
EXPORT = "customer_export"
FEED_LINES = "feed_csv_lines"

# Every input table a reconciliation report counts.
ALL_TABLES = (
    CUSTOMERS,
    CUSTOMERS_BACKUP,
    ADDRESSES,
    ADDRESSES_BACKUP,
    LEDGER,
    SCOPE,
    FEED,
    EXPORT,
    FEED_LINES,
)

# The 26 columns of an address row, in table order.
ADDRESS_COLUMNS = (
    "entity_id",
    "increment_id",
    "parent_id",
    "created_at",
    "updated_at",
    "is_active",
    "city",
    "company",
    "country_id",
    "fax",
    "firstname",
    "lastname",
    "middlename",
    "postcode",
    "prefix",
    "region",
    "region_id",
    "street",
    "suffix",
    "telephone",
    "vat_id",
    "vat_is_valid",
    "vat_request_date",
    "vat_request_id",
    "vat_request_success",
    "delivery_instructions",
)

# The columns a migration sets on a new address.
MIGRATED_ADDRESS_COLUMNS = (
    "entity_id",
    "parent_id",
    "street",
    "city",
    "postcode",
    "country_id",
    "firstname",
    "lastname",
    "telephone",
)

# The five feed headers the migration needs, in the order reports list them,
# with the column each one binds to.
FEED_HEADERS = (
    ("Buyer ID", "buyer_id"),
    ("Street Number", "street"),
    ("City", "city"),
    ("Postal Code", "postcode"),
    ("Buyer Phone Number", "buyer_phone"),
)

FEED_VALUE_COLUMNS = ("street", "city", "postcode", "buyer_phone")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def open_table(spark: SparkSession, source: str) -> DataFrame:
    """A table by catalog name (``db.table``) or by the path of a Parquet folder or file."""
    if "/" in source or ":" in source:
        return spark.read.parquet(source)
    return spark.table(source)


@dataclass
class ShopTables:
    """Lazily opened tables of one shop database stored as a folder of Parquet files."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def addresses(self) -> DataFrame:
        return self[ADDRESSES]

    @property
    def customers_backup(self) -> DataFrame:
        return self[CUSTOMERS_BACKUP]

    @property
    def addresses_backup(self) -> DataFrame:
        return self[ADDRESSES_BACKUP]

    @property
    def ledger(self) -> DataFrame:
        return self[LEDGER]

    @property
    def scope(self) -> DataFrame:
        return self[SCOPE]

    @property
    def feed(self) -> DataFrame:
        return self[FEED]

    @property
    def export(self) -> DataFrame:
        return self[EXPORT]

    @property
    def feed_lines(self) -> DataFrame:
        return self[FEED_LINES]
