"""The customer export: reading its latest rows, and saving a lookup as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backstitch.functions.nulls import normalize_nulls
from backstitch.operators.dedup import keep_last

EXPORT_VALUE_COLUMNS = ("firstname", "lastname", "phone_number")
CUSTOMER_CSV_SCHEMA = "entity_id long, firstname string, lastname string, phone_number string"

# CSV options that keep every value exactly: doubled quotes inside quoted
# fields, no trimming on either side, line breaks inside quotes, 'NULL' for
# nulls.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "NULL",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def latest_export(export: DataFrame) -> DataFrame:
    """One row per exported id text: the row with the highest ``export_row``, null tokens as nulls.

    ``entity_id`` stays text ('7' and '07' are different rows); later rows win,
    as when the export is loaded into a dictionary.
    """
    last = keep_last(
        export.select("entity_id", "export_row", *EXPORT_VALUE_COLUMNS), "entity_id", "export_row"
    )
    return normalize_nulls(last, EXPORT_VALUE_COLUMNS)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as headered CSV to a new folder; fails if the folder exists."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("sep", sep).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Read CSV written by ``write_csv`` back with the given schema."""
    return spark.read.options(**CSV_OPTIONS).option("sep", sep).schema(schema).csv(path)


def export_customer_csv(customers: DataFrame, path: str) -> DataFrame:
    """Save a customer lookup as ',' CSV and return what reading it back yields."""
    ordered = customers.select(
        F.col("entity_id").cast("long"), "firstname", "lastname", "phone_number"
    )
    write_csv(ordered, path)
    return read_csv(customers.sparkSession, path, CUSTOMER_CSV_SCHEMA)


def export_keys(keys: DataFrame, key: str, path: str) -> DataFrame:
    """Save the distinct ids of ``key``, one per row, to a new Parquet folder and read them back."""
    keys.select(key).where(F.col(key).isNotNull()).distinct().write.mode("errorifexists").parquet(path)
    return keys.sparkSession.read.parquet(path)
