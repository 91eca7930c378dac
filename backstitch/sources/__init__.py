"""Readers, writers and the run catalog."""

from backstitch.sources.catalog import RunCatalog, new_run_name
from backstitch.sources.export import export_customer_csv, export_keys, latest_export, read_csv, write_csv

__all__ = [
    "RunCatalog",
    "export_customer_csv",
    "export_keys",
    "latest_export",
    "new_run_name",
    "read_csv",
    "write_csv",
]
