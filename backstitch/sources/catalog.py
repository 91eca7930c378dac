"""Run-named tables, snapshots and publishing through the session catalog.

Each run owns a database named after it, located under the shared folder
(``spark.checkpoint.dir``). Its snapshots, ledger, scope, quarantine and next
table versions are managed tables there, written once and read back from
files, so a later change to a source never shows in a copy and a lost
executor loses nothing. Creating the database fails when the run name is
taken, so a run name cannot be reused by accident.

Publishing points a view in a target database at a run table. Views switch
one at a time, so callers publish in an order that never leaves a dangling
default (addresses before customers when migrating, the reverse when rolling
back).
"""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from backstitch.session import shared_dir

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def new_run_name(prefix: str = "run") -> str:
    """A fresh run name: prefix, UTC time and a random suffix."""
    return f"{prefix}_{time.strftime('%Y%m%d_%H%M%S', time.gmtime())}_{uuid.uuid4().hex[:8]}"


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a valid table or run name: {name!r}")
    return name


class RunCatalog:
    """The tables one run writes, in a database of their own."""

    def __init__(self, spark: SparkSession, name: str | None = None, root: str | None = None):
        self.spark = spark
        self.name = _check_name(name or new_run_name())
        self.root = (root or f"{shared_dir(spark)}/backstitch_runs").rstrip("/")
        self.location = f"{self.root}/{self.name}"
        self.created: list[str] = []
        spark.sql(f"CREATE DATABASE `{self.name}` LOCATION '{self.location}'")

    @classmethod
    def reopen(cls, spark: SparkSession, name: str) -> RunCatalog:
        """An existing run by name, in any session that shares its catalog, to resume it or to drop its tables."""
        run = cls.__new__(cls)
        run.spark, run.name = spark, _check_name(name)
        run.location = spark.catalog.getDatabase(name).locationUri.rstrip("/")
        run.root = run.location.rsplit("/", 1)[0]
        run.created = [t.name for t in spark.catalog.listTables(name) if not t.isTemporary]
        return run

    def qualified(self, table: str) -> str:
        return f"`{self.name}`.`{_check_name(table)}`"

    def path(self, name: str) -> str:
        """A fresh folder inside the run's location, for files that are not tables."""
        return f"{self.location}/{_check_name(name)}"

    def save(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new run table and return it read back; fails if it exists."""
        writer = df.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(table))
        self.created.append(table)
        return self.table(table)

    def snapshot(self, table: str, df: DataFrame) -> DataFrame:
        """Copy a whole table to ``backup_<table>`` in this run; fails if that copy exists."""
        return self.save(f"backup_{table}", df)

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.name}`.`{_check_name(table)}`")

    def drop(self, tables: list[str]) -> list[str]:
        """Drop the named tables this run created; anything else is left alone."""
        dropped = []
        for table in tables:
            if table in self.created:
                self.spark.sql(f"DROP TABLE {self.qualified(table)}")
                self.created.remove(table)
                dropped.append(table)
        return dropped

    def publish(self, target_db: str, tables: list[tuple[str, str]]) -> None:
        """Point ``target_db.<name>`` at run tables, in the order given: (name, run table) pairs.

        The switches are noted in the run before the first one, so that a later
        session can repair a publish that stopped half-way (``repair_publish``).
        """
        for switch in self.begin_publish(target_db, tables):
            switch.finish(self.spark)
        self._note("settled", "true")

    def begin_publish(self, target_db: str, tables: list[tuple[str, str]]) -> list[Switch]:
        """Note the intended switches, with what each view shows now, and return them."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{_check_name(target_db)}`")
        switches = [
            Switch(target_db, _check_name(name), f"{self.name}.{_check_name(table)}", _source_of(self.spark, target_db, name))
            for name, table in tables
        ]
        self._note("switches", " ".join("/".join((s.database, s.view, s.after, s.before)) for s in switches), "settled", "false")
        return switches

    def repair_publish(self, way: str) -> bool:
        """Complete ('finish') or take back ('undo') the run's last publish if it stopped half-way; returns whether it had.

        A publish that is complete, or was repaired before, is left as it is.
        """
        if way not in ("finish", "undo"):
            raise ValueError("way must be 'finish' or 'undo'")
        notes = self._notes()
        if notes.get("settled") != "false":
            return False
        switches = [Switch(*text.split("/")) for text in notes["switches"].split()]
        stopped = any(_source_of(self.spark, s.database, s.view) != s.after for s in switches)
        if stopped:
            for switch in switches if way == "finish" else reversed(switches):
                switch.finish(self.spark) if way == "finish" else switch.undo(self.spark)
        self._note("settled", "true")
        return stopped

    def _note(self, *pairs: str) -> None:
        """Keep texts of letters, digits and '_./ ' with the run's database, all at once."""
        listed = ", ".join(f"'{key}' = '{value}'" for key, value in zip(pairs[::2], pairs[1::2]))
        self.spark.sql(f"ALTER DATABASE `{self.name}` SET DBPROPERTIES ({listed})")

    def _notes(self) -> dict[str, str]:
        rows = self.spark.sql(f"DESCRIBE DATABASE EXTENDED `{self.name}`").collect()
        text = next((r["info_value"] for r in rows if r["info_name"] == "Properties"), "")
        return dict(re.findall(r"\((switches|settled),([^)]*)\)", text))


@dataclass(frozen=True)
class Switch:
    """A published view and the tables it shows ``after`` and ``before`` a publish ('' where there was no view)."""

    database: str
    view: str
    after: str
    before: str

    def finish(self, spark: SparkSession) -> None:
        self._show(spark, self.after)

    def undo(self, spark: SparkSession) -> None:
        if self.before:
            self._show(spark, self.before)
        else:
            spark.sql(f"DROP VIEW IF EXISTS `{self.database}`.`{self.view}`")

    def _show(self, spark: SparkSession, table: str) -> None:
        source = ".".join(f"`{part}`" for part in table.split("."))
        spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.`{self.view}` AS SELECT * FROM {source}")


def _source_of(spark: SparkSession, database: str, view: str) -> str:
    """The run table that a published view shows, as ``run.table``; '' if there is no such view."""
    if not spark.catalog.tableExists(f"`{database}`.`{view}`"):
        return ""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{view}`").collect()
    text = next((r["data_type"] for r in rows if r["col_name"] == "View Text"), "")
    found = re.fullmatch(r"SELECT \* FROM `(\w+)`\.`(\w+)`", text)
    if not found:
        raise ValueError(f"{database}.{view} is not a published view")
    return f"{found[1]}.{found[2]}"


def write_table(df: DataFrame, target: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Deliver rows to a catalog table: ``append`` adds files, ``errorifexists`` creates it fresh.

    Overwriting a table the same job reads is refused by Spark; write the
    next version to a new table and switch a view to it instead (``publish``).
    """
    if mode not in ("append", "errorifexists"):
        raise ValueError("mode must be 'append' or 'errorifexists'")
    df.write.format(fmt).mode(mode).saveAsTable(target)


def publish_if(run: RunCatalog, target_db: str, tables: list[tuple[str, str]], checks: dict) -> bool:
    """Publish ``tables`` (in order) only when every check passed; returns whether it did."""
    if not checks or not all(bool(v) for v in checks.values()):
        return False
    run.publish(target_db, tables)
    return True


def drop_run_tables(run: RunCatalog, names: list[str]) -> list[str]:
    """After sign-off, drop the named tables of ``run`` (ledger, scope, snapshots) and nothing else."""
    return run.drop(names)
