"""Run catalogs: snapshots are independent copies, names are never reused, drops touch only run tables."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from backstitch.sources.catalog import RunCatalog
from backstitch.sources.export import export_customer_csv


def test_snapshot_is_a_copy_and_cannot_be_taken_twice(spark):
    run = RunCatalog(spark)
    source = spark.createDataFrame([(1, "a"), (2, None)], "entity_id long, street string")
    snap = run.snapshot("customer_address_entity", source)
    assert sorted(snap.collect()) == sorted(source.collect())
    with pytest.raises(AnalysisException):
        run.snapshot("customer_address_entity", source)


def test_run_name_cannot_be_reused(spark):
    first = RunCatalog(spark)
    with pytest.raises(AnalysisException):
        RunCatalog(spark, name=first.name)


def test_drop_only_touches_tables_the_run_wrote(spark):
    run = RunCatalog(spark)
    other = RunCatalog(spark)
    df = spark.createDataFrame([(1,)], "entity_id long")
    run.save("new_address_ids", df)
    run.save("keep_me", df)
    other.save("new_address_ids", df)
    assert run.drop(["new_address_ids", "not_made_here"]) == ["new_address_ids"]
    assert not run.exists("new_address_ids") and run.exists("keep_me")
    assert other.exists("new_address_ids")


def test_customer_csv_round_trip_keeps_values(spark):
    run = RunCatalog(spark)
    # Made-up names and phones for the test, with the characters CSV tends to break.
    rows = [
        (1, " padded ", "O'Neil", "NULL"),
        (2, 'say "hi"', "a,b;c", None),
        (3, "two\nlines", "", "\\back"),
    ]
    df = spark.createDataFrame(rows, "entity_id long, firstname string, lastname string, phone_number string")
    back = export_customer_csv(df, run.path("csv"))
    got = {r["entity_id"]: tuple(r)[1:] for r in back.collect()}
    assert got[1] == (" padded ", "O'Neil", None)
    assert got[2] == ('say "hi"', "a,b;c", None)
    assert got[3] == ("two\nlines", "", "\\back")
    with pytest.raises(AnalysisException):
        export_customer_csv(df, run.path("csv"))


def test_drop_run_tables_job_drops_exactly_the_run_tables(spark, data_root):
    from backstitch.plans import jobs

    got = {r["table_name"]: r["dropped"] for r in jobs.drop_run_tables(spark, f"{data_root}/sf0.001").collect()}
    assert got == {
        "backup_customer_entity": True,
        "backup_customer_address_entity": True,
        "new_address_ids": True,
        "migration_scope": True,
        "row_counts": False,
    }
