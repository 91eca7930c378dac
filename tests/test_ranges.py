"""Differences of two versions of a table by digests of id ranges, and incremental backups."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from backstitch.operators import ranges
from backstitch.plans import backup
from backstitch.sources.catalog import RunCatalog
from tests.conftest import as_multiset


def test_one_changed_row_is_found_step_by_step(spark):
    before = spark.range(0, 20_000).select(F.col("id").alias("entity_id"), F.lit("x").alias("city"))
    after = before.withColumn("city", F.when(F.col("entity_id") == 12_345, None).otherwise(F.col("city")))
    saved = [ranges.range_digests(df, "entity_id", width=8) for df in (before, after)]
    assert [r[0] for r in ranges.narrowed(*saved, steps=3, factor=8).collect()] == [12_345 // 8]
    assert ranges.narrowed(saved[0], saved[0], steps=3, factor=8).count() == 0
    assert [tuple(r) for r in ranges.changed_rows(before, after, "entity_id").collect()] == [(12_345, "put", None)]


def test_backup_of_changes_restores_both_states(spark):
    schema = "entity_id long, street string, region_id int"
    full = spark.createDataFrame([(1, "a", None), (2, None, 5), (3, "c", 1), (200, "é", 1), (-7, "", 0)], schema)
    now = spark.createDataFrame([(1, "a", None), (2, "5", None), (200, "é", 1), (-7, None, 0), (999, None, None)], schema)
    run = RunCatalog(spark)
    changes = backup.back_up_changes(run, "streets", full, now)
    assert as_multiset(changes.collect()) == as_multiset([
        (2, "put", "5", None), (3, "gone", None, None), (-7, "put", None, 0), (999, "put", None, None)])
    assert as_multiset(backup.restore_changes(full, changes).collect()) == as_multiset(now.collect())
    with pytest.raises(AnalysisException):
        backup.back_up_changes(run, "streets", full, now)
    assert backup.back_up_changes(run, "unchanged", full, full).count() == 0
