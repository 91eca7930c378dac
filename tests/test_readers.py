"""Reading raw feed and export files, and the small column and verdict helpers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from backstitch.operators.columns import fill_from_fallback, map_columns, split_required, with_constants
from backstitch.operators.verdicts import (
    compare_scalars,
    groups_with_count_other_than,
    groups_with_unequal_counts,
    join_snapshot,
    none_exist,
    row_count,
)


def write(path, text: str) -> None:
    path.write_bytes(text.encode("utf-8"))


def test_column_helpers(spark):
    df = spark.createDataFrame([("1", None, "9", None), ("2", "5", None, None)], "a string, b string, c string, d string")
    renamed = map_columns(df, {"a": "id", "c": "phone"})
    assert renamed.columns == ["id", "phone"]
    filled = fill_from_fallback(df, "p", "b", "c")
    assert [r["p"] for r in filled.orderBy("a").collect()] == ["9", "5"]
    ok, bad = split_required(with_constants(df, {"k": "AR"}), ["b", "d"])
    assert ok.count() == 0
    assert sorted(r["reason"] for r in bad.collect()) == ["b,d", "d"]


def test_verdict_helpers(spark):
    a = spark.createDataFrame([(1, 10), (1, None), (2, 20)], "k long, v long")
    b = spark.createDataFrame([(1, 10)], "k long, v long")
    assert row_count(a).first()["rows"] == 3
    assert compare_scalars(row_count(a), row_count(b), ">", "grew").first()["grew"] == "True"
    assert compare_scalars(row_count(a), row_count(b), "=", "same").first()["same"] == "False"
    assert none_exist(a.where(F.col("k") > 5), "ok").first()["ok"] == "True"
    assert none_exist(a, "ok").first()["ok"] == "False"
    assert [r["k"] for r in groups_with_count_other_than(a, "k", 1).collect()] == [1]
    assert [r["k"] for r in groups_with_unequal_counts(a.withColumn("w", F.lit(1)), "k", "v", "w").collect()] == [1]
    joined = join_snapshot(a, b, "k", "left")
    assert "backup_v" in joined.columns and joined.count() == 3
