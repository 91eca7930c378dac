"""Generic operators against brute-force versions on small, odd inputs."""

from __future__ import annotations

import hashlib
import random

import duckdb
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from backstitch.functions.text import row_text
from backstitch.operators import (
    any_not_in,
    assign_dense_ids,
    checks,
    keep_first,
    keep_last,
    multiset_difference,
    not_in,
    ordered_checksum,
    ordered_concat,
    table_digest,
)
from backstitch.operators.approx import approx_quantiles, hot_keys

small_ints = st.one_of(st.none(), st.integers(min_value=0, max_value=6))


def duck_not_in(values, keys):
    con = duckdb.connect()
    con.execute("CREATE TABLE v(x INTEGER)")
    con.execute("CREATE TABLE k(y INTEGER)")
    if values:
        con.executemany("INSERT INTO v VALUES (?)", [(x,) for x in values])
    if keys:
        con.executemany("INSERT INTO k VALUES (?)", [(y,) for y in keys])
    return sorted((r[0] is None, r[0] or 0) for r in con.sql("SELECT x FROM v WHERE x NOT IN (SELECT y FROM k)").fetchall())


@settings(max_examples=25, deadline=None)
@given(values=st.lists(small_ints, max_size=8), keys=st.lists(small_ints, max_size=5))
def test_not_in_equals_sql(spark, values, keys):
    v = spark.createDataFrame([(x,) for x in values], "x int")
    k = spark.createDataFrame([(y,) for y in keys], "y int")
    got = sorted((r[0] is None, r[0] or 0) for r in not_in(v, "x", k, "y").collect())
    assert got == duck_not_in(values, keys)


@settings(max_examples=20, deadline=None)
@given(rows=st.lists(st.tuples(small_ints, small_ints), max_size=8), keys=st.lists(small_ints, max_size=5))
def test_any_not_in_equals_sql(spark, rows, keys):
    v = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "id int, a int, b int")
    k = spark.createDataFrame([(y,) for y in keys], "y int")
    got = sorted(r["id"] for r in any_not_in(v, ["a", "b"], k, "y").collect())
    con = duckdb.connect()
    con.execute("CREATE TABLE v(id INTEGER, a INTEGER, b INTEGER)")
    con.execute("CREATE TABLE k(y INTEGER)")
    if rows:
        con.executemany("INSERT INTO v VALUES (?, ?, ?)", [(i, a, b) for i, (a, b) in enumerate(rows)])
    if keys:
        con.executemany("INSERT INTO k VALUES (?)", [(y,) for y in keys])
    want = sorted(r[0] for r in con.sql(
        "SELECT id FROM v WHERE a NOT IN (SELECT y FROM k) OR b NOT IN (SELECT y FROM k)").fetchall())
    assert got == want


def test_dense_ids_are_ordered_and_gapless_across_partitions(spark):
    order = random.Random(7).sample(range(10_000), 500)
    df = spark.createDataFrame([(o, f"r{o}") for o in order], "ord long, v string").repartition(5)
    got = assign_dense_ids(df, "ord", 1001, "id", partitions=7).select("ord", "id").collect()
    expected = {o: 1001 + i for i, o in enumerate(sorted(order))}
    assert {r["ord"]: r["id"] for r in got} == expected


def test_dense_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "ord long")
    assert assign_dense_ids(df, "ord", 5, "id").count() == 0


def test_keep_first_and_last_with_a_hot_key(spark):
    rows = [("hot", i, f"v{i}") for i in range(300)] + [("cold", 5, "only"), (None, 1, "nullkey")]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "k string, o long, v string").repartition(6)
    first = {r["k"]: (r["o"], r["v"]) for r in keep_first(df, "k", "o").collect()}
    last = {r["k"]: (r["o"], r["v"]) for r in keep_last(df, "k", "o").collect()}
    assert first == {"hot": (0, "v0"), "cold": (5, "only"), None: (1, "nullkey")}
    assert last["hot"] == (299, "v299")


@pytest.mark.parametrize("parts,chunk", [(1, 1 << 16), (3, 1 << 16), (8, 1 << 16), (3, 10)])
def test_ordered_checksum_equals_sequential_md5(spark, parts, chunk):
    rows = [(i, None if i % 5 == 0 else f"{i}{i + 1}") for i in random.Random(1).sample(range(1, 400), 120)]
    df = spark.createDataFrame(rows, "id long, t string").repartition(4)
    got = ordered_checksum(df, F.col("t"), "id", partitions=parts, chunk_chars=chunk).first()["checksum"]
    text = ",".join(t for _, t in sorted(rows) if t is not None)
    assert got == hashlib.md5(text.encode()).hexdigest()
    joined = ordered_concat(df, F.col("t"), "id", partitions=parts, chunk_chars=chunk).first()["text"]
    assert joined == text


def test_ordered_checksum_of_nothing_is_null(spark):
    df = spark.createDataFrame([(1, None)], "id long, t string")
    assert ordered_checksum(df, F.col("t"), "id").first()["checksum"] is None


def test_table_digest_ignores_order_and_sees_nulls(spark):
    rows = [(1, "a", None), (2, None, "b"), (3, "a|b", "c"), (3, "a|b", "c")]
    a = spark.createDataFrame(rows, "id long, x string, y string")
    b = spark.createDataFrame(list(reversed(rows)), "id long, x string, y string").repartition(3)
    assert table_digest(a).collect() == table_digest(b).collect()
    moved = spark.createDataFrame([(1, None, "a"), (2, None, "b"), (3, "a|b", "c"), (3, "a|b", "c")],
                                  "id long, x string, y string")
    assert table_digest(moved).first()["digest"] != table_digest(a).first()["digest"]
    texts = [r[0] for r in a.select(row_text(a)).collect()]
    assert texts[0] == "1:1|1:a|N" and texts[2] == "1:3|3:a|b|1:c"
    expected = sum(int(hashlib.md5(t.encode()).hexdigest()[:15], 16) for t in texts)
    assert table_digest(a).first()["digest"] == str(expected)


def test_multiset_difference_counts_repeats(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k long, v string")
    b = spark.createDataFrame([(1, None), (3, "y")], "k long, v string")
    got = multiset_difference(a, b).first()
    assert (got["extra"], got["missing"]) == (2, 1)


def test_hot_keys_and_quantiles(spark):
    rows = [("hot",)] * 400 + [(f"k{i}",) for i in range(600)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "k string")
    got = {r["k"]: r["share"] for r in hot_keys(df, "k", 0.01).collect()}
    assert got == {"hot": pytest.approx(0.4)}
    nums = spark.createDataFrame([(i,) for i in range(1, 1001)], "n long")
    q = {r["q"]: r["value"] for r in approx_quantiles(nums, "n", [0.5, 0.9]).collect()}
    assert abs(q[0.5] - 500) <= 10 and abs(q[0.9] - 900) <= 10


@pytest.mark.parametrize("limit,skewed", [(1_000_000, False), (0, False), (0, True)])
def test_key_set_joins_agree_on_every_path(spark, limit, skewed):
    from backstitch.operators.membership import join_key_set

    rows = [(i, 1 if i % 3 else i % 7) for i in range(300)] + [(1000, None)]
    df = spark.createDataFrame(rows, "id long, k long")
    keys = spark.createDataFrame([(1,), (2,), (None,), (1,)], "k long")
    sampling = {"fraction": 1.0, "min_sample": 1} if skewed else {}
    semi = sorted(r["id"] for r in join_key_set(df, "k", keys, "k", "left_semi", skewed=skewed,
                                                 broadcast_limit=limit, **sampling).collect())
    anti = sorted(r["id"] for r in join_key_set(df, "k", keys, "k", "left_anti", skewed=skewed,
                                                 broadcast_limit=limit, **sampling).collect())
    assert semi == sorted(i for i, k in rows if k in (1, 2))
    assert anti == sorted(i for i, k in rows if k not in (1, 2))


def test_hot_key_split_join_equals_plain_join(spark):
    from backstitch.operators.skew import hot_keys, join_dimension

    big = spark.createDataFrame([(i, 7 if i % 2 else i % 500) for i in range(2000)] + [(9999, None)], "id long, k long")
    dim = spark.createDataFrame([(k, f"d{k}") for k in range(0, 600, 3) if k != 7] + [(7, "hot")], "dk long, v string")
    assert hot_keys(big, "k", fraction=1.0, min_sample=1) == [7]
    for how in ("inner", "left", "left_semi", "left_anti"):
        split = join_dimension(big, "k", dim, "dk", how, skewed=True, broadcast_limit=0, fraction=1.0, min_sample=1)
        plain = big.join(dim, big["k"] == dim["dk"], how)
        assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect())), how


def test_wall_clock_text_ignores_the_session_time_zone(spark):
    import datetime as dt

    from backstitch.functions.text import wall_clock_text

    values = [dt.datetime(2025, 3, 9, 2, 30, 0), dt.datetime(2015, 2, 14, 11, 45, 26, 202960), None]
    df = spark.createDataFrame([(v,) for v in values], "ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(wall_clock_text(F.col("ts"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2025-03-09 02:30:00.000000", "2015-02-14 11:45:26.202960", None]


def test_checksums_by_group_equal_per_group_md5(spark):
    from backstitch.operators.digest import ordered_checksums_by

    rows = [(i, f"{i}x") for i in random.Random(5).sample(range(1, 5000), 900)]
    df = spark.createDataFrame(rows, "id long, t string").repartition(3)
    got = {r["group"]: r["checksum"] for r in
           ordered_checksums_by(df, F.col("t"), "id", F.floor(F.col("id") / 1000), partitions=4).collect()}
    want = {}
    for g in {i // 1000 for i, _ in rows}:
        text = ",".join(t for i, t in sorted(rows) if i // 1000 == g)
        want[g] = hashlib.md5(text.encode()).hexdigest()
    assert got == want


def test_filter_by_literal_keys(spark):
    from backstitch.operators.membership import filter_by_keys

    df = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    assert [r["k"] for r in filter_by_keys(df, "k", [2, None]).collect()] == [2]


def test_checksums_match_compares_texts_in_id_order(spark):
    schema = "entity_id long, default_billing long, default_shipping long"

    def match(left, right):
        tables = (spark.createDataFrame(rows, schema) for rows in (left, right))
        return checks.checksums_match(*tables).first()["checksums_match"]

    assert match([(1, 1, 23), (2, 4, 5)], [(7, 12, 3), (8, None, 1), (9, 4, 5)]) == "True"
    assert match([(1, 1, 23), (2, 4, 5)], [(1, 4, 5), (2, 1, 23)]) == "False"
    assert match([(1, 1, 23)], [(1, 1, 23), (2, 4, 5)]) == "False"
    assert match([(1, None, 1)], [(1, None, 1)]) == match([], []) == "False"
