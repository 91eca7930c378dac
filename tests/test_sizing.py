"""Sizing estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from backstitch.plans import jobs


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_estimates_within_bounds(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    feed = spark.read.parquet(f"{folder}/address_feed.parquet")
    exact = feed.where(F.col("buyer_id").isNotNull()).select("buyer_id").distinct().count()
    estimate = jobs.approx_distinct_buyers(spark, folder).first()["buyers"]
    assert abs(estimate - exact) <= 0.02 * exact

    filled = feed.where(F.col("buyer_id").isNotNull())
    total = filled.count()
    shares = {r["buyer_id"]: r["count"] / total for r in filled.groupBy("buyer_id").count().collect()}
    reported = {r["buyer_id"]: r["share"] for r in jobs.approx_hot_buyers(spark, folder).collect()}
    assert {k for k, s in shares.items() if s >= 0.01} <= set(reported)
    for k, s in reported.items():
        assert shares[k] >= 0.005 and abs(s - shares[k]) <= 0.1 * shares[k]

    customers = spark.read.parquet(f"{folder}/customer_entity.parquet")
    addresses = spark.read.parquet(f"{folder}/customer_address_entity.parquet")
    per = addresses.groupBy("parent_id").count()
    counts = sorted(
        (r["n"] for r in customers.join(per, customers.entity_id == per.parent_id, "left")
         .select(F.coalesce("count", F.lit(0)).alias("n")).collect())
    )
    for row in jobs.approx_address_count_quantiles(spark, folder).collect():
        below = sum(1 for c in counts if c < row["addresses"]) / len(counts)
        upto = sum(1 for c in counts if c <= row["addresses"]) / len(counts)
        assert below - 0.01 <= row["q"] <= upto + 0.01
