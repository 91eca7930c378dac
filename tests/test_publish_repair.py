"""A publish that stopped between its two views is found and repaired by a later session."""

from __future__ import annotations

import pytest

from backstitch.sources.catalog import RunCatalog

TABLES = [("addresses", "next_addresses"), ("customers", "next_customers")]


def shown(spark, shop):
    return tuple(spark.table(f"{shop}.{view}").first()[0] for view, _ in TABLES)


@pytest.mark.parametrize("way, result", [("finish", ("new", "new")), ("undo", ("old", "old"))])
def test_repair_of_a_stopped_publish(spark, way, result):
    run = RunCatalog(spark)
    shop = f"{run.name}_shop"
    for age in ("old", "new"):
        for view, table in TABLES:
            run.save(table if age == "new" else f"old_{view}", spark.createDataFrame([(age,)], "age string"))
    run.publish(shop, [(view, f"old_{view}") for view, _ in TABLES])
    assert not run.repair_publish(way) and shown(spark, shop) == ("old", "old")

    run.begin_publish(shop, TABLES)[0].finish(spark)
    assert shown(spark, shop) == ("new", "old")
    later = RunCatalog.reopen(spark.newSession(), run.name)
    assert later.repair_publish(way) and shown(spark, shop) == result
    assert not later.repair_publish("undo") and not later.repair_publish("finish") and shown(spark, shop) == result


def test_undo_of_a_first_publish_removes_its_views(spark):
    run = RunCatalog(spark)
    shop = f"{run.name}_shop"
    run.save("next_addresses", spark.range(1))
    run.save("next_customers", spark.range(1))
    run.begin_publish(shop, TABLES)[0].finish(spark)
    assert run.repair_publish("undo")
    assert not spark.catalog.tableExists(f"{shop}.addresses")
