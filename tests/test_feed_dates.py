"""Late feed rows against a plain pass over the whole feed."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from backstitch.plans import feed_dates


def day_of(text):
    if text is None:
        return None
    if m := re.fullmatch(r"([0-9]{2})/([0-9]{2})/([0-9]{4})", text):
        text = f"{m[3]}-{m[2]}-{m[1]}"
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def late_by_hand(rows):
    rows = sorted((r["source_ordinal"], r["buyer_id"], day_of(r["order_date"])) for r in rows)
    dated = [r for r in rows if r[2]]
    of_buyer = {}
    for ordinal, buyer, day in rows:
        of_buyer.setdefault(buyer, []).append((ordinal, day))
    found = []
    for i, (ordinal, buyer, day) in enumerate(dated):
        near = dated[max(0, i - 10):i] + dated[i + 1:i + 11]
        if 2 * sum(n[2] >= day + dt.timedelta(2) for n in near) > len(near):
            mine = of_buyer[buyer] if buyer is not None else []
            found.append((ordinal, buyer, day, bool(mine) and mine[0][0] == ordinal, sum(bool(d) and d > day for _, d in mine)))
    return found


@pytest.mark.parametrize("range_rows, last", [(100_000, None), (1000, None), (1, 400)])
def test_late_rows_equal_a_plain_pass(spark, data_root, range_rows, last):
    feed = spark.read.parquet(f"{data_root}/sf0.01/address_feed.parquet")
    if last:
        feed = feed.orderBy(F.desc("source_ordinal")).limit(last)
    want = late_by_hand(feed.collect())
    assert sorted(map(tuple, feed_dates.late_rows(feed, range_rows=range_rows).collect())) == want
    assert want


def test_odd_dates_and_buyers(spark):
    texts = ["2025-03-20", "20/03/2025"] * 6 + ["2025-03-01", "01/03/2025", "2025-02-30", "30/02/2025", "2025-3-1", None, " 2025-03-01"]
    rows = [(i, None if i == 12 else "7", t) for i, t in enumerate(texts)]
    feed = spark.createDataFrame(rows, "source_ordinal long, buyer_id string, order_date string")
    got = sorted(map(tuple, feed_dates.late_rows(feed).collect()))
    day = dt.date(2025, 3, 1)
    assert got == [(12, None, day, False, 0), (13, "7", day, False, 12)]
    assert feed_dates.late_rows(feed.limit(0)).count() == 0
