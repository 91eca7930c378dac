"""Physical plans stay on the JVM and avoid plans that break at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from backstitch.plans import jobs

SCALABLE_JOBS = [
    "incorrect_defaults",
    "incorrect_defaults_strict",
    "address_count_mismatch_vs_backup",
    "addresses_restored_strict",
    "dangling_defaults",
    "conflicting_feed_rows",
    "first_feed_row_per_buyer",
    "table_digest",
    "change_set",
    "prune_addresses",
    "id_format_mismatches",
    "feed_header_check",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", SCALABLE_JOBS)
def test_no_python_udf_nested_loop_or_cartesian(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, f"{name} plans {bad}"


def test_first_rows_use_partial_aggregation_not_a_window(spark, data_root):
    plan = plan_of(jobs.first_feed_row_per_buyer(spark, f"{data_root}/sf0.001"))
    assert "Window" not in plan
    assert plan.count("HashAggregate") + plan.count("SortAggregate") + plan.count("ObjectHashAggregate") >= 2


def test_feed_scan_prunes_columns(spark, data_root):
    plan = plan_of(jobs.first_feed_row_per_buyer(spark, f"{data_root}/sf0.001"))
    assert "order_ref" not in plan and "order_date" not in plan
