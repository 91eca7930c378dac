"""Each job with a plain-SQL statement of its answer equals that SQL run by DuckDB.

Runs on the small tables and on the odd copy (nulls, repeated rows, repeated
keys).
"""

from __future__ import annotations

from importlib import resources

import pytest

from backstitch.plans import jobs
from tests.conftest import as_multiset, duck_for

SQL_NAMES = sorted(
    p.name[:-4]
    for p in resources.files("backstitch.plans").joinpath("sql").iterdir()
    if p.name.endswith(".sql") and hasattr(jobs, p.name[:-4])
)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", SQL_NAMES)
def test_job_equals_answer_sql(spark, data_root, dataset, name):
    folder = f"{data_root}/{dataset}"
    result = getattr(jobs, name)(spark, folder)
    expected = duck_for(folder).sql(jobs.answer_sql(name))
    assert list(result.columns) == list(expected.columns)
    assert as_multiset(result.collect()) == as_multiset(expected.fetchall())
