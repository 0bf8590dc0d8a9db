"""Every job that has an exact SQL statement of its result agrees with it.

The statements sit beside the jobs as ``<JOB>_SQL`` constants; DuckDB runs
them over the same Parquet tables and the two results are compared as
multisets of rows.
"""

import importlib
import pkgutil

import pytest

import marketframe.plans
from tests.oracle import JOB_OPTIONS, compare


def _statements():
    found = []
    for info in pkgutil.iter_modules(marketframe.plans.__path__):
        module = importlib.import_module(f"marketframe.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(module, attr[:-4].lower(), None)
                if callable(job):
                    found.append(pytest.param(job, getattr(module, attr), id=f"{info.name}.{job.__name__}"))
    return found


@pytest.mark.parametrize("job, sql", _statements())
def test_job_matches_sql(spark, small_tables, job, sql):
    n_spark, n_sql, diffs = compare(job(spark, small_tables, **JOB_OPTIONS.get(job.__name__, {})), sql, small_tables)
    assert not diffs, diffs
    assert n_spark == n_sql
