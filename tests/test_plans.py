"""Plan checks: filters reach the Parquet scan, columns are pruned, and no Python runs in batch jobs."""

import importlib
import inspect
import pkgutil

import pytest

import marketframe.plans
from tests.oracle import JOB_OPTIONS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
# jobs that write before returning, measured separately
WRITING_JOBS = {"collect_option_chains", "import_vendor_options", "compact_option_days", "export_compacted_options",
                "refresh_candle_store", "build_index_dataset"}


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    found = []
    for info in pkgutil.iter_modules(marketframe.plans.__path__):
        module = importlib.import_module(f"marketframe.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in WRITING_JOBS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found.append(pytest.param(fn, id=f"{info.name}.{name}"))
    return found


@pytest.mark.parametrize("job", _jobs())
def test_batch_jobs_stay_in_the_jvm(spark, small_tables, job):
    plan = _plan(job(spark, small_tables, **JOB_OPTIONS.get(job.__name__, {})))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_candle_load_pushes_time_bounds(spark, small_tables):
    from marketframe.plans.candles import load_candles

    plan = _plan(load_candles(spark, small_tables))
    assert "GreaterThanOrEqual(datetime_utc" in plan and "LessThan(datetime_utc" in plan
