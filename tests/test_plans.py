"""Plan shape: no Python UDFs, filters and column pruning reach the scan, no
nested-loop join or unpartitioned window over raw rows."""

import inspect

import pytest

from roomsense.plans import analysis_jobs, feedback_jobs, loading_jobs, quality_jobs, survey_jobs, timeline_jobs
from roomsense.operators.timeline import bucket_stats
from roomsense.plans.timelines import tagged_sensor_values
from roomsense.plans.timeline_jobs import period_query
from roomsense.sources.tables import Tables
from tests.conftest import data_dir

MODULES = [timeline_jobs, analysis_jobs, survey_jobs, loading_jobs, quality_jobs, feedback_jobs]
JOBS = [
    (m.__name__.rsplit(".", 1)[1], name, fn)
    for m in MODULES
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if fn.__module__ == m.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "base_dir"]
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def plan_nodes(df) -> list:
    """Every node of the physical plan (the planned plan below adaptive execution)."""
    root = df._jdf.queryExecution().executedPlan()
    nodes, todo = [], [root]
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.inputPlan()
        nodes.append(node)
        children = node.children()
        todo.extend(children.apply(i) for i in range(children.size()))
    return nodes


def _is_global_window(node) -> bool:
    return node.nodeName() == "Window" and node.partitionSpec().isEmpty()


@pytest.mark.parametrize("module,name,job", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_no_python_in_plan(spark, module, name, job):
    df = job(spark, data_dir("0.001"))
    text = plan_text(df)
    assert "EvalPython" not in text and "PythonUDF" not in text
    unpartitioned = [w.toString() for w in plan_nodes(df) if _is_global_window(w)]
    assert not unpartitioned, unpartitioned


def test_sensor_scan_is_pruned_and_filtered(spark):
    t = Tables(spark, data_dir("0.001"))
    q = period_query("1D", rooms=["A-001"])
    df = bucket_stats(tagged_sensor_values(t.readings, t.sensor_measures, q), q.buckets)
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    scan = text.split("(1) Scan parquet", 1)[1].split("\n(2)", 1)[0]
    assert "readings.parquet" in scan
    assert "ReadSchema: struct<time:timestamp_ntz,class:string,data:map<string,string>>" in scan
    assert "GreaterThanOrEqual(time,2025-09-01T00:00)" in scan and "LessThan(time,2026-01-01T00:00)" in scan
    assert "In(class, [A-001])" in scan or "EqualTo(class,A-001)" in scan


def test_session_join_is_an_equi_join(spark):
    plan = plan_text(survey_jobs.session_sensor_stats(spark, data_dir("0.001")))
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
