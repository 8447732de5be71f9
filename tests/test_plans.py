"""Physical plans: pruned scans, pushed filters, no Python evaluation, partial aggregation."""

import pytest

from laneway.plans import people, traffic

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        traffic.sliding_window_stats,
        traffic.multi_resolution_conditions,
        traffic.sensor_silence_report,
        traffic.message_offset_gaps,
        traffic.grouped_summary_stats,
        people.key_constraints,
    ],
)
def test_no_python_in_plan(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_window_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(traffic.sliding_window_stats(spark, sf001))
    assert "ReadSchema: struct<topic:string,topic_partition:int,record_offset:bigint,value:string>" in text
    assert "partial_count" in text


def test_filter_reaches_parquet(spark, sf001):
    text = plan_text(people.filter_project(spark, sf001))
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,20)]" in text
    assert "ReadSchema: struct<name:string,age:int>" in text
