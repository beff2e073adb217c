"""Physical plans: no Python evaluation, filters and projections reach the scan."""

import os

import pytest

from epiflow.plans import evaluation, features, monitoring, reports, streams, text

MODULES = (reports, features, text, evaluation, monitoring)
JOBS = sorted({(m, n[:-4].lower()) for m in MODULES for n in dir(m)
               if n.endswith("_SQL") and not n.startswith("_")}, key=lambda c: c[1])


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_evaluation(spark, sf_small, mod, name):
    plan = _plan(getattr(mod, name)(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                 "MapInPandas"):
        assert node not in plan, (name, node)


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(reports.past_outbreaks(spark, sf_small))
    assert "PushedFilters: [IsNotNull(is_anomaly), EqualTo(is_anomaly,1)]" in plan
    assert "ReadSchema: struct<event_time:timestamp,location:string,is_anomaly:int>" in plan
    counts = _plan(reports.location_counts(spark, sf_small))
    assert "ReadSchema: struct<location:string>" in counts


def test_reports_aggregate_before_the_shuffle(spark, sf_small):
    plan = _plan(reports.type_location_counts(spark, sf_small))
    assert "partial_count" in plan


def test_stream_jobs_return_written_tables(spark, sf_small):
    df = streams.hourly_type_stream_counts(spark, sf_small)
    assert "FileScan parquet" in _plan(df) and os.path.sep in _plan(df)
