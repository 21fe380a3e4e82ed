"""Compare each job that has a reference SQL query with that query's result, on ordinary and edge-case tables."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from cardwatch.operators.slices import MIN_ROWS_SETTING
from cardwatch.plans import streams_sql
from cardwatch.plans.catalog import JOBS
from cardwatch.sources.segments import ROWS_SETTING
from tests.support import assert_same_rows, run_sql

DETECTOR = "detect_anomalies_stream"


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir) -> dict[str, str]:
    return {"ordinary": data_dir, "odd": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected test case. Jobs run concurrently because they mostly wait on small tables."""

    def run_job(name: str, tables: str):
        session = spark.newSession()
        if tables == "odd":
            session.conf.set(MIN_ROWS_SETTING, "20")
            session.conf.set(ROWS_SETTING, "250")
            session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        return JOBS[name](session, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "odd"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(folders[tables], get_reference_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["ordinary", "odd"])
@pytest.mark.parametrize("name", [DETECTOR])
def test_streaming_detector_matches_reference_sql_and_sets_processing_time(
    results, folders, name, tables
):
    actual = results[name, tables].result()
    expected = run_sql(
        folders[tables], streams_sql.DETECTOR_OUTPUT_WITHOUT_SCORING_TIME
    )
    assert_same_rows(actual.drop_columns("proc_ts_ms"), expected)
    assert actual["proc_ts_ms"].null_count == 0
