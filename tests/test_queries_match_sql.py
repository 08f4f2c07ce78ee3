"""Tests that each query with a reference SQL definition matches its columns, types and rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from jobmart.queries.catalog import named_queries, load_sql_definitions
from tests.comparing import assert_df_equal, expected_rows

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in load_sql_definitions()]
ORDERED_QUERIES = ("job_drilldown", "step_baselines_strict")
SAMPLE_DATA_QUERIES = (
    "decode_history",
    "step_runs",
    "active_job_etas",
    "error_signatures",
    "job_launch_edges",
    "schedule_due_times",
    "stream_activity_changes",
)
CASES = [("messy", name) for name in QUERIES_WITH_SQL] + [
    ("sample", name) for name in SAMPLE_DATA_QUERIES
]


@pytest.fixture(scope="module")
def sources(messy_source, data_dir):
    return {"messy": messy_source, "sample": str(data_dir / "sf0.001")}


@pytest.fixture(scope="module")
def results(request, spark, skewed_spark, sources):
    """Run the selected cases concurrently, since a single query leaves most cores idle."""
    sessions = {"messy": skewed_spark, "sample": spark}

    def run_query(dataset: str, query_name: str):
        return QUERIES[query_name](sessions[dataset], sources[dataset]).toArrow()

    items = (item for item in request.session.items if "results" in item.fixturenames)
    cases = [
        (item.callspec.params["data"], item.callspec.params["name"]) for item in items
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_reference_sql(results, sources, data, name):
    actual = results[data, name].result()
    expected = expected_rows(sources[data], name)
    assert expected.num_rows > 0
    assert_df_equal(actual, expected)
    if name in ORDERED_QUERIES:
        assert actual.to_pylist() == expected.to_pylist()
