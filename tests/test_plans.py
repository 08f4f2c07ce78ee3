"""Tests for physical plan scalability: join strategies, predicate pushdown and skew handling."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from jobmart.operators import intervals
from jobmart.operators.skew import lookup
from jobmart.plans.history import History
from jobmart.plans.ingest import ingest_sources, read_landed_sources
from jobmart.queries import failures, forecasts, graphs, history, load, log
from jobmart.queries.common import open_history
from tests import worked_case
from tests.builders import write_extracts
from tests.comparing import rows_of


def get_query_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    """Return a session that simulates large tables: no auto-broadcast and low skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize(
    "query",
    [
        forecasts.active_job_etas,
        failures.reliability_rollup,
        graphs.launch_run_links,
        load.within_schedule,
        load.schedule_due_times,
        log.abandoned_runs,
    ],
)
def test_plan_avoids_cartesian_joins_and_python_udfs(
    without_broadcasts, messy_source, capsys, query
):
    plan = get_query_plan(query(without_broadcasts, messy_source), capsys)
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas"):
        assert operator not in plan


def test_estimates_push_down_filters_and_join_steps_on_time_bucket(
    spark, messy_source, capsys
):
    plan = get_query_plan(
        forecasts.active_job_etas(spark, messy_source), capsys, "formatted"
    ).splitlines()
    assert not any("message" in line for line in plan if line.startswith("ReadSchema"))
    pushed_filters = [line for line in plan if line.startswith("PushedFilters")]
    assert any(
        "GreaterThan(step_id,0)" in line and "EqualTo(run_status,1)" in line
        for line in pushed_filters
    )
    assert any(
        "job_id" in line and "bucket" in line
        for line in plan
        if line.startswith("Left keys")
    )


@pytest.mark.parametrize(
    ("query", "options"),
    [
        (history.job_drilldown, {"job_id": "b"}),
        (forecasts.active_job_etas, {}),
        (forecasts.overdue_running_jobs, {}),
    ],
)
def test_jobs_are_filtered_before_interval_join(spark, tmp_path, query, options):
    job_b_activity = {
        "job_activity": [worked_case.make_activity_row("B", worked_case.AS_OF_TIME)]
    }
    source = write_extracts(tmp_path, **worked_case.TABLES | job_b_activity)
    with patch.object(
        intervals, "nearby_spans", wraps=intervals.nearby_spans
    ) as join_spy:
        query(spark, source, **options)
    for input_df in join_spy.call_args.args[:2]:
        assert set(rows_of(input_df, "job_id")) == {("B",)}


def test_raw_log_is_not_shuffled_when_running_jobs_exceed_broadcast_limit(
    without_broadcasts, tmp_path, capsys
):
    source = write_extracts(tmp_path, **worked_case.TABLES)
    with patch("jobmart.plans.history._MOST_BROADCAST_JOBS", 3):
        filtered_history = open_history(without_broadcasts, source).of_running_jobs()
        estimates_df = forecasts.active_job_etas(
            without_broadcasts, source, worked_case.AS_OF_TIME
        )
    assert "Exchange" not in get_query_plan(filtered_history.log, capsys)
    assert rows_of(estimates_df) == worked_case.EXPECTED_ESTIMATES


def test_job_filter_is_pushed_down_to_landed_log_scan(spark, worked, tmp_path, capsys):
    ingest_sources(spark, worked.extracts, str(tmp_path))
    landed_history = History(
        read_landed_sources(spark, str(tmp_path)).replacing(jobs=worked.extracts.jobs)
    )
    for df in (
        log.job_history_detail(spark, landed_history, "a"),
        landed_history.of_job("a").log,
    ):
        assert "EqualTo(job_id,A)" in get_query_plan(df, capsys, "formatted")
        assert rows_of(df, "instance_id") == [(n,) for n in range(1, 16)]


def test_skew_join_applies_between_aggregations_on_join_key(without_broadcasts, capsys):
    df = without_broadcasts.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS job", "xxhash64(id) AS value"
    )
    max_values_df = df.groupBy("job").agg(F.max("value").alias("greatest"))
    below_max_counts_df = (
        lookup(df, max_values_df, ["job"])
        .groupBy("job")
        .agg(expr("count_if(value < greatest) AS n"))
    )
    result_df = below_max_counts_df.where("n > 0")
    assert result_df.collect() == [(0, 29_999)]
    assert "skew=true" in get_query_plan(result_df, capsys)
