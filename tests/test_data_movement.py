"""Test that full-log jobs minimise shuffles and avoid collecting unbounded data to the driver."""

import io
import re
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from unittest.mock import patch
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from jobmart.models import rebalance, root_causes
from jobmart.models.remaining_time import step_features
from jobmart.operators.constraints import ConstraintError, enforce_constraints
from jobmart.operators.coverage import run_step_totals
from jobmart.operators.history import (
    RUN_KEYS,
    completed_step_counts,
    join_runs,
    filter_by_runs,
)
from jobmart.operators.load import database_contention
from jobmart.operators.log import decode_history, deduplicate_repeated_ids
from jobmart.operators.quantiles import exact_percentiles
from jobmart.plans.collect import collect_tables
from jobmart.plans.export import export_history
from jobmart.plans.history import History
from jobmart.plans.retention import store_log
from jobmart.queries.catalog import named_queries
from jobmart.sources.extracts import read_sources
from jobmart.sources.tables import Table
from jobmart.streaming.history import ASSEMBLY_LOG, _store_successful_rows
from tests.builders import (
    make_successful_run,
    make_job_definitions,
    make_df,
    make_log_row,
    with_ids,
    write_extracts,
)
from tests.comparing import assert_df_equal, expected_rows, rows_of

QUERIES = named_queries()
MONDAY = datetime(2024, 3, 11)


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return re.sub(r"#\d+L?", "", plan.getvalue())


def get_shuffle_keys(*plans: str) -> list[str]:
    """Return the partitioning keys of each hash shuffle in the given query plans."""
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\), ", "\n".join(plans))


@pytest.fixture
def written():
    """Capture the query plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(
            re.sub(r"#\d+L?", "", writer._df._jdf.queryExecution().simpleString())
        )
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def test_root_cause_lookup_has_one_row_per_job_edit(spark, extracts_of):
    jobs = {f"J{i}": 1 for i in range(20)}
    log = with_ids(
        [row for job in jobs for row in make_successful_run(job, MONDAY, 60)]
    )
    source = History(extracts_of(**make_job_definitions(**jobs), job_history=log))
    with patch.object(root_causes, "lookup", wraps=root_causes.lookup) as lookup_spy:
        QUERIES["failure_root_causes"](spark, source)
    lookup_dfs = (call.args[1] for call in lookup_spy.call_args_list)
    assert [
        df.count() for df in lookup_dfs if "date_modified" in get_query_plan(df)
    ] == [len(jobs)]


@pytest.mark.parametrize("most_ids", [1, 100])
def test_deduplication_removes_only_exact_duplicates(spark, most_ids):
    distinct_rows = [
        ("a", None),
        ("a", 0),
        ("a", 1),
        ("a", 2),
        ("b", None),
        ("b", 1),
        ("c", 3),
    ]
    df = make_df(
        spark, distinct_rows + distinct_rows[:4], "message string, instance_id bigint"
    )
    with patch("jobmart.operators.log._MOST_BROADCAST_IDS", most_ids):
        assert rows_of(deduplicate_repeated_ids(df)) == distinct_rows


@pytest.fixture(scope="module")
def across_weeks(tmp_path_factory) -> str:
    """Write overlapping runs across dense and sparse weeks, with duplicates and re-logged steps."""
    start_times = (MONDAY - timedelta(minutes=i) for i in range(1, 400))
    rows = [
        row for start in start_times for row in make_successful_run("A", start, 70, 5)
    ]
    rows += make_successful_run("A", MONDAY - timedelta(hours=1), 15 * 86_400, 9)
    relogged = [row | {"run_duration": 3} for row in rows[:30] if row["step_id"]]
    log = with_ids(rows, 100) + with_ids(rows[:9], 100) + with_ids(relogged)
    return write_extracts(
        tmp_path_factory.mktemp("weeks"), **make_job_definitions(A=2), job_history=log
    )


def test_steps_are_assigned_to_runs_in_one_shuffle(spark, across_weeks):
    steps = (
        History(read_sources(spark, across_weeks))
        .for_one_reader("step_runs")
        .drop("week")
    )
    assert_df_equal(steps, expected_rows(across_weeks, "step_runs"))
    assert set(get_shuffle_keys(get_query_plan(steps))) == {"_hash", "job_id, bucket"}


def test_decoding_log_without_duplicates_does_not_shuffle(worked):
    assert (
        get_shuffle_keys(get_query_plan(decode_history(worked.extracts.job_history)))
        == []
    )


def test_full_table_overwrite_does_not_shuffle(mart, worked, written):
    mart.step_runs.replace(worked.step_runs)
    assert get_shuffle_keys(written[-1]) == []
    assert rows_of(mart.step_runs.scan()) == rows_of(worked.step_runs)


def test_baselines_do_not_shuffle_by_run_or_instance_id(spark, across_weeks):
    source = History(read_sources(spark, across_weeks))
    assert_df_equal(
        source.step_baselines, expected_rows(across_weeks, "step_baselines")
    )
    assert_df_equal(source.job_baselines, expected_rows(across_weeks, "job_baselines"))
    assert not re.search(
        "run_id|instance_id",
        str(get_shuffle_keys(get_query_plan(source.usual_durations))),
    )


def test_collect_tables_detects_duplicates_by_id(spark, worked, tmp_path, written):
    collect_tables(
        spark, {"job_history": worked.extracts.job_history}, str(tmp_path), MONDAY
    )
    assert get_shuffle_keys(*written) == ["_id"]


def test_stream_writes_rows_without_intermediate_materialisation(
    worked, tmp_path, written
):
    log_table = Table(worked.log.sparkSession, str(tmp_path), ASSEMBLY_LOG)
    _store_successful_rows(worked.extracts, log_table, str(tmp_path))
    full_row_plans = [plan for plan in written if "retries_attempted" in plan]
    assert len(full_row_plans) == 1 and get_shuffle_keys(*full_row_plans) == []


def test_distinct_steps_are_counted_in_one_shuffle(worked):
    assert (
        len(get_shuffle_keys(get_query_plan(completed_step_counts(worked.step_runs))))
        == 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_block_partitioned_join_matches_plain_join_on_run_keys(spark, how):
    keys = [
        (job, run)
        for job in ("A", "B", None)
        for run in (None, -1, 0, 63, 64, 65, 2**40)
    ]
    df, runs = (
        make_df(spark, values, "job_id string, job_instance bigint")
        for values in (keys, keys[::2] + keys[::3])
    )
    assert rows_of(join_runs(df, runs, how)) == rows_of(df.join(runs, RUN_KEYS, how))


def test_export_does_not_shuffle_by_partition_column(worked, tmp_path, written):
    export_history(worked, str(tmp_path))
    assert "run_day" in written[-1] and "run_day" not in get_shuffle_keys(*written)


def test_step_forecast_join_is_partitioned_by_run_block(worked, written):
    forecasts = worked.job_runs.selectExpr(
        "*", "1 AS baseline_seconds", "1D AS forecast"
    )
    step_features(worked.step_runs, forecasts.hint("merge"), MONDAY)
    assert ["shiftright" in keys for keys in get_shuffle_keys(written[-1])] == [
        True,
        True,
    ]


def test_contention_is_aggregated_in_one_shuffle_across_hour_boundaries(
    extracts_of, written
):
    intervals = [
        ("A", 0, 3600),
        ("A", 10, 9000),
        ("B", 3599, 2),
        ("B", 3600, 0),
        ("C", 3600, 3600),
    ]
    intervals += [("B", 7200, 1), ("A", 7200, 5), ("C", 9010, 1)]
    log = with_ids(
        [
            make_log_row(job, 1, MONDAY + timedelta(seconds=offset), n)
            for job, offset, n in intervals
        ]
    )
    steps = [dict(job_id=job, step_id=1, database_name="sales") for job in "ABC"]
    source = History(extracts_of(job_history=log, job_steps=steps))
    contention_df = database_contention(source.log, source.extracts.job_steps)
    assert get_shuffle_keys(*written, get_query_plan(contention_df)) == [
        "_id",
        "database_name, hour",
    ]
    assert rows_of(contention_df, "instance_id", "others_active") == [
        (
            instance_id,
            sum(
                other_job != job and start <= offset < start + n
                for other_job, start, n in intervals
            ),
        )
        for instance_id, (job, offset, _) in enumerate(intervals, 1)
    ]


def test_store_log_does_not_shuffle_full_rows(mart, worked, written):
    store_log(mart, worked.extracts.job_history)
    full_row_plans = [plan for plan in written if "step_name" in plan]
    assert len(full_row_plans) == 1 and get_shuffle_keys(*full_row_plans) == []


@pytest.mark.parametrize(
    "name",
    [
        "rebuild_history",
        "operations_dashboard",
        "run_step_coverage",
        "run_step_totals",
        "step_baselines_strict",
        "completeness_rule_diff",
        "complete_runs_strict",
        "duration_percentiles",
    ],
)
def test_queries_shuffle_by_bucket_not_by_run_or_execution(
    spark, worked, written, name
):
    result = QUERIES[name](spark, History(worked.extracts))
    keys = get_shuffle_keys(*written, get_query_plan(result))
    assert "job_id, bucket" in keys
    assert not re.search("start_time|job_id, job_instance", str(keys))


def test_rebalance_iteration_does_not_broadcast(spark, written):
    schedules = spark.range(20).toDF("schedule_id")
    plan = schedules.selectExpr("*", "0L AS shift", "-4L AS earliest", "4L AS latest")
    demand = schedules.selectExpr(
        "*", "'scheduler' AS resource", "8L AS slot", "1D AS demand"
    )
    improved_plan = rebalance._improve_plan(
        plan, demand, rebalance._load(demand, plan), 0, 1.0
    )
    assert not improved_plan.where("shift != 0").isEmpty()
    assert len(written) == 2 and "Broadcast" not in str(written)


def count_shuffled_rows(spark, action) -> list[int]:
    """Run the action and return the number of shuffle records written by each stage."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        jvm_sc.statusStore().lastStageAttempt(n).shuffleWriteRecords()
        for n in sorted(stage_ids)
    ]


def test_constraint_check_and_run_filter_shuffle_one_row_per_64_keys(spark):
    runs = spark.range(0, 6400, numPartitions=2).selectExpr(
        "'A' AS job_id", "id AS job_instance"
    )
    assert (
        max(
            count_shuffled_rows(
                spark, lambda: enforce_constraints(runs, RUN_KEYS, RUN_KEYS, "runs")
            )
        )
        == 100
    )
    single_run_df = make_df(spark, [("A", 7)], "job_id string, job_instance bigint")
    assert (
        max(
            count_shuffled_rows(
                spark, filter_by_runs(single_run_df.hint("merge"), runs).collect
            )
        )
        == 100
    )


@pytest.mark.parametrize(
    "fault", [("A", 63, 1), ("A", -1, 1), ("A", None, 1), ("A", 2, None)]
)
def test_detects_constraint_violation_among_bitmap_packed_keys(spark, fault):
    schema = "job_id string, job_instance bigint, seconds int"
    valid_rows = [
        (job, run, 1) for job in "AB" for run in (None, -64, -1, 0, 1, 63, 64, 2**40)
    ]
    enforce_constraints(
        make_df(spark, valid_rows, schema), RUN_KEYS, ["seconds"], "runs"
    )
    with pytest.raises(
        ConstraintError, match="repeated_key" if fault[2] else "null_seconds"
    ):
        enforce_constraints(
            make_df(spark, [*valid_rows, fault], schema), RUN_KEYS, ["seconds"], "runs"
        )


def test_bitmap_run_filter_matches_left_semi_join(spark):
    run_numbers = (None, -65, -1, 0, 31, 32, 63, 64, 65, 2**40)
    keys = [(job, run) for job in ("A", "B", None) for run in run_numbers]
    df, runs = (
        make_df(spark, values, "job_id string, job_instance bigint")
        for values in (keys * 2, keys[::3] + keys[::4])
    )
    assert rows_of(filter_by_runs(df, runs)) == rows_of(
        df.join(runs, RUN_KEYS, "left_semi")
    )


def test_shared_executions_are_weighted_during_run_assignment(
    spark, across_weeks, written
):
    totals = QUERIES["run_step_totals"](spark, across_weeks)
    assert "job_id, bucket" not in get_shuffle_keys(*written)
    assert get_shuffle_keys(get_query_plan(totals)).count("job_id, bucket") == 2
    assert_df_equal(totals, expected_rows(across_weeks, "run_step_totals"))
    step_runs = History(read_sources(spark, across_weeks)).step_runs
    assert_df_equal(run_step_totals(step_runs).drop("distinct_steps"), totals)


@pytest.fixture(scope="module")
def many_steps(tmp_path_factory) -> str:
    """Write extracts with 200 runs of 20 steps each, four runs per day."""
    start_times = (MONDAY + timedelta(hours=6 * i) for i in range(200))
    log = with_ids(
        [
            row
            for start in start_times
            for row in make_successful_run("A", start, *range(1, 21))
        ]
    )
    return write_extracts(
        tmp_path_factory.mktemp("steps"), **make_job_definitions(A=20), job_history=log
    )


def test_completeness_rule_diff_does_not_shuffle_step_rows(
    spark, many_steps, across_weeks
):
    diff_df = QUERIES["completeness_rule_diff"](spark, many_steps)
    assert max(count_shuffled_rows(spark, diff_df.collect)) == 200
    overlap_diff_df = QUERIES["completeness_rule_diff"](spark, across_weeks)
    assert_df_equal(
        overlap_diff_df, expected_rows(across_weeks, "completeness_rule_diff")
    )


def test_strict_runs_are_materialised_only_before_numbering(
    spark, messy_source, written
):
    runs = QUERIES["complete_runs_strict"](spark, messy_source)
    assert "Window" not in str(written)
    assert_df_equal(runs, expected_rows(messy_source, "complete_runs_strict"))


def test_percentiles_do_not_materialise_steps_or_shuffle_by_duration(
    spark, messy_source, written
):
    percentiles = QUERIES["duration_percentiles"](spark, messy_source)
    assert "job_id, bucket" not in get_shuffle_keys(*written)
    assert "duration_seconds" not in str(get_shuffle_keys(get_query_plan(percentiles)))
    assert_df_equal(percentiles, expected_rows(messy_source, "duration_percentiles"))


def test_percentiles_preaggregate_large_group_before_final_shuffle(spark):
    df = spark.range(0, 4000, 1, 4).selectExpr(
        "id div 4000 AS job", "id % 10 AS seconds"
    )
    percentiles = exact_percentiles(df, ["job"], "seconds", low=0, median=50, tail=91)
    assert [
        count for count in count_shuffled_rows(spark, percentiles.collect) if count
    ] == [4000, 4 * 10]
    assert rows_of(percentiles) == [(0, 4000, 0, 4, 9)]
