"""Check that tables enforce constraints and stay consistent when a write is interrupted."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from jobmart.operators.constraints import ConstraintError, find_constraint_violations
from jobmart.sources import scratch, tables
from jobmart.sources.layouts import Layout
from jobmart.sources.tables import Table
from tests.builders import make_df
from tests.comparing import rows_of

UNPARTITIONED_LAYOUT = Layout(
    "things", "id int, time timestamp_ntz, label string", key=("id",)
)
WEEKLY_LAYOUT = replace(UNPARTITIONED_LAYOUT, weekly_by="time")


def make_row(id_, day, label="old"):
    return id_, datetime(2024, 1, day), label


EXISTING_ROWS = [make_row(1, 1), make_row(2, 2), make_row(3, 9), make_row(4, 16)]


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, list(records), UNPARTITIONED_LAYOUT.schema)


@pytest.fixture
def filled(spark, tmp_path, rows):
    def create_populated_table(layout):
        table = Table(spark, str(tmp_path), layout)
        table.replace(rows(*EXISTING_ROWS))
        return table

    return create_populated_table


def test_unwritten_table_reads_as_empty_with_declared_schema(spark, tmp_path):
    empty_df = Table(spark, str(tmp_path), WEEKLY_LAYOUT).read()
    assert (dict(empty_df.dtypes), empty_df.count()) == (WEEKLY_LAYOUT.types, 0)


def test_violations_are_reported_per_key(rows):
    input_df = rows(
        make_row(1, 1), make_row(2, 1), make_row(2, 1, None), make_row(None, 1)
    )
    assert rows_of(find_constraint_violations(input_df, ["id"], ["id", "label"])) == [
        (None, "null_id", 1),
        (2, "null_label", 1),
        (2, "repeated_key", 2),
    ]


@pytest.mark.parametrize("write", ["replace", "add_new", "merge"])
def test_constraint_violations_leave_table_unchanged(filled, rows, write):
    table = filled(WEEKLY_LAYOUT)
    with pytest.raises(ConstraintError, match="repeated_key"):
        getattr(table, write)(rows(make_row(7, 1), make_row(7, 2)))
    with pytest.raises(ConstraintError, match="null_label"):
        getattr(table, write)(rows(make_row(7, 1, None)))
    assert rows_of(table.read()) == EXISTING_ROWS


def test_task_failure_during_write_leaves_table_unchanged(filled):
    table = filled(UNPARTITIONED_LAYOUT)
    with pytest.raises(Exception, match="lost task"):
        table.replace(table.read().withColumn("label", raise_error("lost task")))
    assert rows_of(table.read()) == EXISTING_ROWS


def test_existing_reader_keeps_its_snapshot_after_overwrite(filled):
    table = filled(UNPARTITIONED_LAYOUT)
    snapshot_df = table.read()
    table.replace(table.read().where("id = 1"), note={"kept": 1})
    assert rows_of(snapshot_df) == EXISTING_ROWS
    assert (rows_of(table.read()), table.note()) == (EXISTING_ROWS[:1], {"kept": 1})


@pytest.mark.parametrize(
    "layout", [UNPARTITIONED_LAYOUT, WEEKLY_LAYOUT], ids=["plain", "weekly"]
)
def test_append_skips_existing_keys_and_compacts_periodically(filled, rows, layout):
    table = filled(layout)
    with patch.object(tables, "_APPENDS_PER_COMPACTION", 2):
        for id_ in (5, 5, 6):
            table.add_new(rows(make_row(1, 1, "ignored"), make_row(id_, 3)))
    assert rows_of(table.read()) == [*EXISTING_ROWS, make_row(5, 3), make_row(6, 3)]
    assert len(table.read().inputFiles()) == (3 if layout.weekly_by else 1)


@pytest.mark.parametrize(
    "layout", [UNPARTITIONED_LAYOUT, WEEKLY_LAYOUT], ids=["plain", "weekly"]
)
def test_merge_inserts_updates_and_deletes(filled, rows, layout):
    table = filled(layout)
    table.merge(
        rows(make_row(2, 2, "new"), make_row(5, 30)), stale=table.read().where("id = 3")
    )
    assert rows_of(table.read()) == [
        make_row(1, 1),
        make_row(2, 2, "new"),
        make_row(4, 16),
        make_row(5, 30),
    ]


def test_merge_does_not_rewrite_unaffected_partitions(filled, rows):
    table = filled(WEEKLY_LAYOUT)
    files_before = set(table.read().inputFiles())
    table.merge(rows(make_row(2, 2, "new")))
    unchanged_files = files_before & set(table.read().inputFiles())
    assert sorted(Path(file).parent.name for file in unchanged_files) == [
        "week=2024-01-08",
        "week=2024-01-15",
    ]


def test_merge_interrupted_during_publish_is_atomic_and_recovers_on_next_write(
    filled, rows
):
    table = filled(WEEKLY_LAYOUT)
    original_exists = tables.files.exists

    def fail_on_partition_path(context, location):
        if "week=" in location:
            raise OSError
        return original_exists(context, location)

    with patch.object(tables.files, "exists", fail_on_partition_path), pytest.raises(
        OSError
    ):
        table.merge(rows(make_row(2, 2, "new")), stale=table.read().where("id = 3"))
    merged_rows = [make_row(1, 1), make_row(2, 2, "new"), make_row(4, 16)]
    assert rows_of(table.read()) == merged_rows
    table.add_new(rows(make_row(5, 9)))
    assert rows_of(table.read()) == [*merged_rows, make_row(5, 9)]


def test_scratch_folder_uses_shared_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.getConf().get.return_value = "hdfs://shared"
    assert scratch.scratch_folder(mock_spark, "rows").startswith(
        "hdfs://shared/jobmart-"
    )


def test_tidy_deletes_scratch_files_not_referenced_by_result(rows):
    materialized_dfs = []

    @scratch.tidy
    def materialize_twice():
        materialized_dfs.append(scratch.materialize(rows(*EXISTING_ROWS)))
        materialized_dfs.append(
            scratch.materialize(materialized_dfs[0].where("id = 1"))
        )
        return materialized_dfs[1].select("id")

    assert rows_of(materialize_twice()) == [(1,)]
    assert [
        Path(urlparse(df.inputFiles()[0]).path).exists() for df in materialized_dfs
    ] == [False, True]


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getConf().get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(mock_spark, "rows")
