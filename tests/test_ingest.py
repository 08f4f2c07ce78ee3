"""Tests for reading extracts in every format and ingesting them. Malformed rows are synthetic."""

import pytest
from pyspark.sql.functions import lit

from jobmart.operators.log import decode_history, history_quarantine
from jobmart.plans.ingest import ingest_sources, read_landed_sources
from jobmart.sources.extracts import SchemaMismatch, read_sources
from jobmart.sources.layouts import QUARANTINE
from jobmart.sources.tables import Table
from tests.comparing import assert_df_equal, rows_of
from tests.worked_case import JOB_HISTORY, TABLES

_CSV_OPTIONS = dict(
    header=True,
    escape='"',
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
)


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_round_trip_preserves_quotes_newlines_nulls_and_timestamps(
    spark, messy_source, tmp_path, file_format
):
    original_df = read_sources(spark, messy_source).job_history
    writer = original_df.write.format(file_format).options(
        **_CSV_OPTIONS if file_format == "csv" else {}
    )
    writer.save(f"{tmp_path}/job_history.{file_format}")
    assert_df_equal(
        read_sources(spark, str(tmp_path), file_format, verify=True).job_history,
        original_df,
    )


def test_rows_with_null_encoded_values_are_quarantined(extracts_of):
    encoded_columns = ("run_date", "run_time", "run_duration")
    rows_with_nulls = [
        row | {column: None} for row, column in zip(JOB_HISTORY, encoded_columns)
    ]
    log_df = extracts_of(job_history=[*rows_with_nulls, JOB_HISTORY[3]]).job_history
    assert rows_of(decode_history(log_df), "instance_id") == [(4,)]
    assert rows_of(history_quarantine(log_df), "instance_id") == [(1,), (2,), (3,)]


def test_schema_mismatch_reports_missing_columns_and_wrong_types(
    spark, worked, tmp_path
):
    invalid_df = worked.extracts.jobs.drop("name").withColumn("enabled", lit("yes"))
    invalid_df.write.parquet(f"{tmp_path}/jobs.parquet")
    message = "jobs: name should be string but is missing; enabled should be int but is string"
    with pytest.raises(SchemaMismatch, match=message):
        read_sources(spark, str(tmp_path), verify=True).jobs.count()


def test_schema_mismatch_fails_ingest_before_writing(spark, worked, tmp_path):
    invalid_extracts = worked.extracts.replacing(
        services=worked.extracts.services.drop("status_desc")
    )
    with pytest.raises(SchemaMismatch):
        ingest_sources(spark, invalid_extracts, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_ingest_reconciles_row_counts_and_is_idempotent(spark, extracts_of, tmp_path):
    invalid_row = JOB_HISTORY[0] | dict(
        instance_id=99, run_date=20200231, run_duration=-1, message="kept"
    )
    log_rows = [
        *JOB_HISTORY,
        JOB_HISTORY[0],
        JOB_HISTORY[0] | {"job_id": "a"},
        invalid_row,
        invalid_row,
    ]
    extracts = extracts_of(**TABLES | {"job_history": log_rows})
    target = str(tmp_path)

    summary = rows_of(ingest_sources(spark, extracts, target))
    assert {("job_history", 24, 3, 1, 20), ("polls", 0, 0, 0, 0)} < set(summary)
    assert rows_of(ingest_sources(spark, extracts, target)) == summary
    assert rows_of(read_landed_sources(spark, target).excluded_jobs) == [("E",)]
    quarantine_df = Table(spark, target, QUARANTINE).read()
    assert rows_of(quarantine_df, "instance_id", "message", "reason") == [
        (99, "kept", "bad_date")
    ]
