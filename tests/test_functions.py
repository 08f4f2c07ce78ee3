from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from jobmart.functions import packed, text, times
from jobmart.functions.numbers import int_mean
from tests.builders import make_df


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(expression, schema, inputs):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        return [
            row[0] for row in make_df(spark, rows, schema).select(expression).collect()
        ]

    return evaluate_expression


@pytest.fixture(scope="module")
def check(evaluate):
    def assert_cases(expression, schema, cases):
        assert dict(zip(cases, evaluate(expression, schema, cases))) == cases

    return assert_cases


def test_packed_duration_fields_have_no_upper_bound(check):
    cases = {0: 0, 75: 75, 130: 90, 10000: 3600, 1000000: 360000, 2147483647: 773095007}
    check(packed.unpack_seconds("x"), "x int", cases)


def test_unpack_timestamp_handles_missing_leading_zeros(check):
    cases = {
        (20200929, 5): datetime(2020, 9, 29, 0, 0, 5),
        (20240310, 23000): datetime(2024, 3, 10, 2, 30),
    }
    check(packed.unpack_timestamp("d", "t"), "d int, t int", cases)


def test_validates_packed_dates_and_times(check):
    valid_cases = dict.fromkeys([17530101, 20240229, 20000229, 99991231], True)
    invalid_cases = dict.fromkeys(
        [0, -20240101, 17521231, 19000229, 20240431, 20241301, 20240100], False
    )
    check(packed.is_valid_date("x"), "x int", valid_cases | invalid_cases)
    invalid_cases = dict.fromkeys([-1, 60, 6000, 240000], False)
    check(packed.is_valid_time("x"), "x int", {0: True, 235959: True} | invalid_cases)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.integers(0, 773_000_000), min_size=20))
def test_pack_and_unpack_seconds_round_trip(evaluate, spark, seconds):
    packed_values = evaluate(packed.pack_seconds("x"), "x int", seconds)
    assert evaluate(packed.unpack_seconds("x"), "x int", packed_values) == seconds


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(datetime(1753, 1, 1), datetime(9999, 1, 1)), min_size=20))
def test_timestamp_rounding_matches_python_across_centuries(evaluate, timestamps):
    rounded = [
        (ts + timedelta(seconds=30)).replace(second=0, microsecond=0)
        for ts in timestamps
    ]
    assert (
        evaluate(times.round_to_minute("x"), "x timestamp_ntz", timestamps) == rounded
    )
    truncated = [ts.replace(microsecond=0) for ts in timestamps]
    assert (
        evaluate(times.truncate_to_second("x"), "x timestamp_ntz", timestamps)
        == truncated
    )


def test_round_to_minute_rounds_half_up(check):
    cases = {
        datetime(2024, 3, 10, 2, 30, 29, 997000): datetime(2024, 3, 10, 2, 30),
        datetime(2024, 4, 29, 23, 59, 30): datetime(2024, 4, 30),
        None: None,
    }
    check(times.round_to_minute("x"), "x timestamp_ntz", cases)


def test_seconds_between_counts_boundaries_and_ignores_daylight_saving(check):
    cases = {
        (
            datetime(2020, 1, 1, 0, 0, 0, 900000),
            datetime(2020, 1, 1, 0, 0, 1, 100000),
        ): 1,
        (datetime(2020, 3, 8, 1, 30), datetime(2020, 3, 8, 3, 30)): 7200,
        (datetime(2020, 11, 1, 2, 30), datetime(2020, 11, 1, 0, 30)): -7200,
    }
    check(times.seconds_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", cases)


def test_weeks_begin_on_monday(check):
    cases = {
        datetime(2024, 1, 7, 23, 59): date(2024, 1, 1),
        datetime(2024, 1, 8): date(2024, 1, 8),
    }
    check(times.week_start("x"), "x timestamp_ntz", cases)


def test_int_mean_truncates_fractional_part(check):
    check(
        int_mean("a", "n"),
        "a bigint, n bigint",
        {(662, 3): 220, (1, 2): 0, (0, 0): None},
    )


def test_extracts_launched_job_names_from_syntax_variants(check):
    cases = {
        "EXEC sp_start_job N'A'; exec [SP_START_JOB]\r\n@Job_Name = 'B''s '": [
            "A",
            "B's ",
        ],
        "sp_start_job 'sp_start_job ''inner'''": ["sp_start_job 'inner'"],
        "sp_start_job ''": [""],
        "sp_start_job @name; sp_start_job'tight'; sp_start_job 'open": [],
        None: None,
    }
    check(text.extract_launched_job_names("x"), "x string", cases)


def test_extracts_launched_job_name_at_end_of_long_command(evaluate):
    name = "it's " * 50_000
    command = "-- filler\n" * 50_000 + "sp_start_job '" + name.replace("'", "''") + "'"
    assert evaluate(text.extract_launched_job_names("x"), "x string", [command]) == [
        [name]
    ]


def test_job_name_matching_ignores_only_case_and_trailing_spaces(check):
    equal = dict.fromkeys(
        [("ZÖLLE  ", "zölle"), ("ΟΔΟΣ", "οδοσ"), ("СКЛАД", "Склад")], True
    )
    unequal = dict.fromkeys([(" a", "a"), ("a\t", "a"), ("Café", "Cafe")], False)
    check(
        text.normalise_job_name("a") == text.normalise_job_name("b"),
        "a string, b string",
        equal | unequal,
    )


def test_error_signature_normalises_numbers_whitespace_and_ascii_case(check):
    cases = {
        " Lock 12\t on Ä.B7 \r\nmore": "lock # on Ä.b#",
        "\nlater": "",
        "１２ 3.4": "１２ #.#",
    }
    check(text.error_signature(col("x")), "x string", cases)
