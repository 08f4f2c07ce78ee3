"""Tests that bucketed interval joins match a brute-force comparison of all pairs."""

from datetime import datetime, timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from jobmart.operators.intervals import (
    join_first_event_within,
    join_points_to_spans,
    nearby_spans,
)
from tests.builders import make_df
from tests.comparing import rows_of

jobs = st.sampled_from("AAAB")
seconds = st.sampled_from([0, 1, 59, 60, 61, 3599, 3600, 3601, 7200]) | st.integers(
    0, 20_000
)
points_strategy = st.lists(st.tuples(jobs, seconds), min_size=30)
hypothesis_settings = settings(max_examples=3, deadline=None, database=None)


def make_timestamp(offset_seconds):
    return datetime(2024, 3, 10) + timedelta(seconds=offset_seconds)


def create_points_df(spark, points):
    rows = [
        (job, id_, make_timestamp(offset)) for id_, (job, offset) in enumerate(points)
    ]
    return make_df(spark, rows, "job string, point int, at timestamp_ntz")


@pytest.fixture(scope="module", params=["spark", "skewed_spark"])
def session(request):
    return request.getfixturevalue(request.param)


@hypothesis_settings
@given(points_strategy, st.lists(st.tuples(jobs, seconds, seconds), min_size=30))
@example(
    [("A", s) for s in (0, 3600, 3601, 360_000)],
    [("A", 3600, 0)] * 20 + [("A", 0, 360_000)],
)
def test_joins_points_to_all_containing_intervals(session, points, spans):
    rows = [
        (job, id_, make_timestamp(start), make_timestamp(start + n))
        for id_, (job, start, n) in enumerate(spans)
    ]
    spans_df = make_df(
        session, rows, "job string, span int, start timestamp_ntz, end timestamp_ntz"
    )
    joined_df = join_points_to_spans(
        create_points_df(session, points), spans_df, ["job"], "at", "start", "end"
    )
    assert rows_of(joined_df, "point", "span") == [
        (point_id, span_id)
        for point_id, (job, offset) in enumerate(points)
        for span_id, (span_job, start, length) in enumerate(spans)
        if job == span_job and start <= offset <= start + length
    ]


@hypothesis_settings
@given(points_strategy, points_strategy)
@example([("A", s) for s in range(200)], [("A", 70), ("A", 70), ("A", 190), ("B", 0)])
def test_joins_points_to_first_event_within_tolerance(spark, points, events):
    events_df = create_points_df(spark, events).selectExpr(
        "job", "struct(at, point AS id) AS event"
    )
    joined_df = join_first_event_within(
        create_points_df(spark, points), events_df, ["job"], "at", 60
    )

    def find_first_event_id(job, offset):
        candidates = [
            (s, id_)
            for id_, (j, s) in enumerate(events)
            if j == job and 0 <= s - offset <= 60
        ]
        return min(candidates)[1] if candidates else None

    assert rows_of(joined_df, "point", "event.id") == [
        (n, find_first_event_id(*p)) for n, p in enumerate(points)
    ]


@pytest.mark.parametrize("longest", [0, 30_000 * 3600])
def test_candidate_pair_count_is_bounded_for_dense_job(spark, longest):
    points_df = create_points_df(spark, [("A", offset) for offset in range(19_999)])
    length_expr = f"make_dt_interval(0, 0, 0, if(point = 0, {longest}, 0))"
    spans_df = points_df.selectExpr("job", "at AS start", f"at + {length_expr} AS end")
    join_args = points_df, spans_df, ["job"], "at", "start", "end"
    assert (
        nearby_spans(*join_args).count() <= 4 * join_points_to_spans(*join_args).count()
    )
