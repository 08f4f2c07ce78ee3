"""Tests that cumulative aggregates match a Python loop, with and without splitting skewed groups."""

from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when

from jobmart.operators import ordered
from jobmart.operators.quantiles import exact_percentiles
from jobmart.operators.skew import HOT_GROUP_ROWS
from tests.builders import make_df
from tests.comparing import rows_of

SCHEMA = "job string, time timestamp_ntz, id bigint, value int"


def generate_skewed_rows():
    rng = Random(7)
    times = [
        datetime(2024, 3, 10) + timedelta(seconds=rng.randrange(90) ** 3)
        for _ in range(400)
    ]
    times += [datetime(1753, 1, 1), datetime(9999, 12, 31)]
    ids = rng.sample(range(-(10**15), 10**15), len(times))
    return [
        (
            rng.choice(["hot"] * 60 + ["warm"] * 9 + ["cold"]),
            time,
            id_,
            rng.choice([None, -3, 5, 8]),
        )
        for time, id_ in zip(times, ids)
    ]


@pytest.mark.parametrize(
    ("session", "order", "descending"),
    [
        ("spark", ["time", "id"], False),
        ("skewed_spark", ["time", "id"], False),
        ("skewed_spark", ["id"], True),
    ],
)
def test_cumulative_aggregates_match_python_reference(
    request, session, order, descending
):
    rows = generate_skewed_rows()
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: row[0]), key=lambda row: row[0]
    ):
        seen = []
        sorted_rows = sorted(
            group, key=lambda row: row[3 - len(order) : 3], reverse=descending
        )
        for row_number, (_, _, id_, value) in enumerate(sorted_rows, start=1):
            preceding_aggregates = (sum(seen), max(seen, default=None))
            seen += [] if value is None else [value]
            expected.append(
                (id_, row_number, *preceding_aggregates, min(seen, default=None))
            )

    result_df = ordered.with_cumulative_aggregates(
        make_df(request.getfixturevalue(session), rows, SCHEMA),
        ["job"],
        order,
        descending=descending,
        number=ordered.total(1),
        sum_before=ordered.total("value", inclusive=False),
        max_before=ordered.cumulative_max("value", inclusive=False),
        min_so_far=ordered.cumulative_min("value"),
    )
    assert rows_of(
        result_df, "id", "number", "sum_before", "max_before", "min_so_far"
    ) == sorted(expected)


def test_tied_rows_get_distinct_row_numbers(skewed_spark):
    df = make_df(skewed_spark, [(n // 10,) for n in range(50)], "position bigint")
    numbered_df = ordered.with_cumulative_aggregates(
        df, [], ["position"], number=ordered.total(1)
    )
    assert rows_of(numbered_df) == [(n // 10, n + 1) for n in range(50)]


def test_cumulative_value_propagates_across_all_null_slices(skewed_spark):
    first_row_value = when(col("id") == 0, 7)
    result_df = ordered.with_cumulative_aggregates(
        skewed_spark.range(100),
        [],
        ["id"],
        last=ordered.cumulative_min(first_row_value),
    )
    assert rows_of(result_df, "last") == [(7,)] * 100


@pytest.mark.parametrize(
    "lead", ["id", "if(id < 50000, 0, id)"], ids=["even", "mass_tie"]
)
def test_skewed_group_is_distributed_across_partitions(spark, lead):
    session = spark.newSession()
    session.conf.set(HOT_GROUP_ROWS, "1000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(60_000).selectExpr("id", f"{lead} AS lead")
    numbered_df = ordered.with_cumulative_aggregates(
        df, [], ["lead", "id"], number=ordered.total(1)
    )
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
        expr("count_if(number = id + 1)")
    )
    partition_sizes = [
        correct_count for _, correct_count in partition_counts_df.collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 4


def test_percentiles_use_nearest_rank_method(spark):
    values = {"one": [4], "even": [1, 1, 9, 9], "hundred": list(range(1, 101))}
    df = make_df(
        spark, [(k, v) for k, group in values.items() for v in group], "k string, v int"
    )
    assert rows_of(
        exact_percentiles(df, ["k"], "v", low=0, median=50, tail=95, high=100)
    ) == [
        ("even", 4, 1, 1, 9, 9),
        ("hundred", 100, 1, 50, 95, 100),
        ("one", 1, 4, 4, 4, 4),
    ]
