"""Tests that a heavily duplicated log row does not skew a join onto a single task."""

import pytest

from jobmart.operators.log import deduplicate_matching_rows
from tests.comparing import rows_of


@pytest.mark.parametrize(
    ("broadcast_bytes", "collapses_first"), [("-1", True), ("1m", False)]
)
def test_deduplicates_before_shuffle_join_and_after_broadcast_join(
    spark, broadcast_bytes, collapses_first
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    log_df = session.range(10_000).selectExpr("least(id, 3) AS instance_id")
    log_df = log_df.selectExpr("instance_id", "instance_id % 2 AS step_id")
    deduplicated_df = deduplicate_matching_rows(
        log_df, session.range(1, 3).toDF("step_id"), ["step_id"]
    )

    plan = session.sql("EXPLAIN SELECT * FROM {rows}", rows=deduplicated_df).first()[0]
    assert (plan.index("Join") < plan.index("HashAggregate")) == collapses_first
    assert rows_of(deduplicated_df) == [(1, 1), (3, 1)]
