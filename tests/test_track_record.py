"""Check that exponentially decayed features depend only on run age, regardless of log length."""

import math
from datetime import datetime, timedelta

import numpy as np

from jobmart.models.failure_risk import risk_features
from jobmart.operators.log import decode
from tests.builders import make_log_row, with_ids
from tests.comparing import rows_of


def test_decayed_features_are_invariant_to_time_shifts(extracts_of):
    days = [*range(0, 800, 3), 2000, 2001]
    log = [
        make_log_row(
            f"J{offset_days}",
            0,
            datetime(2024, 4, 1) + timedelta(day - offset_days),
            0,
            status=day % 2,
        )
        for offset_days in (100, 800, 3000)
        for day in days
    ]
    features_df = risk_features(
        decode(extracts_of(job_history=with_ids(log)).job_history)
    )

    expected = [
        (
            run_index,
            sum(math.exp((prior_day - day) / 2) for prior_day in days[:run_index]),
            sum(
                math.exp((prior_day - day) / 14)
                for prior_day in days[:run_index]
                if prior_day % 2 == 0
            ),
            1 - days[run_index - 1] % 2 if run_index else None,
        )
        for run_index, day in enumerate(days)
        for _ in range(3)
    ]
    actual = rows_of(features_df, "runs", "runs_2d", "failures_14d", "latest.failed")
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), 1e-9, 1e-100
    )
