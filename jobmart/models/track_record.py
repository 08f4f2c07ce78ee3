"""Point-in-time features of a job's history, as of the start of each run.

Every feature is a cumulative aggregate over the job's runs that had ended by then. All are computed
in one ordered pass, with no data leakage from the run itself or from future runs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    exp,
    greatest,
    least,
    lit,
    struct,
    when,
)

from jobmart.functions.numbers import Operand, to_column, coalesce_zero
from jobmart.functions.times import DAY, period_number, to_seconds
from jobmart.operators import ordered
from jobmart.operators.ordered import CumulativeAggregate
from jobmart.sources.scratch import materialize

# Short enough that a weight growing by a factor of e per day cannot overflow a double.
_PERIOD_DAYS = 364


@dataclass(frozen=True)
class DecayedSum:
    """An exponentially decayed sum of `value`: weights fall by a factor of e every `days` days.

    Uses forward decay (Cormode et al., 2009): weights grow from a landmark and are rescaled when
    read, which reduces the decayed sum to a cumulative sum. Each period has its own landmark and
    starts with the decayed total of the preceding periods.
    """

    value: Operand
    days: int

    def weight(self, time_column: str) -> Column:
        return exp(to_seconds(time_column) % (_PERIOD_DAYS * DAY) / (self.days * DAY))

    def left_of(self, previous_totals: Column) -> Column:
        """Sum an array of (`_period`, `total`) structs, decayed to the current period's landmark."""

        def add_decayed_total(acc: Column, period_total: Column) -> Column:
            age_days = (col("_period") - period_total["_period"]) * _PERIOD_DAYS
            return acc + coalesce_zero(period_total["total"]) * exp(
                -age_days / self.days
            )

        return aggregate(previous_totals, lit(0.0), add_decayed_total)


def with_history_features(
    runs: DataFrame, /, **features: CumulativeAggregate | DecayedSum
) -> DataFrame:
    """Add features aggregated over the job's runs that ended strictly before each run started."""
    decayed_sums = {
        name: f for name, f in features.items() if isinstance(f, DecayedSum)
    }
    aggregates = features | {
        name: ordered.total(to_column(f.value) * f.weight("_time"))
        for name, f in decayed_sums.items()
    }
    events = (
        materialize(runs)
        .selectExpr(
            "*", "stack(2, start_time, false, end_time, true) AS (_time, _ended)"
        )
        .withColumn("_period", period_number("_time", _PERIOD_DAYS * DAY))
        .withColumns(
            {
                f"_{name}": when(col("_ended"), agg.value)
                for name, agg in aggregates.items()
            }
        )
    )
    event_features = ordered.with_cumulative_aggregates(
        events.unionByName(
            _carry_forward_totals(events, aggregates, decayed_sums),
            allowMissingColumns=True,
        ),
        ["job_id", "_period"],
        ["_time", "_ended"],
        **{
            name: replace(agg, value=col(f"_{name}"))
            for name, agg in aggregates.items()
        },
    )
    rescaled_sums = {
        name: col(name) / f.weight("_time") for name, f in decayed_sums.items()
    }
    return (
        event_features.where("NOT _ended")
        .withColumns(rescaled_sums)
        .select(*runs.columns, *features)
    )


def _carry_forward_totals(
    events: DataFrame,
    aggregates: dict[str, CumulativeAggregate],
    decayed_sums: dict[str, DecayedSum],
) -> DataFrame:
    """Aggregate earlier periods into one event per job and period. Its null time sorts first."""
    preceding_window = Window.partitionBy("job_id").orderBy("_period")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)

    def carry_forward(name: str) -> Column:
        if name not in decayed_sums:
            return aggregates[name].aggregate(name).over(preceding_window)
        previous_totals = collect_list(
            struct("_period", col(name).alias("total"))
        ).over(preceding_window)
        return decayed_sums[name].left_of(previous_totals)

    agg_exprs = (
        agg.aggregate(f"_{name}").alias(name) for name, agg in aggregates.items()
    )
    period_totals = events.groupBy("job_id", "_period").agg(*agg_exprs)
    return period_totals.select(
        "job_id", "_period", *(carry_forward(n).alias(f"_{n}") for n in aggregates)
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range [`low`, `high`]."""
    return least(greatest(value, lit(low)), lit(high))
