"""Daily job that rebuilds the six history tables from the full log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from jobmart.operators import history
from jobmart.operators.log import decode, history_quarantine
from jobmart.parallel import run_in_parallel
from jobmart.sources.extracts import Extracts
from jobmart.sources.mart import Mart
from jobmart.sources.scratch import tidy

# Each stage builds its DataFrame from the extracts and the tables written by upstream stages.
STAGES = {
    "job_dim": lambda source, mart: history.job_dim(source.jobs, source.job_steps),
    "job_runs": lambda source, mart: history.job_runs(
        decode(source.job_history), mart.job_dim.read()
    ),
    "step_runs": lambda source, mart: history.step_runs(
        decode(source.job_history), mart.job_runs.read()
    ),
    "complete_runs": lambda source, mart: history.complete_runs(
        mart.step_runs.scan(), mart.job_dim.read()
    ),
    "step_baselines": lambda source, mart: history.step_baselines(
        mart.step_runs.read(), mart.complete_runs.read()
    ),
    "job_baselines": lambda source, mart: history.job_baselines(
        mart.job_runs.read(), mart.complete_runs.read()
    ),
}

_logger = logging.getLogger(__name__)


def rebuild_history(mart: Mart, extracts: Extracts, resume: bool = False) -> None:
    """Overwrite the history tables in order, and the quarantine table in parallel.

    A failed stage leaves its table unchanged and aborts the job. Progress is recorded, so `resume`
    continues from the first unfinished stage, or starts over if the last rebuild completed.
    Refreshes use the old baselines until both new baseline tables are written.
    """
    extracts.check("job_history", "jobs", "job_steps")
    mart.fill_by("rebuilds")
    progress = mart.record("rebuild")
    finished = progress.read().get("finished", [])
    if not resume or finished == list(STAGES):
        finished = []
    progress.update(finished=finished)

    def run_stages() -> None:
        for stage in list(STAGES)[len(finished) :]:
            if stage == "step_baselines":
                mart.hold_baselines()
            _load(mart, extracts, stage)
            if stage == "job_baselines":
                mart.release_baselines()
            finished.append(stage)
            progress.update(finished=finished)

    def quarantine_invalid_rows() -> None:
        mart.quarantine.replace(history_quarantine(extracts.job_history))

    run_in_parallel(mart.spark, run_stages, quarantine_invalid_rows)


def reload_table(mart: Mart, extracts: Extracts, stage: str) -> None:
    """Validate one stage's rows and overwrite its table. Refreshes see the result immediately."""
    _load(mart, extracts, stage)
    if stage in ("step_baselines", "job_baselines"):
        mart.release_baselines()


@tidy
def _load(mart: Mart, extracts: Extracts, stage: str) -> None:
    _logger.info("reloading %s", stage)
    getattr(mart, stage).replace(STAGES[stage](extracts, mart))


def history_summary(mart: Mart) -> DataFrame:
    """Return each job's row counts and baseline durations from the history tables."""
    tables_to_count = {
        "run_count": mart.job_runs,
        "step_run_count": mart.step_runs,
        "complete_run_count": mart.complete_runs,
    }
    summary = mart.job_dim.read()
    for name, table in tables_to_count.items():
        counts = table.read().groupBy("job_id").agg(count("*").alias(name))
        summary = summary.join(counts, "job_id", "left")
    step_seconds = F.sum("avg_duration_seconds").alias("step_seconds")
    step_totals = mart.step_baselines.read().groupBy("job_id").agg(step_seconds)
    job_averages = mart.job_baselines.read().select(
        "job_id", "average_duration_seconds"
    )
    return (
        summary.fillna(0)
        .join(step_totals, "job_id", "left")
        .join(job_averages, "job_id", "left")
    )
