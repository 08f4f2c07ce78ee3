"""Job history computed directly from extracts, for analyses that do not need a mart."""

from __future__ import annotations

from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, upper

from jobmart.operators import activity, baselines, captures, coverage, history, launches
from jobmart.operators.log import decode
from jobmart.plans.refresh import get_excluded_jobs
from jobmart.sources.extracts import Extracts
from jobmart.sources.mart import Mart
from jobmart.sources.scratch import materialize

_MOST_BROADCAST_JOBS = 500_000


class History:
    """Lazily computed history stages, materialized when several downstream stages read them.

    Analyses that do not output `job_instance` can pass `numbered=False` to identify runs by their
    outcome row ID and skip the sort. These IDs are not consecutive, so `run_block` scatters them;
    when steps are shuffled repeatedly, numbering the runs shuffles less data.
    """

    def __init__(self, extracts: Extracts, numbered: bool = True):
        self.extracts = extracts
        self._numbered = numbered

    def of_job(self, job_id: str) -> History:
        """Return a history with the log filtered to one job, valid only for that job."""
        log = self.extracts.job_history
        return self._of_log(log.where(col("job_id") == upper(lit(job_id))))

    def of_running_jobs(self) -> History:
        """Return a history with the log filtered to running jobs, valid only for those jobs.

        The filter is skipped if there are too many jobs to broadcast: shuffling the log by job
        would cost more than it saves, and would send all duplicates of a row to one task.
        """
        running = materialize(self.running_jobs)
        log = self.extracts.job_history
        if running.count() <= _MOST_BROADCAST_JOBS:
            log = log.join(broadcast(running.select("job_id")), "job_id", "left_semi")
        filtered_history = self._of_log(log)
        filtered_history.running_jobs = running
        return filtered_history

    def for_one_reader(
        self, stage: Literal["job_runs", "step_runs", "complete_runs"]
    ) -> DataFrame:
        """Return a stage without materializing its output, for use by a single consumer."""
        if stage == "job_runs":
            build_runs = history.job_runs if self._numbered else history.known_runs
            return build_runs(self.log, self.job_dim)
        steps = history.step_runs(self.log, self.job_runs)
        return (
            steps
            if stage == "step_runs"
            else history.complete_runs(steps, self.job_dim)
        )

    @cached_property
    def log(self) -> DataFrame:
        return decode(self.extracts.job_history)

    @cached_property
    def job_dim(self) -> DataFrame:
        return history.job_dim(self.extracts.jobs, self.extracts.job_steps)

    @cached_property
    def job_runs(self) -> DataFrame:
        return materialize(self._unstored_runs)

    @cached_property
    def step_runs(self) -> DataFrame:
        return materialize(self.for_one_reader("step_runs"))

    @cached_property
    def bucketed_step_runs(self) -> DataFrame:
        """Unmaterialized `step_runs`, keeping the join partitioning to aggregate before a shuffle."""
        return history.step_runs(self.log, self._unstored_runs, bucketed=True)

    @cached_property
    def complete_runs(self) -> DataFrame:
        return materialize(history.complete_runs(self.step_runs, self.job_dim))

    def of_complete_runs(self, df: DataFrame) -> DataFrame:
        """Filter `job_runs` or `step_runs` rows to those belonging to complete runs."""
        return history.filter_by_runs(df, self.complete_runs)

    def complete_runs_and_steps(self) -> tuple[DataFrame, DataFrame]:
        """Return `job_runs` and `step_runs` for complete runs, for use in a single query plan."""
        steps = self.bucketed_step_runs
        complete = history.complete_runs(steps, self.job_dim)
        return history.filter_by_runs(
            self._unstored_runs, complete
        ), history.filter_by_runs(steps, complete)

    @cached_property
    def complete_job_runs(self) -> DataFrame:
        """`job_runs` filtered to complete runs, without materializing their steps."""
        return history.filter_by_runs(
            self.job_runs, self.for_one_reader("complete_runs")
        )

    @cached_property
    def run_step_coverage(self) -> DataFrame:
        totals = coverage.run_step_totals(self.bucketed_step_runs)
        return coverage.run_step_coverage(totals, self.job_dim)

    @cached_property
    def usual_durations(self) -> DataFrame:
        return baselines.usual_durations(self.log, self.job_dim)

    @cached_property
    def step_baselines(self) -> DataFrame:
        return baselines.select_step_baselines(self.usual_durations)

    @cached_property
    def job_baselines(self) -> DataFrame:
        return baselines.select_job_baselines(self.usual_durations)

    def both_baselines(self) -> tuple[DataFrame, DataFrame]:
        """Compute `step_baselines` and `job_baselines` in one pass over the log."""
        mean_durations = materialize(self.usual_durations)
        return baselines.select_step_baselines(
            mean_durations
        ), baselines.select_job_baselines(mean_durations)

    @cached_property
    def profiles(self) -> DataFrame:
        return baselines.profiles(self.usual_durations)

    @cached_property
    def running_jobs(self) -> DataFrame:
        source = self.extracts
        return activity.running_jobs(
            source.job_activity, source.sessions, source.excluded_jobs
        )

    @cached_property
    def capture_estimates(self) -> DataFrame:
        polls = self.extracts.polls
        excluded_jobs = self.extracts.excluded_jobs
        sessions = materialize(captures.capture_sessions(polls))
        return captures.capture_estimates(polls, sessions, excluded_jobs, self.profiles)

    @cached_property
    def launches(self) -> DataFrame:
        return launches.job_launch_edges(self.extracts.jobs, self.extracts.job_steps)

    @cached_property
    def _unstored_runs(self) -> DataFrame:
        """Unmaterialized runs. Numbering materializes its input, so reuse does not rescan the log."""
        return self.for_one_reader("job_runs")

    def _of_log(self, job_history: DataFrame) -> History:
        return History(self.extracts.replacing(job_history=job_history), self._numbered)


class StoredHistory(History):
    """History backed by a mart's tables, so analyses avoid a full scan of the log."""

    def __init__(self, extracts: Extracts, mart: Mart):
        super().__init__(
            extracts.replacing(excluded_jobs=get_excluded_jobs(mart, extracts))
        )
        self.job_dim = mart.job_dim.read()
        self.job_runs = mart.job_runs.read()
        self.step_runs = self.bucketed_step_runs = mart.step_runs.scan()
        self.complete_runs = mart.complete_runs.scan()
        self.complete_job_runs = self.of_complete_runs(self.job_runs)
        self.step_baselines = mart.step_baselines.read()
        self.job_baselines = mart.job_baselines.read()
        self.profiles = mart.profiles()

    def both_baselines(self) -> tuple[DataFrame, DataFrame]:
        return self.step_baselines, self.job_baselines

    def complete_runs_and_steps(self) -> tuple[DataFrame, DataFrame]:
        return self.complete_job_runs, self.of_complete_runs(self.step_runs)

    def for_one_reader(self, stage: str) -> DataFrame:
        return getattr(self, stage)

    def _of_log(self, job_history: DataFrame) -> History:
        return self
