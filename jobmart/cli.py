"""Command-line interface with one subcommand per job. Each handler's docstring is its help text."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators.activity import exclusions_by_name
from jobmart.plans.collect import collect_tables
from jobmart.plans.daily import daily_cycle
from jobmart.plans.export import export_history
from jobmart.plans.history import StoredHistory
from jobmart.plans.ingest import ingest_sources, read_landed_sources
from jobmart.plans.merge import merge_delivery
from jobmart.plans.operations import operations_dashboard
from jobmart.plans.rebuild import STAGES, rebuild_history, reload_table
from jobmart.plans.reconcile import reconcile_marts
from jobmart.plans.refresh import backfill as backfill_snapshots
from jobmart.plans.refresh import purge_snapshots, refresh_active
from jobmart.plans.retention import archive_history
from jobmart.queries.catalog import named_queries
from jobmart.queries.common import Source
from jobmart.session import build_session
from jobmart.sources.extracts import FORMATS, Extracts, read_sources
from jobmart.sources.mart import Mart, ensure_mart
from jobmart.streaming import activity, failures, history
from jobmart.streaming.feeds import Feed

_LANDED = "landed"
_MART_STREAMS = {
    "snapshots": activity.stream_snapshots,
    "overrun_alerts": activity.stream_overrun_alerts,
    "step_baselines": history.stream_step_baselines,
}
_FOLDER_STREAMS = {
    "history_ingest": history.stream_history_ingest,
    "run_assembly": history.stream_run_assembly,
    "failure_rates": failures.stream_failure_rates,
    "failure_bursts": failures.stream_failure_bursts,
    "activity_upsert": activity.stream_activity_upsert,
    "activity_changes": activity.stream_activity_changes,
    "hourly_workload": activity.stream_hourly_workload,
}


def install(spark: SparkSession, args: Namespace) -> None:
    """Create the mart's database, tables and views if they do not exist."""
    print(_open_mart(spark, args).database)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate the nine extracts and land them as clean tables."""
    ingest_sources(spark, _read_extracts(spark, args), args.target).show(truncate=False)


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the six history tables from the whole log."""
    rebuild_history(_open_mart(spark, args), _read_extracts(spark, args), args.resume)


def reload(spark: SparkSession, args: Namespace) -> None:
    """Run a single rebuild stage using the stored output of its upstream stages."""
    reload_table(_open_mart(spark, args), _read_extracts(spark, args), args.stage)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge one delivery of log rows into the history tables."""
    is_new = merge_delivery(
        _open_mart(spark, args), _read_extracts(spark, args), args.delivery
    )
    print("merged" if is_new else "merged before")


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Publish a snapshot of the running jobs, and print its key."""
    print(
        refresh_active(_open_mart(spark, args), _read_extracts(spark, args), args.clock)
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Publish a snapshot for every capture that is missing one."""
    backfill_snapshots(_open_mart(spark, args), _read_extracts(spark, args))


def purge(spark: SparkSession, args: Namespace) -> None:
    """Delete the snapshots published before today."""
    purge_snapshots(_open_mart(spark, args), args.today)


def exclude(spark: SparkSession, args: Namespace) -> None:
    """Replace the mart's list of jobs excluded from the dashboard."""
    exclusions = exclusions_by_name(_read_extracts(spark, args).jobs, args.names)
    _open_mart(spark, args).excluded_jobs.replace(exclusions)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print the latest snapshot and its timestamp; see `operations` for more detail."""
    mart = _open_mart(spark, args)
    mart.view("last_refresh").show()
    mart.view("current_active_jobs").orderBy("JobName").show(args.rows, truncate=False)


def operations(spark: SparkSession, args: Namespace) -> None:
    """Print the overall status and each job's estimate, last success and next start."""
    ops_dashboard = operations_dashboard(
        spark, _read_extracts(spark, args), args.mart, args.job_id, args.clock
    )
    ops_dashboard.status.show(truncate=False)
    jobs = ops_dashboard.jobs.drop(*ops_dashboard.status.columns).orderBy(
        "is_running", "JobName", ascending=[0, 1]
    )
    jobs.show(args.rows, truncate=False)


def collect(spark: SparkSession, args: Namespace) -> None:
    """Read the scheduler's source tables from a catalog, such as JDBC, and land them."""
    name_table_pairs = (pair.split("=", 1) for pair in args.tables)
    tables = {name: spark.table(table) for name, table in name_table_pairs}
    collect_tables(spark, tables, args.target, args.clock)


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Compare the history tables of two marts, and print or save the jobs that differ."""
    comparison = reconcile_marts(spark, args.left, args.right)
    _write_or_show(comparison.where("only_left + only_right + changed_rows > 0"), args)


def daily(spark: SparkSession, args: Namespace) -> None:
    """Rebuild, purge and publish for each capture date."""
    reports = daily_cycle(spark, _read_extracts(spark, args), args.mart, args.database)
    reports.orderBy("cycle_date", ascending=False).show(args.rows)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Move old rows of the mart's stored log to its archive."""
    archive_history(_open_mart(spark, args), args.before)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the mart's history as one flat dataset, partitioned by day."""
    export_history(
        StoredHistory(_read_extracts(spark, args), _open_mart(spark, args)), args.target
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job at a fixed interval, or until all available files are processed."""
    if args.format == _LANDED:
        raise SystemExit("a stream reads arriving files, not landed tables")
    feed = Feed(spark, args.source, args.every, args.files_per_portion, args.format)
    if args.job in _MART_STREAMS:
        _MART_STREAMS[args.job](feed, _open_mart(spark, args)).awaitTermination()
    else:
        _FOLDER_STREAMS[args.job](feed, args.mart).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query directly on Parquet extracts, and print or save its result."""
    _write_or_show(_run_named_query(spark, args.source, args), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a mart's stored history instead of recomputing it."""
    if args.name.startswith("stream_"):
        raise SystemExit(
            "a stream is not a report; see the commands `stream` and `query`"
        )
    stored_history = StoredHistory(_read_extracts(spark, args), _open_mart(spark, args))
    _write_or_show(_run_named_query(spark, stored_history, args), args)


_SOURCE = ("--source", "--format")
_MART = ("--mart", "--database")
_PARAMETERS = (
    *("--clock", "--job-id", "--first", "--last", "--day"),
    *("--since", "--cutoff", "--deadline", "--archive-before"),
)
_COMMANDS = {
    install: _MART,
    ingest: (*_SOURCE, "--target"),
    rebuild: (*_SOURCE, *_MART, "--resume"),
    reload: ("stage", *_SOURCE, *_MART),
    merge: (*_SOURCE, *_MART, "--delivery"),
    refresh: (*_SOURCE, *_MART, "--clock"),
    backfill: (*_SOURCE, *_MART),
    purge: (*_MART, "--today"),
    exclude: (*_SOURCE, *_MART, "names"),
    dashboard: (*_MART, "--rows"),
    operations: (*_SOURCE, "--mart", "--clock", "--job-id", "--rows"),
    collect: ("tables", "--target", "--clock"),
    reconcile: ("left", "right", "--save-to", "--rows"),
    daily: (*_SOURCE, *_MART, "--rows"),
    archive: (*_MART, "--before"),
    export: (*_SOURCE, *_MART, "--target"),
    stream: ("job", *_SOURCE, *_MART, "--every", "--files-per-portion"),
    query: ("name", "--source", *_PARAMETERS, "--save-to", "--rows"),
    report: ("name", *_SOURCE, *_MART, *_PARAMETERS, "--save-to", "--rows"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("jobmart").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now()
    options = {
        "--source": dict(required=True, help="folder of the extracts"),
        "--format": dict(
            choices=(*FORMATS, _LANDED), default="parquet", help="of the extracts"
        ),
        "--mart": dict(required=True, help="folder of the mart"),
        "--database": dict(
            help="its name in the catalog; by default derived from the folder"
        ),
        "--target": dict(required=True, help="folder to write to"),
        "--resume": dict(
            action="store_true", help="go on from the stage that last failed"
        ),
        "--delivery": dict(required=True, type=int, help="the delivery's number"),
        "--clock": dict(
            type=datetime.fromisoformat, default=now, help="the scheduler's time"
        ),
        "--today": dict(
            type=date.fromisoformat, default=now.date(), help="the scheduler's date"
        ),
        "--before": dict(
            required=True, type=datetime.fromisoformat, help="the first time to keep"
        ),
        "--job-id": dict(help="the one job to show"),
        "--first": dict(type=date.fromisoformat, help="the first day of a calendar"),
        "--last": dict(type=date.fromisoformat, help="its last day"),
        "--day": dict(
            type=date.fromisoformat, help="the (first) day to plan; by default tomorrow"
        ),
        "--since": dict(
            type=datetime.fromisoformat, help="where the log's relevant part begins"
        ),
        "--cutoff": dict(
            type=datetime.fromisoformat, help="where a model's training ends"
        ),
        "--deadline": dict(
            type=datetime.fromisoformat, help="when running jobs should be done"
        ),
        "--archive-before": dict(
            dest="before", type=date.fromisoformat, help="first day to keep"
        ),
        "--every": dict(help="polling interval, such as '1 minute'"),
        "--files-per-portion": dict(
            type=int, help="by default, all waiting files at once"
        ),
        "--save-to": dict(help="a new folder for the result"),
        "--rows": dict(type=int, default=50, help="how many rows to print"),
        "names": dict(nargs="*", help="job names"),
        "tables": dict(
            nargs="+", metavar="EXTRACT=TABLE", help="such as jobs=scheduler.jobs"
        ),
        "left": dict(help="folder of one mart"),
        "right": dict(help="folder of the other"),
        "stage": dict(choices=list(STAGES)),
        "job": dict(choices=[*_MART_STREAMS, *_FOLDER_STREAMS]),
        "name": dict(
            choices=sorted(named_queries()), metavar="name", help="%(choices)s"
        ),
    }
    parser = argparse.ArgumentParser(prog="jobmart")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **options[name])
    return parser


def _run_named_query(spark: SparkSession, source: Source, args: Namespace) -> DataFrame:
    """Run a query with the options it accepts. Dates never fall back to sample-data defaults."""
    today = args.clock.date()
    day = args.day or today + timedelta(1)
    arg_values = vars(args) | {
        "clocks": [args.clock],
        "today": today,
        "day": day,
        "week_from": day,
    }
    query_fn, kwargs = named_queries()[args.name], {}
    for name, parameter in list(inspect.signature(query_fn).parameters.items())[2:]:
        if arg_values.get(name) is not None:
            kwargs[name] = arg_values[name]
        elif isinstance(parameter.default, date):
            option = next(option for option in _PARAMETERS if option.endswith(name))
            raise SystemExit(f"{args.name} needs {option}")
    return query_fn(spark, source, **kwargs)


def _read_extracts(spark: SparkSession, args: Namespace) -> Extracts:
    if args.format == _LANDED:
        return read_landed_sources(spark, args.source)
    return read_sources(spark, args.source, args.format)


def _open_mart(spark: SparkSession, args: Namespace) -> Mart:
    return ensure_mart(spark, args.mart, args.database)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(args.rows, truncate=False)
