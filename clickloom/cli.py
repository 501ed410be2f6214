"""Command-line interface: `python -m clickloom <command>`, or `spark-submit` with `__main__.py`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from clickloom.conventions import PROPERTY_TYPES
from clickloom.dates import DateWindow
from clickloom.functions.times import UNITS
from clickloom.operators.kpis import PERIODS
from clickloom.plans.deliveries import DeliveredExport
from clickloom.plans.funnel_report import funnel_report, history_trend
from clickloom.plans.scan_requests import run_scan_requests
from clickloom.plans.site import DIMENSIONS, PARTS, SiteSettings
from clickloom.plans.site_report import site_report
from clickloom.plans.user_days import UserDayTable
from clickloom.queries import all_queries
from clickloom.runtime import build_session
from clickloom.sources.incremental import IncrementalTable
from clickloom.sources.parquet import write_parquet
from clickloom.sources.snapshots import Snapshot, SnapshotStore
from clickloom.sources.tables import read_table, scan_events
from clickloom.sources.vocabulary import load_expected_params, load_vocabulary
from clickloom.streaming.quality import DailyQualityGate, Deduplicator
from clickloom.streaming.sessions import SessionFunnel
from clickloom.streaming.tracking import DailyTrackingHealth, ParamCatalogue
from clickloom.streaming.users import DailyActiveUsers

STREAMS = {
    "quality-gate": DailyQualityGate,
    "deduplicate": Deduplicator,
    "session-funnel": SessionFunnel,
    "tracking-health": DailyTrackingHealth,
    "active-users": DailyActiveUsers,
    "param-catalogue": ParamCatalogue,
}

_TABLE_HELP = "a catalog table, or a Parquet file, folder or folder of daily shards"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a report was published with failed sections."""
    args = _build_parser().parse_args(argv)
    return args.run(SparkSession.getActiveSession() or build_session(), args) or 0


def _funnel(spark: SparkSession, args: argparse.Namespace) -> int:
    """Discover a table's funnel and report it overall and by segment."""
    return _report_status(
        funnel_report(
            spark,
            args.table,
            args.start,
            args.end,
            args.output,
            args.steps,
            args.run_id,
        )
    )


def _run_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print or store the trend of the figures that the funnel reports in a folder have logged."""
    trend_df = history_trend(spark, args.output)
    if args.save_to:
        write_parquet(trend_df, args.save_to)
    else:
        sort_cols = ("dataset", "metric", "from_step", "to_step", "window_start")
        trend_df.orderBy(*sort_cols).show(args.rows, truncate=80)


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the quality gate and the analyses of a site."""
    overrides = {
        field.name: getattr(args, field.name) for field in fields(SiteSettings)
    }
    settings = SiteSettings(
        **{name: value for name, value in overrides.items() if value}
    )
    vocabulary = load_vocabulary(spark, args.roles, args.expected_params)
    snapshot = site_report(
        spark,
        args.table,
        args.start,
        args.end,
        args.output,
        settings,
        vocabulary,
        args.run_id,
    )
    return _report_status(snapshot)


def _run_scan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a table of requests for funnels. The first dataset named is the default."""
    tables = dict(args.dataset)
    window = DateWindow.ending(args.end)
    requests_df = read_table(spark, args.requests)
    run_scan_requests(
        spark, requests_df, tables, args.dataset[0][0], window, args.output
    )


def _run_show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the latest report, or an earlier one."""
    store = SnapshotStore(spark, args.output)
    snapshot = store.run(args.run_id) if args.run_id else store.latest()
    print(f"Run {snapshot.run_id} on {snapshot.arguments.get('table')}")
    for section in args.sections or snapshot.sections:
        print(section)
        snapshot.read(section).show(args.rows, truncate=80)
    for section, error in snapshot.failures.items():
        print(f"{section} failed: {error}")


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge delivered JSON lines into stored daily shards, or only add them."""
    export = DeliveredExport(spark, args.output)
    if args.start_from:
        export.start_from(scan_events(spark, args.start_from))
    ingest = export.load if args.append else export.merge
    ingest(read_table(spark, args.lines))


def _list_stale_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of a maintained table that were replaced, one a line, for removal."""
    for path in IncrementalTable(spark, args.output).unused_folders():
        print(path)


def _update_user_activity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold an export's new shards into the per-user daily activity table."""
    UserDayTable(spark, args.output).refresh(scan_events(spark, args.table))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a result current while Parquet files of events arrive."""
    job_cls, job_args = STREAMS[args.job], []
    if job_cls is SessionFunnel:
        job_args = [args.steps]
    elif job_cls in (DailyTrackingHealth, ParamCatalogue):
        job_args = [load_expected_params(spark, args.expected_params)]
    job_cls(spark, args.output, *job_args).start(
        args.source, args.every
    ).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables, and print or store its result."""
    result_df = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        write_parquet(result_df, args.output)
    else:
        result_df.show(args.rows, truncate=80)


def _report_status(snapshot: Snapshot) -> int:
    print(f"Published {len(snapshot.sections)} sections in {snapshot.folder.path}")
    for section, error in snapshot.failures.items():
        print(f"{section} failed: {error}")
    return 1 if snapshot.failures else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, needs_output: bool = True):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--output", required=needs_output, help="the folder for the results"
        )
        return subparser.add_argument

    add_arg = add_command("funnel", _funnel)
    add_arg("--table", required=True, help=_TABLE_HELP)
    add_arg("--start", type=date.fromisoformat, help="default: 180 days before the end")
    add_arg("--end", type=date.fromisoformat, required=True)
    add_arg(
        "--steps", nargs="+", help="default: the discovered events, most frequent first"
    )
    add_arg("--run-id", help="names the run, or resumes it")

    add_arg = add_command("history", _run_history)
    add_arg("--save-to", help="a new folder for the trend; default: print it")
    add_arg("--rows", type=int, default=50)

    add_arg = add_command("audit", _run_audit)
    add_arg("--table", required=True, help=_TABLE_HELP)
    add_arg("--start", type=date.fromisoformat)
    add_arg("--end", type=date.fromisoformat)
    add_arg(
        "--parts",
        nargs="+",
        choices=PARTS,
        help="default: all that fit, but users and quirks",
    )
    add_arg(
        "--skip-gate", action="store_true", help="check the columns but not the rows"
    )
    add_arg(
        "--property-type",
        choices=PROPERTY_TYPES,
        help="default: inferred from the events",
    )
    add_arg("--own-domains", nargs="+", help="traffic from these is a self-referral")
    add_arg("--dimensions", nargs="+", choices=DIMENSIONS)
    add_arg(
        "--segment-steps",
        nargs="+",
        help="default: the observed events that have a stage",
    )
    add_arg(
        "--unreliable-steps",
        nargs="+",
        help="default: those smaller than both neighbours",
    )
    add_arg("--trend-units", nargs="+", choices=UNITS)
    add_arg("--cohort-unit", choices=UNITS)
    add_arg("--kpi-periods", nargs="+", choices=PERIODS)
    add_arg("--roles", help="a table to use instead of the built-in roles")
    add_arg(
        "--expected-params", help="a table to use instead of the built-in expectations"
    )
    add_arg("--run-id", help="names the run, or resumes it")

    add_arg = add_command("scan", _run_scan)
    add_arg(
        "--requests",
        required=True,
        help="has request_id, dataset, start_date and end_date",
    )
    add_arg(
        "--dataset", nargs=2, action="append", required=True, metavar=("NAME", "TABLE")
    )
    add_arg(
        "--end",
        type=date.fromisoformat,
        required=True,
        help="for requests without an end",
    )

    add_arg = add_command("show", _run_show)
    add_arg("--run-id")
    add_arg("--sections", nargs="+")
    add_arg("--rows", type=int, default=50)

    add_arg = add_command("deliver", _run_ingest)
    add_arg(
        "--lines",
        required=True,
        help="has line_id, file_name, delivered_at and payload",
    )
    add_arg(
        "--start-from", help="an export to copy in first, if the output is still empty"
    )
    add_arg(
        "--append",
        action="store_true",
        help="add every line instead of replacing by event",
    )

    add_command("unused", _list_stale_folders)

    add_arg = add_command("user-days", _update_user_activity)
    add_arg("--table", required=True, help=_TABLE_HELP)

    add_arg = add_command("stream", _run_stream)
    add_arg("job", choices=STREAMS)
    add_arg("--source", required=True, help="the folder in which files arrive")
    add_arg(
        "--every", help="such as '5 minutes'; default: stop when all files are read"
    )
    add_arg("--steps", nargs="+", default=(), help="for session-funnel")
    add_arg("--expected-params", help="for tracking-health and param-catalogue")

    add_arg = add_command("query", _run_query, needs_output=False)
    add_arg("name", choices=sorted(all_queries()), metavar="name")
    add_arg("--data-dir", required=True)
    add_arg("--rows", type=int, default=50)
    return parser
