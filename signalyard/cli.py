"""Ingest, align and audit vehicle logger recordings."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from pkgutil import resolve_name

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from signalyard.jobs import (
    archive_load,
    retention,
    staging,
    vehicle_tables,
    verification,
)
from signalyard.jobs.quarantine import quarantine_failed_files, retry_unreadable
from signalyard.jobs.triage import BadRecordingError
from signalyard.operators.inventory import preview
from signalyard.operators.uploads import audit_catalogs
from signalyard.reports import REPORTS
from signalyard.session import build_session
from signalyard.sources.decode import inspect_files, filter_valid_files
from signalyard.sources.landing import (
    list_empty_recordings,
    list_recordings,
    scan_recordings,
    stream_recordings,
)
from signalyard.sources.staged import StagedFolder, UnfinishedOutput
from signalyard.sources.watch_list import read_watch_list
from signalyard.streaming.landing import stage_continuously
from signalyard.streaming.runner import Schedule


def _scan_source_files(args: argparse.Namespace) -> DataFrame:
    return scan_recordings(build_session(), args.source)


def _show_status_counts(report: DataFrame) -> None:
    report.groupBy("status").count().orderBy("status").show()


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _list(args: argparse.Namespace) -> None:
    """List the recordings in a landing folder."""
    _write_or_show(list_recordings(build_session(), args.source), args)


def _audit(args: argparse.Namespace) -> None:
    """Check the recordings in a landing folder against a watch-list."""
    watch_list = read_watch_list(build_session(), args.data)
    _write_or_show(
        audit_catalogs(
            filter_valid_files(inspect_files(_scan_source_files(args))),
            watch_list.names,
            watch_list.allowed,
        ),
        args,
    )


def _stage(args: argparse.Namespace) -> None:
    """Write one wide Parquet table per recording."""
    options = {
        "strict": args.strict,
        "incremental": args.incremental,
        "calendar": args.calendar,
    }
    report = staging.stage(
        _scan_source_files(args),
        args.destination,
        args.channels,
        skip_overflow=bool(args.errors),
        **options,
    )
    if args.errors:
        quarantine_failed_files(report, args.errors)
    _show_status_counts(report)


def _retry(args: argparse.Namespace) -> None:
    """Retry staging the files quarantined as unreadable, using another decoder."""
    _show_status_counts(
        retry_unreadable(
            _scan_source_files(args),
            args.destination,
            args.errors,
            args.decoder,
            args.channels,
            args.calendar,
        )
    )


def _watch(args: argparse.Namespace) -> None:
    """Stage recordings as they land."""
    spark = build_session()
    # The streaming source skips empty files, so quarantine any that exist at startup.
    quarantine_failed_files(
        staging.stage(list_empty_recordings(spark, args.source), args.destination),
        args.errors,
        "empty",
    )
    files = stream_recordings(spark, args.source)
    schedule = Schedule(args.checkpoint, args.every)
    stage_continuously(
        files, schedule, args.destination, args.errors, args.channels
    ).awaitTermination()


def _export(args: argparse.Namespace) -> None:
    """Write signals-only tables aligned to the timestamps of each recording's first channel."""
    _show_status_counts(
        staging.export(_scan_source_files(args), args.destination, args.channels)
    )


def _merge(args: argparse.Namespace) -> None:
    """Merge recordings into one wide table per vehicle."""
    _show_status_counts(
        vehicle_tables.merge_delivery(
            _scan_source_files(args), args.destination, args.channels
        )
    )


def _load(args: argparse.Namespace) -> None:
    """Upsert recordings into a long-format archive."""
    print(
        f"loaded {archive_load.load_files(_scan_source_files(args), args.destination).count()} recordings"
    )


def _preview(args: argparse.Namespace) -> None:
    """Show the first rows of a staged folder."""
    staged = StagedFolder(build_session(), args.destination)
    preview(staged.merged(args.channels), staged.whole_parts, args.rows).show(args.rows)


def _diff(args: argparse.Namespace) -> None:
    """Compare the channels and types of two Parquet datasets."""
    _write_or_show(
        verification.diff_datasets(build_session(), args.left, args.right), args
    )


def _reconcile(args: argparse.Namespace) -> None:
    """Compare a staged folder value by value with the source recordings."""
    _write_or_show(
        verification.reconcile(_scan_source_files(args), args.destination), args
    )


def _expire(args: argparse.Namespace) -> None:
    """Move the recordings that ended before a date to a cold archive."""
    moved = retention.expire_recordings(
        build_session(),
        args.data,
        args.destination,
        datetime.combine(args.before, time(), UTC),
    )
    print(f"moved {moved.count()} recordings")


def _report(args: argparse.Namespace) -> None:
    """Run a report over the tables of a data folder."""
    _write_or_show(REPORTS[args.name](build_session(), args.data), args)


def _reports(args: argparse.Namespace) -> None:
    """List the reports."""
    for name, report in REPORTS.items():
        print(f"{name:28}{report.__doc__.splitlines()[0]}")


_ARGUMENTS = {
    "source": {"help": "landing folder with .mf4 files at any depth"},
    "destination": {"help": "folder of the written tables"},
    "data": {"help": "data folder with tables such as watch_list.parquet"},
    "name": {
        "choices": list(REPORTS),
        "metavar": "name",
        "help": "one of those that 'reports' lists",
    },
    "errors": {"help": "table to which files that were not staged are added"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "decoder": {
        "type": resolve_name,
        "help": "function that reads one file, as 'module:name'",
    },
    "left": {"help": "folder of a Parquet dataset"},
    "right": {"help": "folder of another Parquet dataset"},
    "before": {"type": date.fromisoformat, "help": "UTC date such as 2024-10-01"},
    "--errors": {"help": "table to which files that were not staged are added"},
    "--channels": {
        "nargs": "+",
        "help": "allow-list of channel names; all channels by default",
    },
    "--strict": {"action": "store_true", "help": "write nothing if any file is bad"},
    "--incremental": {
        "action": "store_true",
        "help": "skip what is already staged; resumes a stopped run",
    },
    "--calendar": {
        "action": "store_true",
        "help": "file the tables under Year and Month folders",
    },
    "--every": {
        "help": "interval such as '1 minute'; without it, stop after catching up"
    },
    "--output": {
        "help": "new Parquet folder for the result, which is otherwise printed"
    },
    "--rows": {"type": int, "default": 20, "help": "rows to print"},
}

_COMMANDS: dict[Callable[[argparse.Namespace], None], list[str]] = {
    _list: ["source", "--output", "--rows"],
    _audit: ["source", "data", "--output", "--rows"],
    _stage: [
        "source",
        "destination",
        "--channels",
        "--errors",
        "--strict",
        "--incremental",
        "--calendar",
    ],
    _retry: ["source", "destination", "errors", "decoder", "--channels", "--calendar"],
    _watch: ["source", "destination", "errors", "checkpoint", "--channels", "--every"],
    _export: ["source", "destination", "--channels"],
    _merge: ["source", "destination", "--channels"],
    _load: ["source", "destination"],
    _preview: ["destination", "--channels", "--rows"],
    _diff: ["left", "right", "--output", "--rows"],
    _reconcile: ["source", "destination", "--output", "--rows"],
    _expire: ["data", "destination", "before"],
    _report: ["name", "data", "--output", "--rows"],
    _reports: [],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(prog="signalyard", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])

    args = parser.parse_args(argv)
    try:
        args.run(args)
    except (BadRecordingError, UnfinishedOutput, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
