"""Find where and when taxi pickups concentrate."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException

from kerbheat.jobs import archive, deliveries
from kerbheat.jobs.batches import TASK_INPUTS, BatchRejectedError, Task, run_analyses
from kerbheat.operators.getis_ord import TOP_CELLS
from kerbheat.operators.line_quality import audit_lines
from kerbheat.operators.parsing import parse_rectangles
from kerbheat.queries.catalog import REPORTS
from kerbheat.session import get_session
from kerbheat.sources.tables import SCHEMAS, stream_table
from kerbheat.sources.trip_files import read_archive, stream_trips
from kerbheat.sources.zone_files import read_zones
from kerbheat.streaming.bursts import StreamingSquareBursts
from kerbheat.streaming.cells import StreamingCellCounts, StreamingHotCells
from kerbheat.streaming.zones import StreamingHotZones, StreamingZoneWindows

_INPUT_ERROR_CLASSES = (
    "PATH_ALREADY_EXISTS",
    "PATH_NOT_FOUND",
    "USER_RAISED_EXCEPTION",
)

_STREAMING_ZONE_JOBS = {
    "hot-zones": StreamingHotZones,
    "zone-windows": StreamingZoneWindows,
}
_STREAMING_GRID_JOBS = {
    "hot-cells": StreamingHotCells,
    "cell-counts": StreamingCellCounts,
    "square-bursts": StreamingSquareBursts,
}
_DELIVERY_JOBS = {
    "trips": deliveries.merge_deliveries,
    "cell-counts": deliveries.refresh_cell_counts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid input, print a one-line error and exit with status 2."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except (BatchRejectedError, FileExistsError, FileNotFoundError) as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")
    except PySparkException as exc:
        if exc.getCondition() not in _INPUT_ERROR_CLASSES:
            raise
        parser.exit(2, f"{parser.prog}: {exc}\n")


def _run_analyse(args: Namespace) -> None:
    """Run zone and cell tasks, writing each result to its own numbered CSV folder."""
    tasks: list[Task] = []
    for token in args.tasks:
        if token.lower() in TASK_INPUTS or not tasks:
            tasks.append(Task(token, []))
        else:
            tasks[-1] = Task(tasks[-1].name, [*tasks[-1].params, token])
    options = {
        name: getattr(args, name)
        for name in ("strict", "profile", "include_empty", "top")
    }
    for step in run_analyses(get_session(), args.output_prefix, tasks, **options):
        print(f"{step.analysis}: {step.path}")


def _run_audit(args: Namespace) -> None:
    """Print counts of malformed, duplicate and out-of-grid lines for each trip file."""
    audit_df = audit_lines(read_archive(get_session(), args.archive)).orderBy(
        "file_name"
    )
    print(*audit_df.columns, sep="\t")
    for row in audit_df.toLocalIterator():
        print(*row, sep="\t")


def _run_ingest(args: Namespace) -> None:
    """Load trip files into a typed pickup table and quarantine malformed lines."""
    archive.ingest_trip_files(get_session(), args.archive, args.table, args.only)


def _run_backfill(args: Namespace) -> None:
    """Backfill the 50 hottest cells for every trip file that has no result yet."""
    for name in archive.backfill_hot_cells(
        get_session(), args.archive, args.results, args.redo
    ):
        print(f"scored {name}")


def _run_merge(args: Namespace) -> None:
    """Merge Parquet trips into the current trips or cell counts table, one monthly delivery at a time."""
    spark = get_session()
    trips = spark.read.schema(SCHEMAS["trips"]).parquet(args.trips)
    _DELIVERY_JOBS[args.table](
        spark, deliveries.split_monthly_deliveries(trips), args.folder
    )


def _run_streaming(args: Namespace) -> None:
    """Run a streaming job over a landing folder of trip files (hot-zones) or Parquet files (other jobs)."""
    if args.job in _STREAMING_ZONE_JOBS and not args.zones:
        raise FileNotFoundError(f"{args.job} needs a zone file; name it with --zones")
    spark = get_session()
    if args.job in _STREAMING_ZONE_JOBS:
        job = _STREAMING_ZONE_JOBS[args.job](
            spark, args.folder, parse_rectangles(read_zones(spark, args.zones))
        )
    else:
        job = _STREAMING_GRID_JOBS[args.job](spark, args.folder)
    if args.job == "hot-zones":
        trips = stream_trips(spark, args.landing, args.files_per_batch)
    else:
        trips = stream_table(spark, args.landing, "trips", args.files_per_batch)
    job.start(trips, args.interval).awaitTermination()


def _run_report(args: Namespace) -> None:
    """Run a report on a folder of Parquet tables and write it to a new folder."""
    report = REPORTS[args.name]
    if report.exports and not args.export:
        raise FileNotFoundError(
            f"{args.name} also writes {report.exports}; name a new folder for that with --export"
        )
    export_dirs = [args.export] if report.exports else []
    report.run(get_session(), args.data_dir, *export_dirs).write.save(
        args.output, args.format, header=True
    )


def _list_reports(_: Namespace) -> None:
    """List the available reports and their descriptions."""
    for name, report in REPORTS.items():
        print(f"{name:30}{report.purpose}")


def _parse_cell_count(word: str) -> int | None:
    return None if word == "all" else int(word)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kerbheat", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[Namespace], None],
        /,
        *paths: str,
        **choices: list[str],
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument, allowed in choices.items():
            subparser.add_argument(
                argument, choices=allowed, metavar=argument, help="one of: %(choices)s"
            )
        for path in paths:
            subparser.add_argument(path)
        return subparser

    analyse = add_command("analyse", _run_analyse, "output_prefix")
    analyse.add_argument(
        "tasks",
        nargs="+",
        help="'hotzoneanalysis TRIPS ZONES' or 'hotcellanalysis TRIPS', repeated",
    )
    analyse.add_argument(
        "--strict", action="store_true", help="stop at the first malformed value"
    )
    analyse.add_argument(
        "--profile",
        choices=["standard", "legacy"],
        default="standard",
        help="how cells are scored",
    )
    analyse.add_argument(
        "--include-empty",
        action="store_true",
        help="list the zones without a pickup too",
    )
    analyse.add_argument(
        "--top",
        type=_parse_cell_count,
        default=TOP_CELLS,
        help="how many cells to list, or 'all'",
    )
    add_command("audit", _run_audit, "archive")
    ingest = add_command("ingest", _run_ingest, "archive", "table")
    ingest.add_argument(
        "--only", nargs="+", metavar="FILE", help="load just these files"
    )
    backfill = add_command("backfill", _run_backfill, "archive", "results")
    backfill.add_argument(
        "--redo", nargs="+", default=(), metavar="FILE", help="score these files again"
    )
    add_command("merge", _run_merge, "trips", "folder", table=list(_DELIVERY_JOBS))
    live = add_command(
        "live",
        _run_streaming,
        "landing",
        "folder",
        job=[*_STREAMING_ZONE_JOBS, *_STREAMING_GRID_JOBS],
    )
    live.add_argument("--zones", help="the zone file, for hot-zones and zone-windows")
    live.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job ends once it has caught up",
    )
    live.add_argument(
        "--files-per-batch",
        type=int,
        default=1000,
        help="the most files in a batch (%(default)s)",
    )
    report = add_command(
        "report", _run_report, "data_dir", "output", name=list(REPORTS)
    )
    report.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    report.add_argument(
        "--export",
        metavar="FOLDER",
        help="new folder for the files that some reports write besides",
    )
    add_command("reports", _list_reports)
    return parser
