"""Command-line interface to refresh the lake from a landing folder or run a job."""

import argparse
import inspect
from collections.abc import Sequence

from chartlake.jobs import discover_jobs
from chartlake.session import build_session
from chartlake.sources.landing import INPUT_PATH_SETTING
from chartlake.sources.table import Table, overwrite_table
from chartlake.streaming.lake import Lake


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chartlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    refresh_parser = subparsers.add_parser(
        "refresh", help="bring bronze, silver and gold up to date"
    )
    refresh_parser.add_argument(
        "--input", help=f"landing folder (default: {INPUT_PATH_SETTING})"
    )
    refresh_parser.add_argument(
        "--output", required=True, help="folder of the lake's tables"
    )
    refresh_parser.add_argument(
        "--full", action="store_true", help="rebuild silver and gold from bronze"
    )
    refresh_parser.add_argument(
        "--compact", action="store_true", help="fold gold's pending batches"
    )
    refresh_parser.add_argument(
        "--write-once", action="store_true", help="ignore overwritten files"
    )
    refresh_parser.add_argument(
        "--any-shape", action="store_true", help="keep the lossless gold tables"
    )
    refresh_parser.add_argument(
        "--database", help="catalog database in which to keep the tables current"
    )
    refresh_parser.set_defaults(command=_refresh_tables)

    run_parser = subparsers.add_parser(
        "run", help="run a job and store its result in OUTPUT/result"
    )
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--output", required=True, help="folder for the job's tables"
    )
    run_parser.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _refresh_tables(arguments: argparse.Namespace) -> None:
    lake = Lake(
        build_session(),
        arguments.output,
        any_shape=arguments.any_shape,
        on_write=_print_table_version,
    )
    if arguments.database:
        lake.register(arguments.database)
    lake.ingest(arguments.input, overwrites=not arguments.write_once)
    if arguments.full:
        lake.full_refresh()
    else:
        lake.propagate()
    if arguments.compact:
        lake.observations.compact()
        lake.procedures.compact()


def _print_table_version(table: Table) -> None:
    print(f"{table.name}: published version {table.version()}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    accepts_output = "output" in inspect.signature(job).parameters
    job_kwargs = {"output": f"{arguments.output}/tables"} if accepts_output else {}
    result_df = job(build_session(), arguments.data, **job_kwargs)
    overwrite_table(result_df, f"{arguments.output}/result", _get_job_summary(job))


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:32}{_get_job_summary(job)}")


def _get_job_summary(job: object) -> str:
    return inspect.getdoc(job).splitlines()[0]
