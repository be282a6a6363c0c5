"""CLI for ``python -m millpond``. The master URL and other Spark settings come from ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from millpond.commands import COMMANDS
from millpond.errors import LakeError, RunRefusedError
from millpond.plans.archive import backfill
from millpond.plans.browser import browse
from millpond.plans.downloads import land_folder
from millpond.plans.jobs import JOBS, run_job
from millpond.session import build_session
from millpond.sources.landing import LandingZone
from millpond.storage.lake import MIRROR, REPORTS, SILVER, STREAMS, Lake

MAX_DISPLAY_ROWS = 100
MAX_COLUMN_WIDTH = 60


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("millpond").setLevel(logging.INFO)
    try:
        options.action(spark or build_session(), options)
    except (LakeError, ValueError) as error:
        print(f"millpond: {error}", file=sys.stderr)
        return 1
    return 0


def _handle_land(spark: SparkSession, options: argparse.Namespace) -> None:
    land_folder(
        LandingZone(spark, options.landing),
        options.source,
        options.folder,
        options.fetched_at,
    )


def _handle_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job and fail if any dataset's latest run was rejected, so the scheduler triggers an alert."""
    datasets = run_job(
        options.name, LandingZone(spark, options.landing), Lake(spark, options.lake)
    )
    if stale_datasets := [
        dataset.name for dataset in datasets if dataset.is_newest_run_refused()
    ]:
        raise RunRefusedError(
            f"The newest run of {' and '.join(stale_datasets)} was refused"
        )


def _handle_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    print(
        f"Loaded {backfill(LandingZone(spark, options.landing), Lake(spark, options.lake), options.before)} runs"
    )


def _handle_run(spark: SparkSession, options: argparse.Namespace) -> None:
    kwargs = {
        name: getattr(options, name) for name in _get_optional_params(options.command)
    }
    result_df = options.command(spark, options.landing, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(result_df)


def _handle_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = Lake(spark, options.lake)
    for name in lake.table_names(options.zone):
        commit = lake.table(name, options.zone).describe()
        print(f"{name}\tversion {commit.version}\t{commit.row_count} rows")


def _handle_browse(spark: SparkSession, options: argparse.Namespace) -> None:
    view = browse(
        Lake(spark, options.lake), options.table, options.version, options.zone
    )
    print(
        f"{view.name}, version {view.commit.version} of {view.table.versions()}: {view.summary().shape}"
    )
    print(view.ddl())
    sections = {
        "First rows": view.preview,
        "Columns": view.columns,
        "Missing values": view.missing_values,
        "Files": view.files,
        "History": view.history,
    }
    for title, build_section in sections.items():
        print(title)
        _show(build_section())


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=MAX_COLUMN_WIDTH)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _get_optional_params(command: Callable) -> dict[str, object]:
    """Map a command's optional parameters to their defaults. Keyword-only ones take objects, so they are excluded."""
    return {
        parameter.name: parameter.default
        for parameter in inspect.signature(command).parameters.values()
        if parameter.default is not parameter.empty
        and parameter.kind is not parameter.KEYWORD_ONLY
    }


def _build_parser() -> argparse.ArgumentParser:
    landing, lake, zone = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    landing.add_argument(
        "--landing", required=True, help="folder of the landing tables"
    )
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    zone.add_argument(
        "--zone", default=SILVER, choices=(SILVER, MIRROR, REPORTS, STREAMS)
    )

    parser = argparse.ArgumentParser(
        prog="millpond", description="A bronze and silver lake for open data feeds."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_subcommand(
        name: str, handler: Callable, parents: list, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(action=handler)
        return subparser

    land_parser = add_subcommand(
        "land",
        _handle_land,
        [landing],
        "add a folder of downloads to the landing zone as one run",
    )
    land_parser.add_argument("source")
    land_parser.add_argument("folder")
    land_parser.add_argument(
        "--fetched-at", type=_parse_timestamp, default=datetime.now(timezone.utc)
    )

    add_subcommand(
        "job", _handle_job, [landing, lake], "refresh the datasets of a job"
    ).add_argument("name", choices=JOBS)
    add_subcommand(
        "backfill", _handle_backfill, [landing, lake], "load all unfinished runs"
    ).add_argument("--before", type=_parse_timestamp)
    add_subcommand("tables", _handle_tables, [lake, zone], "list the versioned tables")

    browse_parser = add_subcommand(
        "browse", _handle_browse, [lake, zone], "show a version of a table"
    )
    browse_parser.add_argument("table")
    browse_parser.add_argument("--version", type=int)

    run_parser = add_subcommand(
        "run", _handle_run, [], "run a dataset, report, stream or model"
    )
    run_subparsers = run_parser.add_subparsers(required=True, metavar="NAME")
    for name, command in COMMANDS.items():
        summary = command.__doc__.splitlines()[0].replace("%", "%%")
        _add_command_options(
            run_subparsers.add_parser(
                name, parents=[landing], help=summary, description=command.__doc__
            ),
            command,
        )
    return parser


def _add_command_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    parser.add_argument(
        "--output",
        help="write the whole result to this new folder as Parquet instead of showing it",
    )
    for name, default in _get_optional_params(command).items():
        if name == "lake_root":
            parser.add_argument(
                "--lake",
                dest=name,
                help="root folder of the lake; a new trial lake by default",
            )
        else:
            arg_type = (
                _parse_timestamp if isinstance(default, datetime) else type(default)
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=arg_type,
                default=default,
                help=f"default: {default}",
            )
