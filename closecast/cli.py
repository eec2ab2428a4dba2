"""Command-line interface with one subcommand per job and an argument for each job parameter."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from closecast.plans.catalog import JOBS
from closecast.plans.imports import (
    convert_csv,
    import_csv,
    import_deliveries,
    import_price_csv,
)
from closecast.plans.reports import show_report, show_results
from closecast.sources.csv_records import MalformedCsvError
from closecast.sources.files import save_parquet
from closecast.sources.workspace import MissingInputError

Commands = Mapping[str, Callable[..., DataFrame]]

COMMANDS: Commands = {
    "import_price_csv": import_price_csv,
    "import_deliveries": import_deliveries,
    "import_csv": import_csv,
    "convert_csv": convert_csv,
    "show_report": show_report,
    "show_results": show_results,
    **JOBS,
}


def main(
    argv: Sequence[str] | None = None,
    commands: Commands = COMMANDS,
    package: str = "closecast",
) -> int:
    """Run one job, print the first rows of its result and return the exit code."""
    options = vars(_build_parser(commands, package).parse_args(argv))
    command = commands[options["command"]]
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("closecast").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"closecast {options['command']}"
    ).getOrCreate()
    try:
        result_df = command(
            spark,
            **{
                p.name: _get_argument_value(p, options)
                for p in _get_job_parameters(command)
            },
        )
    except (MissingInputError, MalformedCsvError) as error:
        print(error, file=sys.stderr)
        return 1
    if options["save"]:
        result_df = save_parquet(result_df, options["save"])
    result_df.show(options["show"], truncate=False)
    return 0


def _build_parser(commands: Commands, package: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=package, description=sys.modules[package].__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, command in commands.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        for parameter in _get_job_parameters(command):
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif is_dataclass(parameter.default):
                for field, default in asdict(parameter.default).items():
                    _add_option(subparser, field, default)
            else:
                _add_option(subparser, parameter.name, parameter.default)
        subparser.add_argument(
            "--save", metavar="PATH", help="also write the result there as Parquet"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
    return parser


def _get_job_parameters(command: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(command).parameters.values())[1:]


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"type": type(default[0]), "nargs": "+"}
    else:
        kwargs = {"type": str if default is None else type(default)}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def _get_argument_value(
    parameter: inspect.Parameter, options: dict[str, object]
) -> object:
    if is_dataclass(parameter.default):
        return replace(
            parameter.default,
            **{field: options[field] for field in asdict(parameter.default)},
        )
    return options[parameter.name]
