"""Command-line interface: `tillhouse warehouse <command> ROOT` and `tillhouse job <name> DATA_DIR`.

Arguments, options and help text are generated from function signatures and docstrings.
"""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tillhouse.catalog import discover_jobs
from tillhouse.commands import COMMANDS
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    function, output, folder = (
        arguments.pop(name) for name in ("function", "output", "folder")
    )
    spark = spark or build_session()
    positional_args = (
        [Warehouse(spark, folder)] if function in COMMANDS else [spark, folder]
    )
    result = function(*positional_args, **arguments)
    if result is not None and output:
        result.write.parquet(output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail warehouse on Spark."
    )
    groups = parser.add_subparsers(required=True)
    command_subparsers = groups.add_parser(
        "warehouse", help="operate a stored warehouse"
    ).add_subparsers(required=True)
    for command in COMMANDS:
        _add_subcommand(command_subparsers, command, "ROOT")
    job_parser = groups.add_parser("job", help="run a job on an input folder")
    job_subparsers = job_parser.add_subparsers(required=True, metavar="NAME")
    for job in discover_jobs().values():
        _add_subcommand(job_subparsers, job, "DATA_DIR")
    return parser


def _add_subcommand(
    subparsers: argparse.Action, function: Callable, folder: str
) -> None:
    docstring = inspect.getdoc(function)
    parser = subparsers.add_parser(
        function.__name__, help=docstring.splitlines()[0], description=docstring
    )
    parser.set_defaults(function=function)
    parser.add_argument("folder", metavar=folder)
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of previewing it",
    )
    for name, parameter in inspect.signature(function).parameters.items():
        arg_type = (*typing.get_args(parameter.annotation), parameter.annotation)[0]
        option = f"--{name.replace('_', '-')}"
        if name in ("warehouse", "spark", "data_dir"):
            continue
        if parameter.default is inspect.Parameter.empty:
            parser.add_argument(name, metavar=name.upper(), type=arg_type)
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        elif typing.get_origin(arg_type) is Sequence:
            parser.add_argument(option, nargs="+", type=typing.get_args(arg_type)[0])
        else:
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
