"""Command-line interface. A command's required parameters become positional arguments and the rest become options."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from docketry.commands import datasets, files, ingesting, publishing, streams, tables
from docketry.commands.options import CELL_WIDTH
from docketry.errors import JobError
from docketry.reporting import log
from docketry.scratch import cleanup_scratch
from docketry.session import build_session, prepare_session
from docketry.sources.parquet import write_parquet


def discover_commands(*modules: ModuleType) -> list[Callable]:
    """Return the public functions defined in the given modules."""
    return [
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    ]


COMMANDS = discover_commands(ingesting, files, datasets, publishing, tables, streams)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(
            parameter.name,
            choices=get_args(annotation) if get_origin(annotation) is Literal else None,
        )
    elif annotation is bool:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option,
            default=parameter.default,
            nargs="+" if get_origin(annotation) is Sequence else None,
            type=int if annotation is int else str,
            help="default: %(default)s",
        )


def build_parser(
    commands: Sequence[Callable] = COMMANDS,
    program: str = "docketry",
    description: str = "Patent applications from JSON to Parquet.",
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=doc.splitlines()[0],
            description=doc,
        )
        signature = inspect.signature(command)
        for parameter in list(signature.parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        if signature.return_annotation is not None:
            subparser.add_argument(
                "--save-to",
                metavar="FOLDER",
                help="write the whole result there as Parquet",
            )
            subparser.add_argument(
                "--show",
                metavar="ROWS",
                type=int,
                default=100,
                help="rows of the result to print",
            )
        subparser.set_defaults(command=command)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command, print or save its result, and return the exit code."""
    kwargs = dict(vars(args))
    command = kwargs.pop("command")
    save_to = kwargs.pop("save_to", None)
    num_rows = kwargs.pop("show", 0)
    start_time = time.monotonic()
    try:
        result = command(prepare_session(spark), **kwargs)
        if result is not None and save_to:
            write_parquet(result, save_to)
        elif result is not None:
            result.show(num_rows, truncate=CELL_WIDTH)
    except JobError as exc:
        log.error("%s", exc)
        return 1
    log.info("done in %.1f s", time.monotonic() - start_time)
    return 0


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        return run(spark, args)
    finally:
        cleanup_scratch(spark)
        spark.stop()
