"""Command-line interface. Each job is a subcommand with options derived from its function signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import re
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from types import NoneType, UnionType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tilltape.catalog import BATCH_JOBS, STREAM_JOBS
from tilltape.session import ROCKSDB_SETTINGS, get_or_create_session
from tilltape.sources.stores import publish_table
from tilltape.sources.tables import read_path
from tilltape.streaming.job import EARLIEST, LATEST, StreamJob

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
_STREAM_OPTIONS = [
    field.name for field in dataclasses.fields(StreamJob) if field.name != "spark"
]


def duration(text: str) -> timedelta:
    """Parse a duration such as ``15s``, ``20m``, ``1h`` or ``7d``."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration like 15s, 20m, 1h or 7d"
        )
    return timedelta(**{_UNITS[match[2]]: float(match[1])})


def instant(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# A DataFrame parameter is named after its table and passed as a path.
_PARSERS = {
    timedelta: duration,
    datetime: instant,
    date: date.fromisoformat,
    DataFrame: str,
}


def _parameter_types(function: Callable) -> dict[str, Any]:
    hints = typing.get_type_hints(function)
    return {name: hints[name] for name in inspect.signature(function).parameters}


def _add_parameters(command: argparse.ArgumentParser, function: Callable) -> None:
    for name, param_type in _parameter_types(function).items():
        if param_type in (StreamJob, SparkSession):
            continue
        default = inspect.signature(function).parameters[name].default
        if default is inspect.Parameter.empty:
            options = {"required": True}
        else:
            options = {"default": default, "help": f"default: {default}"}
        if isinstance(param_type, UnionType):
            (param_type,) = (
                member
                for member in typing.get_args(param_type)
                if member is not NoneType
            )
        if typing.get_origin(param_type) is Sequence:
            (param_type,), options["nargs"] = typing.get_args(param_type), "+"
        options |= (
            {"action": "store_true"}
            if param_type is bool
            else {"type": _PARSERS.get(param_type, param_type)}
        )
        command.add_argument("--" + name.replace("_", "-"), **options)


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--source", required=True, help="the log to read")
    command.add_argument("--output", required=True, help="the folder for all outputs")
    command.add_argument(
        "--checkpoint", required=True, help="the folder from which the job resumes"
    )
    command.add_argument(
        "--start",
        choices=(EARLIEST, LATEST),
        help="where to begin without a saved position",
    )
    command.add_argument(
        "--follow", action="store_true", help="keep running when the log is drained"
    )
    command.add_argument(
        "--flush-interval",
        type=duration,
        help="time between micro-batches while following",
    )
    command.add_argument(
        "--max-files-per-batch",
        type=int,
        help="bounds a batch of a job that needs no order",
    )
    command.add_argument(
        "--max-rows-per-batch",
        type=int,
        help="bounds a batch of an ordered job or of a topic",
    )
    command.add_argument(
        "--strict",
        action="store_true",
        help="fail on a refused record instead of setting it aside",
    )
    command.add_argument(
        "--console",
        action="store_true",
        help="also print whatever the job writes as lines",
    )
    command.add_argument(
        "--state-partitions",
        type=int,
        help="for Spark's state store; default: one per core",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in the catalog."""
    parser = argparse.ArgumentParser(
        prog="tilltape", description="Spark jobs for retail and brokerage logs."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for function in (*STREAM_JOBS, *BATCH_JOBS):
        description = inspect.getdoc(function).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        name = function.__name__.replace("_", "-")
        formatter = argparse.RawDescriptionHelpFormatter
        command = commands.add_parser(
            name, help=summary, description=description, formatter_class=formatter
        )
        command.set_defaults(function=function)
        if function in STREAM_JOBS:
            _add_stream_options(command)
        else:
            command.add_argument(
                "--output",
                help="store the result here instead of printing its first rows",
            )
        _add_parameters(command, function)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the parsed command in the given Spark session."""
    function, values = args.function, vars(args)

    def resolve_arg(name: str, param_type: Any) -> Any:
        if param_type is StreamJob:
            return StreamJob(
                spark, **{option: values[option] for option in _STREAM_OPTIONS}
            )
        if param_type is DataFrame:
            return read_path(spark, values[name], name)
        return spark if param_type is SparkSession else values[name]

    result = function(
        **{
            name: resolve_arg(name, param_type)
            for name, param_type in _parameter_types(function).items()
        }
    )
    if function in STREAM_JOBS:
        if args.follow:
            spark.streams.awaitAnyTermination()
    elif args.output:
        publish_table(result, args.output)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, start a Spark session and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tilltape").setLevel(logging.INFO)
    with get_or_create_session(settings=ROCKSDB_SETTINGS) as spark:
        run(spark, args)
