"""Command-line interface: ``python -m eventlens <job> ...`` and ``python -m eventlens query <name> ...``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from eventlens.catalog import JOBS, Input, Job, queries
from eventlens.folders import HadoopPath
from eventlens.session import build_session
from eventlens.sources.broker import stream_topic
from eventlens.sources.tables import read_feed, stream_feed
from eventlens.sources.text import read_lines, stream_lines
from eventlens.streaming.microbatch import Trigger

# Keyword-only job parameters of these types become CLI options. Others, such as callbacks, require the Python API.
_OPTION_TYPES: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "*"},
}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    command = args["command"]
    spark = SparkSession.getActiveSession() or build_session(f"eventlens {command}")
    if command == "query":
        _run_query(spark, args)
    else:
        _run_job(spark, JOBS[command], args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventlens", description="Clickstream, web-log and sensor analytics."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    query_parser = commands.add_parser(
        "query", help="Run a query on a folder of stored tables."
    )
    query_commands = query_parser.add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, function in queries().items():
        sub = query_commands.add_parser(name, **_get_help_kwargs(function))
        sub.add_argument(
            "--tables", required=True, help="folder that holds <table>.parquet"
        )
        sub.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it the first rows are shown",
        )
    for name, job in JOBS.items():
        _add_job_arguments(
            commands.add_parser(name, **_get_help_kwargs(job.function)), job
        )
    return parser


def _get_help_kwargs(function: Callable[..., Any]) -> dict[str, str]:
    docstring = inspect.getdoc(function).replace("``", "")
    return {
        "help": docstring.splitlines()[0].replace("%", "%%"),
        "description": docstring,
    }


def _get_job_options(job: Job) -> dict[str, dict[str, Any]]:
    type_hints = get_type_hints(job.function)
    return {
        name: {"default": parameter.default, **_OPTION_TYPES[type_hints[name]]}
        for name, parameter in inspect.signature(job.function).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
        and type_hints[name] in _OPTION_TYPES
    }


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, source in job.inputs.items():
        location_help = (
            "file, folder or Kafka bootstrap servers"
            if "kafka" in source.formats
            else "file or folder"
        )
        parser.add_argument(
            _to_cli_flag(name),
            required=True,
            help=f"{location_help} with the {source.feed} feed",
        )
        parser.add_argument(
            f"{_to_cli_flag(name)}-format",
            choices=source.formats,
            default=source.formats[0],
        )
        if "kafka" in source.formats:
            parser.add_argument(
                "--starting-offsets",
                default="latest",
                help="where a new subscription begins",
            )
            help_text = "a further option of the Kafka source, such as kafka.group.id=reports; may be repeated"
            parser.add_argument(
                "--kafka-option",
                action="append",
                default=[],
                type=_parse_key_value,
                help=help_text,
            )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the job's tables; use the same one to resume",
    )
    for name, option_kwargs in _get_job_options(job).items():
        parser.add_argument(
            _to_cli_flag(name), help="default: %(default)s", **option_kwargs
        )
    if job.streamed:
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all files that have landed"
        )
        help_text = "set rows aside that come after a batch with a greater seq, instead of stopping"
        parser.add_argument(
            "--quarantine-out-of-order", action="store_true", help=help_text
        )
        group = parser.add_mutually_exclusive_group()
        group.add_argument(
            "--every", metavar="INTERVAL", help="keep running, with a batch this often"
        )
        group.add_argument(
            "--end-of-input",
            action="store_true",
            help="no more input will come; close all windows",
        )


def _read_input(
    spark: SparkSession, name: str, source: Input, args: dict[str, Any]
) -> DataFrame:
    location = args[name]
    data_format = args[f"{name}_format"]
    if data_format == "kafka":
        options = dict(args["kafka_option"])
        return stream_topic(
            spark, location, args["topic"], args["starting_offsets"], options
        )
    if not source.streamed:
        return (
            read_lines(spark, location)
            if data_format == "text"
            else read_feed(spark, location, source.feed)
        )
    if data_format == "text":
        return stream_lines(spark, location, args["files_per_batch"])
    return stream_feed(spark, location, source.feed, args["files_per_batch"])


def _run_job(spark: SparkSession, job: Job, args: dict[str, Any]) -> None:
    inputs = {
        name: _read_input(spark, name, source, args)
        for name, source in job.inputs.items()
    }
    options = {name: args[name] for name in _get_job_options(job)}
    if job.streamed:
        options["trigger"] = Trigger(
            *map(args.get, ("every", "end_of_input", "quarantine_out_of_order"))
        )
    job.function(**inputs, output=HadoopPath(spark, args["output"]), **options)


def _run_query(spark: SparkSession, args: dict[str, Any]) -> None:
    result_df = queries()[args["name"]](spark, args["tables"])
    if args["output"]:
        result_df.write.parquet(args["output"])
    else:
        result_df.show(truncate=False)
