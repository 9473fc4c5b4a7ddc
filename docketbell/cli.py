"""Command-line interface: `python -m docketbell <job> <input> [options]`."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from types import NoneType, UnionType
from typing import get_args, get_origin
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from docketbell.functions.dates import court_today
from docketbell.jobs import Job, all_jobs
from docketbell.settings import COURT_TIMEZONE
from docketbell.sources.formats import FORMATS, WRITE_OPTIONS


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its signature. Defaults to all court jobs."""
    parser = argparse.ArgumentParser(
        prog="docketbell", description="Run a job over a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job_fn in (jobs or all_jobs()).items():
        description = inspect.getdoc(job_fn).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job_fn)
        for parameter in list(inspect.signature(job_fn).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new folder instead of showing it",
        )
        subparser.add_argument("--save-format", choices=FORMATS, default="parquet")
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job_fn, output_dir, file_format, num_rows = (
        options.pop(name) for name in ("function", "save", "save_format", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("docketbell").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"docketbell {job_fn.__name__}").getOrCreate()
    result = job_fn(spark, **options)
    if output_dir:
        result.write.format(file_format).options(**WRITE_OPTIONS[file_format]).save(
            output_dir
        )
    else:
        result.show(num_rows, truncate=False)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming the court's time zone if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=ZoneInfo(COURT_TIMEZONE))
    )


def json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name)
        return
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        arg_type = next(
            member for member in get_args(arg_type) if member is not NoneType
        )
    kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    kwargs |= {
        "as_of": {"default": court_today(), "help": "default: today in court"},
        "cutoff": {
            "default": instant(str(court_today())),
            "help": "default: the start of today in court",
        },
        "moment": {"default": datetime.now(UTC), "help": "default: now"},
        "old_anchor": {
            "required": True,
            "help": "the day on which the extract was taken",
        },
    }.get(parameter.name, {})
    if arg_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif get_origin(arg_type) is Mapping:
        kwargs.update(type=json_file, metavar="JSON_FILE")
    elif get_origin(arg_type) is Sequence:
        kwargs.update(nargs="+", type=get_args(arg_type)[0])
    else:
        kwargs["type"] = {date: date.fromisoformat, datetime: instant}.get(
            arg_type, arg_type
        )
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
