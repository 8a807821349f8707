"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from types import NoneType, UnionType
from typing import get_args, get_origin

from funnelwright.jobs import (
    AREAS,
    Job,
    get_all_jobs,
    get_jobs_in_area,
    get_job_summary,
)
from funnelwright.session import build_session
from funnelwright.sources.exports import MULTI_LINE_SETTING
from funnelwright.sources.warehouse import Warehouse
from funnelwright.streaming.runner import BATCH_TIME, RunTime

_ARG_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if command == "list":
        _list_jobs()
    elif command == "compact":
        _compact(options["warehouse"])
    else:
        _run_job(get_all_jobs()[command], **options)


def _list_jobs() -> None:
    for area in AREAS:
        print(area)
        for name, job in get_jobs_in_area(area).items():
            print(f"  {name:32}{get_job_summary(job)}")


def _compact(path: str) -> None:
    warehouse = Warehouse(build_session(), path)
    for name in warehouse.table_names():
        warehouse[name].compact()
        for folder in warehouse[name].unused_folders():
            print(folder)


def _run_job(
    job: Job,
    source: str,
    output: str | None,
    show: int,
    multi_line_csv: bool,
    **job_kwargs,
) -> None:
    spark = build_session()
    if multi_line_csv:
        spark.conf.set(MULTI_LINE_SETTING, True)
    if _writes_own_tables(job):
        result = job(spark, source, output, **job_kwargs)
    else:
        result = job(spark, source, **job_kwargs)
        if output:
            result = Warehouse(spark, output)[job.__name__].replace(result)
    if show:
        result.show(show, truncate=40)


def _writes_own_tables(job: Job) -> bool:
    return "output" in inspect.signature(job).parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="name every job and what it is for")
    subparsers.add_parser(
        "compact",
        help="fold each table's upserts into it, and print the folders no longer used",
    ).add_argument("warehouse")
    for name, job in get_all_jobs().items():
        _add_options(subparsers.add_parser(name, description=inspect.getdoc(job)), job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "source", help="a folder of exports, a warehouse, or catalog:<database>"
    )
    parser.add_argument(
        "--output", required=_writes_own_tables(job), help="the warehouse to write to"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--multi-line-csv",
        action="store_true",
        help="allow line feeds in quoted CSV values",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "source", "output"):
            continue
        option = f"--{name.replace('_', '-')}"
        param_type = parameter.annotation
        if name == "run_time":
            default_time = (
                BATCH_TIME if param_type is RunTime else datetime.now(timezone.utc)
            )
            parser.add_argument(
                option,
                type=_ARG_PARSERS[datetime],
                default=default_time,
                help="default: now",
            )
        elif param_type is bool:
            bool_action = argparse.BooleanOptionalAction
            parser.add_argument(option, action=bool_action, default=parameter.default)
        else:
            nargs = "+" if get_origin(param_type) is Sequence else None
            if nargs or isinstance(param_type, UnionType):
                (param_type,) = set(get_args(param_type)) - {NoneType}
            converter = _ARG_PARSERS.get(param_type, param_type)
            parser.add_argument(
                option, type=converter, nargs=nargs, default=parameter.default
            )
