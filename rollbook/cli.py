"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Iterator, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from rollbook.jobs import Job, discover_jobs
from rollbook.policy import Policy
from rollbook.session import build_session
from rollbook.sources.records import Records, UnstackedRecords
from rollbook.sources.sinks import write_report

_TYPE_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}
# Policy fields with simple types are exposed as CLI options. The rest require a policy file.
_POLICY_OPTIONS = [
    field
    for field in dataclasses.fields(Policy)
    if field.type in (str, float, tuple[str, ...])
]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        job_kwargs = dict(_iter_job_arguments(args))
        policy = _load_policy(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    records = _load_records(spark, args).under(vars(policy))
    result_df = args.job(spark, records, **job_kwargs)
    if args.output is None:
        result_df.show(truncate=40)
    elif "output" not in job_kwargs:
        write_report(result_df, args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Student enrollment analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--source", help="folder that holds the tables as <table>.parquet"
        )
        source_group.add_argument(
            "--database", help="catalog database that holds the tables"
        )
        subparser.add_argument(
            "--unstacked",
            action="store_true",
            help="per-person tables and code lists are tables of their own",
        )
        parameter_names = [parameter.name for parameter in _get_job_parameters(job)]
        if "output" not in parameter_names:
            subparser.add_argument(
                "--output", help="folder for the result; else some rows are shown"
            )
        for option in _iter_job_options(job):
            _add_option(subparser, *option)
        subparser.add_argument(
            "--policy", help="JSON file with the college's own rules"
        )
        for field in _POLICY_OPTIONS:
            _add_option(subparser, field.name, field.type, None)
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _iter_job_options(job: Job) -> Iterator[tuple[str, Any, Any]]:
    """Yield each option's name, type and default, expanding dataclasses to one option per field."""
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            for field in dataclasses.fields(parameter.default):
                yield field.name, field.type, getattr(parameter.default, field.name)
        else:
            yield parameter.name, parameter.annotation, parameter.default


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if get_origin(arg_type) is UnionType:
        arg_type = get_args(arg_type)[0]
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    elif arg_type is datetime:
        parser.add_argument(
            flag, type=_TYPE_PARSERS[arg_type], help="a local time; else usually now"
        )
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        is_collection = get_origin(arg_type) is not None
        arg_type = get_args(arg_type)[0] if is_collection else arg_type
        parser.add_argument(
            flag,
            type=_TYPE_PARSERS.get(arg_type, arg_type),
            nargs="*" if is_collection else None,
            default=default,
            help=None if default is None else "default: %(default)s",
        )


def _iter_job_arguments(args: argparse.Namespace) -> Iterator[tuple[str, Any]]:
    arg_values = vars(args)
    for parameter in _get_job_parameters(args.job):
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                name: arg_values[name] for name in dataclasses.asdict(parameter.default)
            }
            yield parameter.name, dataclasses.replace(parameter.default, **fields)
        else:
            yield parameter.name, arg_values[parameter.name]


def _load_policy(args: argparse.Namespace) -> Policy:
    overrides = {field.name: getattr(args, field.name) for field in _POLICY_OPTIONS}
    policy = Policy().changed(args.policy or {})
    return policy.changed(
        {name: value for name, value in overrides.items() if value is not None}
    )


def _load_records(spark: SparkSession, args: argparse.Namespace) -> Records:
    records_cls = UnstackedRecords if args.unstacked else Records
    if args.database:
        return records_cls.from_catalog(spark, args.database)
    return records_cls.from_folder(spark, args.source)
