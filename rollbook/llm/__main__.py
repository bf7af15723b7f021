"""Command-line entry point for the corpus jobs."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollbook.llm import queries
from rollbook.session import build_session
from rollbook.sources.sinks import write_report


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and write its output."""
    parser = argparse.ArgumentParser(
        prog="rollbook.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(job).parameters) == ["spark", "folder"]:
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(job).replace("%", "%%")
            )
            subparser.set_defaults(job=job)
            subparser.add_argument(
                "--source", required=True, help="folder of the corpus's tables"
            )
            subparser.add_argument(
                "--output", required=True, help="folder for the result"
            )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    write_report(args.job(spark, args.source), args.output)


if __name__ == "__main__":
    main()
