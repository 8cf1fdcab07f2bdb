"""Run a corpus job on a folder of Parquet tables and write the full result."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from viewcast import session
from viewcast.llm import queries
from viewcast.sources.workspace import save

Job = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, with one subcommand per function in :mod:`viewcast.llm.queries`."""
    parser = argparse.ArgumentParser(prog="viewcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__:
            _configure_parser(
                subparsers.add_parser(
                    name, help=inspect.getdoc(job).replace("%", "%%")
                ),
                job,
            )
    _run(parser.parse_args(argv))


def run_job(job: Job, argv: Sequence[str] | None = None) -> None:
    """Run the CLI for a single-job script."""
    _run(_configure_parser(argparse.ArgumentParser(), job).parse_args(argv))


def _configure_parser(
    parser: argparse.ArgumentParser, job: Job
) -> argparse.ArgumentParser:
    parser.description = inspect.getdoc(job)
    parser.add_argument(
        "data_dir", help="the folder that holds each table as <name>.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the result")
    parser.set_defaults(job=job)
    return parser


def _run(args: argparse.Namespace) -> None:
    spark = session.create_session_builder().getOrCreate()
    result = save(args.job(spark, args.data_dir), args.out_dir)
    print(f"{result.count()} rows written to {args.out_dir}")
