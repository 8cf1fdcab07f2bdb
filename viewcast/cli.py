"""The command line: list and run queries on a data folder, or run a job on a folder of CSV files."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewcast import catalog, session
from viewcast.plans.export import loading, study
from viewcast.plans.languages import configured
from viewcast.sources.export import read_numbered_lines
from viewcast.sources.tables import read_wide
from viewcast.sources.workspace import save

MAX_DISPLAY_ROWS = 20
JOB_OPTIONS = (
    "out_dir",
    "languages",
    "holdout",
    "mean_window",
    "std_window",
    "max_lag",
    "test_percent",
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog.discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    spark = session.create_session_builder().getOrCreate()
    original_site = session.get_site(spark)
    spark.conf.set(session.SITE_CONFIG_KEY, getattr(args, "site", original_site))
    try:
        _run(spark, args).show(MAX_DISPLAY_ROWS, truncate=50)
    finally:
        spark.conf.set(session.SITE_CONFIG_KEY, original_site)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_kwargs = {name: getattr(args, name) for name in JOB_OPTIONS if name in args}
    match args.command:
        case "study":
            return study.run_study(spark, args.csv_dir, **job_kwargs)
        case "wide-study":
            return configured.run_study(read_wide(spark, args.data_dir), **job_kwargs)
        case "profile":
            return loading.load_and_profile(spark, args.csv_dir, args.out_dir)
        case "validate":
            return loading.validate(
                read_numbered_lines(spark, args.csv_dir), args.out_dir
            )
        case "load":
            return loading.load_long_table(
                read_numbered_lines(spark, args.csv_dir), args.out_dir, args.name
            )
    query = catalog.discover_queries()[args.name]
    if unsupported := job_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    result_df = query(spark, args.data_dir, **job_kwargs)
    return save(result_df, args.save) if args.save else result_df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="viewcast", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")

    scope_parser = argparse.ArgumentParser(
        add_help=False, argument_default=argparse.SUPPRESS
    )
    scope_parser.add_argument(
        "--site", help="the host name that follows the language in a page key"
    )
    scope_parser.add_argument(
        "--languages", nargs="+", help="the two-letter codes to study"
    )
    scope_parser.add_argument(
        "--holdout", type=int, help="how many of the last days are forecast"
    )

    stats_parser = argparse.ArgumentParser(
        add_help=False, argument_default=argparse.SUPPRESS, parents=[scope_parser]
    )
    stats_parser.add_argument(
        "--mean-window", type=int, help="the days of the rolling mean"
    )
    stats_parser.add_argument(
        "--std-window", type=int, help="the days of the rolling standard deviation"
    )
    stats_parser.add_argument(
        "--max-lag", type=int, help="the greatest lag of the correlogram"
    )
    stats_parser.add_argument(
        "--test-percent",
        type=int,
        choices=(1, 5, 10),
        help="the level of the stationarity test",
    )

    query_parser = commands.add_parser(
        "query",
        parents=[scope_parser],
        help="run a query on a folder of Parquet tables",
    )
    query_parser.add_argument(
        "name", choices=catalog.discover_queries(), metavar="name"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--out-dir",
        default=argparse.SUPPRESS,
        help="where a query that writes tables keeps them",
    )
    query_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )

    paths_parser = argparse.ArgumentParser(add_help=False)
    paths_parser.add_argument("csv_dir")
    paths_parser.add_argument("out_dir")
    commands.add_parser(
        "profile",
        parents=[paths_parser],
        help="load CSV files and report types and missing values",
    )
    commands.add_parser(
        "validate",
        parents=[paths_parser],
        help="list the malformed and repeated lines of CSV files",
    )
    load_parser = commands.add_parser(
        "load",
        parents=[paths_parser],
        help="add CSV files to a long table of page, day and views",
    )
    load_parser.add_argument(
        "--name", default="export", help="a load of this name is taken only once"
    )
    commands.add_parser(
        "study",
        parents=[paths_parser, stats_parser],
        help="from CSV files to forecast accuracy",
    )
    wide_parser = commands.add_parser(
        "wide-study",
        parents=[stats_parser],
        help="from the wide table to forecast accuracy",
    )
    wide_parser.add_argument("data_dir")
    wide_parser.add_argument("out_dir")
    return parser
