"""Command-line interface: ``python -m basketloom`` or ``spark-submit basketloom/__main__.py``."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from basketloom.operators.recommend import NO_ANSWER
from basketloom.operators.support import DEFAULT_SUPPORT, Support
from basketloom.plans.file_job import FileJob, recommend_from_saved_model
from basketloom.plans.promotion import retrain_and_promote
from basketloom.plans.repair import repair_saved_model
from basketloom.plans.table_job import mine_and_recommend_tables
from basketloom.queries.catalog import get_all_queries
from basketloom.runtime.session import build_session
from basketloom.sources.folders import Location


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "queries":
        for name, query in get_all_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    try:
        arguments.run(build_session(f"basketloom {arguments.command}"), arguments)
    except (FileExistsError, FileNotFoundError) as error:
        print(f"basketloom: {error}", file=sys.stderr)
        return 1
    return 0


def _run_file_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = FileJob(
        spark,
        arguments.input,
        arguments.output,
        arguments.min_support,
        arguments.marker,
        single_file=not arguments.many_files,
        num_partitions=arguments.partitions,
    )
    if arguments.resume or arguments.mine_only:
        written_outputs = job.resume(stop_after_mining=arguments.mine_only)
        print(
            f"wrote {', '.join(written_outputs) or 'nothing: all outputs are up to date'}"
        )
    else:
        job.run()


def _run_saved_model(spark: SparkSession, arguments: argparse.Namespace) -> None:
    paths = arguments.model, arguments.users, arguments.output
    recommend_from_saved_model(
        spark, *paths, arguments.marker, not arguments.many_files
    )


def _run_repair(spark: SparkSession, arguments: argparse.Namespace) -> None:
    repair_saved_model(spark, arguments.model, arguments.output)


def _run_promote(spark: SparkSession, arguments: argparse.Namespace) -> None:
    paths = (
        arguments.input,
        arguments.model,
        arguments.users,
        arguments.picks,
        arguments.output,
    )
    retrain_and_promote(
        spark, *paths, arguments.min_support, arguments.partitions
    ).show()


def _run_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    Location(spark, arguments.table).require_present()
    mine_and_recommend_tables(
        spark.read.parquet(arguments.table),
        arguments.basket_column,
        arguments.item_column,
        arguments.min_support,
        arguments.output,
        arguments.id_column,
        arguments.marker,
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    Location(spark, arguments.data_dir).require_present()
    query = get_all_queries()[arguments.name]
    if arguments.output is None:
        query(spark, arguments.data_dir).show(truncate=60)
    else:
        target = Location(spark, arguments.output)
        target.publish_folder(
            lambda path: query(spark, arguments.data_dir).write.parquet(path)
        )


def _parse_support(text: str) -> float:
    try:
        return Support(float(text)).share
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    support, marker, many_files, partitions = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    support.add_argument(
        "--min-support",
        type=_parse_support,
        default=DEFAULT_SUPPORT,
        help="share of baskets that makes a set frequent (default: %(default)s)",
    )
    marker.add_argument(
        "--marker", default=NO_ANSWER, help="the answer when no rule matches"
    )
    many_files.add_argument(
        "--many-files", action="store_true", help="leave text in sorted parts"
    )
    partitions.add_argument(
        "--partitions", type=int, default=0, help="tasks to mine with"
    )

    parser = argparse.ArgumentParser(
        prog="basketloom", description="Market-basket jobs on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    files = commands.add_parser(
        "files",
        parents=[support, marker, many_files, partitions],
        help="mine D.dat and answer U.dat",
    )
    files.add_argument("input", help="folder holding D.dat and U.dat")
    files.add_argument("output", help="folder for freqItemset and recommends")
    files.add_argument(
        "--resume", action="store_true", help="save the model; reuse finished work"
    )
    files.add_argument(
        "--mine-only", action="store_true", help="like --resume, but stop early"
    )
    files.set_defaults(run=_run_file_job)

    saved = commands.add_parser(
        "saved", parents=[marker, many_files], help="answer from a saved model"
    )
    saved.add_argument("model", help="folder holding the three model files")
    saved.add_argument("users", help="user file, or a folder of them")
    saved.add_argument("output", help="folder for recommends")
    saved.set_defaults(run=_run_saved_model)

    repair = commands.add_parser(
        "repair", help="make a hand-edited saved model consistent"
    )
    repair.add_argument("model", help="folder holding the three model files")
    repair.add_argument("output", help="new folder for the repaired files")
    repair.set_defaults(run=_run_repair)

    promote = commands.add_parser(
        "promote",
        parents=[support, partitions],
        help="mine a model and serve it if it does better",
    )
    promote.add_argument("input", help="folder holding D.dat or D.dat.gz")
    promote.add_argument(
        "model", help="folder holding the three files of the first model to beat"
    )
    promote.add_argument("users", help="Parquet table of user_id and line")
    promote.add_argument(
        "picks", help="Parquet table of user_id and the item added later"
    )
    promote.add_argument(
        "output", help="folder for model versions, tests and served answers"
    )
    promote.set_defaults(run=_run_promote)

    tables = commands.add_parser(
        "tables", parents=[support, marker], help="mine and answer a long Parquet table"
    )
    tables.add_argument("table", help="Parquet table with one row per item in a basket")
    tables.add_argument("output", help="folder for the model and recommendation tables")
    tables.add_argument("--basket-column", default="basket_id")
    tables.add_argument("--item-column", default="item")
    tables.add_argument("--id-column", help="rows that share this value count once")
    tables.set_defaults(run=_run_tables)

    query = commands.add_parser(
        "query", help="run a ready-made query over a data folder"
    )
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument("data_dir", help="folder holding the input tables")
    query.add_argument(
        "output", nargs="?", help="Parquet folder to write (default: print 20 rows)"
    )
    query.set_defaults(run=_run_query)

    commands.add_parser("queries", help="list the ready-made queries")
    return parser
