"""Command-line interface for the text pipeline, the table pipeline and the built-in queries."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cartlore.jobs.settings import DEFAULT_SETTINGS, RunSettings
from cartlore.jobs.table_run import run_tables
from cartlore.jobs.text_run import NoSavedRulesError, TextRun
from cartlore.operators.mining import STRATEGIES
from cartlore.operators.rule_book import filter_valid_rules
from cartlore.queries.catalog import (
    all_queries,
    get_optional_parameters,
    parse_parameters,
)
from cartlore.queries.common import read_minable_baskets
from cartlore.session import build_session
from cartlore.sources.filesystem import fail_if_exists
from cartlore.sources.screening import MalformedInputError
from cartlore.sources.sinks import write_table
from cartlore.sources.tables import read_profiles

log = logging.getLogger("cartlore")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 2 for invalid arguments and 1 for input or output errors."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}({', '.join(get_optional_parameters(query))})")
            print(f"    {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        settings = _settings(args)
        if args.command == "query":
            args.parameters = parse_parameters(
                all_queries()[args.name], args.parameters
            )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args, settings)
    except (
        AnalysisException,
        FileExistsError,
        MalformedInputError,
        NoSavedRulesError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Subcommands register their handler as ``action``."""
    parser = argparse.ArgumentParser(prog="cartlore", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    for name, action in (
        ("run", _run_pipeline),
        ("mine", _mine),
        ("recommend", _recommend),
    ):
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.add_argument(
            "input", help="folder with D.dat (baskets) and U.dat (profiles)"
        )
        command.add_argument("output", help="folder for Freq and Rec")
        command.add_argument(
            "temp", help="folder for saved rules and quarantined lines"
        )
        command.add_argument(
            "--strict", action="store_true", help="fail on an invalid line"
        )
        if action is _recommend:
            command.add_argument(
                "--rules", help="a table of rules (default: those saved in temp)"
            )
        _add_run_options(command)
        command.set_defaults(action=action)

    command = commands.add_parser(
        "tables",
        help=_run_tables_command.__doc__,
        description=_run_tables_command.__doc__,
    )
    command.add_argument(
        "data", help="folder with baskets.parquet and profiles.parquet"
    )
    command.add_argument("output", help="folder for the three tables")
    _add_run_options(command)
    command.set_defaults(action=_run_tables_command)

    command = commands.add_parser(
        "query", help=_run_query.__doc__, description=_run_query.__doc__
    )
    command.add_argument(
        "name", choices=all_queries(), metavar="name", help="see `cartlore list`"
    )
    command.add_argument("data", help="folder with the input tables")
    command.add_argument("result", help="path of the result table")
    command.add_argument(
        "parameters",
        nargs="*",
        metavar="name=value",
        help="a parameter of the query; give the same output=FOLDER again to resume",
    )
    command.set_defaults(action=_run_query)

    commands.add_parser("list", help="Describe the ready-made queries.")
    return parser


def _add_run_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--min-support", type=float, help="default: %(default)s")
    command.add_argument("--min-confidence", type=float, help="default: %(default)s")
    command.add_argument(
        "--strategy", choices=STRATEGIES, help="the miner; default: %(default)s"
    )
    command.add_argument(
        "--n-groups", type=int, help="split the search into so many groups"
    )
    command.add_argument(
        "--n-profile-partitions",
        type=int,
        help="even the profiles out over so many tasks",
    )
    command.set_defaults(**dataclasses.asdict(DEFAULT_SETTINGS))


def _settings(args: argparse.Namespace) -> RunSettings:
    names = (field.name for field in dataclasses.fields(RunSettings))
    return RunSettings(**{name: getattr(args, name) for name in names if name in args})


def _run_pipeline(
    spark: SparkSession, args: argparse.Namespace, settings: RunSettings
) -> None:
    """Mine basket text and recommend an item for each line of profile text."""
    TextRun(spark, args.input, args.output, args.temp, settings).run()


def _mine(spark: SparkSession, args: argparse.Namespace, settings: RunSettings) -> None:
    """Mine basket text, write Freq and save the ranked rules."""
    TextRun(spark, args.input, args.output, args.temp, settings).mine()


def _recommend(
    spark: SparkSession, args: argparse.Namespace, settings: RunSettings
) -> None:
    """Write Rec for profile text from saved or supplied rules."""
    run = TextRun(spark, args.input, args.output, args.temp, settings)
    if args.rules is None:
        run.recommend()
    else:
        rules = filter_valid_rules(spark.read.parquet(args.rules))
        run.write_recommendations(
            rules.filter(rules.confidence >= settings.min_confidence)
        )


def _run_tables_command(
    spark: SparkSession, args: argparse.Namespace, settings: RunSettings
) -> None:
    """Mine a basket table and write itemsets, rules and recommendations as tables."""
    baskets = read_minable_baskets(spark, args.data, settings.min_support)
    run_tables(baskets, read_profiles(spark, args.data), args.output, settings)


def _run_query(spark: SparkSession, args: argparse.Namespace, _: RunSettings) -> None:
    """Run a ready-made query and write its result as a table."""
    fail_if_exists(spark, args.result)
    write_table(
        all_queries()[args.name](spark, args.data, **args.parameters), args.result
    )
