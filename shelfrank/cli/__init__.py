"""Run a shelfrank job on a store, or a query on a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.cli.commands import COMMANDS
from shelfrank.session import start_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="shelfrank", description=__doc__)
    subcommands = parser.add_subparsers(dest="command", metavar="job", required=True)
    for name, (job, *options) in COMMANDS.items():
        description = inspect.getdoc(job)
        subcommand = subcommands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for option in options:
            option.add_to(subcommand)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and print its result."""
    args = build_parser().parse_args(argv)
    job, *options = COMMANDS[args.command]
    spark = start_session(f"shelfrank {args.command}")
    result = job(**{option.parameter: option.value(args, spark) for option in options})
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)
