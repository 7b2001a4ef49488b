"""The ``tillframe`` CLI: run a batch job, a streaming job, a named query or SQL.

Progress is logged to stderr. A successful job prints its counts as a single line of JSON;
a failed job raises an exception and exits with a non-zero status.
"""

import json
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

import tillframe
from tillframe.cli import batch, queries, streams
from tillframe.cli.options import CommandFactory
from tillframe.session import build_session

COMMAND_GROUPS = (batch.add_commands, streams.add_commands, queries.add_commands)


def build_parser(
    program: str = "tillframe",
    description: str = tillframe.__doc__,
    groups: Sequence[Callable[[CommandFactory], None]] = COMMAND_GROUPS,
) -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets a ``run(spark, options)`` handler."""
    parser = ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master", help="Spark master, if not run through spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for add_commands in groups:
        add_commands(subparsers.add_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with ``argv``, which defaults to ``sys.argv[1:]``."""
    run(build_parser(), argv)


def run(parser: ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse ``argv``, start a Spark session and run the selected subcommand."""
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillframe").setLevel(logging.INFO)
    spark = build_session(f"tillframe {options.command}", options.master)
    if report := options.run(spark, options):
        print(json.dumps(report))
