"""CLI commands that run a named query or a SQL statement against a data directory."""

from argparse import ArgumentParser, Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillframe.cli.options import CommandFactory, get_docstring_summary
from tillframe.plans.catalog import Query, named_queries
from tillframe.sources import paths
from tillframe.sources.exports import write_results
from tillframe.sources.schemas import TABLES
from tillframe.sources.tables import FORMATS, load_table, sql_over_views, get_table_path


def add_commands(new_command: CommandFactory) -> None:
    """Register the ``query`` command (one subcommand per named query) and the ``sql`` command."""
    query_parser = new_command("query", help="Run a named query over a data folder.")
    subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in named_queries().items():
        parser = subparsers.add_parser(
            name,
            help=get_docstring_summary(query),
            description=get_docstring_summary(query),
        )
        _add_options(parser)
        parser.set_defaults(run=partial(_run_query, query))

    sql_parser = new_command(
        "sql", help="Run SQL over a data folder, whose tables are views."
    )
    sql_parser.add_argument("statement")
    _add_options(sql_parser)
    sql_parser.set_defaults(run=_run_sql)


def _add_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--output", help="folder to write to; without it, the first rows are shown"
    )
    parser.add_argument(
        "--fmt", choices=FORMATS, default="parquet", help="format to write"
    )


def _run_query(
    query: Query, spark: SparkSession, options: Namespace
) -> dict[str, object]:
    return _output_result(query.__name__, query(spark, options.data_dir), options)


def _run_sql(spark: SparkSession, options: Namespace) -> dict[str, object]:
    tables = {
        name: load_table(spark, options.data_dir, name)
        for name in TABLES
        if paths.exists(spark, get_table_path(options.data_dir, name))
    }
    return _output_result(
        "result", sql_over_views(spark, options.statement, **tables), options
    )


def _output_result(
    name: str, result: DataFrame, options: Namespace
) -> dict[str, object]:
    if options.output:
        return write_results({name: result}, options.output, options.fmt).report()
    result.show()
    return {}
