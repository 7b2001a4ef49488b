"""CLI commands that run a streaming job for a fixed duration, until caught up, or indefinitely."""

from argparse import ArgumentParser, Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillframe.cli.options import (
    OPTION_HELP,
    CommandFactory,
    add_command,
    build_job_arguments,
)
from tillframe.operators.sales.uploads import sales_in_messages
from tillframe.sources.schemas import (
    MESSAGES,
    ORTHOPHOTO_FILES,
    PLANNED_PLOTS,
    TRANSACTIONS,
)
from tillframe.sources.streams import file_stream, read_kafka_stream
from tillframe.streaming import fields, ingest, messages, totals, users, windows
from tillframe.streaming.job import RUN_SECONDS, StreamJob

# Maps each command name to its job class and input schema.
JOBS = {
    "transaction-report": (totals.TransactionReport, TRANSACTIONS),
    "top-transactions": (totals.TopTransactions, TRANSACTIONS),
    "running-aggregates": (totals.RunningAggregates, TRANSACTIONS),
    "frequent-keys": (totals.FrequentKeys, TRANSACTIONS),
    "batch-totals": (windows.BatchTotals, TRANSACTIONS),
    "batch-progress": (windows.BatchProgress, TRANSACTIONS),
    "tumbling-sales": (windows.TumblingSales, TRANSACTIONS),
    "sliding-sales": (windows.SlidingSales, TRANSACTIONS),
    "trailing-metrics": (windows.TrailingMetrics, TRANSACTIONS),
    "fraud-bursts": (windows.FraudBursts, TRANSACTIONS),
    "closed-windows": (windows.ClosedWindows, TRANSACTIONS),
    "live-dashboard": (windows.LiveDashboard, TRANSACTIONS),
    "user-sessions": (users.UserSessions, TRANSACTIONS),
    "user-counters": (users.UserCounters, TRANSACTIONS),
    "region-hops": (users.RegionHops, TRANSACTIONS),
    "sales-archive": (ingest.SalesArchive, TRANSACTIONS),
    "amount-outliers": (ingest.AmountOutliers, TRANSACTIONS),
    "message-ingest": (ingest.MessageIngest, MESSAGES),
    "message-sales": (messages.MessageSales, MESSAGES),
    "message-report": (messages.MessageReport, MESSAGES),
    "message-alerts": (messages.MessageAlerts, MESSAGES),
    "plan-scores": (fields.PlanScores, PLANNED_PLOTS),
    "orthophoto-cover": (fields.OrthophotoCover, ORTHOPHOTO_FILES),
}


def add_commands(new_command: CommandFactory) -> None:
    """Register the ``stream`` command, with one subcommand per job."""
    stream_parser = new_command(
        "stream", help="Run a streaming job, resuming where it stopped."
    )
    subparsers = stream_parser.add_subparsers(required=True, metavar="JOB")
    for name, (job_class, schema) in JOBS.items():
        parser = add_command(subparsers.add_parser, name, job_class)
        _add_source_options(parser, schema)
        _add_run_options(parser, job_class)
        parser.set_defaults(run=partial(_run_job, job_class, schema))


def _add_source_options(parser: ArgumentParser, schema: StructType) -> None:
    parser.add_argument(
        "--source", required=True, help="folder in which input files land"
    )
    parser.add_argument("--fmt", default="parquet", help=OPTION_HELP["fmt"])
    parser.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )
    parser.set_defaults(kafka=None, from_messages=False)
    if schema is TRANSACTIONS:
        parser.add_argument(
            "--from-messages",
            action="store_true",
            help="the files hold broker messages, not sales",
        )
    if schema in (MESSAGES, TRANSACTIONS):
        parser.add_argument(
            "--kafka", metavar="SERVERS", help="read the source as a Kafka topic"
        )


def _add_run_options(parser: ArgumentParser, job_class: type[StreamJob]) -> None:
    parser.add_argument(
        "--checkpoint", help="where progress is saved, if not under the output"
    )
    parser.add_argument(
        "--interval", help=f"time between micro-batches (default: {job_class.interval})"
    )
    parser.add_argument(
        "--snapshot", help="folder for the final result as plain Parquet"
    )
    duration_group = parser.add_mutually_exclusive_group()
    duration_group.add_argument(
        "--minutes",
        type=float,
        default=RUN_SECONDS / 60,
        help="how long to run (default: %(default)s)",
    )
    duration_group.add_argument(
        "--catch-up", action="store_true", help="stop when no input is left"
    )
    duration_group.add_argument(
        "--forever", action="store_true", help="run until stopped"
    )


def _read_source(
    spark: SparkSession, schema: StructType, options: Namespace
) -> DataFrame:
    if options.kafka:
        stream = read_kafka_stream(
            spark, options.kafka, options.source, startingOffsets="earliest"
        )
    else:
        file_schema = MESSAGES if options.from_messages else schema
        stream = file_stream(
            spark, options.source, file_schema, options.fmt, options.files_per_batch
        )
    needs_parsing = schema is TRANSACTIONS and (options.kafka or options.from_messages)
    return sales_in_messages(stream) if needs_parsing else stream


def _run_job(
    kind: type[StreamJob], schema: StructType, spark: SparkSession, options: Namespace
) -> dict[str, object]:
    job = kind(
        _read_source(spark, schema, options),
        **build_job_arguments(spark, kind, options),
    )
    if options.catch_up:
        job.catch_up(options.checkpoint)
    else:
        seconds = None if options.forever else 60 * options.minutes
        job.run_for(seconds, options.checkpoint, options.interval)
    if options.snapshot:
        job.snapshot(options.snapshot)
    return job.conclude()
