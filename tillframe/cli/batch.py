"""CLI subcommands for running batch jobs."""

from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession

from tillframe.cli.options import (
    OPTION_HELP,
    CommandFactory,
    add_command,
    build_job_arguments,
)
from tillframe.jobs import imagery, sales, yields

JOBS = (
    sales.transaction_report,
    sales.sales_dashboard,
    sales.load_transactions,
    sales.upsert_transactions,
    sales.export_ledger,
    sales.ledger_report,
    yields.yield_prescription,
    yields.forest_yield_study,
    yields.train_forest,
    yields.score_plans,
    imagery.orthophoto_analysis,
    imagery.orthophoto_to_pixels,
    imagery.scene_report_bundle,
    imagery.scene_summary,
    imagery.vegetation_mask,
    imagery.spectral_clusters,
)


def add_commands(
    new_command: CommandFactory,
    jobs: Sequence[Callable] = JOBS,
    option_help: Mapping[str, str] = OPTION_HELP,
) -> None:
    """Register a subcommand for each job, named after the job function."""
    for job in jobs:
        parser = add_command(new_command, job.__name__, job, option_help)
        parser.set_defaults(run=partial(_run, job))


def _run(job: Callable, spark: SparkSession, options: Namespace) -> dict[str, object]:
    return job(spark, **build_job_arguments(spark, job, options)).report()
