"""Generate CLI options from job signatures so that the two stay in sync."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillframe.sources.schemas import TABLES
from tillframe.sources.tables import FORMATS, read_table
from tillframe.sources.tiffs import TIFF

CommandFactory = Callable[..., ArgumentParser]

OPTION_HELP = {
    "source": "input file or folder",
    "output": "folder to write to",
    "fmt": f"format of the input: {', '.join(FORMATS)}, or {TIFF} for a folder of images",
    "run_id": "name of the run folder, if not the current time",
    "view": "name of the session view over the input",
    "landed": "the sales that a new ledger starts with",
    "ledger": "folder of the ledger",
    "records": "the uploaded records to merge",
    "plots": "the harvested plots that the model learns from",
    "model": "folder of the saved forest",
    "pixels": "the pixel table",
    "scenes": "the scene register",
    "price_per_ton": "selling price of a tonne",
    "fertilizer_price": "cost of a kilogram of fertilizer",
    "sun_hour_price": "cost of an assisted sun hour",
    "budget": "the most that may be spent on a plot",
    "trees": "number of trees",
    "seed": "seed of the random choices",
    "max_depth": "greatest depth of a tree",
    "max_bins": "candidate thresholds per feature",
    "min_leaf_rows": "fewest plots in a leaf",
    "red": "red band, counted from 1",
    "nir": "near infrared band, counted from 1",
    "threshold": "only values strictly above this count",
    "k": "how many to keep",
    "more_than": "alert on more sales than this",
    "dimensions": "columns to keep figures for",
    "share": "report keys with at least this share of the sales",
    "tolerance": "greatest error of a count, as a share of the sales",
    "sizes": "window lengths in seconds",
    "size_seconds": "window length",
    "slide_seconds": "time between the starts of windows",
    "delay_seconds": "forget a window once a sale this far past its end has arrived",
    "gap_seconds": "a longer pause ends a session",
    "within_seconds": "purchases this close in time are compared",
}


def get_docstring_summary(func: Callable) -> str:
    """Return the first paragraph of a docstring, formatted as help text."""
    return " ".join(inspect.getdoc(func).split("\n\n")[0].replace("``", "").split())


def add_command(
    new_command: CommandFactory,
    name: str,
    job: Callable,
    option_help: Mapping[str, str] = OPTION_HELP,
) -> ArgumentParser:
    """Register a command with an option for each parameter of ``job`` except the first."""
    parser = new_command(
        name.replace("_", "-"),
        help=get_docstring_summary(job),
        description=get_docstring_summary(job),
    )
    for parameter in _get_parameters(job)[1:]:
        _add_option(parser, parameter, option_help)
    return parser


def build_job_arguments(
    spark: SparkSession, job: Callable, options: Namespace
) -> dict[str, object]:
    """Build keyword arguments for ``job`` from the options registered by :func:`add_command`."""
    return {
        p.name: _resolve_argument(spark, p, options) for p in _get_parameters(job)[1:]
    }


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())


def _add_option(
    parser: ArgumentParser, parameter: inspect.Parameter, option_help: Mapping[str, str]
) -> None:
    """Add a parameter's option. Dataclasses get one option per field; DataFrames take a path."""
    param_type = str if parameter.annotation is DataFrame else parameter.annotation
    if is_dataclass(param_type):
        for field in _get_parameters(param_type):
            _add_option(parser, field, option_help)
        return
    has_default = parameter.default not in (parameter.empty, None)
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=next(iter(get_args(param_type)), param_type),
        nargs="+" if get_origin(param_type) is Sequence else None,
        required=parameter.default is parameter.empty,
        default=parameter.default,
        help=option_help[parameter.name]
        + (" (default: %(default)s)" if has_default else ""),
    )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: Namespace
) -> object:
    param_type = parameter.annotation
    if is_dataclass(param_type):
        return param_type(
            *(getattr(options, field.name) for field in _get_parameters(param_type))
        )
    value = getattr(options, parameter.name)
    return (
        read_table(spark, value, TABLES[parameter.name])
        if param_type is DataFrame
        else value
    )
