"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from clicklens.plans import (
    ad_performance,
    audiences,
    dashboards,
    deliveries,
    evaluation,
    exploration,
    extracts,
    features,
    model_reports,
    quality,
    samples,
    scoring,
    targeting,
    validation,
)
from clicklens.session import build_session
from clicklens.sources import sqlite
from clicklens.streaming import enrichment, totals

JOB_MODULES = (
    sqlite,
    exploration,
    quality,
    extracts,
    dashboards,
    deliveries,
    ad_performance,
    audiences,
    targeting,
    features,
    samples,
    evaluation,
    model_reports,
    validation,
    scoring,
    totals,
    enrichment,
)


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that take ``spark`` as their first parameter and return a DataFrame."""

    def is_job(function: Callable) -> bool:
        signature = inspect.signature(function)
        return (
            list(signature.parameters)[:1] == ["spark"]
            and signature.return_annotation is DataFrame
        )

    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and is_job(function)
    }


def build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="clicklens", description="Ad-click analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=_escape_help_text(description.split("\n\n")[0]),
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if "DataFrame" not in str(parameter.annotation):
                _add_parameter_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print if it is not saved",
        )
    return parser


def _add_parameter_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    converter = str if parameter.annotation in (str, str | None) else _json_or_text
    if parameter.default is inspect.Parameter.empty:
        subparser.add_argument(flag, type=converter, required=True)
    else:
        help_text = _escape_help_text(f"default: {json.dumps(parameter.default)}")
        subparser.add_argument(
            flag, type=converter, default=parameter.default, help=help_text
        )


def _escape_help_text(text: str) -> str:
    return text.replace("%", "%%")


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> None:
    """Run a job, then write its result to Parquet or print the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clicklens").setLevel(logging.INFO)

    result_df = job(spark or build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(rows_to_show, truncate=80)


def _json_or_text(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text
