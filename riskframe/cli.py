"""Command-line interface: ``python -m riskframe <job> --<path> ...``. Options are derived from job signatures."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from riskframe.jobs import (
    end_to_end,
    explanations,
    features,
    launches,
    reports,
    scoring,
    selection,
    training,
    weather,
)
from riskframe.plans.catalog import all_queries
from riskframe.session import get_session
from riskframe.sources.tables import write_table
from riskframe.streaming import launches as launch_streams
from riskframe.streaming import scores as score_streams
from riskframe.streaming import weather as weather_streams


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on a directory of tables, and write the result or show its first rows."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name!r}. The queries are: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if output:
        write_table(result_df, output)
    else:
        result_df.show(50, truncate=60)


JOBS = (
    query,
    launches.import_launch_log,
    launches.ingest_launch_files,
    launches.upsert_launches,
    launches.clean_launches,
    launches.quarantine_launches,
    launches.quality_report,
    weather.scan_weather_archive,
    weather.flatten_weather,
    weather.store_weather_days,
    weather.upsert_weather_days,
    weather.weather_backfill,
    weather.enrich_weather,
    features.build_base_features,
    features.build_features,
    features.refresh_features,
    reports.eda_report,
    reports.historical_dashboard,
    reports.choose_thresholds,
    training.train_logistic,
    training.train_boosted,
    training.train_forest,
    training.train_calibrated_forest,
    training.time_series_cv,
    selection.model_selection,
    selection.deploy_candidates,
    selection.tune_grouping,
    scoring.model_round_trip,
    scoring.score_batch,
    scoring.score_scenarios,
    scoring.screen_scenarios,
    scoring.describe_model,
    explanations.top_reasons,
    explanations.explain_flagged,
    explanations.global_importance,
    explanations.failure_factors,
    explanations.scenario_reasons,
    explanations.explanation_report,
    end_to_end.raw_log_to_risk,
    launch_streams.stream_clean_launches,
    launch_streams.stream_upsert_launches,
    launch_streams.stream_success_rates,
    launch_streams.stream_track_records,
    weather_streams.stream_weather_days,
    score_streams.stream_score_scenarios,
    score_streams.stream_forecast_monitor,
)


def _get_cli_parameters(func: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(func).parameters.values()
        if parameter.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for parameter in _get_cli_parameters(func):
        option = f"--{parameter.name.replace('_', '-')}"
        arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        if dataclasses.is_dataclass(arg_type):
            _add_options(parser, arg_type)
        elif typing.get_origin(parameter.annotation) is Sequence:
            parser.add_argument(
                option, type=arg_type, nargs="+", default=parameter.default
            )
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(option, type=arg_type, required=True)
        else:
            parser.add_argument(option, type=arg_type, default=parameter.default)


def _build_kwargs(func: Callable, options: argparse.Namespace) -> dict:
    return {
        parameter.name: (
            parameter.annotation(**_build_kwargs(parameter.annotation, options))
            if dataclasses.is_dataclass(parameter.annotation)
            else getattr(options, parameter.name)
        )
        for parameter in _get_cli_parameters(func)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskframe", description="Launch reliability and risk jobs on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master URL; by default Spark's own configuration decides",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.partition("\n")[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    options.job(get_session(options.master), **_build_kwargs(options.job, options))
