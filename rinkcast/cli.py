"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from typing import Any

from pyspark.errors import AnalysisException

from rinkcast.errors import InputError
from rinkcast.plans import (
    archiving,
    calibration,
    cross_validation,
    evaluation,
    maintenance,
    phases,
    preparation,
    publishing,
    quarantine,
    release,
    training,
    tuning,
    validation,
)
from rinkcast.queries.catalog import run_query
from rinkcast.session import build_session
from rinkcast.sources.tables import write_table
from rinkcast.streaming import deliveries, feed, game_log, monitoring

log = logging.getLogger("rinkcast")

JOBS: Sequence[Callable] = (
    preparation.ingest_season_files,
    quarantine.load_quoted_exports,
    preparation.clean_shots,
    preparation.build_game_states,
    preparation.engineer_features,
    maintenance.repair_game_keys,
    maintenance.merge_shot_corrections,
    maintenance.refresh_game_states,
    archiving.archive_seasons,
    archiving.report_archived_forecasts,
    validation.validate_game_states,
    validation.count_lead_changes,
    validation.validate_feature_files,
    validation.diagnose_features,
    validation.check_training_readiness,
    training.encode_features,
    training.train_logistic_model,
    training.train_boosted_trees,
    training.train_with_early_stop,
    training.continue_boosted_model,
    training.train_baseline_models,
    training.season_backtest,
    cross_validation.cross_validate_logistic_model,
    tuning.tune_boosted_trees,
    tuning.tune_leaf_limited_trees,
    tuning.tune_all_families,
    calibration.calibrate_and_report,
    calibration.calibrate_forecasts,
    calibration.report_calibration_by_context,
    calibration.cross_fit_calibration,
    evaluation.score_feature_files,
    evaluation.compare_models,
    evaluation.check_model_inversion,
    evaluation.measure_feature_importance,
    evaluation.report_model_metrics,
    publishing.publish_win_probabilities,
    publishing.publish_dashboard,
    release.release_best_model,
    release.release_pipeline,
    phases.raw_shots_to_features,
    phases.run_all_phases,
    phases.run_phase,
    deliveries.load_new_files,
    deliveries.publish_delivered_games,
    feed.ingest_shots,
    feed.track_game_states,
    feed.track_win_probability,
    feed.serve_win_probabilities,
    feed.watch_feed_quality,
    game_log.order_feed,
    game_log.log_and_close_games,
    monitoring.monitor_calibration,
    run_query,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job. Return exit code 1 if its input is missing or invalid."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        result = args.job(spark, **_get_job_arguments(args))
        if result is not None:
            (
                write_table(result, args.save_result) if args.save_result else result
            ).show()
    except (InputError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rinkcast", description="Ice hockey win probabilities."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save-result", help="where to write the shown table as Parquet"
        )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [p for p in inspect.signature(job).parameters.values() if p.name != "spark"]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        value_type, *_ = typing.get_args(annotation) or (annotation,)
        nargs = "+" if typing.get_origin(annotation) is Sequence else None
        help_text = f"default: {default}"
        parser.add_argument(
            flag, type=value_type, nargs=nargs, default=default, help=help_text
        )


def _get_job_arguments(args: argparse.Namespace) -> dict[str, Any]:
    def get_value(parameter: inspect.Parameter) -> Any:
        if not is_dataclass(parameter.default):
            return getattr(args, parameter.name)
        overrides = {
            field.name: getattr(args, field.name) for field in fields(parameter.default)
        }
        return replace(parameter.default, **overrides)

    return {
        parameter.name: get_value(parameter)
        for parameter in _get_job_parameters(args.job)
    }
