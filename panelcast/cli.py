"""Command-line interface with one subcommand per job, generated from its function signature."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelcast.catalog import get_query_registry
from panelcast.models import jobs as models
from panelcast.operators.side_by_side import Outcomes
from panelcast.plans.ranking_run import run_ranking
from panelcast.prices import jobs as prices
from panelcast.releases import jobs as releases
from panelcast.schools import jobs as schools
from panelcast.serving import jobs as serving
from panelcast.session import build_session
from panelcast.sources import files
from panelcast.sources.manifest import list_files
from panelcast.sources.outputs import list_versions, write_parquet
from panelcast.streaming.prices import (
    monitor_releases,
    track_forecasts,
    track_year_ends,
)
from panelcast.streaming.requests import answer_stream
from panelcast.streaming.schools import track_index

logger = logging.getLogger(__name__)


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against a directory of tables."""
    queries = get_query_registry()
    if name not in queries:
        raise ValueError(f"There is no query {name!r}; 'list-queries' shows them all")
    return queries[name](spark, data_dir)


COMMANDS: dict[str, Callable[..., Any]] = {
    "run": run_ranking,
    "filter-prices": prices.filter_prices,
    "filter-exports": prices.filter_exports,
    "import-price-files": prices.import_price_files,
    "build-panel": prices.build_panel,
    "build-matrices": prices.build_matrices,
    "export-matrices": prices.export_matrices,
    "add-features": models.add_features,
    "train": models.train_models,
    "export-leaves": models.export_leaves,
    "explain": serving.explain,
    "explain-features": serving.explain_features,
    "predict-city": serving.predict_city,
    "predict": serving.predict_cities,
    "predict-batches": serving.predict_batches,
    "answer-rank-log": serving.answer_rank_log,
    "rank": serving.rank,
    "publish-rankings": serving.publish_rankings,
    "publish-forecasts": serving.publish_forecasts,
    "restore-forecasts": serving.restore_forecasts,
    "read-forecasts": serving.read_forecasts,
    "rank-regions": serving.rank_regions,
    "look-up-region": serving.look_up_region,
    "map-markers": serving.map_markers,
    "map-heat": serving.map_heat,
    "build-education-index": schools.build_index,
    "combine-school-files": schools.combine_files,
    "take-in-school-files": schools.take_in_folder,
    "upsert-school-results": schools.upsert_results,
    "merge-release": releases.merge_release,
    "refresh-matrices": releases.refresh_matrices,
    "republish-prices": releases.republish_prices,
    "stream-year-ends": track_year_ends,
    "stream-forecasts": track_forecasts,
    "stream-release-counts": monitor_releases,
    "stream-education-index": track_index,
    "stream-answers": answer_stream,
    "list-files": list_files,
    "list-versions": list_versions,
    "query": run_query,
}

_OPTIONS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[int] | None: {"type": int, "nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if the command or any of its horizons failed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    if args.command == "list-queries":
        for name, query in get_query_registry().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return 0

    job = COMMANDS[args.command]
    job_kwargs = _build_job_arguments(job, args)
    spark = build_session(args.master)
    try:
        if args.save_as:
            paths = [
                path
                for name, path in job_kwargs.items()
                if name.endswith(("_path", "_dir"))
            ]
            files.require_disjoint_paths(spark, args.save_as, *filter(None, paths))
        result = job(spark, **job_kwargs)
        if args.save_as:
            row_count = write_parquet(result, args.save_as)
            logger.info("Wrote %d rows to %s", row_count, args.save_as)
        elif isinstance(result, DataFrame):
            result.show(truncate=0 if job is list_versions else 60)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        logger.error("%s", error)
        return 1
    return int(isinstance(result, Outcomes) and bool(result.errors))


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping required parameters to positionals and settings to options."""
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.set_defaults(save_as=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list-queries", help="List the named queries.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, **_OPTIONS_BY_TYPE[parameter.annotation]
                )
            elif dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--save-as", help="write the result as Parquet, not to the screen"
            )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    type_kwargs = _OPTIONS_BY_TYPE[annotation]
    parser.add_argument(
        flag, default=default, help=f"default: {default}", **type_kwargs
    )


def _build_job_arguments(
    job: Callable[..., Any], args: argparse.Namespace
) -> dict[str, Any]:
    def resolve_value(parameter: inspect.Parameter) -> Any:
        if not dataclasses.is_dataclass(parameter.default):
            return getattr(args, parameter.name)
        field_names = [field.name for field in dataclasses.fields(parameter.default)]
        return parameter.annotation(
            **{name: getattr(args, name) for name in field_names}
        )

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_job_parameters(job)
    }


def _get_job_parameters(job: Callable[..., Any]) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _get_docstring_summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0]
