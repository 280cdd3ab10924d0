"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelkin.plans import (
    answers,
    audiences,
    imports,
    log_upkeep,
    recommendations,
    upserts,
)
from reelkin.plans.taste_model import train_taste_model
from reelkin.queries.registry import all_queries
from reelkin.session import build_session
from reelkin.sources.location import FolderPath, Location, LocationLike
from reelkin.sources.rating_log import read_by_month
from reelkin.streaming import (
    aggregates,
    ingest,
    joins,
    similarity,
    sittings,
    taste_model,
)


def query(spark: SparkSession, name: str, data_dir: FolderPath) -> DataFrame:
    """Run a registered query against a snapshot of the service's tables."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name}. Choose from: {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)


JOBS = (
    query,
    answers.ask,
    imports.import_ratings_csv,
    imports.import_movies_csv,
    imports.ingest_ratings,
    imports.publish_ratings,
    log_upkeep.backfill_rating_log,
    log_upkeep.compact_rating_log,
    read_by_month,
    upserts.migrate_rating_types,
    upserts.store_current_ratings,
    upserts.merge_current_ratings,
    upserts.store_catalog,
    upserts.upsert_catalog,
    upserts.store_neighbors,
    upserts.update_neighbors,
    recommendations.refresh_recommendations,
    recommendations.serve_recommendations,
    recommendations.serve_refreshed_recommendations,
    recommendations.prune_recommendations,
    recommendations.rank_neighbors,
    recommendations.rebuild_from_csv,
    audiences.summarize_raters,
    audiences.read_audiences,
    train_taste_model,
    ingest.stream_append_ratings,
    ingest.stream_refresh_recommendations,
    ingest.stream_relay,
    ingest.stream_refresh_and_relay,
    aggregates.stream_movie_averages,
    aggregates.stream_current_ratings,
    aggregates.stream_payload_health,
    aggregates.stream_trending_movies,
    sittings.stream_rating_sessions,
    joins.stream_enrich_ratings,
    joins.stream_recommendation_conversions,
    similarity.stream_user_similarity,
    taste_model.stream_update_factor_model,
)


def location(text: str) -> Location:
    """Parse a Parquet path, or a JSON object with ``format``, ``options`` and optional ``path``."""
    return Location(**json.loads(text)) if text.startswith("{") else Location(text)


# Parameters of any other type keep their defaults and can only be set from Python.
_ARG_CONVERTERS = {
    annotation: converter
    for arg_type, converter in (
        (str, str),
        (int, int),
        (FolderPath, str),
        (LocationLike, location),
    )
    for annotation in (arg_type, arg_type | None)
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose namespace holds the selected ``job`` and its arguments."""
    parser = argparse.ArgumentParser(
        "reelkin", description="Rating analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; this is how to override a recommended one",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_job_arguments(subparser, job)
        subparser.set_defaults(job=job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    signature = inspect.signature(job)
    for parameter in signature.parameters.values():
        if parameter.annotation in _ARG_CONVERTERS:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_ARG_CONVERTERS[parameter.annotation],
                required=parameter.default is parameter.empty,
                default=parameter.default,
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save-to", type=location, help="append the result here, not show it"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job to completion."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    target = options.pop("save_to", None)
    settings = dict(setting.split("=", 1) for setting in options.pop("conf"))
    result = job(
        SparkSession.getActiveSession() or build_session(settings=settings), **options
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif target:
        target.append(result)
    elif result is not None:
        result.show(100, truncate=60)
