"""Approximate queries based on sketches and hashing."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import lookalikes, sketches, twins
from reelkin.operators.log import get_rated_pairs
from reelkin.plans import audiences
from reelkin.queries.analytics import current_rating_triples
from reelkin.sources.snapshot import Snapshot
from reelkin.sources.workspace import new_work_folder


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's distinct rater count from persisted sketches that support incremental loads."""
    sketch_dir = new_work_folder(spark, "audiences")
    audiences.summarize_raters(
        spark, Snapshot(spark, data_dir).path("ratings"), sketch_dir, "log"
    )
    return audiences.read_audiences(spark, sketch_dir)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day."""
    return sketches.estimate_active_users(Snapshot(spark, data_dir).ratings)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of movies per user, raters per movie and rating value."""
    return sketches.activity_quantiles(current_rating_triples(spark, data_dir))


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter movies in the log without keeping a count for every movie."""
    return sketches.heavy_hitter_movies(Snapshot(spark, data_dir).ratings)


def approx_twin_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate accounts, which would be double-counted in recommendations."""
    return twins.find_near_duplicate_accounts(
        get_rated_pairs(Snapshot(spark, data_dir).ratings)
    )


def approx_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbors per user by cosine similarity of full rating histories."""
    return lookalikes.approximate_neighbors(current_rating_triples(spark, data_dir))
