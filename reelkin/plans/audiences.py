"""Persisted sketches of each movie's raters, updated incrementally without rescanning the log."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.sketches import estimate_distinct_raters, build_rater_sketches
from reelkin.sources.location import Location, LocationLike
from reelkin.sources.rating_log import read_log

_SKETCH_SCHEMA = "movie_id bigint, n_rows bigint, sketch binary"


def summarize_raters(
    spark: SparkSession, ratings: LocationLike, summaries: LocationLike, load: str
) -> None:
    """Append one sketch per movie for a batch of ratings. Idempotent for a given ``load`` name."""
    Location.of(summaries).append(build_rater_sketches(read_log(spark, ratings)), load)


def read_audiences(spark: SparkSession, summaries: LocationLike) -> DataFrame:
    """Return each movie's exact row count and approximate distinct rater count across all loads."""
    return estimate_distinct_raters(Location.of(summaries).read(spark, _SKETCH_SCHEMA))
