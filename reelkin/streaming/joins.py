"""Streaming jobs that join the rating topic with static tables and other streams."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from reelkin import schemas
from reelkin.operators.buckets import BucketedTable
from reelkin.operators.catalog import deduplicate_catalog
from reelkin.operators.lists import first_positions
from reelkin.operators.log import USER_MOVIE_KEY, get_current_ratings
from reelkin.operators.requests import RECOMMEND_ROUTE, has_user_id, filter_by_routes
from reelkin.operators.skew import materialize_distinct_keys, lookup_join, semi_join
from reelkin.plans.recommendations import read_recommendations
from reelkin.sources.location import FolderPath, Location, LocationLike
from reelkin.sources.tables import read_catalog
from reelkin.sources.topics import read_feed
from reelkin.streaming.deliveries import streamed_ratings
from reelkin.streaming.log_index import LogIndex
from reelkin.streaming.runner import each_batch, start

CONVERSION_WINDOW = timedelta(hours=1)


def stream_enrich_ratings(
    spark: SparkSession,
    topic: LocationLike,
    catalog: LocationLike,
    log: LocationLike,
    output: LocationLike,
    progress: FolderPath,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each streamed rating, enriched with its catalog title and the user's logged rating."""
    log_index = LogIndex(spark, log, USER_MOVIE_KEY)

    def enrich_batch(batch_df: DataFrame, load_id: str) -> None:
        catalog_df = read_catalog(spark, catalog)
        movies_df = deduplicate_catalog(
            semi_join(catalog_df, materialize_distinct_keys(batch_df, "movie_id"))
        )
        titles_df = movies_df.select("movie_id", lit(True).alias("in_catalog"), "title")
        logged_df = get_current_ratings(log_index.ratings_of(batch_df))
        enriched_df = lookup_join(batch_df, titles_df, ["movie_id"], "left").fillna(
            {"in_catalog": False}
        )
        enriched_df = lookup_join(
            enriched_df,
            logged_df.withColumnRenamed("rating", "logged_rating"),
            USER_MOVIE_KEY,
            "left",
        )
        Location.of(output).append(
            enriched_df.select(
                *batch_df.columns, "in_catalog", "title", "logged_rating"
            ),
            load_id,
        )

    ratings_df = streamed_ratings(spark, topic).drop("sent_at", "rated_at")
    return start(each_batch(ratings_df, enrich_batch), progress, interval)


def stream_recommendation_conversions(
    spark: SparkSession,
    requests: LocationLike,
    topic: LocationLike,
    lists: LocationLike,
    output: LocationLike,
    progress: FolderPath,
    interval: str | None = None,
    max_lateness: str | None = None,
    shards: int = 8,
) -> StreamingQuery:
    """Append a conversion when a user rates a recommended movie within an hour of their request.

    Recommendation lists are read at startup, and each micro-batch looks up only its own users. By
    default there is no watermark, so the join state retains every request and rating. Setting
    ``max_lateness``, such as ``"7 days"``, evicts older state but misses events that arrive later
    than that. The join key is salted to spread each user's ratings over ``shards`` values, and
    this number must not change between restarts.
    """
    requests_df = filter_by_routes(
        read_feed(spark, requests, schemas.REQUESTS), RECOMMEND_ROUTE
    )
    requester = col("user_id").alias("requester")
    requests_df = requests_df.filter(has_user_id()).select(
        "request_id", "requested_at", requester
    )
    recommendations_table = BucketedTable(
        read_recommendations(spark, lists), ["user_id"]
    )
    ratings_df = streamed_ratings(spark, topic)
    if max_lateness:
        requests_df = requests_df.withWatermark("requested_at", max_lateness)
        ratings_df = ratings_df.withWatermark("sent_at", max_lateness)

    # Add the hour to the join key so a heavy user's ratings are compared only with nearby requests.
    requested_at = col("requested_at")
    sent_at = col("sent_at")
    requests_df = requests_df.withColumn(
        "slot",
        explode(array(_time_bucket(requested_at), _time_bucket(requested_at) + 1)),
    )
    matches_df = ratings_df.join(
        requests_df.withColumn("shard", explode(sequence(lit(0), lit(shards - 1)))),
        (col("user_id") == col("requester"))
        & (pmod(F.hash("partition_id", "message_offset"), lit(shards)) == col("shard"))
        & (_time_bucket(sent_at) == col("slot"))
        & sent_at.between(requested_at, requested_at + lit(CONVERSION_WINDOW)),
    ).select("request_id", "partition_id", "message_offset", *USER_MOVIE_KEY, "rating")

    def append_conversions(batch_df: DataFrame, load_id: str) -> None:
        positions_df = first_positions(
            recommendations_table.rows_for(
                materialize_distinct_keys(batch_df, "user_id")
            )
        )
        columns = [*batch_df.drop("rating").columns, "position", "rating"]
        Location.of(output).append(
            lookup_join(batch_df, positions_df, USER_MOVIE_KEY).select(*columns),
            load_id,
        )

    return start(each_batch(matches_df, append_conversions), progress, interval)


def _time_bucket(timestamp: Column) -> Column:
    return floor(unix_seconds(timestamp) / CONVERSION_WINDOW.total_seconds())
