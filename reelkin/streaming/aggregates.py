"""Streaming jobs that incrementally maintain aggregate tables.

Spark's state store holds the running aggregates, and each micro-batch upserts those that changed.
These are absolute values rather than increments, so replaying a batch is idempotent. There are no
watermarks: late messages are always counted, and the state holds one row per group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, window
from pyspark.sql.streaming import StreamingQuery

from reelkin.operators.log import is_valid_rating, get_latest_ratings
from reelkin.operators.ordering import top_n_per_group
from reelkin.operators.skew import materialize_distinct_keys, semi_join
from reelkin.sources.location import FolderPath, LocationLike
from reelkin.sources.rating_log import read_log
from reelkin.sources.tables import (
    averages_table,
    health_table,
    latest_ratings_table,
    trending_table,
)
from reelkin.streaming.deliveries import (
    checked_messages,
    streamed_ratings,
    streamed_ratings_with_repeats,
)
from reelkin.streaming.runner import each_batch, start, upsert_stream


def stream_movie_averages(
    spark: SparkSession,
    topic: LocationLike,
    log: LocationLike,
    table: FolderPath,
    progress: FolderPath,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each movie's average rating. The log is read only once, to bootstrap a new table."""
    target_table = averages_table(spark, table)
    if not target_table.exists():
        target_table.replace(
            read_log(spark, log)
            .filter(is_valid_rating())
            .groupBy("movie_id")
            .agg(
                count("*").alias("n_ratings"),
                lit(0).alias("n_streamed"),
                avg("rating").alias("average_rating"),
                F.sum("rating").alias("logged_stars"),
            )
        )

    def upsert_averages(batch_df: DataFrame, load_id: str) -> None:
        log_totals_df = semi_join(
            target_table.read(), batch_df.select("movie_id")
        ).select(
            "movie_id",
            "logged_stars",
            (col("n_ratings") - col("n_streamed")).alias("n_logged"),
        )
        target_table.upsert(
            batch_df.join(log_totals_df, "movie_id", "left")
            .fillna(0, ["logged_stars", "n_logged"])
            .withColumn("n_ratings", col("n_logged") + col("n_streamed"))
            .withColumn(
                "average_rating",
                (col("logged_stars") + col("stars")) / col("n_ratings"),
            )
        )

    totals_df = (
        streamed_ratings(spark, topic)
        .groupBy("movie_id")
        .agg(count("*").alias("n_streamed"), F.sum("rating").alias("stars"))
    )
    return start(each_batch(totals_df, upsert_averages, "update"), progress, interval)


def stream_current_ratings(
    spark: SparkSession,
    topic: LocationLike,
    table: FolderPath,
    progress: FolderPath,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest rating per user and movie. Older messages never overwrite newer ones."""
    latest_df = get_latest_ratings(
        streamed_ratings_with_repeats(spark, topic), time="sent_at"
    )
    return start(
        upsert_stream(latest_df, latest_ratings_table(spark, table)), progress, interval
    )


def stream_payload_health(
    spark: SparkSession,
    topic: LocationLike,
    table: FolderPath,
    progress: FolderPath,
    interval: str | None = None,
) -> StreamingQuery:
    """Count the topic's accepted and rejected messages per UTC hour and reason."""
    counts_df = (
        checked_messages(spark, topic)
        .groupBy(window("sent_at", "1 hour"), "verdict")
        .agg(count("*").alias("n_messages"))
        .withColumn("hour_start", col("window.start"))
    )
    return start(
        upsert_stream(counts_df, health_table(spark, table)), progress, interval
    )


def stream_trending_movies(
    spark: SparkSession,
    topic: LocationLike,
    table: FolderPath,
    progress: FolderPath,
    interval: str | None = None,
    period: str = "24 hours",
    slide: str = "6 hours",
    size: int = 10,
) -> StreamingQuery:
    """Maintain the top ``size`` movies by rating count for each sliding window."""
    target_table = trending_table(spark, table)

    def upsert_rankings(batch_df: DataFrame, load_id: str) -> None:
        # Counts never decrease, so a movie can enter the top N only when its own count changes.
        current_top_df = semi_join(
            target_table.read().drop("rank"),
            materialize_distinct_keys(batch_df, "period_start"),
        )
        unchanged_df = current_top_df.join(
            batch_df, ["period_start", "movie_id"], "left_anti"
        )
        order_by = [desc("n_ratings"), "movie_id"]
        target_table.upsert(
            top_n_per_group(
                unchanged_df.unionByName(batch_df), ["period_start"], order_by, size
            )
        )

    counts_df = (
        streamed_ratings(spark, topic)
        .groupBy(window("sent_at", period, slide), "movie_id")
        .agg(count("*").alias("n_ratings"), avg("rating").alias("average_rating"))
        .withColumn("period_start", col("window.start"))
        .drop("window")
    )
    return start(each_batch(counts_df, upsert_rankings, "update"), progress, interval)
