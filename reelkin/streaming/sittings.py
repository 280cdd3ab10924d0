"""Streaming job that sessionizes each user's ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from reelkin.operators.sittings import SESSION_GAP, rating_sessions
from reelkin.operators.skew import lookup_join
from reelkin.sources.keyed_table import DELETED_COLUMN
from reelkin.sources.location import FolderPath, Location, LocationLike
from reelkin.sources.tables import sessions_table
from reelkin.sources.workspace import materialize, materialize_with_aggregates
from reelkin.streaming.deliveries import streamed_ratings
from reelkin.streaming.runner import each_batch, start

_EVENTS_SCHEMA = "user_id string, movie_id bigint, rating double, sent_at timestamp"


def stream_rating_sessions(
    spark: SparkSession,
    topic: LocationLike,
    events: LocationLike,
    table: FolderPath,
    progress: FolderPath,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the sessions table. A late message can extend a session or merge two sessions.

    Spark's session windows emit a session only after the watermark closes it. This job instead
    stores ratings in ``events`` and recomputes the sessions in the time range each batch affects.
    """
    target_table = sessions_table(spark, table)
    event_store = Location.of(events)
    sent_at, since, until = map(col, ("sent_at", "since", "until"))
    gap = lit(SESSION_GAP)

    def upsert_sessions(batch_df: DataFrame, load_id: str) -> None:
        event_store.append(batch_df, load_id)
        batch_ranges_df = _time_range_per_user(
            batch_df.select("user_id", sent_at - gap, sent_at + gap)
        )
        overlaps = (col("last_at") >= since) & (col("first_at") <= until)
        existing_df = lookup_join(
            target_table.read(), batch_ranges_df, ["user_id"]
        ).filter(overlaps)
        existing_df = materialize(existing_df.select("user_id", "first_at", "last_at"))
        ranges_df, min_start = materialize_with_aggregates(
            _time_range_per_user(batch_ranges_df.union(existing_df)),
            micros=unix_micros(F.min(since)),
        )
        # Use a literal lower bound so predicate pushdown can skip files from older batches.
        is_recent = sent_at >= timestamp_micros(lit(min_start["micros"]).cast("bigint"))
        events_df = lookup_join(
            event_store.read(spark, _EVENTS_SCHEMA).filter(is_recent),
            ranges_df,
            ["user_id"],
        )
        sessions_df = materialize(
            rating_sessions(events_df.filter(sent_at.between(since, until)))
        )
        tombstones_df = existing_df.join(
            sessions_df, target_table.keys, "left_anti"
        ).withColumn(DELETED_COLUMN, lit(True))
        target_table.upsert(
            sessions_df.unionByName(tombstones_df, allowMissingColumns=True)
        )

    ratings_df = streamed_ratings(spark, topic).select(
        "user_id", "movie_id", "rating", "sent_at"
    )
    return start(each_batch(ratings_df, upsert_sessions), progress, interval)


def _time_range_per_user(intervals_df: DataFrame) -> DataFrame:
    """Aggregate (user, start, end) rows into one enclosing ``since, until`` range per user."""
    return (
        intervals_df.toDF("user_id", "since", "until")
        .groupBy("user_id")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )
