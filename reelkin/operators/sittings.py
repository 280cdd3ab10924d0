"""Sessionization: group each user's ratings into sessions separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    floor,
    lag,
    lit,
    unix_micros,
    when,
)

from reelkin.operators.skew import lookup_join

SESSION_GAP = timedelta(minutes=30)


def rating_sessions(events: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per user session: a run of ratings at most ``max_gap`` apart by ``sent_at``.

    A user's events within one time slot of length ``max_gap`` always share a session. The window
    therefore runs over slots, whose count is bounded by the time range however often a user rates.
    """
    slot = floor(unix_micros("sent_at") / (max_gap // timedelta(microseconds=1)))
    events = events.withColumn("slot", slot)
    user_window = Window.partitionBy("user_id").orderBy("slot")
    continues_session = col("opens") <= lag("closes").over(user_window) + lit(max_gap)
    slots = (
        events.groupBy("user_id", "slot")
        .agg(F.min("sent_at").alias("opens"), F.max("sent_at").alias("closes"))
        .withColumn("start", when(continues_session, None).otherwise(col("opens")))
        .select("user_id", "slot", F.max("start").over(user_window).alias("first_at"))
    )
    return (
        lookup_join(events, slots, ["user_id", "slot"])
        .groupBy("user_id", "first_at")
        .agg(
            F.max("sent_at").alias("last_at"),
            count("*").alias("n_ratings"),
            count_distinct("movie_id").alias("n_movies"),
            avg("rating").alias("average_rating"),
        )
    )
