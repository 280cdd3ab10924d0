"""Averages, rankings and user profiles computed from the rating log."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    desc,
    explode,
    floor,
    lit,
    trunc,
    try_divide,
)

from reelkin.functions.times import to_epoch_day, is_valid_epoch_seconds
from reelkin.operators.catalog import join_movie_details
from reelkin.operators.log import (
    get_current_ratings,
    is_valid_rating,
    get_latest_ratings,
)
from reelkin.operators.ordering import SkewSafeWindow, top_n_overall
from reelkin.operators.skew import lookup_join, semi_join
from reelkin.sources.workspace import materialize

TOP_RATED_LIMIT = 100


def count_table_rows(**tables: DataFrame) -> DataFrame:
    """Return the row count of each named table."""
    totals = (
        df.agg(lit(name).alias("collection"), count("*").alias("total"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, totals)


def movie_averages(ratings: DataFrame) -> DataFrame:
    """Return each movie's rating count and mean, without deduplicating repeat ratings."""
    return (
        ratings.filter(is_valid_rating())
        .groupBy("movie_id")
        .agg(count("*").alias("n_ratings"), avg("rating").alias("average_rating"))
    )


def top_rated_movies(ratings: DataFrame, limit: int = TOP_RATED_LIMIT) -> DataFrame:
    """Return the movies with the highest mean rating, regardless of rating count."""
    averages = movie_averages(ratings).drop("n_ratings")
    return top_n_overall(averages, [desc("average_rating"), "movie_id"], limit)


def damped_top_movies(
    ratings: DataFrame,
    movies: DataFrame,
    limit: int = TOP_RATED_LIMIT,
    prior_weight: int = 10,
) -> DataFrame:
    """Return the top movies by Bayesian average, with titles.

    Each movie counts one rating per user, plus ``prior_weight`` ratings at the global mean.
    """
    totals = (
        get_current_ratings(ratings)
        .groupBy("movie_id")
        .agg(count("*").alias("n_raters"), F.sum("rating").alias("stars"))
    )
    global_mean = totals.agg(F.sum("stars") / F.sum("n_raters")).scalar()
    score = (col("stars") + prior_weight * global_mean) / (
        col("n_raters") + prior_weight
    )
    scored = join_movie_details(totals, movies, "title").select(
        "movie_id", "title", "n_raters", score.alias("score")
    )
    return top_n_overall(scored, [desc("score"), "movie_id"], limit)


def movie_rating_history(ratings: DataFrame) -> DataFrame:
    """Return each movie's rating count and mean per UTC month, along with their running values."""
    month = trunc(date_from_unix_date("day"), "month")
    monthly_totals = (
        _dated_votes(ratings)
        .groupBy("movie_id", month.alias("month_start"))
        .agg(count("*").alias("n_ratings"), F.sum("rating").alias("stars"))
    )
    cumulative_window = Window.partitionBy("movie_id").orderBy("month_start")
    running_count = F.sum("n_ratings").over(cumulative_window)
    return monthly_totals.select(
        "movie_id",
        "month_start",
        "n_ratings",
        (col("stars") / col("n_ratings")).alias("average_rating"),
        running_count.alias("running_count"),
        (F.sum("stars").over(cumulative_window) / running_count).alias(
            "running_average"
        ),
    )


def detect_rating_bursts(
    ratings: DataFrame, min_ratings: int = 10, factor: int = 5, lookback_days: int = 28
) -> DataFrame:
    """Find days when a movie reached ``min_ratings`` and ``factor`` times its trailing daily rate."""
    dated_ratings = _dated_votes(ratings)
    movie_day_key = ["movie_id", "day"]
    lookback_window = (
        Window.partitionBy("movie_id").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    bursts = materialize(
        dated_ratings.groupBy(*movie_day_key)
        .agg(count("*").alias("n_ratings"), avg("rating").alias("average_rating"))
        .withColumn(
            "n_before", coalesce(F.sum("n_ratings").over(lookback_window), lit(0))
        )
        .filter(col("n_ratings") >= min_ratings)
        .filter(lookback_days * col("n_ratings") >= factor * col("n_before"))
    )
    # Count distinct users only on burst days to avoid shuffling the whole log.
    user_counts = (
        semi_join(dated_ratings, bursts.select(*movie_day_key))
        .groupBy(*movie_day_key)
        .agg(count_distinct("user_id").alias("n_users"))
    )
    return bursts.join(user_counts, movie_day_key).select(
        "movie_id",
        date_from_unix_date("day").alias("burst_day"),
        "n_ratings",
        "n_before",
        "n_users",
        "average_rating",
    )


def user_rating_profiles(ratings: DataFrame) -> DataFrame:
    """Return per-user rating statistics. ``peer_rating`` is others' mean for the same movies."""
    latest = materialize(get_latest_ratings(ratings))
    movie_totals = latest.groupBy("movie_id").agg(
        count("*").alias("n_raters"), F.sum("rating").alias("stars")
    )
    peer_mean = try_divide(col("stars") - col("rating"), col("n_raters") - 1)
    profiles = (
        lookup_join(latest, movie_totals, ["movie_id"])
        .groupBy("user_id")
        .agg(
            count("*").alias("n_movies"),
            avg("rating").alias("mean_rating"),
            avg(peer_mean).alias("peer_rating"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )
    ranked = SkewSafeWindow.of(latest, ["user_id"], ["rating", "movie_id"]).with_number(
        "place"
    )
    median_positions = array(
        *(floor((col("n_movies") + offset) / 2) for offset in (1, 2))
    )
    return (
        profiles.withColumn("place", explode(median_positions))
        .join(ranked.rows, ["user_id", "place"])
        .groupBy(*profiles.columns)
        .agg(avg("rating").alias("median_rating"))
        .select(
            "user_id",
            "n_movies",
            "mean_rating",
            "median_rating",
            "peer_rating",
            "last_rated_at",
        )
    )


def _dated_votes(ratings: DataFrame) -> DataFrame:
    rated_at = col("rated_at")
    return ratings.filter(
        is_valid_rating() & is_valid_epoch_seconds(rated_at)
    ).withColumn("day", to_epoch_day(rated_at))
