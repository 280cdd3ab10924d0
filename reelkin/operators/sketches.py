"""Approximate aggregates from mergeable sketches, for metrics that are costly to compute exactly."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    date_from_unix_date,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from reelkin.functions.times import to_epoch_day, is_valid_epoch_seconds

# 2^14 HyperLogLog buckets give a standard error of 0.8%. Small sets use far less space.
_HLL_LG_CONFIG_K = 14


def build_rater_sketches(ratings: DataFrame) -> DataFrame:
    """Return each movie's exact ``n_rows`` with a non-null user and an HLL ``sketch`` of its users."""
    return (
        ratings.dropna(subset=["user_id", "movie_id"])
        .groupBy("movie_id")
        .agg(*_user_sketch_aggregates())
    )


def merge_rater_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches from multiple loads into one per movie."""
    return sketches.groupBy("movie_id").agg(
        F.sum("n_rows").alias("n_rows"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_raters(sketches: DataFrame) -> DataFrame:
    """Estimate each movie's distinct rater count from any number of sketches."""
    estimate = hll_sketch_estimate("sketch").alias("approx_raters")
    return merge_rater_sketches(sketches).select("movie_id", "n_rows", estimate)


def estimate_active_users(
    ratings: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """For every day with ratings, estimate distinct users over each trailing ``window_days``."""
    rated_at, age = col("rated_at"), col("age")
    daily_sketches = (
        ratings.filter(col("user_id").isNotNull() & is_valid_epoch_seconds(rated_at))
        .groupBy(to_epoch_day(rated_at).alias("day"))
        .agg(*_user_sketch_aggregates())
    )
    user_estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col("sketch")), True)).alias(
            f"users_{days}d"
        )
        for days in window_days
    ]
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(max(window_days))))))
        .groupBy(date_from_unix_date(col("day") + age).alias("activity_day"))
        .agg(F.sum(when(age == 0, col("n_rows"))).alias("n_rows"), *user_estimates)
        .filter(col("n_rows").isNotNull())
    )


def activity_quantiles(
    current_ratings: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of movies per user, raters per movie and rating.

    The relative rank error is at most ``1 / accuracy``.
    """
    measures = {
        "movies_per_user": current_ratings.groupBy("user_id").agg(
            count("*").alias("value")
        ),
        "raters_per_movie": current_ratings.groupBy("movie_id").agg(
            count("*").alias("value")
        ),
        "rating": current_ratings.select(col("rating").alias("value")),
    }
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        df.agg(
            lit(name).alias("measure"),
            count("*").alias("n_values"),
            percentile_approx(
                col("value").cast("double"), probabilities, accuracy
            ).alias("estimate"),
        )
        for name, df in measures.items()
    )
    return (
        reduce(DataFrame.unionByName, summaries)
        .withColumn("percentile", lit(list(percentiles)))
        .select("measure", "n_values", inline(arrays_zip("percentile", "estimate")))
        .select("measure", "percentile", "n_values", "estimate")
    )


def heavy_hitter_movies(ratings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every movie with at least ``min_share`` of the rows, and none below half of that.

    A frequent-items sketch with ``20 / min_share`` counters has an error below ``min_share / 4``.
    """
    top_k = call_function(
        "approx_top_k",
        col("movie_id"),
        lit(round(2 / min_share)),
        lit(round(20 / min_share)),
    )
    return (
        ratings.filter(col("movie_id").isNotNull())
        .agg(top_k.alias("frequent"), count("*").alias("n_total"))
        .select(inline("frequent").alias("movie_id", "approx_rows"), "n_total")
        .filter(col("approx_rows") >= 0.75 * min_share * col("n_total"))
    )


def _user_sketch_aggregates() -> list[Column]:
    # HLL sketches ignore the empty string, which is a valid user id, so hash the ids first.
    sketch = hll_sketch_agg(xxhash64("user_id"), _HLL_LG_CONFIG_K)
    return [count("*").alias("n_rows"), sketch.alias("sketch")]
