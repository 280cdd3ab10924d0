"""Offline evaluation: hold out each user's latest rating and measure how well it is predicted."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    explode,
    lit,
    log2,
    sqrt,
    struct,
    try_divide,
)

from reelkin.functions.measures import MEAN_WEIGHTED_BY_X
from reelkin.operators.log import (
    USER_MOVIE_KEY,
    get_latest_ratings,
    select_rating_triples,
)
from reelkin.operators.neighbors import NeighborhoodConfig
from reelkin.operators.recommend import UserBasedRecommender
from reelkin.sources.workspace import materialize, materialize_with_count


class HoldoutSplit(NamedTuple):
    """Current ratings split into training and held-out sets, both materialized."""

    training: DataFrame
    held_out: DataFrame
    n_held_out: int


def hold_out_latest(ratings: DataFrame, min_ratings: int = 5) -> HoldoutSplit:
    """Hold out the latest current rating of every user who has at least ``min_ratings``."""
    current_ratings = materialize(get_latest_ratings(ratings))
    last_rating = F.max(struct("rated_at", "movie_id", "rating"))
    held_out, n_held_out = materialize_with_count(
        current_ratings.groupBy("user_id")
        .agg(count("*").alias("n_ratings"), last_rating.alias("last"))
        .filter(col("n_ratings") >= min_ratings)
        .select("user_id", "last.movie_id", "last.rating")
    )
    training = materialize(
        select_rating_triples(
            current_ratings.join(held_out, USER_MOVIE_KEY, "left_anti")
        )
    )
    return HoldoutSplit(training, held_out, n_held_out)


def evaluate_rating_error(
    holdout: HoldoutSplit,
    neighborhood_sizes: Sequence[int] = (10, 50, 100),
    min_overlaps: Sequence[int] = (1, 3),
) -> DataFrame:
    """Compute RMSE and MAE for each neighborhood size ``k`` and minimum overlap ``min_shared``.

    Neighbors are found once per minimum overlap; smaller neighborhoods are prefixes of the largest.
    """
    prediction = MEAN_WEIGHTED_BY_X.aggregate(col("weight"), col("neighbor_rating"))

    def compute_errors(min_shared: int) -> DataFrame:
        config = NeighborhoodConfig(size=max(neighborhood_sizes), min_common=min_shared)
        recommender = UserBasedRecommender(holdout.training, config, holdout.held_out)
        return (
            _cross_join_param_grid(
                recommender.neighbor_ratings(holdout.held_out), k=neighborhood_sizes
            )
            .filter(col("neighbor_rank") <= col("k"))
            .groupBy("k", "user_id", "rating")
            .agg((prediction - col("rating")).alias("error"))
            .withColumn("min_shared", lit(min_shared))
        )

    error = col("error")
    errors = reduce(DataFrame.unionByName, map(compute_errors, min_overlaps))
    summary = errors.groupBy("k", "min_shared").agg(
        count("*").alias("n_predicted"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
    )
    return _build_report(
        holdout, summary, k=neighborhood_sizes, min_shared=min_overlaps
    ).fillna({"n_predicted": 0})


def evaluate_ranking_quality(
    holdout: HoldoutSplit, cutoffs: Sequence[int] = (10, 100, 500)
) -> DataFrame:
    """Compute the hit count and NDCG of the held-out movies at each cutoff."""
    recommender = UserBasedRecommender(holdout.training, users=holdout.held_out)
    recommendations = recommender.id_lists(max(cutoffs)).join(
        holdout.held_out, "user_id"
    )
    ranks = recommendations.select(
        array_position("recommendation", col("movie_id")).alias("rank")
    )
    summary = (
        _cross_join_param_grid(ranks, cutoff=cutoffs)
        .filter(col("rank").between(1, col("cutoff")))
        .groupBy("cutoff")
        .agg(count("*").alias("n_hits"), F.sum(1 / log2(col("rank") + 1)).alias("gain"))
    )
    report = _build_report(holdout, summary, cutoff=cutoffs).fillna(0)
    return report.withColumn("ndcg", try_divide("gain", "n_held_out")).drop("gain")


def _cross_join_param_grid(df: DataFrame, **settings: Sequence[int]) -> DataFrame:
    """Repeat every row once for each combination of values in ``settings``."""
    for name, values in settings.items():
        df = df.withColumn(name, explode(lit(list(values))))
    return df


def _build_report(
    holdout: HoldoutSplit, summary: DataFrame, **settings: Sequence[int]
) -> DataFrame:
    """Add ``n_held_out`` to ``summary``, including rows for settings that produced no results."""
    grid = _cross_join_param_grid(
        summary.sparkSession.range(1, numPartitions=1), **settings
    ).drop("id")
    grid = grid.withColumn("n_held_out", lit(holdout.n_held_out).cast("bigint"))
    return grid.join(summary, list(settings), "left")
