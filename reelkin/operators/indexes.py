"""The rating matrix as adjacency lists, by movie and by user."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, collect_list, size, sort_array, struct

from reelkin.operators.ordering import SkewSafeWindow
from reelkin.sources.workspace import materialize


def movie_raters(current_ratings: DataFrame, block_size: int = 500) -> DataFrame:
    """Collect each movie's raters and ratings, sorted by user id, in blocks that limit row size."""
    raters = SkewSafeWindow.of(
        materialize(current_ratings), ["movie_id"], ["user_id"]
    ).with_number("place")
    block_no = ceil(col("place") / block_size).cast("int")
    return (
        raters.rows.groupBy("movie_id", block_no.alias("block_no"))
        .agg(sort_array(collect_list(struct("user_id", "rating"))).alias("block"))
        .select(
            "movie_id",
            "block_no",
            col("block.user_id").alias("user_ids"),
            col("block.rating").alias("ratings"),
        )
    )


def build_user_history_index(current_ratings: DataFrame) -> DataFrame:
    """Collect each user's movies and ratings into one row, sorted by movie id.

    A row has at most one entry per movie. This is an export format; the recommenders use the flat
    ratings and do not need it.
    """
    return (
        current_ratings.groupBy("user_id")
        .agg(sort_array(collect_list(struct("movie_id", "rating"))).alias("history"))
        .select(
            "user_id",
            size("history").alias("n_movies"),
            col("history.movie_id").alias("movie_ids"),
            col("history.rating").alias("ratings"),
        )
    )
