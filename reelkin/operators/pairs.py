"""Candidate pairs for the user-based recommender: users in the same movie's sample of raters.

Sampling is part of the algorithm. It caps the number of pairs per movie, however popular the movie.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    least,
    lit,
    md5,
    posexplode,
    sort_array,
    struct,
    unhex,
    when,
)

from reelkin import settings
from reelkin.operators.ordering import top_n_per_group
from reelkin.operators.skew import lookup_join

MAX_RATERS = 500
SAMPLE_SEED = 42


def sample_raters(
    current_ratings: DataFrame, max_raters: int = MAX_RATERS, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return a uniform, deterministic sample of up to ``max_raters`` rows per movie."""
    # The hash is shuffled with its row. As binary it sorts the same as hex, at half the size.
    sample_hash = unhex(md5(concat_ws(":", lit(seed), "movie_id", "user_id")))
    return top_n_per_group(
        current_ratings, ["movie_id"], [sample_hash, "user_id"], max_raters
    ).drop("rank")


def sample_with_rater_stats(
    current_ratings: DataFrame, max_raters: int = MAX_RATERS
) -> DataFrame:
    """Return the sample with each rater's row number by user id (``slot``) and the total rater count."""
    # Count ratings rather than rows so both branches read the same columns and share one scan.
    rater_counts = current_ratings.groupBy("movie_id").agg(
        count("rating").alias("n_raters")
    )
    row_number = F.row_number().over(Window.partitionBy("movie_id").orderBy("user_id"))
    return (
        sample_raters(current_ratings, max_raters)
        .join(rater_counts, "movie_id")
        .select("movie_id", row_number.alias("slot"), "n_raters", "user_id", "rating")
    )


def multi_rater_movies(
    interactions: DataFrame, max_raters: int = MAX_RATERS
) -> DataFrame:
    """Return the movies with at least two raters, and the number of pairs in each one's sample."""
    n_sampled = least("n_raters", lit(max_raters))
    return (
        interactions.groupBy("movie_id")
        .agg(count("*").alias("n_raters"))
        .filter(col("n_raters") > 1)
        .withColumn("n_pairs", floor(n_sampled * (n_sampled - 1) / 2))
    )


def pairs_within_groups(df: DataFrame, key: str, *fields: str) -> DataFrame:
    """Return every pair of rows in each group as structs ``a`` and ``b``, with ``a`` less than ``b``.

    Group sizes must be bounded.
    """
    groups = (
        df.groupBy(key)
        .agg(sort_array(collect_list(struct(*fields))).alias("members"))
        .repartition(settings.task_count(df.sparkSession))
    )
    exploded = groups.select("*", posexplode("members").alias("n_before", "b"))
    return exploded.select(
        key, explode(F.slice("members", 1, "n_before")).alias("a"), "b"
    )


def co_rating_pairs(sample: DataFrame) -> DataFrame:
    """Return every pair of users in a movie's ``sample``, lower id first, with both ratings."""
    return pairs_within_groups(sample, "movie_id", "user_id", "rating").select(
        "movie_id",
        col("a.user_id").alias("user_a"),
        col("b.user_id").alias("user_b"),
        col("a.rating").alias("rating_a"),
        col("b.rating").alias("rating_b"),
    )


def first_co_rating_pair(current_ratings: DataFrame) -> DataFrame:
    """Return one pair per movie: the two raters with the lowest ids."""
    return co_rating_pairs(
        top_n_per_group(current_ratings, ["movie_id"], ["user_id"], 2)
    )


def with_dot_products(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Add to user pairs ``a, n_a, b, n_b`` the dot ``product`` of their ``value`` in ``entries``.

    The shorter history is looked up in the longer one, so a pair's cost is bounded by the shorter.
    """
    a_is_shorter = col("n_a") <= col("n_b")
    ordered_pairs = candidates.withColumns(
        {
            "user_id": when(a_is_shorter, col("a")).otherwise(col("b")),
            "longer": when(a_is_shorter, col("b")).otherwise(col("a")),
        }
    )
    longer_entries = entries.withColumnsRenamed(
        {"user_id": "longer", "value": "other_value"}
    )
    common_entries = lookup_join(
        lookup_join(ordered_pairs, entries, ["user_id"]),
        longer_entries,
        ["longer", "movie_id"],
    )
    dot_product = F.sum(col("value") * col("other_value"))
    return common_entries.groupBy(*candidates.columns).agg(dot_product.alias("product"))
