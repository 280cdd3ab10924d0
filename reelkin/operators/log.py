"""Views of the append-only rating log: current ratings, version history and data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from reelkin.functions.numbers import is_finite
from reelkin.operators.catalog import get_catalog_ids
from reelkin.operators.ordering import SkewSafeWindow
from reelkin.operators.skew import lookup_join

USER_MOVIE_KEY = ["user_id", "movie_id"]


def is_valid_rating() -> Column:
    """Check that a row has a movie id and a finite rating, so it counts toward the movie's mean."""
    return col("movie_id").isNotNull() & is_finite(col("rating"))


def is_complete_rating() -> Column:
    """Check that a row is a valid rating with a user id. The empty string is a valid user id."""
    return col("user_id").isNotNull() & is_valid_rating()


def select_rating_triples(ratings: DataFrame) -> DataFrame:
    """Select ``user_id, movie_id, rating``, dropping the document id and timestamp."""
    return ratings.select(*USER_MOVIE_KEY, "rating")


def get_latest_ratings(ratings: DataFrame, time: str = "rated_at") -> DataFrame:
    """Return the latest complete rating for each user-movie pair.

    Null timestamps count as oldest; ties go to the highest rating.
    """
    latest = F.max(struct(time, "rating"))
    return (
        ratings.filter(is_complete_rating())
        .groupBy(*USER_MOVIE_KEY)
        .agg(latest["rating"].alias("rating"), latest[time].alias(time))
    )


def get_current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest ``user_id, movie_id, rating`` per pair, as input for the recommenders."""
    return select_rating_triples(get_latest_ratings(ratings))


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs that have a current rating."""
    return ratings.filter(is_complete_rating()).select(*USER_MOVIE_KEY).distinct()


def get_seen_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs in the log, including those without a rating."""
    return ratings.select(*USER_MOVIE_KEY).dropna().distinct()


def rating_versions(ratings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per period in which a pair's rating was unchanged.

    A version is valid from ``valid_from`` until ``valid_to``, the start of the next version.
    """
    is_version_start = ~col("rating").eqNullSafe(col("previous"))
    versioned = (
        SkewSafeWindow.of(
            ratings.filter(is_complete_rating()),
            USER_MOVIE_KEY,
            ["rated_at", "rating", "doc_id"],
        )
        .with_previous("previous", "rating")
        .with_running_count("number", is_version_start)
        .rows
    )
    # Duplicate each version's first row into the previous version to supply its valid_to.
    closing_flags = when(is_version_start & (col("number") > 1), lit([False, True]))
    versioned = versioned.withColumn(
        "closes", explode(closing_flags.otherwise(lit([False])))
    )
    in_version = ~col("closes")
    version = (col("number") - col("closes").cast("int")).cast("int")
    return versioned.groupBy(*USER_MOVIE_KEY, version.alias("version")).agg(
        F.max(when(in_version, col("rating"))).alias("rating"),
        F.max(when(in_version & is_version_start, col("rated_at"))).alias("valid_from"),
        F.max(when(~in_version, col("rated_at"))).alias("valid_to"),
        bool_and(in_version).alias("is_current"),
        count_if(in_version).alias("n_rows"),
    )


def compute_log_quality_metrics(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the rows flagged by each data quality check, in a single scan of the log."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("all")))

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    row_counts = ratings.groupBy(*USER_MOVIE_KEY, "rating", "rated_at").agg(
        count("*").alias("all")
    )
    per_pair = row_counts.groupBy(*USER_MOVIE_KEY).agg(
        *sum_columns("all"),
        count_rows_where(col("user_id").isNull()).alias("no_user"),
        count_rows_where(col("movie_id").isNull()).alias("no_movie"),
        count_rows_where(col("rating").isNull() | ~is_finite(col("rating"))).alias(
            "no_rating"
        ),
        count_rows_where(col("rated_at").isNull()).alias("no_time"),
        F.sum(col("all") - 1).alias("repeated"),
        (count_rows_where(is_complete_rating()) - 1).alias("superseded"),
    )
    check_cols = per_pair.drop(*USER_MOVIE_KEY).columns
    per_movie = per_pair.groupBy("movie_id").agg(*sum_columns(*check_cols))
    catalog_ids = get_catalog_ids(movies).withColumn("listed", lit(True))
    is_orphan = col("movie_id").isNotNull() & col("listed").isNull()
    totals = per_movie.join(catalog_ids, "movie_id", "left").agg(
        *sum_columns(*check_cols), count_rows_where(is_orphan).alias("not_in_catalog")
    )
    return totals.fillna(0).unpivot([], None, "check_name", "n_rows")


def find_orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Summarize rated movies missing from the catalog. They can be recommended but not shown."""
    movie_ratings = ratings.filter(col("movie_id").isNotNull())
    return (
        lookup_join(movie_ratings, get_catalog_ids(movies), ["movie_id"], "left_anti")
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )
