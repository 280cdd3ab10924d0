"""Filters for the web service's read requests, and unpaginated bulk lookups that answer them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from reelkin.operators.skew import materialize_distinct_keys, semi_join

# Web service routes.
CATALOG_ROUTE = "/movie"
RATED_ROUTE = "/user/ratings"
UNRATED_ROUTE = "/unrated-movie"
RECOMMEND_ROUTE = "/user/recommend"
MOVIE_RATINGS_ROUTE = "/movie/ratings"
LOG_ROUTE = "/ratings"
TOP_RATED_ROUTE = "/ratings-avg"


def filter_by_routes(requests: DataFrame, *routes: str) -> DataFrame:
    """Return the requests to any of the given routes."""
    return requests.filter(col("route").isin(*routes))


def has_user_id() -> Column:
    """Return whether a row's user id is neither null nor empty."""
    return col("user_id") != ""


def requested_users(requests: DataFrame, *routes: str) -> DataFrame:
    """Return the distinct user ids in requests to the given routes, materialized."""
    return materialize_distinct_keys(
        filter_by_routes(requests, *routes).filter(has_user_id()), "user_id"
    )


def ratings_by_user(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return all log rows for users whose rated or unrated movies were requested."""
    return semi_join(ratings, requested_users(requests, RATED_ROUTE, UNRATED_ROUTE))


def ratings_by_movie(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return all log rows for the requested movies, with the full log's row count as ``total``."""
    movie_ids = materialize_distinct_keys(
        filter_by_routes(requests, MOVIE_RATINGS_ROUTE), "movie_id"
    )
    return semi_join(ratings, movie_ids).withColumn(
        "total", ratings.agg(count("*")).scalar()
    )
