"""Serve read requests by route from a snapshot of the service's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, lit, posexplode

from reelkin.operators import pages
from reelkin.operators import requests as routes
from reelkin.operators.lists import detailed_answers
from reelkin.plans.recommendations import read_recommendations
from reelkin.sources.location import FolderPath, LocationLike
from reelkin.sources.snapshot import Snapshot


def answer_requests(
    route: str,
    requests: DataFrame,
    snapshot: Snapshot,
    lists: LocationLike | None = None,
) -> DataFrame:
    """Return the response rows for all ``requests`` to one route.

    Recommendations are read from the refreshed table at ``lists`` if given, else from the snapshot.
    """
    match route:
        case routes.CATALOG_ROUTE:
            return pages.paginate_movies(requests, snapshot.movies)
        case routes.RATED_ROUTE:
            return pages.rated_movie_pages(requests, snapshot.ratings, snapshot.movies)
        case routes.UNRATED_ROUTE:
            return pages.unrated_movie_pages(
                requests, snapshot.ratings, snapshot.movies
            )
        case routes.LOG_ROUTE:
            return pages.ratings_head(requests, snapshot.ratings)
        case routes.TOP_RATED_ROUTE:
            return pages.top_rated_pages(requests, snapshot.ratings)
        case routes.MOVIE_RATINGS_ROUTE:
            return routes.ratings_by_movie(requests, snapshot.ratings)
        case routes.RECOMMEND_ROUTE:
            recommendations = read_recommendations(
                snapshot.spark, lists or snapshot.path("stored_lists")
            )
            entries = posexplode(arrays_zip("movie_ids", "titles", "genres"))
            return (
                detailed_answers(requests, recommendations, snapshot.movies)
                .select("request_id", entries, "total")
                .select("request_id", col("pos") + 1, "col.*", "total")
                .toDF("request_id", "position", "movie_id", "title", "genres", "total")
            )
    raise ValueError(f"There is no route {route}.")


def ask(
    spark: SparkSession,
    data_dir: FolderPath,
    route: str,
    user_id: str | None = None,
    movie_id: int | None = None,
    offset: int | None = None,
    limit: int | None = None,
    lists: LocationLike | None = None,
) -> DataFrame:
    """Serve a single read request, such as a page of the movies that a user has not rated."""
    request = spark.range(1, numPartitions=1).select(
        col("id").alias("request_id"),
        lit(route).alias("route"),
        lit(user_id).cast("string").alias("user_id"),
        lit(movie_id).cast("bigint").alias("movie_id"),
        lit(offset).cast("int").alias("page_offset"),
        lit(limit).cast("int").alias("page_limit"),
    )
    response = answer_requests(route, request, Snapshot(spark, data_dir), lists).drop(
        "request_id"
    )
    return response.orderBy("position" if "position" in response.columns else "doc_id")
