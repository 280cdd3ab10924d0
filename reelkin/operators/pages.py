"""Batch pagination: compute the responses to all paged requests at once.

A listing is numbered once, each request is exploded into the row numbers (``place``) on its page,
and the two are equi-joined. The cost scales with the listing plus the responses, never with
requests times listing.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    struct,
    when,
)

from reelkin import settings
from reelkin.operators import requests as routes
from reelkin.operators.log import get_seen_pairs
from reelkin.operators.ordering import (
    SkewSafeWindow,
    take_first_rows,
    assign_row_numbers,
)
from reelkin.operators.requests import has_user_id, filter_by_routes
from reelkin.operators.skew import materialize_distinct_keys, lookup_join, semi_join
from reelkin.operators.statistics import movie_averages
from reelkin.sources.workspace import materialize

DEFAULT_PAGE_SIZE = 100


def paginate_movies(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the requested pages of the catalog, in stored order."""
    catalog, catalog_size = assign_row_numbers(movies, ["doc_id"], "place")
    page_positions = _explode_page_positions(
        filter_by_routes(requests, routes.CATALOG_ROUTE),
        lit(catalog_size),
        catalog_size,
    )
    return _join_catalog_details(page_positions, catalog, catalog_size)


def rated_movie_pages(
    requests: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the requested pages of the catalog rows that a user has rated."""
    route_requests = filter_by_routes(requests, routes.RATED_ROUTE).filter(
        has_user_id()
    )
    catalog, catalog_size = assign_row_numbers(movies, ["doc_id"], "place")
    rated_positions = _rated_catalog_positions(route_requests, ratings, catalog)
    page_positions = _explode_page_positions(
        _with_rated_count(route_requests, rated_positions), col("n_rated"), catalog_size
    )
    page_positions = page_positions.withColumnRenamed("place", "nth")
    catalog_positions = lookup_join(
        page_positions, _with_row_number(rated_positions), ["user_id", "nth"], "left"
    )
    return _join_catalog_details(catalog_positions, catalog, catalog_size)


def unrated_movie_pages(
    requests: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the requested pages of the catalog rows that a user has not rated.

    The unrated rows are never enumerated. A user's k-th unrated row is at catalog position k plus
    the number of their rated rows that are preceded by fewer than k unrated rows.
    """
    route_requests = filter_by_routes(requests, routes.UNRATED_ROUTE).filter(
        has_user_id()
    )
    catalog, catalog_size = assign_row_numbers(movies, ["doc_id"], "place")
    rated_positions = _rated_catalog_positions(route_requests, ratings, catalog)
    page_positions = _explode_page_positions(
        _with_rated_count(route_requests, rated_positions),
        catalog_size - col("n_rated"),
        catalog_size,
    )
    # A skip marker has a null request id, so it sorts before the first page positions it shifts.
    skip_markers = _with_row_number(rated_positions).select(
        "user_id", (col("place") - col("nth") + 1).alias("place"), "nth"
    )
    combined = materialize(
        page_positions.unionByName(skip_markers, allowMissingColumns=True)
    )
    is_skip_marker = col("request_id").isNull()
    catalog_positions = (
        SkewSafeWindow.of(combined, ["user_id"], ["place", "request_id", "nth"])
        .with_running_count("skipped", is_skip_marker)
        .rows.filter(~is_skip_marker)
        .withColumn("place", col("place") + col("skipped"))
    )
    return _join_catalog_details(catalog_positions, catalog, catalog_size)


def ratings_head(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the first rows of the ratings log, in stored order. A limit of 0 returns all rows."""
    route_requests = filter_by_routes(requests, routes.LOG_ROUTE)
    return _top_n_per_request(route_requests, ratings, col("doc_id")).drop("doc_id")


def top_rated_pages(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the movies with the highest mean rating. Here a limit of 0 means the default page size."""
    route_requests = filter_by_routes(requests, routes.TOP_RATED_ROUTE)
    route_requests = route_requests.withColumn(
        "page_limit", nullif("page_limit", lit(0))
    )
    averages = movie_averages(ratings).drop("n_ratings")
    return _top_n_per_request(
        route_requests, averages, struct(-col("average_rating"), "movie_id")
    )


def _top_n_per_request(
    requests: DataFrame, df: DataFrame, sort_key: Column
) -> DataFrame:
    """Return each request's first rows by ``sort_key``, sorting only up to the largest limit."""
    limit = _page_limit()
    limit_stats = requests.agg(greatest(F.max(limit), lit(0)), bool_or(limit == 0))
    max_limit, has_unlimited_request = limit_stats.first()
    if has_unlimited_request:
        listing, n_rows = assign_row_numbers(df, [sort_key], "place")
    else:
        listing, n_rows = take_first_rows(df, sort_key, max_limit, "place")
    page_positions = _explode_page_positions(
        requests.withColumn("page_offset", lit(0)), lit(n_rows), n_rows
    )
    responses = lookup_join(page_positions.drop("user_id"), listing, ["place"])
    return responses.select("request_id", "position", *df.columns)


def _page_limit() -> Column:
    return coalesce("page_limit", lit(DEFAULT_PAGE_SIZE))


def _explode_page_positions(
    requests: DataFrame, listing_size: Column, max_listing_size: int
) -> DataFrame:
    """Explode each request into one row per page ``position``, with its listing row number ``place``.

    A limit of 0 means the rest of the listing; a negative offset or limit yields no rows. Pages are
    split into chunks first, so that a very large page is exploded by many tasks.
    """
    offset = coalesce("page_offset", lit(0)).cast("bigint")
    limit = _page_limit()
    page_end = when(limit == 0, listing_size).otherwise(
        least(offset + limit, listing_size)
    )
    chunk_size = max(math.isqrt(max_listing_size), 1)
    chunks = (
        requests.filter((offset >= 0) & (limit >= 0) & (offset < listing_size))
        .select("request_id", "user_id", offset.alias("offset"), page_end.alias("last"))
        .withColumn(
            "first", explode(sequence(col("offset") + 1, "last", lit(chunk_size)))
        )
        .repartition(settings.task_count(requests.sparkSession), "request_id", "first")
    )
    row_numbers = sequence("first", least(col("first") + chunk_size - 1, "last"))
    return chunks.withColumn("place", explode(row_numbers)).select(
        "request_id",
        "user_id",
        (col("place") - col("offset")).alias("position"),
        "place",
    )


def _rated_catalog_positions(
    requests: DataFrame, ratings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the row number (``place``) of every catalog row rated by each requesting user."""
    seen_pairs = get_seen_pairs(
        semi_join(ratings, materialize_distinct_keys(requests, "user_id"))
    )
    rated_positions = lookup_join(
        seen_pairs, catalog.select("movie_id", "place"), ["movie_id"]
    )
    return materialize(rated_positions.select("user_id", "place"))


def _with_row_number(rated_positions: DataFrame) -> DataFrame:
    return (
        SkewSafeWindow.of(rated_positions, ["user_id"], ["place"])
        .with_number("nth")
        .rows
    )


def _with_rated_count(requests: DataFrame, rated_positions: DataFrame) -> DataFrame:
    rated_counts = rated_positions.groupBy("user_id").agg(count("*").alias("n_rated"))
    return lookup_join(requests, rated_counts, ["user_id"], "left").fillna(
        {"n_rated": 0}
    )


def _join_catalog_details(
    page_positions: DataFrame, catalog: DataFrame, catalog_size: int
) -> DataFrame:
    detail_cols = catalog.drop("doc_id", "place").columns
    responses = lookup_join(
        page_positions.select("request_id", "position", "place"),
        catalog,
        ["place"],
        "left",
    )
    return responses.select(
        "request_id",
        "position",
        *detail_cols,
        lit(catalog_size).cast("bigint").alias("total")
    )
