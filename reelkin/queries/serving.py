"""Batch queries for the web service's read requests and stored recommendation lists."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import lists, pages, requests, statistics
from reelkin.plans.recommendations import prune_recommendations, read_recommendations
from reelkin.queries import sql_parts as sql
from reelkin.sources.snapshot import Snapshot
from reelkin.sources.workspace import new_work_folder


def _catalog_pages_sql(request_filter: str, movie_filter: str) -> str:
    return f"""
WITH asked AS (
    SELECT request_id, user_id, coalesce(page_offset, 0)::BIGINT AS skipped,
        coalesce(page_limit, 100) AS wanted
    FROM api_requests WHERE {request_filter}
), listings AS (
    SELECT u.user_id, m.*, row_number() OVER (PARTITION BY u.user_id ORDER BY m.doc_id) AS place
    FROM (SELECT DISTINCT user_id FROM asked) u, movies m WHERE {movie_filter}
)
SELECT request_id, place - skipped AS position, movie_id, title, genres,
    (SELECT count(*) FROM movies) AS total
FROM asked a JOIN listings l ON a.user_id IS NOT DISTINCT FROM l.user_id
WHERE skipped >= 0 AND place > skipped AND (wanted = 0 OR place <= skipped + wanted)
"""


_HAS_RATED = (
    "EXISTS (FROM ratings r WHERE r.user_id = u.user_id AND r.movie_id = m.movie_id)"
)

_CHART = f"""{sql.VOTES_CTE}, chart AS (
    SELECT row_number() OVER (ORDER BY avg(rating) DESC, movie_id)::INTEGER AS rank, movie_id,
        avg(rating) AS average_rating
    FROM votes GROUP BY movie_id
)"""


def movie_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of movies for each catalog request."""
    snapshot = Snapshot(spark, data_dir)
    return pages.paginate_movies(snapshot.requests, snapshot.movies)


MOVIE_PAGES_SQL = _catalog_pages_sql("route = '/movie'", "true")


def rated_movie_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page for each request for a user's rated movies."""
    snapshot = Snapshot(spark, data_dir)
    return pages.rated_movie_pages(snapshot.requests, snapshot.ratings, snapshot.movies)


RATED_MOVIE_PAGES_SQL = _catalog_pages_sql(
    "route = '/user/ratings' AND user_id <> ''", _HAS_RATED
)


def unrated_movie_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page for each request for a user's unrated movies."""
    snapshot = Snapshot(spark, data_dir)
    return pages.unrated_movie_pages(
        snapshot.requests, snapshot.ratings, snapshot.movies
    )


UNRATED_MOVIE_PAGES_SQL = _catalog_pages_sql(
    "route = '/unrated-movie' AND user_id <> ''", f"NOT {_HAS_RATED}"
)


def ratings_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the rating log for each request, up to its limit."""
    snapshot = Snapshot(spark, data_dir)
    return pages.ratings_head(snapshot.requests, snapshot.ratings)


RATINGS_HEAD_SQL = """
SELECT request_id, position, r.user_id, r.movie_id, rating, rated_at
FROM api_requests, (SELECT *, row_number() OVER (ORDER BY doc_id) AS position FROM ratings) r
WHERE route = '/ratings' AND (page_limit = 0 OR position <= coalesce(page_limit, 100))
"""


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies by mean rating."""
    return statistics.top_rated_movies(Snapshot(spark, data_dir).ratings)


TOP_RATED_MOVIES_SQL = f"WITH {_CHART} SELECT * FROM chart WHERE rank <= 100"


def top_rated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movies for each request, up to its limit."""
    snapshot = Snapshot(spark, data_dir)
    return pages.top_rated_pages(snapshot.requests, snapshot.ratings)


TOP_RATED_PAGES_SQL = f"""
WITH {_CHART}
SELECT request_id, rank::BIGINT AS position, chart.movie_id, average_rating FROM api_requests, chart
WHERE route = '/ratings-avg' AND rank <= coalesce(nullif(page_limit, 0), 100)
"""


def ratings_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rating history of each user whose ratings were looked up."""
    snapshot = Snapshot(spark, data_dir)
    return requests.ratings_by_user(snapshot.requests, snapshot.ratings)


RATINGS_BY_USER_SQL = """
SELECT * FROM ratings WHERE user_id <> '' AND user_id IN (
    SELECT user_id FROM api_requests WHERE route IN ('/user/ratings', '/unrated-movie'))
"""


def ratings_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings for each requested movie."""
    snapshot = Snapshot(spark, data_dir)
    return requests.ratings_by_movie(snapshot.requests, snapshot.ratings)


RATINGS_BY_MOVIE_SQL = """
SELECT *, (SELECT count(*) FROM ratings) AS total FROM ratings
WHERE movie_id IN (SELECT movie_id FROM api_requests WHERE route = '/movie/ratings')
"""


def collection_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the movie catalog and the rating log."""
    snapshot = Snapshot(spark, data_dir)
    return statistics.count_table_rows(movies=snapshot.movies, ratings=snapshot.ratings)


COLLECTION_TOTALS_SQL = """
SELECT 'movies' AS collection, count(*) AS total FROM movies
UNION ALL SELECT 'ratings', count(*) FROM ratings
"""


def recommendations_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's stored list for each recommendation request."""
    snapshot = Snapshot(spark, data_dir)
    return lists.answer_recommendation_requests(
        snapshot.requests, lists.served_lists(snapshot.stored_lists)
    )


RECOMMENDATIONS_BY_USER_SQL = f"""
WITH {sql.STORED_LISTS_CTE}
SELECT request_id, a.user_id, coalesce(l.recommendation, []) AS recommendation,
    coalesce(len(l.recommendation), 0)::INTEGER AS total
FROM api_requests a LEFT JOIN lists l ON l.user_id = nullif(a.user_id, '')
WHERE route = '/user/recommend'
"""


def recommended_movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's stored list to the movie catalog, preserving list positions."""
    snapshot = Snapshot(spark, data_dir)
    return lists.listed_movie_details(
        lists.served_lists(snapshot.stored_lists), snapshot.movies
    )


RECOMMENDED_MOVIE_DETAILS_SQL = f"""
WITH {sql.STORED_LISTS_CTE}, {sql.CATALOG_ENTRIES_CTE}
SELECT user_id, position, movie_id, title, genres
FROM listed JOIN entries ON entry = movie_id::VARCHAR WHERE user_id <> ''
"""


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend top-rated movies to requesters with no stored list, excluding any they rated."""
    snapshot = Snapshot(spark, data_dir)
    return lists.cold_start_lists(
        snapshot.requests, lists.served_lists(snapshot.stored_lists), snapshot.ratings
    )


COLD_START_RECOMMENDATIONS_SQL = f"""
WITH {_CHART}, {sql.STORED_LISTS_CTE}, {sql.REQUESTERS_CTE}
SELECT u.user_id, row_number() OVER (PARTITION BY u.user_id ORDER BY m.rank)::INTEGER AS rank,
    movie_id, average_rating
FROM requesters u, chart m
WHERE m.rank <= 100 AND u.user_id NOT IN (SELECT user_id FROM listed) AND NOT {_HAS_RATED}
"""


def catalog_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each catalog movie is recommended with how often it is rated."""
    snapshot = Snapshot(spark, data_dir)
    return lists.catalog_exposure(
        snapshot.movies, lists.served_lists(snapshot.stored_lists), snapshot.ratings
    )


CATALOG_EXPOSURE_SQL = f"""
WITH {sql.STORED_LISTS_CTE}, {sql.CATALOG_ENTRIES_CTE}, {sql.LINKS_CTE}
SELECT movie_id, count(DISTINCT user_id) AS n_lists, min(position) AS best_position,
    (SELECT count(*) FROM links WHERE links.movie_id = entries.movie_id) AS n_raters
FROM entries LEFT JOIN listed ON entry = movie_id::VARCHAR GROUP BY movie_id
"""


def prune_stored_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommendations table after its stale entries have been removed."""
    snapshot = Snapshot(spark, data_dir)
    table_path = new_work_folder(spark, "recommendations")
    pruned_df = prune_recommendations(
        spark,
        table_path,
        snapshot.path("movies"),
        snapshot.path("ratings"),
        source=snapshot.path("stored_lists"),
    )
    return read_recommendations(spark, table_path).join(
        pruned_df.select("user_id", "n_removed"), "user_id"
    )


PRUNE_STORED_LISTS_SQL = f"""
WITH {sql.STORED_LISTS_CTE}, {sql.CATALOG_ENTRIES_CTE}, staying AS (
    SELECT user_id, entry, min(position) AS position
    FROM listed u JOIN entries m ON entry = movie_id::VARCHAR WHERE NOT {_HAS_RATED} GROUP BY ALL
), pruned AS (
    SELECT user_id, list(entry ORDER BY position) AS remaining FROM staying GROUP BY ALL
)
SELECT user_id, coalesce(remaining, []) AS recommendation,
    (len(lists.recommendation) - coalesce(len(remaining), 0))::INTEGER AS n_removed
FROM lists LEFT JOIN pruned USING (user_id)
"""
