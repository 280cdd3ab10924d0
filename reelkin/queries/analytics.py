"""Analytical queries over the rating log."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import indexes, log, statistics
from reelkin.queries import sql_parts as sql
from reelkin.sources.snapshot import Snapshot

_DATED_VOTES = f"""{sql.VOTES_CTE}, dated AS (
    SELECT *, DATE '1970-01-01' + (rated_at // 86400)::INTEGER AS day
    FROM votes WHERE rated_at BETWEEN 0 AND 253402300799
)"""


def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user, movie and rating of every row in the log."""
    return log.select_rating_triples(Snapshot(spark, data_dir).ratings)


RATING_TRIPLES_SQL = "SELECT user_id, movie_id, rating FROM ratings"


def current_rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log to the latest rating per user and movie."""
    return log.get_current_ratings(Snapshot(spark, data_dir).ratings)


CURRENT_RATING_TRIPLES_SQL = (
    f"WITH {sql.current_ratings_cte()} SELECT user_id, movie_id, rating FROM latest"
)


def movie_average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's mean rating over the full log."""
    return statistics.movie_averages(Snapshot(spark, data_dir).ratings)


MOVIE_AVERAGE_RATING_SQL = f"""
WITH {sql.VOTES_CTE}
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS average_rating FROM votes GROUP BY ALL
"""


def movie_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index from each movie to its raters, in blocks of 500."""
    return indexes.movie_raters(current_rating_triples(spark, data_dir))


MOVIE_RATERS_SQL = f"""
WITH {sql.current_ratings_cte()}, blocks AS (
    SELECT *, (row_number() OVER (PARTITION BY movie_id ORDER BY user_id) + 499) // 500 AS block_no
    FROM latest
)
SELECT movie_id, block_no::INTEGER AS block_no, list(user_id ORDER BY user_id) AS user_ids,
    list(rating ORDER BY user_id) AS ratings
FROM blocks GROUP BY ALL
"""


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's rated movies and ratings into arrays."""
    return indexes.build_user_history_index(current_rating_triples(spark, data_dir))


USER_HISTORY_SQL = f"""
WITH {sql.current_ratings_cte()}
SELECT user_id, count(*)::INTEGER AS n_movies, list(movie_id ORDER BY movie_id) AS movie_ids,
    list(rating ORDER BY movie_id) AS ratings
FROM latest GROUP BY ALL
"""


def rating_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of every rating, for point-in-time lookups."""
    return log.rating_versions(Snapshot(spark, data_dir).ratings)


RATING_VERSIONS_SQL = f"""
WITH {sql.VOTES_CTE}, steps AS (
    SELECT *, lag(rating) OVER history AS previous, row_number() OVER history AS place,
        count(*) OVER (PARTITION BY user_id, movie_id) AS n_all
    FROM votes WHERE user_id IS NOT NULL
    WINDOW history AS (PARTITION BY user_id, movie_id ORDER BY rated_at NULLS FIRST, rating, doc_id)
)
SELECT user_id, movie_id, (row_number() OVER versions)::INTEGER AS version, rating,
    rated_at AS valid_from, lead(rated_at) OVER versions AS valid_to,
    lead(place) OVER versions IS NULL AS is_current,
    coalesce(lead(place) OVER versions, n_all + 1) - place AS n_rows
FROM steps WHERE rating IS DISTINCT FROM previous
WINDOW versions AS (PARTITION BY user_id, movie_id ORDER BY place)
"""


def rating_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log rows with each data quality issue that would break or bias the recommender."""
    snapshot = Snapshot(spark, data_dir)
    return log.compute_log_quality_metrics(snapshot.ratings, snapshot.movies)


RATING_LOG_QUALITY_SQL = f"""
WITH {sql.VOTES_CTE}, {sql.LINKS_CTE}
SELECT 'all' AS check_name, count(*) AS n_rows FROM ratings
UNION ALL SELECT 'no_user', count(*) FROM ratings WHERE user_id IS NULL
UNION ALL SELECT 'no_movie', count(*) FROM ratings WHERE movie_id IS NULL
UNION ALL SELECT 'no_rating', count(*) FROM ratings WHERE isfinite(rating) IS NOT TRUE
UNION ALL SELECT 'no_time', count(*) FROM ratings WHERE rated_at IS NULL
UNION ALL SELECT 'not_in_catalog', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'repeated', count(*) - count(DISTINCT (user_id, movie_id, rating, rated_at))
    FROM ratings
UNION ALL SELECT 'superseded', count(user_id) - (SELECT count(*) FROM links) FROM votes
"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated movies that are missing from the catalog."""
    snapshot = Snapshot(spark, data_dir)
    return log.find_orphan_ratings(snapshot.ratings, snapshot.movies)


ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
    max(rated_at) AS last_rated_at
FROM ratings ANTI JOIN movies USING (movie_id) WHERE movie_id IS NOT NULL GROUP BY ALL
"""


def damped_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies, with titles, by Bayesian average of current ratings.

    This keeps movies with very few ratings and users who rate repeatedly from dominating the ranking.
    """
    snapshot = Snapshot(spark, data_dir)
    return statistics.damped_top_movies(snapshot.ratings, snapshot.movies)


DAMPED_TOP_MOVIES_SQL = f"""
WITH {sql.current_ratings_cte()}, {sql.CATALOG_ENTRIES_CTE}, scored AS (
    SELECT movie_id, title, count(*) AS n_raters,
        (sum(rating) + 10 * (SELECT avg(rating) FROM latest)) / (count(*) + 10) AS score
    FROM latest JOIN entries USING (movie_id) GROUP BY movie_id, title
)
SELECT row_number() OVER (ORDER BY score DESC, movie_id)::INTEGER AS rank, *
FROM scored QUALIFY rank <= 100
"""


def movie_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's monthly and cumulative mean rating."""
    return statistics.movie_rating_history(Snapshot(spark, data_dir).ratings)


MOVIE_RATING_HISTORY_SQL = f"""
WITH {_DATED_VOTES}, months AS (
    SELECT movie_id, date_trunc('month', day)::DATE AS month_start, count(*) AS n_ratings,
        sum(rating) AS stars
    FROM dated GROUP BY ALL
)
SELECT movie_id, month_start, n_ratings, stars / n_ratings AS average_rating,
    (sum(n_ratings) OVER so_far)::BIGINT AS running_count,
    sum(stars) OVER so_far / sum(n_ratings) OVER so_far AS running_average
FROM months WINDOW so_far AS (PARTITION BY movie_id ORDER BY month_start)
"""


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the days on which a movie's rating volume spiked."""
    return statistics.detect_rating_bursts(Snapshot(spark, data_dir).ratings)


RATING_BURSTS_SQL = f"""
WITH {_DATED_VOTES}, days AS (
    SELECT movie_id, day AS burst_day, count(*) AS n_ratings,
        (SELECT count(*) FROM dated earlier WHERE earlier.movie_id = dated.movie_id
            AND earlier.day BETWEEN dated.day - 28 AND dated.day - 1) AS n_before,
        count(DISTINCT user_id) AS n_users, avg(rating) AS average_rating
    FROM dated GROUP BY movie_id, day HAVING count(*) >= 10
)
SELECT * FROM days WHERE 28 * n_ratings >= 5 * n_before
"""


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating statistics and other users' mean rating of the same movies."""
    return statistics.user_rating_profiles(Snapshot(spark, data_dir).ratings)


USER_RATING_PROFILES_SQL = f"""
WITH {sql.current_ratings_cte()}, compared AS (
    SELECT *, (sum(rating) OVER movie - rating) / nullif(count(*) OVER movie - 1, 0) AS by_others
    FROM latest WINDOW movie AS (PARTITION BY movie_id)
)
SELECT user_id, count(*) AS n_movies, avg(rating) AS mean_rating, median(rating) AS median_rating,
    avg(by_others) AS peer_rating, max(rated_at) AS last_rated_at
FROM compared GROUP BY ALL
"""
