"""Queries that generate and evaluate collaborative filtering recommendations."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import evaluation, recommend
from reelkin.operators.lists import list_changes, served_lists
from reelkin.operators.neighbors import NeighborhoodConfig
from reelkin.operators.recommend import UserBasedRecommender
from reelkin.operators.requests import RECOMMEND_ROUTE, requested_users
from reelkin.plans import recommendations
from reelkin.queries import sql_parts as sql
from reelkin.queries.analytics import current_rating_triples
from reelkin.queries.similarity import SIMILAR_MOVIES_SQL
from reelkin.sources.snapshot import Snapshot
from reelkin.sources.workspace import materialize, new_work_folder

_HOLDOUT = f"""{sql.current_ratings_cte()}, held_out AS (
    SELECT * FROM latest
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 5 AND row_number() OVER (
        PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id DESC) = 1
), training AS (SELECT * FROM latest ANTI JOIN held_out USING (user_id, movie_id))"""


def _materialize_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(current_rating_triples(spark, data_dir))


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 500 unrated movies, scored from their neighbors' ratings."""
    return UserBasedRecommender(
        _materialize_current_ratings(spark, data_dir)
    ).recommendations()


RECOMMEND_MOVIES_SQL = (
    f"WITH {sql.current_ratings_cte()}, {sql.recommendation_ctes()} FROM recommended"
)


def predicted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all predicted ratings, using neighbors with at least three co-rated movies."""
    return UserBasedRecommender(
        _materialize_current_ratings(spark, data_dir), NeighborhoodConfig(min_common=3)
    ).predictions()


PREDICTED_RATINGS_SQL = f"WITH {sql.current_ratings_cte()}, {sql.recommendation_ctes(min_common=3)} FROM scores"


def recommend_for_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendations, with movie titles, only for users who requested them."""
    snapshot = Snapshot(spark, data_dir)
    requesters_df = requested_users(snapshot.requests, RECOMMEND_ROUTE)
    recommender = UserBasedRecommender(
        _materialize_current_ratings(spark, data_dir), users=requesters_df
    )
    return recommender.titled_recommendations(snapshot.movies)


RECOMMEND_FOR_REQUESTERS_SQL = f"""
WITH {sql.current_ratings_cte()}, {sql.recommendation_ctes()}, {sql.REQUESTERS_CTE}, {sql.CATALOG_ENTRIES_CTE}
SELECT recommended.*, title
FROM recommended JOIN requesters USING (user_id) JOIN entries USING (movie_id)
"""


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 recommendations with neighbor contribution details."""
    return UserBasedRecommender(
        _materialize_current_ratings(spark, data_dir)
    ).explanations()


EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH {sql.current_ratings_cte()}, {sql.recommendation_ctes()}
SELECT user_id, rank, movie_id, score, count(*)::INTEGER AS n_neighbors,
    first(neighbor_id ORDER BY weight * rating DESC, neighbor_id) AS top_neighbor_id,
    first(weight ORDER BY weight * rating DESC, neighbor_id) / sum(weight) AS weight_share
FROM recommended JOIN evidence USING (user_id, movie_id) WHERE rank <= 10 GROUP BY ALL
"""


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries a refresh would keep, add and drop in each user's stored list."""
    new_lists_df = UserBasedRecommender(
        _materialize_current_ratings(spark, data_dir)
    ).id_lists()
    return list_changes(
        served_lists(Snapshot(spark, data_dir).stored_lists), new_lists_df
    )


RECOMMENDATION_CHANGES_SQL = f"""
WITH {sql.current_ratings_cte()}, {sql.recommendation_ctes()}, {sql.STORED_LISTS_CTE},
stale AS (SELECT DISTINCT user_id, entry, true AS is_old FROM listed WHERE entry IS NOT NULL),
fresh AS (SELECT user_id, movie_id::VARCHAR AS entry, true AS is_new FROM recommended)
SELECT user_id, (count(*) FILTER (is_old AND is_new))::INTEGER AS n_kept,
    (count(*) FILTER (is_old IS NULL))::INTEGER AS n_added,
    (count(*) FILTER (is_new IS NULL))::INTEGER AS n_dropped
FROM stale FULL JOIN fresh USING (user_id, entry) GROUP BY user_id
"""


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommendations table as the batch refresh writes it."""
    table_path = new_work_folder(spark, "recommendations")
    recommendations.refresh_recommendations(
        spark, Snapshot(spark, data_dir).path("ratings"), table_path
    )
    return recommendations.read_recommendations(spark, table_path)


REFRESH_RECOMMENDATIONS_SQL = f"""
WITH {sql.current_ratings_cte()}, {sql.recommendation_ctes()}
SELECT user_id, list(movie_id::VARCHAR ORDER BY rank) AS recommendation
FROM recommended GROUP BY ALL
"""


def serve_refreshed_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the recommendations table and return each request's response, with movie titles."""
    snapshot = Snapshot(spark, data_dir)
    table_path = new_work_folder(spark, "recommendations")
    return recommendations.serve_refreshed_recommendations(
        spark,
        snapshot.path("ratings"),
        table_path,
        snapshot.path("api_requests"),
        snapshot.path("movies"),
    )


SERVE_REFRESHED_RECOMMENDATIONS_SQL = f"""
WITH {sql.current_ratings_cte()}, {sql.recommendation_ctes()}, {sql.CATALOG_ENTRIES_CTE}, served AS (
    SELECT user_id, list(movie_id ORDER BY rank) AS ids, list(title ORDER BY rank) AS names,
        list(genres ORDER BY rank) AS kinds
    FROM recommended JOIN entries USING (movie_id) WHERE user_id <> '' GROUP BY ALL
)
SELECT request_id, coalesce(ids, []) AS movie_ids, coalesce(names, []) AS titles,
    coalesce(kinds, []) AS genres, len(movie_ids)::INTEGER AS total
FROM api_requests LEFT JOIN served USING (user_id) WHERE route = '/user/recommend'
"""


def item_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 500 unrated movies using item-based collaborative filtering."""
    return recommend.item_based_recommendations(
        _materialize_current_ratings(spark, data_dir)
    )


ITEM_BASED_RECOMMENDATIONS_SQL = f"""
WITH pointers AS (
    SELECT *, round(similarity * 1e9) AS weight FROM ({SIMILAR_MOVIES_SQL}) WHERE similarity > 0
), {sql.current_ratings_cte()}, scores AS (
    SELECT user_id, similar_movie_id AS movie_id, sum(weight * rating) / sum(weight) AS score,
        count(*)::INTEGER AS n_sources
    FROM latest JOIN pointers USING (movie_id) GROUP BY user_id, similar_movie_id
)
SELECT user_id, row_number() OVER (
        PARTITION BY user_id ORDER BY score DESC, movie_id DESC)::INTEGER AS rank,
    movie_id, score, n_sources
FROM scores ANTI JOIN latest USING (user_id, movie_id) QUALIFY rank <= 500
"""


def holdout_rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAE on held-out ratings, by neighborhood size and minimum overlap."""
    return evaluation.evaluate_rating_error(
        evaluation.hold_out_latest(Snapshot(spark, data_dir).ratings)
    )


HOLDOUT_RATING_ERROR_SQL = f"""
WITH {_HOLDOUT}, {sql.similarity_ctes("training")},
grid AS (FROM (VALUES (10), (50), (100)) sizes(k), (VALUES (1), (3)) minimums(min_shared)),
nearest AS (
    SELECT * FROM grid JOIN partners ON n_common >= min_shared
    QUALIFY row_number() OVER (
        PARTITION BY k, min_shared, user_id ORDER BY weight DESC, n_common DESC, neighbor_id) <= k
), errors AS (
    SELECT k, min_shared, sum(weight * t.rating) / sum(weight) - h.rating AS miss
    FROM held_out h JOIN nearest n USING (user_id)
    JOIN training t ON t.user_id = n.neighbor_id AND t.movie_id = h.movie_id
    WHERE weight > 0 GROUP BY k, min_shared, h.user_id, h.rating
)
SELECT k, min_shared, (SELECT count(*) FROM held_out) AS n_held_out, count(miss) AS n_predicted,
    sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM grid LEFT JOIN errors USING (k, min_shared) GROUP BY k, min_shared
"""


def holdout_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit count and NDCG at each rank cutoff, holding out each user's latest rating."""
    return evaluation.evaluate_ranking_quality(
        evaluation.hold_out_latest(Snapshot(spark, data_dir).ratings)
    )


HOLDOUT_RANKING_QUALITY_SQL = f"""
WITH {_HOLDOUT}, {sql.recommendation_ctes("training")},
hits AS (SELECT rank FROM recommended JOIN held_out USING (user_id, movie_id))
SELECT cutoff, (SELECT count(*) FROM held_out) AS n_held_out, count(rank) AS n_hits,
    coalesce(sum(1 / log2(rank + 1)), 0) / nullif((SELECT count(*) FROM held_out), 0) AS ndcg
FROM (VALUES (10), (100), (500)) cutoffs(cutoff) LEFT JOIN hits ON rank <= cutoff GROUP BY cutoff
"""
