"""Queries for each stage of nearest-neighbor search: sampling, pair generation and similarity."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.functions.measures import PEARSON
from reelkin.operators import neighbors, pairs
from reelkin.operators.log import get_rated_pairs
from reelkin.operators.neighbors import NeighborhoodConfig, with_similarity
from reelkin.plans import recommendations, upserts
from reelkin.queries import sql_parts as sql
from reelkin.queries.analytics import current_rating_triples
from reelkin.sources.snapshot import Snapshot
from reelkin.sources.workspace import materialize, new_work_folder


def _first_pairs_sql(ratings_table: str) -> str:
    return f"""first_pairs AS (
    SELECT movie_id, user_id AS user_a, lead(user_id) OVER raters AS user_b,
        rating AS rating_a, lead(rating) OVER raters AS rating_b
    FROM {ratings_table} WINDOW raters AS (PARTITION BY movie_id ORDER BY user_id)
    QUALIFY row_number() OVER raters = 1 AND user_b IS NOT NULL
)"""


def multi_rater_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with at least two raters and the number of user pairs each generates."""
    return pairs.multi_rater_movies(get_rated_pairs(Snapshot(spark, data_dir).ratings))


MULTI_RATER_MOVIES_SQL = f"""
WITH {sql.LINKS_CTE}
SELECT movie_id, count(*) AS n_raters,
    least(count(*), 500) * (least(count(*), 500) - 1) // 2 AS n_pairs
FROM links GROUP BY movie_id HAVING count(*) > 1
"""


def sample_movie_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of up to 500 raters per movie."""
    return pairs.sample_with_rater_stats(current_rating_triples(spark, data_dir))


SAMPLE_MOVIE_RATERS_SQL = f"""
WITH {sql.current_ratings_cte()}, {sql.similarity_ctes()}
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY user_id)::INTEGER AS slot,
    n_raters, user_id, rating
FROM sampled JOIN (SELECT movie_id, count(*) AS n_raters FROM latest GROUP BY ALL) USING (movie_id)
"""


def co_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user pairs in each movie's sample, with both users' ratings."""
    return pairs.co_rating_pairs(
        pairs.sample_raters(current_rating_triples(spark, data_dir))
    )


CO_RATING_PAIRS_SQL = f"""
WITH {sql.current_ratings_cte()}, {sql.similarity_ctes()}
SELECT movie_id, user_id AS user_a, neighbor_id AS user_b, x AS rating_a, y AS rating_b
FROM shared WHERE user_id < neighbor_id
"""


def first_co_rating_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two raters of each movie, ordered by user ID."""
    return pairs.first_co_rating_pair(current_rating_triples(spark, data_dir))


FIRST_CO_RATING_PAIR_SQL = (
    f"WITH {sql.current_ratings_cte()}, {_first_pairs_sql('latest')} FROM first_pairs"
)


def similarity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full similarity graph as directed edges, keyed by source user."""
    return with_similarity(
        neighbors.build_similarity_edges(current_rating_triples(spark, data_dir))
    )


SIMILARITY_EDGES_SQL = f"""
WITH {sql.current_ratings_cte()}, {sql.similarity_ctes()}
SELECT user_id, neighbor_id, weight / 1e9 AS similarity, n_common FROM partners
"""


def user_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of each user pair over their co-rated movies."""
    return with_similarity(
        neighbors.find_similar_user_pairs(current_rating_triples(spark, data_dir))
    )


USER_COSINE_SIMILARITY_SQL = f"""
WITH {sql.current_ratings_cte()}, {sql.similarity_ctes()}
SELECT user_id AS user_a, neighbor_id AS user_b, weight / 1e9 AS similarity, n_common
FROM partners WHERE user_id < neighbor_id
"""


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 100 nearest neighbors by cosine similarity."""
    return with_similarity(
        neighbors.find_nearest_neighbors(current_rating_triples(spark, data_dir))
    )


NEAREST_NEIGHBORS_SQL = f"""
WITH {sql.current_ratings_cte()}, {sql.neighbor_ctes()}
SELECT user_id, rank, neighbor_id, weight / 1e9 AS similarity, n_common FROM neighbors
"""


def user_pearson_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 100 neighbors by Pearson correlation over 3+ co-rated movies."""
    config = NeighborhoodConfig(min_common=3, measure=PEARSON)
    neighbors_df = neighbors.find_nearest_neighbors(
        current_rating_triples(spark, data_dir), config
    )
    return with_similarity(neighbors_df, "correlation")


USER_PEARSON_NEIGHBORS_SQL = f"""
WITH {sql.current_ratings_cte()}, {sql.similarity_ctes()}, correlated AS (
    SELECT user_id, neighbor_id, count(*) AS n_common,
        CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN 0
            ELSE floor(1e9 * corr(x, y) + 0.5) / 1e9 END AS correlation
    FROM shared GROUP BY user_id, neighbor_id HAVING count(*) >= 3
)
SELECT user_id, row_number() OVER (
        PARTITION BY user_id ORDER BY correlation DESC, n_common DESC, neighbor_id
    )::INTEGER AS rank, neighbor_id, correlation, n_common
FROM correlated QUALIFY rank <= 100
"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top 100 similar movies by cosine similarity over 3+ common raters."""
    ratings_df = materialize(current_rating_triples(spark, data_dir))
    return with_similarity(neighbors.find_similar_movies(ratings_df))


SIMILAR_MOVIES_SQL = f"""
WITH {sql.current_ratings_cte()}, shared AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, a.rating AS x, b.rating AS y
    FROM latest a JOIN latest b USING (user_id) WHERE a.movie_id <> b.movie_id
), partners AS (
    SELECT movie_id, similar_movie_id, {sql.COSINE_WEIGHT_SQL} AS weight, count(*) AS n_common
    FROM shared GROUP BY movie_id, similar_movie_id HAVING count(*) >= 3
)
SELECT movie_id, row_number() OVER (
        PARTITION BY movie_id ORDER BY weight DESC, n_common DESC, similar_movie_id
    )::INTEGER AS rank, similar_movie_id, weight / 1e9 AS similarity, n_common
FROM partners QUALIFY rank <= 100
"""


_FIRST_PAIR_NEIGHBORS = f"""{sql.current_ratings_cte()}, {sql.similarity_ctes()}, {_first_pairs_sql("sampled")},
weighted AS (
    SELECT user_a AS user_id, user_b AS neighbor_id, {sql.COSINE_WEIGHT_SQL} AS weight, count(*) AS n
    FROM (SELECT *, rating_a AS x, rating_b AS y FROM first_pairs) GROUP BY ALL
), nearest AS (
    SELECT * FROM weighted QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY weight DESC, n DESC, neighbor_id) <= 100
)"""


def neighbor_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's first-pair neighbors to those neighbors' full, unsampled ratings."""
    ratings_df = materialize(current_rating_triples(spark, data_dir))
    neighbors_df = materialize(
        neighbors.find_first_pair_neighbors(ratings_df).drop("rank", "n_common")
    )
    return with_similarity(neighbors.join_neighbor_ratings(neighbors_df, ratings_df))


NEIGHBOR_RATINGS_SQL = f"""
WITH {_FIRST_PAIR_NEIGHBORS}
SELECT nearest.user_id, neighbor_id, weight / 1e9 AS similarity, movie_id, rating
FROM nearest JOIN latest ON latest.user_id = neighbor_id
"""


def rank_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's first-pair neighbors by mean rating, and also write one list per user."""
    log_path = Snapshot(spark, data_dir).path("ratings")
    return recommendations.rank_neighbors(
        spark, log_path, new_work_folder(spark, "neighbor-lists")
    )


RANK_NEIGHBORS_SQL = f"""
WITH {_FIRST_PAIR_NEIGHBORS},
means AS (SELECT user_id AS neighbor_id, avg(rating) AS score FROM latest GROUP BY ALL)
SELECT user_id, row_number() OVER (
        PARTITION BY user_id ORDER BY score DESC, neighbor_id DESC)::INTEGER AS rank,
    neighbor_id, score
FROM nearest JOIN means USING (neighbor_id) WHERE weight <> 0
"""


def update_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the posted ratings to a stored neighbor table and return the changed rows."""
    snapshot = Snapshot(spark, data_dir)
    work_dir = new_work_folder(spark, "neighbors")
    log_path = snapshot.path("ratings")
    posts_path = snapshot.path("rating_posts")
    table_path = f"{work_dir}/table"
    upserts.store_neighbors(spark, log_path, table_path)
    return upserts.update_neighbors(
        spark, log_path, posts_path, table_path, f"{work_dir}/rejects"
    )


UPDATE_NEIGHBORS_SQL = f"""
WITH old_neighbors AS (WITH {sql.current_ratings_cte()}, {sql.neighbor_ctes()} FROM neighbors),
new_neighbors AS (
    WITH {sql.VALIDATED_POSTS_CTES}, {sql.current_ratings_cte(sql.EXTENDED_LOG_SQL)}, {sql.neighbor_ctes()} FROM neighbors)
SELECT user_id, neighbor_id, o.weight AS old_weight, n.weight AS new_weight
FROM old_neighbors o FULL JOIN new_neighbors n USING (user_id, neighbor_id)
WHERE o.weight IS DISTINCT FROM n.weight
"""
