"""CTEs and expressions shared by the DuckDB reference queries."""

VOTES_CTE = (
    "votes AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND isfinite(rating))"
)

LINKS_CTE = """links AS (
    SELECT DISTINCT user_id, movie_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)"""

CATALOG_ENTRIES_CTE = """entries AS (
    SELECT * FROM movies WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY doc_id) = 1
)"""

STORED_LISTS_CTE = """lists AS (
    SELECT user_id, coalesce(recommendation, []) AS recommendation
    FROM stored_lists WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY doc_id) = 1
), listed AS (
    SELECT user_id, unnest(recommendation) AS entry,
        generate_subscripts(recommendation, 1)::INTEGER AS position
    FROM lists
)"""

REQUESTERS_CTE = """requesters AS (
    SELECT DISTINCT user_id FROM api_requests WHERE route = '/user/recommend' AND user_id <> ''
)"""

COSINE_WEIGHT_SQL = (
    "floor(1e9 * coalesce(sum(x * y) / nullif(sqrt(sum(x * x)) * sqrt(sum(y * y)), 0), 0) + 0.5)"
    "::BIGINT"
)


def current_ratings_cte(log_table: str = "ratings", cte_name: str = "latest") -> str:
    """Build a CTE that selects the latest valid rating for each user and movie."""
    return f"""{cte_name} AS (
    SELECT user_id, movie_id, rating, rated_at FROM {log_table}
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
)"""


def similarity_ctes(ratings_table: str = "latest") -> str:
    """Build CTEs for ``sampled`` ratings, ``shared`` co-ratings and ``partners`` similarities.

    Each user pair appears in both directions.
    """
    return f"""sampled AS (
    SELECT * FROM {ratings_table}
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY md5('42:' || movie_id || ':' || user_id)) <= 500
), shared AS (
    SELECT movie_id, a.user_id, b.user_id AS neighbor_id, a.rating AS x, b.rating AS y
    FROM sampled a JOIN sampled b USING (movie_id) WHERE a.user_id <> b.user_id
), partners AS (
    SELECT user_id, neighbor_id, {COSINE_WEIGHT_SQL} AS weight, count(*) AS n_common
    FROM shared GROUP BY ALL
)"""


def neighbor_ctes(ratings_table: str = "latest", min_common: int = 1) -> str:
    """Build the similarity CTEs plus ``neighbors``, each user's top 100 neighbors with ranks."""
    return f"""{similarity_ctes(ratings_table)}, neighbors AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY weight DESC, n_common DESC, neighbor_id)::INTEGER AS rank
    FROM partners WHERE n_common >= {min_common} QUALIFY rank <= 100
)"""


def recommendation_ctes(ratings_table: str = "latest", min_common: int = 1) -> str:
    """Build the neighbor CTEs plus the CTEs that score and rank unrated movies.

    ``evidence`` holds the neighbors' ratings, ``scores`` the predicted ratings, and
    ``recommended`` the top 500 movies per user.
    """
    return f"""{neighbor_ctes(ratings_table, min_common)}, evidence AS (
    SELECT n.user_id, r.movie_id, n.neighbor_id, n.weight, r.rating
    FROM neighbors n JOIN {ratings_table} r ON r.user_id = n.neighbor_id WHERE n.weight > 0
), scores AS (
    SELECT user_id, movie_id, sum(weight * rating) / sum(weight) AS score,
        count(*)::INTEGER AS n_neighbors
    FROM evidence ANTI JOIN {ratings_table} USING (user_id, movie_id) GROUP BY ALL
), recommended AS (
    SELECT user_id, row_number() OVER (
        PARTITION BY user_id ORDER BY score DESC, movie_id DESC)::INTEGER AS rank, movie_id, score
    FROM scores QUALIFY rank <= 500
)"""


def whole_number_sql(expr: str) -> str:
    """Build SQL that parses a string as a BIGINT, or null. Exponent notation is not accepted."""
    return rf"try_cast(regexp_extract({expr}, '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT)"


def finite_number_sql(expr: str) -> str:
    """Build SQL that parses a string as a finite DOUBLE, or null."""
    return (
        rf"CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
        f" AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"
    )


def json_object_sql(expr: str) -> str:
    """Build SQL that parses a string as a JSON object, or null."""
    json_expr = f"try_cast({expr} AS JSON)"
    return f"CASE WHEN json_type({json_expr}) = 'OBJECT' THEN {json_expr} END"


RATING_FIELDS_SQL = f"""
        CASE WHEN json_type(doc, '$.userId') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN doc ->> 'userId' END AS user_id,
        {whole_number_sql("(doc ->> 'movieId')")} AS movie_id,
        {finite_number_sql("(doc ->> 'rating')")} AS rating"""


def _validation_ctes(source_table: str, payload_expr: str, timestamp_col: str) -> str:
    return f"""decoded AS (
    SELECT *, {RATING_FIELDS_SQL},
        round_even(epoch_us({timestamp_col}) / 1e6, 0)::BIGINT AS rated_at
    FROM (SELECT *, {json_object_sql(payload_expr)} AS doc FROM {source_table})
), checked AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN NOT list_has_all(['movieId', 'rating', 'userId'], json_keys(doc)) THEN 'unknown_key'
        WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL THEN 'invalid_field'
        ELSE 'ok' END AS verdict
    FROM decoded
), accepted AS (SELECT * FROM checked WHERE verdict = 'ok')"""


MESSAGES_CTE = """messages AS (
    SELECT partition_id, message_offset, make_timestamp(epoch_us(sent_at)) AS sent_at, payload
    FROM rating_messages
)"""

# Both define ``checked`` (all rows with their validation result) and ``accepted`` (valid rows).
VALIDATED_POSTS_CTES = _validation_ctes("rating_posts", "body", "received_at")
VALIDATED_MESSAGES_CTES = f"{MESSAGES_CTE}, " + _validation_ctes(
    "(SELECT DISTINCT * FROM messages)", "try(decode(payload))", "sent_at"
)

EXTENDED_LOG_SQL = """(
        SELECT user_id, movie_id, rating, rated_at FROM ratings
        UNION ALL SELECT user_id, movie_id, rating, rated_at FROM accepted)"""
