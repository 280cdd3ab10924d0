"""Test that each query with reference SQL returns the same rows as that SQL does in DuckDB."""

import pytest

from reelkin.queries.registry import all_queries, get_reference_sql
from tests.comparison import assert_same_rows, run_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# These queries use a different code path for hot keys.
SKEW_AWARE_QUERIES = [
    "rated_movie_pages",
    "unrated_movie_pages",
    "ratings_by_user",
    "movie_raters",
    "rating_versions",
    "user_rating_profiles",
    "neighbor_ratings",
    "recommend_movies",
    "item_based_recommendations",
]


def assert_query_matches_sql(spark, name, data_dir):
    expected = run_sql(get_reference_sql(QUERIES[name]), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, odd_dir, name):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_matches_sql_with_hot_keys_split(spark, odd_dir, tight_limits, name):
    assert_query_matches_sql(spark, name, odd_dir)
