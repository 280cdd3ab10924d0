"""Test that sketches and approximate searches stay within their error bounds of exact results."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from reelkin import schemas
from reelkin.operators.sketches import heavy_hitter_movies
from reelkin.operators.twins import find_near_duplicate_accounts
from reelkin.plans import audiences
from reelkin.queries import estimates
from reelkin.settings import MAX_GROUP_ROWS, session_settings
from tests.comparison import run_sql
from tests.helpers import (
    expected_current_ratings,
    make_df,
    collect_sorted,
    with_doc_ids,
    write_parquet_file,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact_rows(sql, data_dir):
    return sorted(tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())


def assert_close_counts(actual, expected):
    """Assert that the first two columns match exactly and the rest are within 5% or 1."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2:] for row in actual] == [
        pytest.approx(row[2:], rel=0.05, abs=1) for row in expected
    ]


def test_distinct_raters(spark, data_dir):
    exact_sql = """SELECT movie_id, count(*) AS n, count(DISTINCT user_id) FROM ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY ALL"""
    actual = estimates.approx_distinct_raters(spark, data_dir)
    assert_close_counts(collect_sorted(actual), exact_rows(exact_sql, data_dir))


def test_sketches_merge_across_overlapping_loads_and_reloads_are_idempotent(
    spark, tmp_path
):
    for load_id, users in {
        "first": range(30_000),
        "second": range(20_000, 50_000),
    }.items():
        write_parquet_file(
            tmp_path / load_id,
            with_doc_ids((str(user), 17, None, None) for user in users),
            schemas.RATINGS,
        )
    for load_id in ("first", "second", "second"):
        audiences.summarize_raters(
            spark, tmp_path / load_id, tmp_path / "summaries", load_id
        )
    actual = audiences.read_audiences(spark, tmp_path / "summaries")
    assert_close_counts(collect_sorted(actual), [(17, 60_000, 50_000)])


def test_active_users(spark, data_dir):
    exact_sql = """WITH visits AS (
            SELECT user_id, DATE '1970-01-01' + (rated_at // 86400)::INTEGER AS day FROM ratings
            WHERE user_id IS NOT NULL AND rated_at BETWEEN 0 AND 253402300799)
        SELECT today, count(*) FILTER (day = today) AS n,
            count(DISTINCT user_id) FILTER (day = today) AS daily,
            count(DISTINCT user_id) FILTER (day > today - 7) AS weekly, count(DISTINCT user_id)
        FROM (SELECT DISTINCT day AS today FROM visits)
        JOIN visits ON day BETWEEN today - 29 AND today GROUP BY ALL"""
    actual = estimates.approx_active_users(spark, data_dir)
    assert_close_counts(collect_sorted(actual), exact_rows(exact_sql, data_dir))


def test_activity_quantiles(spark, data_dir):
    current_ratings = expected_current_ratings(data_dir)
    metrics = {
        "movies_per_user": current_ratings["user_id"].value_counts(),
        "raters_per_movie": current_ratings["movie_id"].value_counts(),
        "rating": current_ratings["rating"],
    }
    actual = collect_sorted(estimates.approx_activity_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == list(
        itertools.product(metrics, (10, 25, 50, 75, 90, 99))
    )
    for metric, percentile, n_values, estimate in actual:
        values = np.sort(metrics[metric])
        ranks = np.flatnonzero(values == estimate) + 1
        assert n_values == len(values)
        assert np.abs(ranks - n_values * percentile / 100).min() <= 0.001 * n_values + 1


def test_heavy_hitter_movies(spark, data_dir):
    exact_sql = (
        "SELECT movie_id, count(*) FROM ratings WHERE movie_id IS NOT NULL GROUP BY ALL"
    )
    counts = dict(exact_rows(exact_sql, data_dir))
    total = sum(counts.values())
    actual = collect_sorted(estimates.approx_heavy_movies(spark, data_dir))
    heavy_hitters = {movie for movie in counts if counts[movie] >= 0.002 * total}
    assert heavy_hitters <= {row[0] for row in actual}
    for movie, estimate, n_total in actual:
        assert n_total == total and counts[movie] >= 0.001 * total
        assert abs(estimate - counts[movie]) <= 0.001 * total


def test_heavy_hitters_with_more_movies_than_counters(spark):
    movie_id_expr = (
        "CASE WHEN id < 2000 THEN -1 WHEN id < 2999 THEN -2 ELSE id END AS movie_id"
    )
    actual = heavy_hitter_movies(spark.range(1_000_000).selectExpr(movie_id_expr))
    assert collect_sorted(actual) == [(-1, pytest.approx(2000, abs=1000), 1_000_000)]


def test_finds_near_duplicate_accounts_when_users_share_popular_movies(
    spark, any_limits
):
    rng = random.Random(8)
    movie_sets = defaultdict(set)
    for group_id in range(60):
        base_movies = [
            17,
            18,
            *rng.sample(range(100, 400), rng.choice([2, 3, 5, 8, 40])),
        ]
        for variant in range(rng.choice([1, 2, 3])):
            n_dropped = rng.randrange(len(base_movies) // 4 + 1)
            movie_sets[f"{group_id}-{variant}"] = {
                *base_movies[n_dropped:],
                *rng.sample(range(400, 500), rng.randrange(3)),
            }
    movie_sets |= dict.fromkeys(["", "\U0001f3ac", "￮", *"abcdefgh"], {1, 2, 3, 4, 5})
    movie_sets |= dict.fromkeys("xyz", {1, 2, 3, 4, 5, 6, 7})
    expected = {
        (
            a,
            b,
            len(movie_sets[a] & movie_sets[b]),
            len(movie_sets[a] & movie_sets[b]) / len(movie_sets[a] | movie_sets[b]),
        )
        for a, b in itertools.combinations(
            sorted(user for user in movie_sets if len(movie_sets[user]) >= 5), 2
        )
    }
    expected = {pair for pair in expected if pair[3] >= 0.7}
    interactions = [(user, movie) for user in movie_sets for movie in movie_sets[user]]
    actual = collect_sorted(
        find_near_duplicate_accounts(
            make_df(spark, interactions, "user_id string, movie_id bigint")
        )
    )
    assert len(actual) == len(set(actual)) >= 0.97 * len(expected)
    assert {pair for pair in expected if pair[3] == 1} < set(actual) <= expected


def test_skewed_bucket_avoids_all_pairs_comparison(spark):
    """These users differ by one movie each; comparing all of them would take billions of pairs."""
    movie_id_expr = "explode(array(1, 2, 3, 4, 10 + greatest(id, 1))) AS movie_id"
    interactions = spark.range(60_000).selectExpr(
        "string(id) AS user_id", movie_id_expr
    )
    assert collect_sorted(find_near_duplicate_accounts(interactions)) == [
        ("0", "1", 5, 1.0)
    ]


def test_approximate_neighbor_similarity_is_close_to_exact(spark, data_dir):
    rating_matrix = expected_current_ratings(data_dir).pivot(
        index="user_id", columns="movie_id", values="rating"
    )
    vectors = rating_matrix.fillna(0).to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, 0)
    actual = (
        estimates.approx_nearest_neighbors(spark, data_dir)
        .toPandas()
        .sort_values("rank")
    )
    pair_indices = tuple(
        rating_matrix.index.get_indexer(actual[column])
        for column in ("user_id", "neighbor_id")
    )
    np.testing.assert_allclose(actual["similarity"], similarities[pair_indices])
    assert (
        actual["similarity"].min() > 0
        and not actual.duplicated(["user_id", "neighbor_id"]).any()
    )
    by_user = actual.groupby("user_id")["similarity"]
    assert by_user.is_monotonic_decreasing.all() and by_user.size().max() <= 10
    pd.testing.assert_series_equal(
        by_user.cumcount() + 1, actual["rank"], check_dtype=False, check_names=False
    )
    assert (
        actual["similarity"].sum()
        >= 0.95 * np.sort(similarities.clip(0))[:, -10:].sum()
    )
