"""Test queries against hand-computed results for edge cases and boundary conditions."""

import hashlib
import math
from datetime import UTC, date, datetime

import pytest

from reelkin.queries import analytics, recommender, serving, similarity
from tests.helpers import (
    START,
    EXAMPLE_RATINGS,
    collect_sorted,
    with_doc_ids,
    write_snapshot,
)

NAN, DAY = math.nan, 86_400
# Similarity weights (scaled by 1e9) between user 1 and users 2 and 3 in EXAMPLE_RATINGS.
W12, W13 = 997054486, 672672794


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables, assigning ascending row IDs."""

    def run_query(query, requests=(), **tables):
        request_rows = [
            (i, START, route, user, *[None] * 3)
            for i, (route, user) in enumerate(requests)
        ]
        tables_with_ids = {name: with_doc_ids(rows) for name, rows in tables.items()}
        return collect_sorted(
            query(
                spark,
                write_snapshot(
                    tmp_path, tables_with_ids | {"api_requests": request_rows}
                ),
            )
        )

    return run_query


def with_null_timestamps(ratings):
    return [(*row, None) for row in ratings]


def catalog(*movie_ids):
    return [(movie_id, f"Title {i}", None) for i, movie_id in enumerate(movie_ids)]


def approx_rows(rows):
    return [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in rows
    ]


def test_rating_versions_collapse_only_consecutive_duplicates(run):
    history = [
        (4.0, 30),
        (4.0, None),
        (4.0, 10),
        (5.0, 20),
        (2.0, 20),
        (NAN, 25),
        (4.0, 30),
    ]
    assert run(
        analytics.rating_versions, ratings=[("a", 1, *row) for row in history]
    ) == [
        ("a", 1, 1, 4.0, None, 20, False, 2),
        ("a", 1, 2, 2.0, 20, 20, False, 1),
        ("a", 1, 3, 5.0, 20, 30, False, 1),
        ("a", 1, 4, 4.0, 30, None, True, 2),
    ]


def test_burst_requires_ten_ratings_at_five_times_the_baseline_rate(run):
    def make_ratings(movie, day, count):
        return [
            (["a", "A", None][i % 3], movie, 1.0 + i % 2, day * DAY + i)
            for i in range(count)
        ]

    baseline_counts = {1: 56, 2: 57}
    ratings = [
        row
        for movie, count in baseline_counts.items()
        for i in range(count)
        for row in make_ratings(movie, 72 + i % 28, 1)
    ]
    ratings += (
        make_ratings(1, 71, 9)
        + make_ratings(1, 100, 10)
        + make_ratings(2, 100, 10)
        + make_ratings(3, 100, 9)
    )
    assert run(analytics.rating_bursts, ratings=ratings) == [
        (1, date(1970, 4, 11), 10, 56, 2, 1.5)
    ]


def test_damping_deduplicates_raters_and_includes_orphan_ratings_in_global_mean(run):
    ratings = (
        [("a", 1, 5.0)] * 20 + [(user, 2, 4.5) for user in "abcd"] + [("a", 9, 1.0)]
    )
    assert run(
        analytics.damped_top_movies,
        ratings=with_null_timestamps(ratings),
        movies=catalog(1, 2, 2),
    ) == approx_rows(
        [(1, 2, "Title 1", 4, (18 + 40) / 14), (2, 1, "Title 0", 1, (5 + 40) / 11)]
    )


def test_rating_history_splits_months_at_midnight_and_skips_empty_months(run):
    february_start, april_start = (
        int(datetime(2020, month, 1, tzinfo=UTC).timestamp()) for month in (2, 4)
    )
    events = [
        (1.0, february_start - 1),
        (2.0, february_start),
        (4.0, february_start),
        (5.0, april_start),
        (5.0, -1),
    ]
    ratings = [(None, 1, *event) for event in [*events, (5.0, None)]]
    assert run(analytics.movie_rating_history, ratings=ratings) == approx_rows(
        [
            (1, date(2020, 1, 1), 1, 1.0, 1, 1.0),
            (1, date(2020, 2, 1), 2, 3.0, 3, 7 / 3),
            (1, date(2020, 4, 1), 1, 5.0, 4, 3.0),
        ]
    )


def test_user_profiles_interpolate_median_and_exclude_self_from_peer_mean(run):
    ratings = [
        ("a", 1, 1.0, 7),
        ("a", 2, 2.0, None),
        ("a", 3, 5.0, 3),
        ("a", 4, 10.0, None),
    ]
    ratings += with_null_timestamps(
        [("b", 1, 3.0), ("c", 1, 4.0), ("c", 2, 0.5), ("d", 9, 2.0)]
    )
    assert run(analytics.user_rating_profiles, ratings=ratings) == approx_rows(
        [
            ("a", 4, 4.5, 3.5, (3.5 + 0.5) / 2, 7),
            ("b", 1, 3.0, 3.0, 2.5, None),
            ("c", 2, 2.25, 2.25, (2.0 + 2.0) / 2, None),
            ("d", 1, 2.0, 2.0, None, None),
        ]
    )


def test_orphan_ratings_row_counts_and_data_quality_metrics(run):
    ratings = [("a", 1, 4.0, 1), ("a", 1, 4.0, 1), ("a", 1, 3.0, 2), ("", 2, NAN, 5)]
    ratings += [
        (None, 2, 1.0, None),
        (None, 2, 1.0, None),
        ("b", None, None, 3),
        ("b", 3, 2.0, None),
    ]
    tables = {"ratings": ratings, "movies": catalog(1, 1, None)}
    assert run(analytics.orphan_ratings, **tables) == [(2, 3, 1, 5), (3, 1, 1, None)]
    assert run(serving.collection_totals, **tables) == [("movies", 3), ("ratings", 8)]
    assert dict(run(analytics.rating_log_quality, **tables)) == {
        "all": 8,
        "no_user": 2,
        "no_movie": 1,
        "no_rating": 2,
        "no_time": 3,
        "not_in_catalog": 4,
        "repeated": 2,
        "superseded": 2,
    }


def test_serving_and_catalog_exposure_use_only_first_stored_list_per_user(run):
    stored_lists = [
        ("a", ["17.0", None, "17", "17"]),
        ("a", ["5"]),
        ("b", None),
        ("b", ["5"]),
    ]
    stored_lists += [(None, ["17"]), ("", ["x", "17"])]
    ratings = with_null_timestamps(
        [("a", 5, 1.0), ("a", 5, 2.0), ("b", 5, NAN), (None, 5, 1.0)]
    )
    assert run(
        serving.catalog_exposure,
        stored_lists=stored_lists,
        ratings=ratings,
        movies=catalog(5, 17, 17),
    ) == [(5, 0, None, 1), (17, 2, 2, 0)]
    requests = [
        *(("/user/recommend", user) for user in ("a", "b", "", "A", None)),
        ("/movie", "a"),
    ]
    assert run(
        serving.recommendations_by_user, requests, stored_lists=stored_lists
    ) == [
        (0, "a", ["17.0", None, "17", "17"], 4),
        *(
            (request_id, user, [], 0)
            for request_id, user in enumerate(["b", "", "A", None], 1)
        ),
    ]


def test_cold_start_returns_top_movies_excluding_seen_without_backfill(run):
    ratings = with_null_timestamps(
        [*((None, movie, 200.0 - movie) for movie in range(101)), ("new", 1, None)]
    )
    requests = [("/user/recommend", user) for user in ("new", "new", "warm", "")]
    stored_lists = [("new", []), ("new", ["3"]), ("warm", ["3"])]
    actual = run(
        serving.cold_start_recommendations,
        requests,
        ratings=ratings,
        stored_lists=stored_lists,
    )
    unseen_movies = [0, *range(2, 100)]
    assert actual == [
        ("new", rank, movie, 200.0 - movie)
        for rank, movie in enumerate(unseen_movies, 1)
    ]


def test_recommendation_changes_explanations_and_neighbor_ratings(run):
    ratings = with_null_timestamps(EXAMPLE_RATINGS)
    stored_lists = [
        ("1", ["30", "30", "40.0", None]),
        ("2", []),
        ("5", ["10"]),
        ("6", [None]),
    ]
    assert run(
        recommender.recommendation_changes, ratings=ratings, stored_lists=stored_lists
    ) == [
        ("1", 1, 1, 1),
        ("2", 0, 2, 0),
        ("3", 0, 1, 0),
        ("4", 0, 2, 0),
        ("5", 0, 0, 1),
    ]
    assert run(recommender.explain_recommendations, ratings=ratings)[:2] == approx_rows(
        [
            ("1", 1, 40, 4.0, 1, "3", 1.0),
            ("1", 2, 30, (5 * W12 + 2 * W13) / (W12 + W13), 2, "2", W12 / (W12 + W13)),
        ]
    )
    # The first two raters are 1 and 2 for movies 10 and 20, 2 and 3 for 30, and 1 and 4 for 50.
    assert run(similarity.neighbor_ratings, ratings=ratings) == approx_rows(
        (user, neighbor, weight, movie, rating)
        for user, neighbor, weight in [
            ("1", "2", W12 / 1e9),
            ("1", "4", 1.0),
            ("2", "3", 1.0),
        ]
        for rater, movie, rating in EXAMPLE_RATINGS
        if rater == neighbor
    )


def test_movie_similarity_requires_three_common_raters(run):
    ratings_by_movie = {1: (1, 2, 2), 2: (2, 1, 2), 3: (0, 3, 4), 4: (5, 5)}
    ratings = [
        (user, movie, float(rating))
        for movie in ratings_by_movie
        for user, rating in zip("abc", ratings_by_movie[movie])
    ]
    ratings = with_null_timestamps(
        [*ratings, ("d", 1, 5.0), ("d", 3, 0.0), ("d", 3, NAN), ("e", 2, 3.0)]
    )
    cosine_1_2 = 8 / 9
    cosine_1_3 = 14 / (math.sqrt(34) * 5)
    cosine_2_3 = 11 / 15
    assert run(similarity.similar_movies, ratings=ratings) == approx_rows(
        [
            (1, 1, 2, cosine_1_2, 3),
            (1, 2, 3, cosine_1_3, 4),
            (2, 1, 1, cosine_1_2, 3),
            (2, 2, 3, cosine_2_3, 3),
            (3, 1, 2, cosine_2_3, 3),
            (3, 2, 1, cosine_1_3, 4),
        ]
    )
    assert run(recommender.item_based_recommendations, ratings=ratings) == approx_rows(
        [
            ("d", 1, 2, 5 * cosine_1_2 / (cosine_1_2 + cosine_2_3), 2),
            ("e", 1, 3, 3.0, 1),
            ("e", 2, 1, 3.0, 1),
        ]
    )


def test_holdout_rating_error_and_ranking_quality(run):
    # User a's rating of movie 9 is held out, and their only neighbor rates ten other movies higher.
    # Also held out are b's movie 30 and z's movie 54, which no other user has rated.
    ratings = [*(("a", movie, 4.0, 1) for movie in (1, 2, 3, 99)), ("a", 9, 5.0, 2)]
    ratings += with_null_timestamps(
        [("b", 1, 1.0), ("b", 9, 2.0), *(("b", movie, 3.0) for movie in range(20, 31))]
    )
    ratings += with_null_timestamps(("z", movie, 1.0) for movie in range(50, 55))
    assert run(recommender.holdout_rating_error, ratings=ratings) == [
        row
        for k in (10, 50, 100)
        for row in [(k, 1, 3, 1, 3.0, 3.0), (k, 3, 3, 0, None, None)]
    ]
    expected_ndcg = 1 / math.log2(11 + 1) / 3
    assert run(recommender.holdout_ranking_quality, ratings=ratings) == approx_rows(
        [(10, 3, 0, 0.0), (100, 3, 1, expected_ndcg), (500, 3, 1, expected_ndcg)]
    )


def test_rater_chunking_and_pair_sampling_at_500_rater_limit(run):
    users = [f"{i:03d}" for i in range(501)]
    ratings = [(user, 1, 3.0) for user in users[:500]] + [
        (user, 2, 4.0) for user in users
    ]
    ratings = with_null_timestamps(
        [*ratings, ("2", 3, 1.0), ("10", 3, 2.0), ("2", -4, 1.0), ("2", -4, 5.0)]
    )
    assert run(analytics.movie_raters, ratings=ratings) == [
        (-4, 1, ["2"], [5.0]),
        (1, 1, users[:500], [3.0] * 500),
        (2, 1, users[:500], [4.0] * 500),
        (2, 2, ["500"], [4.0]),
        (3, 1, ["10", "2"], [2.0, 1.0]),
    ]
    assert ("2", 2, [-4, 3], [5.0, 1.0]) in run(analytics.user_history, ratings=ratings)
    assert run(similarity.multi_rater_movies, ratings=ratings) == [
        (1, 500, 124_750),
        (2, 501, 124_750),
        (3, 2, 1),
    ]
    pairs = run(similarity.co_rating_pairs, ratings=ratings)
    assert len(pairs) == 2 * 124_750 + 1 and pairs[-1] == (3, "10", "2", 2.0, 1.0)
    excluded_user = max(
        users, key=lambda user: hashlib.md5(f"42:2:{user}".encode()).hexdigest()
    )
    assert {user for row in pairs if row[0] == 2 for user in row[1:3]} == {*users} - {
        excluded_user
    }
