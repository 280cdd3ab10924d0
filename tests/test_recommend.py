"""Test the recommenders against a hand-computed example and check properties on random ratings."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql.functions import concat_ws, lit, md5

from reelkin.operators import evaluation, neighbors, pairs
from reelkin.operators.neighbors import NeighborhoodConfig
from reelkin.operators.ordering import top_n_per_group
from reelkin.operators.recommend import UserBasedRecommender
from reelkin.plans.recommendations import (
    read_recommendations,
    overwrite_recommendations,
)
from reelkin.settings import MAX_GROUP_ROWS, session_settings
from tests.helpers import (
    TRIPLES_SCHEMA,
    EXAMPLE_RATINGS,
    EXAMPLE_RECOMMENDATIONS,
    bytes_shuffled,
    executed_plan,
    make_df,
    random_triples,
    collect_sorted,
)


@pytest.fixture
def worked(spark):
    return make_df(spark, EXAMPLE_RATINGS, TRIPLES_SCHEMA)


def test_cosine_similarity_uses_only_co_rated_movies(worked):
    assert collect_sorted(neighbors.find_similar_user_pairs(worked)) == [
        ("1", "2", 997054486, 2),
        ("1", "3", 672672794, 2),
        ("1", "4", 1000000000, 1),
        ("2", "3", 653197265, 3),
    ]


def test_recommends_unrated_movies_ranked_by_weighted_mean(worked):
    recommender = UserBasedRecommender(worked)
    assert collect_sorted(recommender.recommendations()) == [
        ("1", 1, 40, 4.0),
        ("1", 2, 30, (997054486 * 5 + 672672794 * 2) / (997054486 + 672672794)),
        ("2", 1, 50, 5.0),
        ("2", 2, 40, 4.0),
        ("3", 1, 50, 5.0),
        ("4", 1, 10, 5.0),
        ("4", 2, 20, 3.0),
    ]
    assert dict(recommender.lists().collect()) == EXAMPLE_RECOMMENDATIONS


def test_first_pair_neighbors_rank_by_mean_rating_not_similarity(worked):
    ranking = neighbors.rank_by_mean_rating(
        neighbors.find_first_pair_neighbors(worked), worked
    )
    assert collect_sorted(ranking) == [
        ("1", 1, "2", 11 / 3),
        ("1", 2, "4", 1.0),
        ("2", 1, "3", 3.0),
    ]


def test_zero_weight_neighbor_yields_no_recommendations(spark):
    ratings = make_df(
        spark, [("a", 1, 0.0), ("b", 1, 4.0), ("b", 2, 5.0)], TRIPLES_SCHEMA
    )
    assert collect_sorted(neighbors.find_nearest_neighbors(ratings), "weight") == [
        (0,),
        (0,),
    ]
    assert UserBasedRecommender(ratings).recommendations().isEmpty()


def test_user_subset_matches_full_run_regardless_of_partitioning(spark):
    ratings = make_df(
        spark, random_triples(3, users=40, movies=30, count=200), TRIPLES_SCHEMA
    )
    config = NeighborhoodConfig(size=5, max_raters=8)
    users = make_df(spark, [("3",), ("é",), ("unknown",)], "user_id string")
    subset_df = UserBasedRecommender(
        ratings.repartition(5), config, users
    ).recommendations(4)
    full_df = UserBasedRecommender(ratings, config).recommendations(4)
    assert (
        collect_sorted(subset_df)
        == collect_sorted(full_df.join(users, "user_id"))
        != []
    )


def test_samples_are_full_size_uniform_deterministic_and_independent_across_movies(
    spark,
):
    triples = [(f"{user:04d}", movie, 3.0) for movie in (1, 2) for user in range(2000)]
    ratings = make_df(spark, [*triples, ("0001", 3, 3.0)], TRIPLES_SCHEMA)
    sample = collect_sorted(pairs.sample_raters(ratings))
    assert sample == collect_sorted(pairs.sample_raters(ratings.repartition(7)))
    assert Counter(movie for _, movie, _ in sample) == {1: 500, 2: 500, 3: 1}
    assert 450 < sum(user < "1000" for user, _, _ in sample) < 550
    assert 830 < len({user for user, _, _ in sample}) < 920


def test_explanations_avoid_joining_recommendations_to_neighbors(worked):
    assert "Join" not in executed_plan(UserBasedRecommender(worked).explanations())


@pytest.mark.parametrize(
    "limit", [250_000, 400, 16], ids=["in blocks", "probing", "by join"]
)
def test_explanations_match_neighbor_ratings(spark, limit):
    ratings = make_df(
        spark, random_triples(4, users=30, movies=40, count=200), TRIPLES_SCHEMA
    )
    recommender = UserBasedRecommender(ratings)
    contributions_by_rec = {}
    for row in recommender.neighbor_ratings(recommender.recommendations(3)).collect():
        contribution = (-row.weight * row.neighbor_rating, row.neighbor_id, row.weight)
        contributions_by_rec.setdefault(
            (row.user_id, row.rank, row.movie_id, row.score), []
        ).append(contribution)
    expected = sorted(
        (
            *rec,
            len(contributions),
            min(contributions)[1],
            min(contributions)[2] / sum(c[2] for c in contributions),
        )
        for rec, contributions in contributions_by_rec.items()
    )
    with session_settings(spark, {MAX_GROUP_ROWS: str(limit)}):
        assert collect_sorted(recommender.explanations(3)) == expected != []


@pytest.fixture
def club(spark):
    """Yield a holdout split of 101 users who each rate movie 0 and five unshared movies, with auto-broadcast off."""
    unshared_ratings = [(str(movie % 101), movie, 4.0) for movie in range(1, 506)]
    training = make_df(
        spark,
        unshared_ratings + [(str(user), 0, 4.0) for user in range(101)],
        TRIPLES_SCHEMA,
    )
    held_out = make_df(
        spark, [(str(user), 505, 4.0) for user in range(1, 101)], TRIPLES_SCHEMA
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield evaluation.HoldoutSplit(training, held_out, 100)


def test_ranking_evaluation_avoids_shuffle_by_user_and_movie(club):
    metrics = evaluation.evaluate_ranking_quality(club, [500])
    assert collect_sorted(metrics) == [(500, 100, 100, 1.0)]
    assert not re.search(
        r"hashpartitioning\(user_id#\d+, movie_id", executed_plan(metrics)
    )


def test_neighbor_ratings_shuffles_neighbors_as_one_row_per_user(club):
    neighbor_ratings = UserBasedRecommender(club.training).neighbor_ratings(
        club.held_out.limit(1)
    )
    assert collect_sorted(
        neighbor_ratings, "neighbor_id", "neighbor_rank", "weight"
    ) == [("0", 1, 10**9)]
    assert bytes_shuffled(neighbor_ratings) < 6 * 101 * 100


def test_user_weights_are_not_recomputed_per_neighbor(worked):
    plan = executed_plan(UserBasedRecommender(worked).lists())
    assert not re.search(r"Project .*array_(append|insert)\(scores", plan)


def test_stored_recommendations_use_under_five_bytes_per_entry(spark, tmp_path):
    entries_expr = (
        "transform(sequence(1, 500), n -> string(pmod(xxhash64(id, n), 9000000)))"
    )
    recommendations = spark.range(400).selectExpr(
        "string(id) AS user_id", f"{entries_expr} AS recommendation"
    )
    overwrite_recommendations(recommendations, tmp_path / "lists")
    assert collect_sorted(
        read_recommendations(spark, tmp_path / "lists")
    ) == collect_sorted(recommendations)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 5 * 200_000
    )


def test_reports_only_changed_neighbors_of_requested_users(spark, worked, any_limits):
    rows = [
        ("1", "2", 997054486, 2),
        ("1", "3", 672672794, 1),
        ("1", "5", 7, 1),
        ("2", "1", 7, 1),
    ]
    schema = "user_id string, neighbor_id string, weight bigint, n_common bigint"
    stored = make_df(spark, [*rows, ("5", "1", 7, 1)], schema)
    users = make_df(spark, [("1",), ("4",), ("5",)], "user_id string")
    changes = neighbors.find_changed_neighbors(
        stored, worked, NeighborhoodConfig(), users
    )
    assert collect_sorted(changes) == [
        ("1", "3", 672672794, 1, 672672794, 2),
        ("1", "4", None, None, 10**9, 1),
        ("1", "5", 7, 1, None, None),
        ("4", "1", None, None, 10**9, 1),
        ("5", "1", 7, 1, None, None),
    ]
    assert not re.search(
        r"hashpartitioning\(user_id#\d+, neighbor_id", executed_plan(changes)
    )


def test_title_lookup_avoids_join_and_drops_unmatched_movies_without_reranking(
    spark, worked
):
    schema = "doc_id string, movie_id bigint, title string"
    movies = make_df(
        spark, [("b", 40, "Later"), ("a", 40, "First"), ("c", 20, None)], schema
    )
    recommender = UserBasedRecommender(worked)
    titled = recommender.titled_recommendations(movies)
    expected = [
        ("1", 1, 40, 4.0, "First"),
        ("2", 2, 40, 4.0, "First"),
        ("4", 2, 20, 3.0, None),
    ]
    assert collect_sorted(titled) == expected and "Join" not in executed_plan(titled)
    assert recommender.titled_recommendations(movies.limit(0)).isEmpty()


def test_sampling_hashes_are_shuffled_as_binary_and_sort_in_hex_digest_order(spark):
    ratings = spark.range(50_000).selectExpr(
        "string(id) user_id", "id % 200 movie_id", "3d rating"
    )
    assert bytes_shuffled(pairs.sample_raters(ratings)) < 40 * 50_000
    hex_digest = md5(concat_ws(":", lit(42), "movie_id", "user_id"))
    hex_sample = top_n_per_group(ratings, ["movie_id"], [hex_digest, "user_id"], 500)
    assert bytes_shuffled(pairs.sample_raters(ratings)) < 0.9 * bytes_shuffled(
        hex_sample
    )
    raters = map(str, range(0, 50_000, 200))
    raters_by_hash = sorted(
        raters, key=lambda user: hashlib.md5(f"42:0:{user}".encode()).hexdigest()
    )
    sample = pairs.sample_raters(ratings.filter("movie_id = 0"), 150)
    assert collect_sorted(sample, "user_id") == [
        (user,) for user in sorted(raters_by_hash[:150])
    ]
