"""Test the trained models for holdout accuracy and absence of data leakage."""

import random

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from reelkin.operators.rating_models import (
    RANK,
    MatrixFactorizationModel,
    predict_like_probabilities,
)
from reelkin.operators.segments import user_segments
from reelkin.settings import MAX_GROUP_ROWS, session_settings
from tests.helpers import (
    TRIPLES_SCHEMA,
    expected_current_ratings,
    make_df,
    random_triples,
    collect_sorted,
)

JOIN_KEYS = ["user_id", "movie_id"]


def split(data_dir):
    current = expected_current_ratings(data_dir).sort_values(
        ["rated_at", "movie_id"], na_position="first"
    )
    by_user = current.groupby("user_id")
    is_held_out = (by_user.cumcount(ascending=False) == 0) & (
        by_user.transform("size") >= 5
    )
    return current[~is_held_out], current[is_held_out]


def join_ground_truth(result, held_out):
    actual = result.toPandas()
    assert len(actual) == len(held_out)
    return held_out.merge(
        actual, "left", JOIN_KEYS, suffixes=("", "_reported"), validate="one_to_one"
    )


def test_extreme_ratings_do_not_overflow_models(spark):
    outliers = [("vandal", 17, 1e300), ("vandal", 100, -1.7e308)]
    ratings = make_df(
        spark,
        random_triples(7, users=12, movies=30, count=200) + outliers,
        TRIPLES_SCHEMA,
    )
    predictions = (
        MatrixFactorizationModel.train(ratings)
        .predict(ratings)
        .toPandas()["prediction"]
    )
    assert np.isfinite(predictions).all()
    assert (
        predict_like_probabilities(ratings, ratings)
        .toPandas()["probability"]
        .between(0, 1)
        .all()
    )
    assert user_segments(ratings).select("segment").distinct().count() > 1


def test_segmentation_with_fewer_distinct_profiles_than_segments(spark):
    rating_by_user = {"a": 1.0, "b": 1.0, "c": 3.7, "d": 3.7, "e": 5.0}
    ratings = make_df(
        spark,
        [(user, 17, rating_by_user[user]) for user in rating_by_user],
        TRIPLES_SCHEMA,
    )
    a, b, c, d, e = (row[-1] for row in collect_sorted(user_segments(ratings)))
    assert a == b and c == d and len({a, c, e}) == 3


def test_fold_in_matches_ridge_regression_solution(spark):
    rng = np.random.default_rng(1)
    biases = rng.normal(size=20)
    vectors = rng.normal(size=(20, RANK))
    rating_values = rng.uniform(1, 5, 21)
    schema = "movie_id bigint, bias double, vector array<double>"
    model = MatrixFactorizationModel(
        3.0, None, make_df(spark, zip(range(20), biases, vectors.tolist()), schema)
    )
    ratings = make_df(
        spark,
        [("new", movie, rating_values[movie]) for movie in range(21)],
        TRIPLES_SCHEMA,
    )
    features = np.column_stack([np.ones(21), np.vstack([vectors, np.zeros(RANK)])])
    penalty = np.diag([3.0] + [0.2 * 21] * RANK)
    expected = np.linalg.solve(
        features.T @ features + penalty, features.T @ (rating_values - 3 - [*biases, 0])
    )
    [(_, bias, vector, n_ratings)] = model.fold_in(ratings, "user_id").collect()
    assert [bias, *vector, n_ratings] == pytest.approx([*expected, 21])
