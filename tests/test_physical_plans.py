"""Test physical plan properties that affect performance on a cluster."""

import re

from reelkin.queries import analytics, serving, similarity
from tests.helpers import executed_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = executed_plan(analytics.movie_average_rating(spark, sample_dir))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(rating", plan)


def test_top_rated_movies_avoids_global_sort(spark, sample_dir):
    plan = executed_plan(serving.top_rated_movies(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_sampling_applies_partial_limit_and_deduplication_before_shuffles(
    spark, sample_dir
):
    plan = executed_plan(similarity.sample_movie_raters(spark, sample_dir))
    assert (
        re.search(r"WindowGroupLimit .*, 500, Partial", plan) and "partial_max" in plan
    )


def test_sample_and_rater_count_share_one_scan(spark, sample_dir):
    assert (
        executed_plan(similarity.sample_movie_raters(spark, sample_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_ratings_by_user_avoids_shuffle_for_few_users(spark, sample_dir):
    assert "hashpartitioning" not in executed_plan(
        serving.ratings_by_user(spark, sample_dir)
    )


def test_ratings_head_uses_broadcast_join(spark, sample_dir):
    plan = executed_plan(serving.ratings_head(spark, sample_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
