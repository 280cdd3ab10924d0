"""Test that the skew-handling operators match plain Spark results and spread work across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    row_number,
    spark_partition_id,
    when,
)

from reelkin.operators.ordering import (
    SkewSafeWindow,
    take_first_rows,
    assign_row_numbers,
    top_n_per_group,
)
from reelkin.operators.skew import (
    TILE_COLUMNS,
    KeySalter,
    find_hot_keys,
    materialize_distinct_keys,
    lookup_join,
    semi_join,
    assign_tiles,
    tiled_join,
)
from reelkin.settings import session_settings
from tests.helpers import executed_plan, make_df, collect_sorted


@pytest.fixture
def rows(spark):
    """Return skewed data: one key has a third of the rows, another a sixth, and the rest three rows each."""
    rng = random.Random(1)
    keys = ["hot"] * 200 + [""] * 100 + [str(i // 3) for i in range(300)]
    records = [
        (key, i, rng.choice([None, 1, 2, 3]), rng.randrange(3))
        for i, key in enumerate(keys)
    ]
    return make_df(
        spark, rng.sample(records, 600), "key string, id int, time int, value int"
    )


def test_detects_hot_keys_from_sample(spark):
    df = spark.range(3_000_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    assert collect_sorted(find_hot_keys(df.toDF("key"), ["key"])) in (
        [(-1, 4)],
        [(-1, 5)],
    )


def test_splits_every_hot_key_when_there_are_many(spark, tight_limits):
    df = spark.range(1500 * 64).withColumn("key", col("id") % 1500)
    salter = KeySalter(df, "key")
    shard_counts = (
        salter.split(df, "id").groupBy("key").agg(count_distinct("_shard").alias("n"))
    )
    assert shard_counts.filter("n > 1").count() == 1500
    window = SkewSafeWindow.of(df, ["key"], ["id"])
    assert window._rows.groupBy("key", "_slice").count().filter("count > 16").isEmpty()
    numbered = window.with_number("place").rows
    assert numbered.filter("place = id DIV 1500 + 1").count() == df.count()


def test_salting_splits_only_hot_keys(rows, tight_limits):
    salter = KeySalter(rows, "key")
    shard_sizes = collect_sorted(salter.split(rows, "id").groupBy(*salter.keys).count())
    replicas = collect_sorted(salter.copy(rows.select("key").distinct()))
    assert max(size for _, _, size in shard_sizes) < 32
    assert {key for key, shard in replicas if shard} == {"hot", ""}
    assert {(key, shard) for key, shard, _ in shard_sizes} <= set(replicas)


def test_lookup_join_between_aggregations_uses_aqe_skew_join(spark, tight_limits):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    facts = spark.range(0, 100_000, 1, 8).withColumn("key", key)
    joined = lookup_join(facts, facts.groupBy("key").count(), ["key"])
    with session_settings(spark, skew_join_conf):
        assert "skew=true" in executed_plan(
            joined.groupBy("key").agg(F.max(F.hash("id", "count")))
        )


def test_semi_join_broadcasts_only_small_key_sets(spark, rows, request):
    keys_df = materialize_distinct_keys(
        make_df(spark, [("hot",), ("hot",), ("3",), (None,)], "key string"), "key"
    )
    assert "BroadcastHashJoin" in executed_plan(semi_join(rows, keys_df))
    assert semi_join(rows, keys_df).count() == 203
    request.getfixturevalue("tight_limits")
    assert "Broadcast" not in executed_plan(semi_join(rows, keys_df))
    assert semi_join(rows, keys_df).count() == 203


def test_tiled_join_matches_inner_join_with_bounded_tile_size(rows, tight_limits):
    left = rows.select("key", "id")
    right = rows.filter("value > 0").select("key", col("id").alias("other"))
    assert collect_sorted(tiled_join(left, right, "key")) == collect_sorted(
        left.join(right, "key")
    )
    for side in assign_tiles(left, right, "key", 10):
        assert (
            side.groupBy("key", *TILE_COLUMNS).count().agg(F.max("count")).first()[0]
            < 25
        )


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_per_group_matches_row_number_filter(spark, rows, threshold):
    rank = row_number().over(Window.partitionBy("key").orderBy(desc("time"), "id"))
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        actual = collect_sorted(top_n_per_group(rows, ["key"], [desc("time"), "id"], 5))
    assert actual == collect_sorted(rows.withColumn("rank", rank).filter("rank <= 5"))


def test_row_numbers_are_consecutive_across_range_partitions(spark, rows):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered, total = assign_row_numbers(rows, [desc("id")], "place")
    assert total == 600
    assert collect_sorted(numbered, "id", "place") == [(i, 600 - i) for i in range(600)]


@pytest.mark.parametrize("limit", [0, 7, 5000, 199_999, 2**31 - 1])
def test_take_first_rows_avoids_full_sort(spark, limit):
    head, n_rows = take_first_rows(spark.range(200_000), -col("id"), limit, "place")
    assert n_rows == min(limit, 200_000)
    assert head.count() == head.filter("id + place = 200000").count() == n_rows
    assert (
        spark.read.schema("id long").parquet(*head.inputFiles()).count() <= 1.5 * limit
    )


def test_skew_safe_window_matches_standard_window(rows, any_limits):
    actual = (
        SkewSafeWindow.of(rows, ["key"], ["time", "id"])
        .with_previous("previous", "value")
        .with_running_count("rises", col("value") > col("previous"))
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected = rows.withColumn("previous", lag("value").over(window))
    expected = expected.withColumn(
        "rises", count_if(expr("value > previous")).over(window)
    )
    assert collect_sorted(actual.rows) == collect_sorted(expected)


def test_hot_key_row_numbering_spans_multiple_partitions(spark, rows, tight_limits):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = SkewSafeWindow.of(rows, ["key"], ["id"]).with_number("place").rows
        assignments = collect_sorted(
            numbered.select("key", spark_partition_id(), "place")
        )
    assert (
        len({partition_id for key, partition_id, _ in assignments if key == "hot"}) > 2
    )
