"""Test storage locations, keyed tables, topics and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelkin import schemas
from reelkin.queries import serving
from reelkin.sources.keyed_table import DELETED_COLUMN, KeyedTable
from reelkin.sources.location import DOCUMENT_FIELD_NAMES, Location
from reelkin.sources.rating_log import read_log
from reelkin.sources.snapshot import Snapshot
from reelkin.sources.workspace import (
    CHECKPOINT_DIR,
    materialize,
    release,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.comparison import assert_same_rows
from tests.helpers import executed_plan, make_df, collect_sorted, write_parquet_file

KEY_VALUE_SCHEMA = "key string, value int"


def test_append_is_idempotent_only_with_load_id(spark, tmp_path):
    table = Location(str(tmp_path / "table"), format="json")
    assert not table.exists(spark)
    for key, load_id in [
        ("a", None),
        ("a", None),
        ("b", "monday"),
        ("b", "monday"),
        ("c", "tuesday"),
    ]:
        table.append(make_df(spark, [(key, 1)], KEY_VALUE_SCHEMA), load_id)
    assert collect_sorted(table.read(spark)) == [("a", 1), ("a", 1), ("b", 1), ("c", 1)]


def test_incomplete_load_is_overwritten_on_retry(spark, tmp_path):
    write_parquet_file(
        tmp_path / "load=monday", [("half written", 0)], KEY_VALUE_SCHEMA
    )
    table = Location.of(tmp_path)
    df = make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    table.append(df, "monday")
    assert collect_sorted(table.read(spark)) == [("a", 1)]
    with pytest.raises(ValueError, match="plain file name"):
        table.append(df, "monday/..")


def test_partitioned_and_unpartitioned_tables_give_same_results(
    spark, odd_dir, tmp_path
):
    flat = Snapshot(spark, odd_dir)
    partitioned = Snapshot(spark, tmp_path)
    flat.requests.write.partitionBy("route").parquet(partitioned.path("api_requests"))
    flat.ratings.write.partitionBy("movie_id").parquet(partitioned.path("ratings"))
    flat.movies.write.partitionBy("movie_id").parquet(partitioned.path("movies"))
    for query in (serving.movie_pages, serving.ratings_by_movie):
        assert_same_rows(query(spark, tmp_path), query(spark, odd_dir).toArrow())
    movie_requests = partitioned.requests.filter("route = '/movie'")
    assert "PartitionFilters: [isnotnull(route" in executed_plan(movie_requests)

    for load_id in (None, "monday"):
        Location(partitioned.path("ratings")).append(flat.ratings, load_id)
    assert_same_rows(
        partitioned.ratings,
        flat.ratings.union(flat.ratings).union(flat.ratings).toArrow(),
    )


def test_location_maps_column_names_on_write_and_read(spark, tmp_path):
    log = Location(str(tmp_path / "log"), format="json", names=DOCUMENT_FIELD_NAMES)
    ratings = make_df(spark, [("key", "7", 17, 4.5, 100)], schemas.RATINGS)
    log.append(ratings)
    assert spark.read.json(log.path).columns == [
        "_id",
        "movieId",
        "rating",
        "timestamp",
        "userId",
    ]
    assert read_log(spark, log).first().asDict() == ratings.first().asDict()


def test_keyed_table_upserts_over_existing_parquet_files_and_compacts(spark, tmp_path):
    write_parquet_file(tmp_path, [("a", 1), ("b", 1), ("c", 1)], KEY_VALUE_SCHEMA)
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], compact_after=3)
    initial_snapshot = table.read()
    steps = [
        ([("a", None, None), ("b", None, True)], [("a", None), ("c", 1)]),
        (
            [("b", 2, False), ("d", 2, False)],
            [("a", None), ("b", 2), ("c", 1), ("d", 2)],
        ),
        ([("d", None, True), ("x", None, True)], [("a", None), ("b", 2), ("c", 1)]),
        ([("c", 3, False)], [("a", None), ("b", 2), ("c", 3)]),
    ]
    for changes, expected in steps:
        table.upsert(
            make_df(spark, changes, f"{KEY_VALUE_SCHEMA}, {DELETED_COLUMN} boolean")
        )
        assert collect_sorted(table.read()) == expected
    assert collect_sorted(initial_snapshot) == [("a", 1), ("b", 1), ("c", 1)]
    assert len(table.obsolete_folders()) == 3


def test_incomplete_commit_is_ignored(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "table", KEY_VALUE_SCHEMA, ["key"])
    assert not table.exists() and collect_sorted(table.read()) == []
    with pytest.raises(FileNotFoundError):
        table.required()
    table.replace(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    write_parquet_file(
        tmp_path / "table/_commits/0000000001-full",
        [("half written", 0)],
        KEY_VALUE_SCHEMA,
    )
    table.upsert(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2)]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark) as retain:
        scoped_file = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        retained_df = retain(outer_df)
        assert scoped_file.exists()
    assert not scoped_file.exists() and outer_df.count() == retained_df.count() == 3


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    source_df = spark.read.parquet(
        str(write_parquet_file(tmp_path, [("a", 1)], KEY_VALUE_SCHEMA))
    )
    materialized_df = materialize(source_df)
    materialized_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
    release(source_df, materialized_df, None)
    assert not materialized_file.exists() and source_df.count() == 1


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_DIR: "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
