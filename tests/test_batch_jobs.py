"""Tests for batch job outputs and rejected records. The malformed lines are synthetic."""

import csv
import itertools

import pytest

from reelkin import schemas
from reelkin.operators.log import get_current_ratings
from reelkin.operators.neighbors import NeighborhoodConfig, find_nearest_neighbors
from reelkin.plans import imports, recommendations, upserts
from reelkin.plans.answers import ask
from reelkin.queries import ingestion
from reelkin.settings import session_settings
from reelkin.sources import tables
from reelkin.sources.location import DOCUMENT_FIELD_NAMES, Location
from reelkin.sources.rating_log import read_log
from reelkin.sources.snapshot import Snapshot
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    START,
    EXAMPLE_RATINGS,
    EXAMPLE_RECOMMENDATIONS,
    make_payload,
    random_triples,
    collect_sorted,
    with_doc_ids,
    write_parquet_file,
    write_snapshot,
)

RATING_HEADER = "userId,movieId,rating,timestamp"
MOVIE_HEADER = "movieId,title,genres"
NOW = int(START.timestamp())


@pytest.fixture
def rejects(tmp_path):
    return Location.of(tmp_path / "rejects")


def write_csv(directory, files):
    directory.mkdir()
    for name, lines in files.items():
        (directory / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return directory


def write_log(directory, rows):
    return write_parquet_file(directory, with_doc_ids(rows), schemas.RATINGS)


def write_posts(directory, bodies):
    return write_parquet_file(
        directory, [(i, START, body) for i, body in enumerate(bodies)], schemas.POSTS
    )


def stored_lists(spark, table):
    return dict(
        spark.read.parquet(str(table)).select("UserId", "Recommendation").collect()
    )


def test_ratings_import_casts_types_and_rejects_invalid_lines(spark, tmp_path, rejects):
    valid = [
        " é,17.0, 4.5 , 100 ",
        '"a,""b""","17","-1",""',
        "#7,9007199254740993,3, ",
        "#7,1,3,",
    ]
    invalid = [
        "7,17,4",
        "7,17,4,1,",
        ",17,4,1",
        "7,17.5,4,1",
        "7,17,NaN,1",
        "7,17,4,noon",
        '"7,17,4,1',
    ]
    files = {
        "a.csv": [RATING_HEADER, *invalid, "", "  ", *valid],
        "b.csv": [RATING_HEADER, valid[-1]],
    }
    imports.import_ratings_csv(
        spark, write_csv(tmp_path / "csv", files), tmp_path / "log", rejects
    )
    log_df = read_log(spark, tmp_path / "log")
    assert collect_sorted(log_df.drop("doc_id")) == [
        (" é", 17, 4.5, 100),
        ("#7", 1, 3.0, None),
        ("#7", 1, 3.0, None),
        ("#7", 9007199254740993, 3.0, None),
        ('a,"b"', 17, -1.0, None),
    ]
    assert (
        log_df.select("doc_id")
        .filter("doc_id RLIKE '^[0-9a-f]{24}$'")
        .distinct()
        .count()
        == 5
    )
    assert collect_sorted(rejects.read(spark).groupBy("reason").count()) == [
        ("field_count", 3),
        ("invalid_field", 4),
    ]


def test_csv_jobs_tolerate_any_field_count(spark, tmp_path, rejects):
    lines = [",".join(["1"] * 100_000), "2,3,4", "2,3,4,5", '2,3,4,5,"6']
    csv_dir = write_csv(
        tmp_path / "csv", {"a.csv": [",".join(["name"] * 30_000), *lines]}
    )
    catalog = write_parquet_file(tmp_path / "catalog", [], schemas.MOVIES)
    imports.import_movies_csv(spark, csv_dir, tmp_path / "movies")
    movies = collect_sorted(Location.of(tmp_path / "movies").read(spark))
    assert movies == [("1", "1", "1"), *[("2", "3", "4")] * 3]
    changes = upserts.upsert_catalog(spark, csv_dir, catalog, tmp_path / "bad movies")
    assert collect_sorted(changes, "movie_id") == [(2,)]
    log = tmp_path / "log"
    recommendations.rebuild_from_csv(
        spark, csv_dir, catalog, log, tmp_path / "lists", rejects
    )
    imports.import_ratings_csv(spark, csv_dir, log, rejects)
    assert collect_sorted(read_log(spark, log).drop("doc_id")) == [("2", 3, 4.0, 5)] * 2
    malformed_lines = collect_sorted(rejects.read(spark), "misshapen_line")
    assert malformed_lines == [(lines[n],) for n in (0, 0, 1, 1, 3, 3)]


def test_movies_import_preserves_raw_values(spark, tmp_path):
    lines = [
        MOVIE_HEADER,
        '1,"A ""B"", The",X|Y',
        "m2, C\\ ",
        '3,"",,surplus',
        "",
        ",,",
    ]
    imports.import_movies_csv(
        spark, write_csv(tmp_path / "csv", {"a.csv": lines}), tmp_path / "movies"
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "movies"))) == [
        (None, None, None),
        ("1", 'A "B", The', "X|Y"),
        ("3", None, None),
        ("m2", " C\\ ", None),
    ]


def test_movies_import_round_trips_quoted_fields(spark, tmp_path):
    chars = ["", '"', ",", " ", "\\", "#", "é"]
    titles = sorted({"".join(parts) for parts in itertools.product(chars, repeat=4)})
    (tmp_path / "csv").mkdir()
    with open(tmp_path / "csv/a.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(
            [MOVIE_HEADER.split(","), *([title] * 3 for title in titles)]
        )
    imports.import_movies_csv(spark, tmp_path / "csv", tmp_path / "movies")
    imported = collect_sorted(spark.read.parquet(str(tmp_path / "movies")))
    assert imported == [(title or None,) * 3 for title in titles]


def test_catalog_upsert_keeps_last_record_across_files_and_splits(
    spark, tmp_path, rejects
):
    movies = [
        (1, "One", None),
        (1, "Later row", None),
        (2, "Two", "X"),
        (None, "No id", None),
    ]
    catalog = write_parquet_file(
        tmp_path / "catalog", with_doc_ids(movies), schemas.MOVIES
    )
    files = {
        "a b.csv": [
            MOVIE_HEADER,
            "1,Replaced later,X",
            *(f"3,Draft {i}," for i in range(400)),
        ],
        "a!+.csv": [MOVIE_HEADER, " 1.0 ,One,", "2,,", "3,Too short", "x,No id,"],
    }
    csv_dir = write_csv(tmp_path / "csv", files)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        changes = upserts.upsert_catalog(spark, csv_dir, catalog, rejects)
    assert collect_sorted(changes, "movie_id", "outcome") == [
        (2, "updated"),
        (3, "inserted"),
    ]
    assert rejects.read(spark).count() == 2
    merged = collect_sorted(tables.catalog_table(spark, catalog).read())
    assert [row[1:] for row in merged] == [
        (1, "One", None),
        (2, None, None),
        (3, "Draft 399", None),
    ]
    assert upserts.upsert_catalog(spark, csv_dir, catalog, rejects).isEmpty()
    assert collect_sorted(tables.catalog_table(spark, catalog).read()) == merged


def test_ingest_appends_or_rejects_every_post_and_keeps_existing_rows(
    spark, tmp_path, rejects
):
    log = write_log(tmp_path / "log", [("old", 1, 1.0, None)])
    posts = write_posts(
        tmp_path / "posts", [make_payload(7, 17, 4), make_payload(7, 17, 4), "{", "{}"]
    )
    for _ in range(2):
        imports.ingest_ratings(spark, posts, log, rejects, load="monday")
    assert [row[1:] for row in collect_sorted(read_log(spark, log))] == [
        ("old", 1, 1.0, None),
        *[("7", 17, 4.0, NOW)] * 2,
    ]
    assert collect_sorted(rejects.read(spark), "body", "reason") == [
        ("{", "malformed"),
        ("{}", "invalid_field"),
    ]


def test_published_messages_match_rating_log(spark, odd_dir):
    expected_sql = "SELECT user_id, movie_id, if(isfinite(rating), rating, NULL) AS rating FROM ratings"
    assert_same_rows(
        ingestion.publish_ratings(spark, odd_dir).drop("payload"),
        run_sql(expected_sql, odd_dir),
    )


def test_merge_current_ratings_is_idempotent(spark, tmp_path, rejects):
    log_rows = [
        ("a", 1, 5.0, None),
        ("a", 2, 5.0, NOW),
        ("a", 3, 1.0, NOW),
        ("a", 4, 1.0, NOW + 1),
    ]
    table = tmp_path / "table"
    upserts.store_current_ratings(spark, write_log(tmp_path / "log", log_rows), table)
    posts = write_posts(
        tmp_path / "posts",
        [None, *(make_payload("a", movie, 3) for movie in range(1, 6))],
    )
    changes = upserts.merge_current_ratings(spark, posts, table, rejects)
    assert collect_sorted(changes, "movie_id", "outcome") == [
        (1, "updated"),
        (3, "updated"),
        (5, "inserted"),
    ]
    assert rejects.read(spark).count() == 1
    assert upserts.merge_current_ratings(spark, posts, table, rejects).isEmpty()
    merged = tables.current_ratings_table(spark, table).read()
    assert collect_sorted(merged, "movie_id", "rating") == [
        (1, 3),
        (2, 5),
        (3, 3),
        (4, 1),
        (5, 3),
    ]


def test_in_place_migration_is_visible_to_all_readers(spark, tmp_path):
    bodies = [
        '{"userId": 7, "movieId": "17.0", "rating": "five", "note": ["kept", 1.50]}',
        "[]",
    ]
    collection = tmp_path / "rating_documents.parquet"
    write_parquet_file(collection, with_doc_ids(zip(bodies)), schemas.DOCUMENTS)
    migrated_body = '{"userId":"7","movieId":17,"note":["kept",1.50]}'
    expected = with_doc_ids(
        [
            ("7", 17, None, None, 1, migrated_body, bodies[0]),
            (None, None, None, None, 0, "{}", "[]"),
        ]
    )
    for _ in range(2):
        upserts.migrate_rating_types(spark, collection)
        assert collect_sorted(Location.of(collection).read(spark)) == expected
    assert collect_sorted(read_log(spark, collection)) == [row[:5] for row in expected]
    assert collect_sorted(
        ingestion.scan_collection(spark, tmp_path).dropna(), "field", "kind"
    ) == [
        ("movieId", "integer"),
        ("note", "array"),
        ("userId", "string"),
    ]


@pytest.mark.parametrize("ingested_first", [False, True])
def test_incremental_neighbor_update_matches_full_recompute(
    spark, tmp_path, rejects, ingested_first
):
    config = NeighborhoodConfig(size=3, max_raters=4)
    log = write_log(
        tmp_path / "log",
        [(*t, 1) for t in random_triples(1, users=60, movies=40, count=200)],
    )
    bodies = [
        make_payload(user, movie, 2)
        for user in ["7", "3", *"uvwxyz"]
        for movie in (100, 101)
    ]
    posts = write_posts(tmp_path / "posts", bodies)
    table = tmp_path / "table"
    upserts.store_neighbors(spark, log, table, config)
    if ingested_first:
        imports.ingest_ratings(spark, posts, log, rejects, load="posts")
    changes = collect_sorted(
        upserts.update_neighbors(spark, log, posts, table, rejects, config)
    )
    assert any(old is None for *_, old, _ in changes) and any(
        new is None for *_, new in changes
    )
    imports.ingest_ratings(spark, posts, log, rejects, load="posts")
    recomputed = find_nearest_neighbors(
        get_current_ratings(read_log(spark, log)), config
    ).drop("rank")
    assert collect_sorted(tables.neighbor_table(spark, table).read()) == collect_sorted(
        recomputed
    )


def test_refresh_overwrites_table_unless_result_is_empty(spark, tmp_path):
    table = write_parquet_file(
        tmp_path / "table",
        [("former", ["1"])],
        "UserId string, Recommendation array<string>",
    )
    single_user_log = write_log(tmp_path / "lonely", [("1", 10, 5.0, 1)])
    for job in (
        recommendations.refresh_recommendations,
        recommendations.rank_neighbors,
    ):
        job(spark, single_user_log, table)
        assert stored_lists(spark, table) == {"former": ["1"]}
    log = write_log(
        tmp_path / "log", [("1", 10, 1.0, None), *((*t, 1) for t in EXAMPLE_RATINGS)]
    )
    for _ in range(2):
        recommendations.refresh_recommendations(spark, log, table)
        assert stored_lists(spark, table) == EXAMPLE_RECOMMENDATIONS
    recommendations.rank_neighbors(spark, log, table)
    assert stored_lists(spark, table) == {"1": ["2", "4"], "2": ["3"]}


def test_refresh_writes_to_empty_directory_but_does_not_overwrite_log(spark, tmp_path):
    log = write_log(tmp_path / "log", [(*triple, 1) for triple in EXAMPLE_RATINGS])
    with pytest.raises(ValueError, match="not a recommendations table"):
        recommendations.refresh_recommendations(spark, log, log)
    (tmp_path / "table").mkdir()
    recommendations.refresh_recommendations(spark, log, tmp_path / "table")
    assert stored_lists(spark, tmp_path / "table") == EXAMPLE_RECOMMENDATIONS


def test_requests_are_served_from_refreshed_table(spark, tmp_path):
    users = ["1", "4", "unknown", None]
    requests = [
        (n, START, "/user/recommend", user, None, None, None)
        for n, user in enumerate(users)
    ]
    movies = with_doc_ids(
        [(30, "Thirty", None), (40, None, "X"), (40, "Later", "Y"), (20, "Twenty", "")]
    )
    log_rows = with_doc_ids((*triple, 1) for triple in EXAMPLE_RATINGS)
    input_tables = {"ratings": log_rows, "movies": movies, "api_requests": requests}
    snapshot = Snapshot(spark, write_snapshot(tmp_path, input_tables))
    lists_path = tmp_path / "lists"
    catalog = Location(
        str(tmp_path / "catalog"), format="json", names=DOCUMENT_FIELD_NAMES
    )
    catalog.append(snapshot.movies)
    locations = (lists_path, snapshot.path("api_requests"), catalog)
    expected = [
        (0, [40, 30], [None, "Thirty"], ["X", None], 2),
        (1, [20], ["Twenty"], [""], 1),
        (2, [], [], [], 0),
        (3, [], [], [], 0),
    ]
    served = recommendations.serve_refreshed_recommendations(
        spark, snapshot.path("ratings"), *locations
    )
    assert collect_sorted(served) == expected
    assert (
        collect_sorted(recommendations.serve_recommendations(spark, *locations))
        == expected
    )
    response = ask(spark, tmp_path, "/user/recommend", user_id="1", lists=lists_path)
    assert collect_sorted(response) == [
        (1, 40, None, "X", 2),
        (2, 30, "Thirty", None, 2),
    ]


def test_in_place_pruning_is_idempotent(spark, tmp_path):
    rows = [("a", ["3", "1", "3", None, "2.0", "9", "2"]), ("a", ["1"]), ("b", None)]
    table = write_parquet_file(
        tmp_path / "table", with_doc_ids(rows), schemas.STORED_LISTS
    )
    catalog = write_parquet_file(
        tmp_path / "movies",
        with_doc_ids((i, "", "") for i in (1, 2, 3)),
        schemas.MOVIES,
    )
    log = write_log(tmp_path / "log", [("a", 1, None, None)])
    for n_removed in (5, 0):
        pruned = recommendations.prune_recommendations(spark, table, catalog, log)
        assert collect_sorted(pruned, "user_id", "n_removed") == [
            ("a", n_removed),
            ("b", 0),
        ]
        assert stored_lists(spark, table) == {"a": ["3", "2"], "b": []}


def test_rebuild_serves_titles_and_leaves_rank_gaps_for_unknown_movies(
    spark, tmp_path, rejects
):
    lines = [
        RATING_HEADER,
        "broken",
        *(f"{user},{movie},{rating}," for user, movie, rating in EXAMPLE_RATINGS),
    ]
    catalog = write_parquet_file(
        tmp_path / "movies",
        with_doc_ids([(30, "Thirty", None), (10, "Ten", None)]),
        schemas.MOVIES,
    )
    csv_dir = write_csv(tmp_path / "csv", {"a.csv": lines})
    table = tmp_path / "table"
    locations = (catalog, tmp_path / "log", table, rejects)
    for _ in range(2):
        served = recommendations.rebuild_from_csv(spark, csv_dir, *locations)
        assert collect_sorted(served) == [("1", 2, 30, "Thirty"), ("4", 1, 10, "Ten")]
    other_csv_dir = write_csv(tmp_path / "other", {"a.csv": [*lines[:-1], "5,60,4.0,"]})
    with pytest.raises(ValueError, match="other ratings"):
        recommendations.rebuild_from_csv(spark, other_csv_dir, *locations)
    assert stored_lists(spark, table) == EXAMPLE_RECOMMENDATIONS
    assert collect_sorted(rejects.read(spark), "misshapen_line") == [("broken",)]
