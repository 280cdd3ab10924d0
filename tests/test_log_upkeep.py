"""Test rating log backfill, compaction and indexed lookups across appends."""

import json
import math

import pytest

from reelkin import schemas
from reelkin.plans import log_upkeep
from reelkin.sources.folders import FolderListing
from reelkin.sources.location import DOCUMENT_FIELD_NAMES, Location
from reelkin.sources.rating_log import read_by_month, read_log
from reelkin.sources.workspace import scratch_scope
from reelkin.streaming.log_index import LogIndex
from tests.helpers import (
    executed_plan,
    count_files_read,
    make_df,
    make_payload,
    collect_sorted,
    with_doc_ids,
    write_parquet_file,
)

FEBRUARY_START_SECONDS = 31 * 86_400


def test_backfill_deduplicates_and_is_idempotent(spark, tmp_path):
    log = write_parquet_file(
        tmp_path / "log", [("old", "7", 1, 4.0, None)], schemas.RATINGS
    )
    rerated = '{"userId": 7, "movieId": "1.0", "rating": 4, "timestamp": 9}'
    bodies = [
        make_payload(7, 1, "4"),
        make_payload(7, 1, 4),
        rerated,
        rerated,
        make_payload(7, 1, "five"),
        "[]",
    ]
    collection = write_parquet_file(
        tmp_path / "collection", with_doc_ids(zip(bodies)), schemas.DOCUMENTS
    )
    for rerated_outcomes in (["appended", "repeated"], ["present", "present"]):
        outcomes = log_upkeep.backfill_rating_log(
            spark, collection, log, tmp_path / "rejects"
        )
        actual = [row[-1] for row in collect_sorted(outcomes)]
        assert actual == [
            "present",
            "present",
            *rerated_outcomes,
            "rejected",
            "rejected",
        ]
        ratings = collect_sorted(read_log(spark, log).drop("doc_id"))
        assert ratings == [("7", 1, 4.0, None), ("7", 1, 4.0, 9)]
        assert (
            collect_sorted(Location.of(tmp_path / "rejects").read(spark))
            == with_doc_ids(zip(bodies))[4:]
        )


def test_backfill_reads_source_with_fields_as_columns(spark, tmp_path):
    (tmp_path / "dump.json").write_text(
        json.dumps(
            {"_id": "k", "userId": "7", "movieId": 17, "rating": 4.5, "note": [1]}
        )
    )
    collection = Location(str(tmp_path / "dump.json"), "json", names={"doc_id": "_id"})
    log = Location(str(tmp_path / "log"), "json", names=DOCUMENT_FIELD_NAMES)
    log.append(make_df(spark, [], schemas.RATINGS))
    for source in (
        collection,
        Location(collection.path, "json", names=DOCUMENT_FIELD_NAMES),
    ):
        outcomes = log_upkeep.backfill_rating_log(
            spark, source, log, tmp_path / "rejects"
        )
        assert collect_sorted(outcomes.drop("outcome")) == [("k", "7", 17, 4.5, None)]
        assert collect_sorted(read_log(spark, log).drop("doc_id")) == [
            ("7", 17, 4.5, None)
        ]


def test_compaction_preserves_rows_across_failures_appends_and_reruns(
    spark, tmp_path, monkeypatch
):
    timestamps = [
        0,
        FEBRUARY_START_SECONDS - 1,
        FEBRUARY_START_SECONDS,
        FEBRUARY_START_SECONDS,
        None,
        -1,
        253_402_300_800,
        FEBRUARY_START_SECONDS + 1,
    ]
    rows = with_doc_ids((None, 1, math.inf, ts) for ts in timestamps)
    log = Location.of(tmp_path)
    for i, row in enumerate(rows[:-1]):
        log.append(make_df(spark, [row], schemas.RATINGS), f"n{i}" if i % 2 else None)

    def raise_os_error(*_):
        raise OSError("simulated outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FolderListing, "replace_by", raise_os_error)
        log_upkeep.compact_rating_log(spark, log)
    assert collect_sorted(read_log(spark, log)) == rows[:-1]

    log_upkeep.compact_rating_log(spark, log)
    assert count_files_read(read_log(spark, log)) == 3
    assert count_files_read(read_by_month(spark, log, "1970-02")) == 1
    assert "PartitionFilters: [((rated_month" in executed_plan(
        read_by_month(spark, log, "undated")
    )
    assert (
        log.has_load(spark, "n1")
        and len(FolderListing.of(spark, log.path).obsolete) >= 7
    )
    log.append(make_df(spark, rows[-1:], schemas.RATINGS), "later")
    months = ["1970-01"] * 2 + ["1970-02"] * 2 + ["undated"] * 3 + ["1970-02"]
    for _ in range(2):
        assert collect_sorted(read_by_month(spark, log)) == [
            (*r, m) for r, m in zip(rows, months)
        ]
        assert read_by_month(spark, log, "1970-02").count() == 3
        log_upkeep.compact_rating_log(spark, log)
    assert collect_sorted(read_log(spark, log)) == rows


def test_small_batch_lookup_prunes_files_and_includes_appended_rows(
    spark, tmp_path, tight_limits
):
    log = Location.of(tmp_path)
    rows = with_doc_ids((str(n % 200), n, 3.0, None) for n in range(1000))
    log.append(make_df(spark, rows[:600], schemas.RATINGS))
    index = LogIndex(spark, log, ["user_id"])
    batch = make_df(spark, [("7",)], "user_id string")

    def run_lookup() -> tuple[list, int]:
        with scratch_scope(spark):
            matched_df = index.ratings_of(batch)
            return collect_sorted(matched_df), count_files_read(matched_df)

    assert run_lookup()[0] == run_lookup()[0] == rows[7:600:200]
    assert run_lookup()[1] <= 2 and len(index.ratings_of(batch).inputFiles()) > 30
    for end in (800, 1000):
        log.append(
            make_df(spark, rows[end - 200 : end], schemas.RATINGS), f"until{end}"
        )
        actual, n_files = run_lookup()
        assert actual == rows[7:end:200] and n_files <= 4
    log_upkeep.compact_rating_log(spark, log)
    assert run_lookup()[0] == rows[7::200]
