"""Test point-in-time URL block/allow lists against hand-computed results and an event replay."""

import random

from pyspark.sql.functions import dayofmonth

from reelkin.llm.url_lists import filter_captures, build_validity_intervals
from tests.helpers import timestamp_at, executed_plan, make_df, collect_sorted
from tests.llm.corpora import documents

CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp"
LIST_ENTRIES_SCHEMA = (
    "list_name string, verdict string, pattern string, action string,"
    " listed_at timestamp, expires_at timestamp"
)
# All URLs and credentials below are synthetic test data.
LIST_ENTRIES = [
    ("spam", "block", "Bad.example", "add", timestamp_at(days=1), None),
    ("spam", "block", "bad.example", "add", timestamp_at(days=1), None),
    ("spam", "block", "bad.example.", "remove", timestamp_at(days=5), None),
    ("spam", "block", "bad.example", "remove", timestamp_at(days=8), None),
    ("spam", "block", "bad.example", "add", timestamp_at(days=8), None),
    (
        "appeals",
        "allow",
        "bad.example/docs",
        "add",
        timestamp_at(days=2),
        timestamp_at(days=3),
    ),
    ("appeals", "allow", "old.example", "add", None, None),
    (None, "block", "old.example", "add", None, timestamp_at(days=4)),
    ("spam", "block", None, "add", timestamp_at(days=0), None),
    ("spam", None, "fine.example", "add", timestamp_at(days=0), None),
    ("spam", "block", "fine.example", None, timestamp_at(days=0), None),
]


def test_builds_validity_intervals_from_entries(spark):
    days = (dayofmonth(name) - 1 for name in ("valid_from", "valid_to"))
    assert collect_sorted(
        build_validity_intervals(make_df(spark, LIST_ENTRIES, LIST_ENTRIES_SCHEMA)),
        "pattern",
        *days,
    ) == [
        ("bad.example", 1, 5),
        ("bad.example", 8, None),
        ("bad.example/docs", 2, 3),
        ("old.example", None, None),
        ("old.example", None, 4),
    ]


def test_captures_are_evaluated_as_of_fetch_time(spark):
    cases = [
        ("http://bad.example/", timestamp_at(days=1, microseconds=-1), None),
        ("http://bad.example/", timestamp_at(days=1), "block"),
        ("HTTPS://user:word@A.b.BAD.example:8080/x?y#z", timestamp_at(days=4), "block"),
        ("bad.example", timestamp_at(days=5), None),
        ("http://bad.example", timestamp_at(days=9000), "block"),
        ("http://bad.example", None, "block"),
        ("http://notbad.example/?to=http://bad.example", timestamp_at(days=2), None),
        ("http://bad.example/docs/a", timestamp_at(days=2), "allow"),
        ("http://bad.example/docs2", timestamp_at(days=2), "block"),
        ("http://bad.example/docs", timestamp_at(days=3), "block"),
        ("http://old.example", timestamp_at(days=-9000), "block"),
        ("http://old.example", timestamp_at(days=4), "allow"),
        (
            "http://" + "a." * 50_000 + "bad.example" + "/b" * 50_000,
            timestamp_at(days=2),
            "block",
        ),
        ("http://fine.example", timestamp_at(days=2), None),
        ("", timestamp_at(days=2), None),
        (None, timestamp_at(days=2), None),
    ]
    rows = [(n, url, time) for n, (url, time, _) in enumerate(cases)]
    captures = documents(
        spark, [*rows, rows[-1], (None, *rows[1][1:])], CAPTURES_SCHEMA
    )
    result = filter_captures(
        captures, documents(spark, LIST_ENTRIES, LIST_ENTRIES_SCHEMA)
    )
    expected = [
        (n, verdict, verdict != "block") for n, (_, _, verdict) in enumerate(cases)
    ]
    actual = collect_sorted(result, "page_id", "verdict", "kept")
    assert actual == [(None, "block", False), *expected, expected[-1]]
    plan = executed_plan(result)
    assert not any(
        node in plan for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_long_history_matches_event_replay(spark, any_limits):
    rng = random.Random(10)
    times = sorted({int(10 ** rng.uniform(0, 13)) for _ in range(300)})
    history = [(time, rng.choice(["add", "remove"])) for time in times]
    entries = [
        ("l", "block", "hot.example", action, timestamp_at(microseconds=t), None)
        for t, action in history
    ]
    fetch_times = [time + rng.choice([-1, 0, 1, time // 50]) for time in times * 2]
    captures = [
        (time, "http://www.hot.example/", timestamp_at(microseconds=time))
        for time in fetch_times
    ]
    result = filter_captures(
        make_df(spark, captures, CAPTURES_SCHEMA),
        make_df(spark, entries, LIST_ENTRIES_SCHEMA),
    )

    def is_allowed(fetch_time: int) -> bool:
        return ["remove", *(action for time, action in history if time <= fetch_time)][
            -1
        ] == "remove"

    assert collect_sorted(result, "page_id", "kept") == sorted(
        (time, is_allowed(time)) for time in fetch_times
    )


def test_empty_captures_or_entries(spark):
    assert (
        filter_captures(
            make_df(spark, [], CAPTURES_SCHEMA),
            make_df(spark, LIST_ENTRIES, LIST_ENTRIES_SCHEMA),
        ).count()
        == 0
    )
    captures = make_df(
        spark, [(1, "http://bad.example", timestamp_at(days=2))], CAPTURES_SCHEMA
    )
    result = filter_captures(captures, make_df(spark, [], LIST_ENTRIES_SCHEMA))
    assert collect_sorted(result, "host", "kept") == [("bad.example", True)]
