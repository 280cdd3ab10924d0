"""Test substring deduplication against a brute-force count of every sliding window."""

import random
from collections import Counter
from itertools import groupby

import pytest

from reelkin.llm.suffix_dedup import remove_duplicate_substrings
from tests.helpers import collect_sorted
from tests.llm.corpora import documents, sort_rows, edge_case_texts, random_text


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                duplicate_mask[i : i + width] = b"\1" * width
        runs = [
            list(run)
            for flag, run in groupby(range(len(text)), duplicate_mask.__getitem__)
            if flag
        ]
        deduplicated = bytes(
            byte for byte, flag in zip(text, duplicate_mask) if not flag
        )
        results.append(
            (
                doc_id,
                len(text),
                sum(duplicate_mask),
                [(r[0], r[-1] + 1) for r in runs],
                deduplicated,
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("width, shard_bytes", [(200, 500_000), (200, 700), (12, 90)])
def test_deduplication_matches_brute_force(spark, any_limits, width, shard_bytes):
    rng = random.Random(shard_bytes)
    passages = [random_text(rng, rng.randrange(width // 2)) for _ in range(12)] + [
        "ab" * width
    ]

    def random_fragment() -> str:
        passage = rng.choice(passages)
        return rng.choice(
            [passage, passage[rng.randrange(width) :], random_text(rng, 3), "\0"]
        )

    rows = [
        (n, "".join(random_fragment() for _ in range(rng.randrange(6))))
        for n in range(80)
    ]
    rows += edge_case_texts(rng)
    result = remove_duplicate_substrings(documents(spark, rows), width, shard_bytes)
    assert collect_sorted(result) == brute_force(rows, width)


def test_min_length_is_exact_and_adjacent_spans_are_merged(spark):
    digits = "".join(f"{n:04d}" for n in range(150))
    first = digits[:200]
    second = digits[200:400]
    too_short = digits[400:599]
    rows = [
        (1, f"<{first}{second}>"),
        (2, first),
        (3, second),
        (4, too_short),
        (5, too_short),
    ]
    result = collect_sorted(
        remove_duplicate_substrings(documents(spark, rows)), "doc_id", "spans"
    )
    assert result == [
        (1, [(1, 401)]),
        (2, [(0, 200)]),
        (3, [(0, 200)]),
        (4, []),
        (5, []),
    ]


def test_document_larger_than_shard_size(spark):
    text = random.Random(7).randbytes(1_200_000).hex()
    rows = [(1, f"{text}|{text[499_900:500_300]}")]
    spans = [(499_900, 500_300), (2_400_001, 2_400_401)]
    assert collect_sorted(
        remove_duplicate_substrings(documents(spark, rows)), "spans"
    ) == [(spans,)]


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
