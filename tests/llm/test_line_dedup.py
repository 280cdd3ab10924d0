"""Tests for line deduplication, checked against all-pairs edit distances."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import line_dedup
from reelkin.llm.edit_distance import bounded_levenshtein
from reelkin.llm.line_dedup import (
    dedup_lines,
    drop_duplicate_lines,
    find_duplicate_lines,
)
from reelkin.llm.line_segments import Segmenter
from tests.helpers import collect_sorted
from tests.llm.corpora import documents, sort_rows, edge_case_texts, random_text

TEMPLATE = "This page was last changed in revision {} of the archive"


def levenshtein(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        diagonal, row[0] = row[0], i
        for j, target_char in enumerate(target, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (source_char != target_char)
            )
    return row[-1]


def add_typos(rng: random.Random, line: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random character insertions, deletions or substitutions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = line[:pos] + rng.choice(["", "a", "é"]) + line[pos + rng.randrange(2) :]
    return line


@settings(deadline=None, max_examples=1000)
@given(st.text("abé", max_size=25), st.integers(0, 8), st.integers(0, 6), st.integers())
def test_bounded_levenshtein_is_exact_within_limit(line, n_edits, limit, seed):
    edited_line = add_typos(random.Random(seed), line, n_edits)
    distance = levenshtein(line, edited_line)
    actual = bounded_levenshtein(
        *(np.array([*map(ord, text)]) for text in (line, edited_line)), limit
    )
    assert actual == (distance if distance <= limit else None)


def assert_equals_brute_force(spark, texts: list[str], max_edits: int) -> None:
    """Assert that the detected duplicates match an all-pairs comparison in DuckDB.

    The lines are grouped into five-line documents. Short lines must match exactly.
    """
    lines = [(*divmod(index, 5), line) for index, line in enumerate(texts)]
    rows = [
        (start // 5, "\n".join(texts[start : start + 5]))
        for start in range(0, len(texts), 5)
    ]
    with duckdb.connect() as connection:
        connection.execute("CREATE TABLE lines(doc_id int, line_no int, line text)")
        # DuckDB counts edits in bytes, so replace the multibyte character with an unused ASCII one.
        ascii_lines = [(*line_key, line.replace("é", "~")) for *line_key, line in lines]
        connection.executemany("INSERT INTO lines VALUES (?, ?, ?)", ascii_lines)
        expected = connection.sql(
            """SELECT a.doc_id, a.line_no, b.doc_id, b.line_no, levenshtein(a.line, b.line) AS n
            FROM lines a JOIN lines b ON (b.doc_id, b.line_no) < (a.doc_id, a.line_no)
            WHERE (n = 0 AND trim(a.line) <> '')
                OR (n <= ? AND least(length(a.line), length(b.line)) >= 10)
            QUALIFY row_number() OVER (
                PARTITION BY a.doc_id, a.line_no ORDER BY b.doc_id, b.line_no) = 1""",
            params=[max_edits],
        ).fetchall()
    actual_df = find_duplicate_lines(documents(spark, rows), max_edits, min_chars=10)
    assert collect_sorted(actual_df.drop("text_key")) == sorted(expected)


def fill_template(rng: random.Random, template: str, count: int) -> list[str]:
    return [template.format(rng.randbytes(8).hex()) for _ in range(count)]


@pytest.mark.parametrize("max_edits", [1, 3])
def test_duplicates_match_brute_force(spark, any_limits, max_edits):
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices("abcé ", k=rng.randrange(8, 40))) for _ in range(25)
    ]
    lines = [
        add_typos(rng, rng.choice(originals), rng.randrange(6)) for _ in range(300)
    ]
    assert_equals_brute_force(spark, lines, max_edits)


def test_short_duplicate_lines_match_brute_force(spark, any_limits):
    short_lines = [
        "Home",
        "Hone",
        "Home ",
        "é",
        "-",
        "",
        " ",
        "Read more",
        "Read more!",
        "Read more!!",
    ]
    assert_equals_brute_force(spark, random.Random(7).choices(short_lines, k=200), 3)


def test_drops_short_lines_only_on_exact_match_and_keeps_paragraph_breaks(spark):
    first_text = "All rights reserved\n\nYes\n \t\nNo"
    rows = [
        (1, first_text),
        (2, "Yet\n\nAll rights reserved\n \t\nNo"),
        (3, "\n".join(["Buy"] * 200)),
    ]
    assert collect_sorted(dedup_lines(documents(spark, rows))) == [
        (1, first_text, 5, 0, 0),
        (2, "Yet\n\n \t", 5, 2, 0),
        (3, "Buy", 200, 199, 0),
    ]


def test_skewed_templated_and_near_duplicate_lines_match_brute_force(
    spark, tight_limits
):
    rng = random.Random(4)
    lines = fill_template(rng, TEMPLATE, 150) + fill_template(rng, "{} was here", 60)
    lines += [add_typos(rng, rng.choice(lines), rng.randrange(6)) for _ in range(200)]
    lines += [
        add_typos(rng, "Read more about it", rng.randrange(4)) for _ in range(100)
    ]
    rng.shuffle(lines)
    assert_equals_brute_force(spark, lines, 3)


@settings(deadline=None, max_examples=500)
@given(st.integers(5, 90), st.integers(0, 4), st.integers(0, 2**32))
def test_similar_lines_share_join_key_for_any_segment_frequencies(
    length, max_edits, seed
):
    rng = random.Random(seed)
    line = "".join(rng.choices("abcdefghé文", k=length + max_edits))
    lines = pa.array(sorted([line, add_typos(rng, line, max_edits)], key=len))
    segmenter = Segmenter(max_edits, 5, (1, 2, 4, 8))
    frequencies = np.array(
        rng.choices(range(99), k=len(segmenter.own_segments(lines)[0]))
    )
    _, keys, line_indices, is_indexed = segmenter.entries(lines, frequencies)
    assert np.bincount(line_indices[is_indexed]).tolist() == [max_edits + 1] * 2
    assert set(keys[is_indexed & (line_indices == 0)]) & set(keys[line_indices == 1])


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    original_tiles = line_dedup._tiles
    tile_row_counts = []

    def tiles_spy(postings):
        tile_row_counts.append(original_tiles(postings).count())
        return original_tiles(postings)

    monkeypatch.setattr(line_dedup, "_tiles", tiles_spy)
    lines = fill_template(random.Random(8), TEMPLATE, 6000)
    docs_df = documents(spark, [*enumerate(lines), (6000, f"{lines[17]}!")])
    assert collect_sorted(
        find_duplicate_lines(docs_df), "doc_id", "original_doc_id"
    ) == [(6000, 17)]
    assert sum(tile_row_counts) <= 5 * len(lines)


def test_handles_edge_case_rows_and_very_long_lines(spark):
    rng = random.Random(6)
    long_line = random_text(rng, 40_000)
    rows = edge_case_texts(rng)
    long_rows = [
        (1, f"{long_line}\nshort\nshort"),
        (2, f"start\nX{long_line}Y\n\n{long_line}\n"),
    ]
    actual = collect_sorted(dedup_lines(documents(spark, rows + long_rows)))
    unchanged = [
        (*row, 0 if row[1] is None else row[1].count("\n") + 1, 0, 0) for row in rows
    ]
    changed = [(1, f"{long_line}\nshort", 3, 1, 0), (2, "start\n\n", 5, 2, 1)]
    assert actual == sort_rows(unchanged + changed)


def test_preserves_schema_and_drops_documents_emptied_by_dedup(spark):
    boilerplate = "All rights are reserved by the author"
    rows = [
        (1, boilerplate, 99),
        (2, f"{boilerplate}.\nMine", 0),
        (3, f"{boilerplate}\n ", 0),
        (4, "", None),
    ]
    docs_df = documents(spark, rows, "doc_id bigint, text string, n_chars bigint")
    deduped_df = drop_duplicate_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduped_df, "doc_id", "text", "n_chars") == [
        rows[0],
        (2, "Mine", 4),
        rows[3],
    ]


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
