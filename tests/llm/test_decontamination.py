"""Tests for phrase and proximity search, checked against a brute-force scan."""

import random
import re

from reelkin.llm.decontamination import (
    PositionalIndex,
    contamination,
    drop_contaminated,
)
from tests.helpers import make_df, collect_sorted
from tests.llm.corpora import documents, sort_rows, ascii_lower, edge_case_texts

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force(
    text: str | None, items: list[tuple], window_size: int, slop: int
) -> tuple:
    tokens = tokenize(text)
    matched_positions = set()
    exact_ids = set()
    near_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        for offset in range(
            max(len(item_tokens) - window_size + 1, 1) if item_tokens else 0
        ):
            window = item_tokens[offset : offset + window_size]
            for start in (
                start for start, token in enumerate(tokens) if token == window[0]
            ):
                span = iter(tokens[start : start + len(window) + slop])
                if tokens[start : start + len(window)] == window:
                    matched_positions.update(range(start, start + len(window)))
                    exact_ids.add(item_id)
                elif all(term in span for term in window):
                    near_ids.add(item_id)
    sorted_id_lists = (sorted(map(str, ids - {None})) for ids in (exact_ids, near_ids))
    return (
        len(tokens),
        len(matched_positions),
        bool(matched_positions),
        *sorted_id_lists,
    )


def test_contamination_matches_brute_force(spark):
    rng = random.Random(5)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choices(["a ", "B, ", "c_", "é\n", "7. ", "d-", "e "], k=n_words)
        )

    items = [(n, make_text(rng.randrange(3, 9))) for n in range(5, 25)]
    items += [
        (30, "one"),
        (30, "one"),
        (30, make_text(4)),
        (None, make_text(3)),
        (31, None),
        (32, "?!"),
    ]
    rows = [(n, make_text(n)) for n in range(120)] + [
        (500, make_text(30_000)),
        *edge_case_texts(rng),
    ]
    report_df = contamination(
        documents(spark, rows), make_df(spark, items, ITEMS_SCHEMA), window=4, slop=2
    )
    expected = sort_rows(
        (doc_id, *brute_force(text, items, 4, 2)) for doc_id, text in rows
    )
    assert collect_sorted(report_df.drop("text_key")) == expected


def test_saved_index_finds_matches_across_benchmark_blocks(spark, tmp_path):
    question = [f"q{n}" for n in range(12)]
    doc_tokens = [
        ["intro", *question, "and", *question[:10]],
        [*question[:4], "indeed", *question[4:10]],
        question[:9],
        question[9:],
    ]
    docs_df = documents(
        spark, [(n, " ".join(tokens)) for n, tokens in enumerate(doc_tokens)]
    )
    PositionalIndex.build(docs_df, tmp_path / "index")
    benchmark_df = make_df(
        spark, [(1, " ".join(question)), (2, "Q10, q11!")], ITEMS_SCHEMA
    )
    matches_df = PositionalIndex.load(spark, tmp_path / "index").matches(
        benchmark_df, item_bytes=20
    )
    assert collect_sorted(matches_df.drop("row")) == [
        (0, "1", True, 1, 13),
        (0, "1", True, 14, 24),
        (0, "2", True, 11, 13),
        (1, "1", False, 0, 11),
        (3, "2", True, 1, 3),
    ]


def test_multi_block_benchmark_is_not_collected_to_driver(
    spark, any_limits, monkeypatch
):
    def fail_on_collect(*_):
        raise AssertionError("Rows were collected.")

    questions = [
        " ".join(f"q{item_id}w{n}" for n in range(11)) for item_id in range(60)
    ]
    docs_df = documents(spark, [(n, f"intro {questions[n]}") for n in range(0, 60, 2)])
    benchmark_df = make_df(
        spark, [*enumerate(questions), (60, None), (61, "?!" * 400)], ITEMS_SCHEMA
    )
    index = PositionalIndex.build(docs_df)
    with monkeypatch.context() as patch:
        for method_name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(benchmark_df), method_name, fail_on_collect)
        matches_df = index.matches(benchmark_df, item_bytes=300)
    assert collect_sorted(matches_df.drop("row")) == [
        (n, str(n), True, 1, 12) for n in range(0, 60, 2)
    ]


def test_phrases_do_not_match_across_document_boundaries(spark):
    docs_df = documents(
        spark, [(n, "end start") for n in range(40)] + [(None, "start end")] * 2
    )
    clean_df = drop_contaminated(
        docs_df, make_df(spark, [(1, "start end")], ITEMS_SCHEMA)
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted(clean_df, "doc_id") == [(n,) for n in range(40)]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        contamination(
            documents(spark, []), make_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    report_df = contamination(
        documents(spark, [(1, "a b")]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted(report_df.drop("text_key")) == [(1, 2, 0, False, [], [])]
