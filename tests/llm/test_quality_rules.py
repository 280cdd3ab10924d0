"""Tests for quality rules: counts against a brute-force reference, and threshold behavior."""

import random
import re
from collections import Counter

from reelkin.llm.quality_rules import QualityRule, apply_rules, filter_passing_documents
from tests.helpers import executed_plan, collect_sorted
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_texts,
    random_text,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    covered = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "b ", "A ", "é#", "\n", "\n", "\r", " "]
    rows = [
        (n, "".join(rng.choices(parts, k=n))) for n in range(150)
    ] + edge_case_texts(rng)
    rows.append((200, random_text(rng, 60_000) + " again and again" * 20_000))
    actual = collect_sorted(
        apply_rules(documents(spark, rows)), "doc_id", *COUNT_COLUMNS
    )
    assert actual == sort_rows(
        (doc_id, *expected_counts(text)) for doc_id, text in rows
    )


def test_each_rule_flags_only_its_own_violation(spark):
    rng = random.Random(2)
    words = random_text(rng, 120).split()
    # Synthetic low-quality documents, one per rule.
    violations = {
        "too_short": " ".join(words[:9]),
        "word_length": " ".join(word * 5 for word in words[:20]),
        "symbols": " ".join(f"{word}#" for word in words[:20]),
        "few_stop_words": " ".join(word for word in words if len(word) > 3),
        "repeated_lines": "yes\n" * 4 + " ".join(words),
        "bullet_lines": "\n".join(f"- {random_text(rng, 20)}" for _ in range(5)),
        "cut_off_lines": "\n".join(f"{random_text(rng, 20)}..." for _ in range(5)),
        "repeated_phrases": " ".join(words + words[:20]),
        "stuttering": " ".join(f"{word} {word}" for word in words[:20]),
    }
    rows = [*enumerate(violations.values()), (99, " ".join(words))]
    actual = collect_sorted(
        apply_rules(documents(spark, rows)), "doc_id", "failed_rules", "kept"
    )
    assert actual == [
        *((n, [name], False) for n, name in enumerate(violations)),
        (99, [], True),
    ]


def test_thresholds_are_inclusive(spark):
    rules = [
        QualityRule("symbols", "n_symbols", "n_words", high=0.2),
        QualityRule("short", "n_words", low=4),
    ]
    docs = documents(spark, [(1, "a b c d #"), (2, "a b c #"), (3, None)])
    actual = collect_sorted(apply_rules(docs, rules), "doc_id", "failed_rules")
    assert actual == [(1, []), (2, ["symbols"]), (3, ["short"])]


def test_stop_word_rule_skips_non_english_documents(spark):
    text = " ".join(f"sana{n}" for n in range(80))
    rows = [(1, text, "fi"), (2, text, "en"), (3, text, None)]
    docs = documents(spark, rows, "doc_id bigint, text string, lang string")
    assert collect_sorted(filter_passing_documents(docs), "doc_id") == [(1,)]
    assert filter_passing_documents(docs).schema == docs.schema


def test_plan_has_no_python_udf_or_shuffle(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "repeat('word ', id) AS text")
    plan = executed_plan(apply_rules(docs))
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert len(re.findall(r"regexp_extract_all\(text#\d+, \[\^", plan)) == 1


def test_empty_input(spark):
    assert apply_rules(documents(spark, [])).count() == 0
