"""Tests for language-model scores, checked against brute force and on held-out text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelkin.llm.blocks import BlockTable
from reelkin.llm.language_model import fit_mixture, score_documents
from tests.helpers import executed_plan, collect_sorted
from tests.llm.corpora import (
    documents,
    sort_rows,
    ascii_lower,
    edge_case_texts,
    split_words,
)


def held_out():
    return col("doc_id") % 5 == 2


def markov_text(rng: random.Random, n_words: int) -> str:
    """Generate text from a noisy second-order Markov chain."""
    word_ids = [rng.randrange(12), rng.randrange(12)]
    while len(word_ids) < n_words:
        likely_next_id = (word_ids[-2] + 5 * word_ids[-1]) % 12
        word_ids.append(likely_next_id if rng.random() < 0.8 else rng.randrange(30))
    return " ".join(f"w{word_id}" for word_id in word_ids)


def brute_force(rows: list[tuple]) -> list[tuple]:
    """Compute reference scores by deleted interpolation, without rounding held-out estimates."""

    def make_trigrams(text: str | None) -> list[tuple]:
        tokens = [" ", " ", *split_words(ascii_lower(text)), "\n"]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def count_ngrams(grams: list[tuple]) -> Counter:
        ngram_counts = Counter(gram[start:] for gram in grams for start in range(3))
        return ngram_counts + Counter(
            (*gram[start:2], None) for gram in grams for start in range(3)
        )

    def estimate_probs(
        gram: tuple, deleted_counts: Counter
    ) -> tuple[tuple, list[float]]:
        estimates, bucket = [1 / (vocab_size + 1)], (0, 0)
        for start in (2, 1, 0):
            context = (*gram[start:2], None)
            if context_count := counts[context] - deleted_counts[context]:
                estimates.append(
                    (counts[gram[start:]] - deleted_counts[gram[start:]])
                    / context_count
                )
                bucket = (3 - start, context_count.bit_length() if start < 2 else 0)
        return bucket, estimates

    held_out_mask = [
        doc_id is not None and doc_id >= 0 and doc_id % 5 == 2 for doc_id, _ in rows
    ]
    train_docs = [
        make_trigrams(text)
        for (_, text), is_held_out in zip(rows, held_out_mask)
        if not is_held_out
    ]
    counts = count_ngrams([gram for grams in train_docs for gram in grams])
    n_tokens = counts[(None,)]
    vocab_size = len({g[2] for grams in train_docs for g in grams})
    estimates_by_bucket = defaultdict(list)
    for grams in train_docs:
        doc_counts = count_ngrams(grams)
        for bucket, estimates in (estimate_probs(gram, doc_counts) for gram in grams):
            estimates_by_bucket[bucket].append(estimates)
    weights = {
        key: fit_mixture(np.array(samples), np.ones(len(samples)))
        for key, samples in estimates_by_bucket.items()
    }

    results = []
    for (doc_id, text), is_held_out in zip(rows, held_out_mask):
        unigram_counts = [counts[gram[2:]] for gram in make_trigrams(text)]
        unigram_score = sum(
            math.log10((n + 1) / (n_tokens + vocab_size + 1)) for n in unigram_counts
        )
        token_estimates = (
            estimate_probs(gram, Counter()) for gram in make_trigrams(text)
        )
        score = sum(
            math.log10(np.average(p, weights=weights.get(key)))
            for key, p in token_estimates
        )
        results.append(
            (
                doc_id,
                is_held_out,
                len(unigram_counts),
                np.count_nonzero(unigram_counts),
                n_tokens,
                unigram_score,
                score,
            )
        )
    return sort_rows(results)


def test_scores_match_brute_force_and_beat_unigram_baseline(spark):
    rng = random.Random(3)
    rows = [
        (n, markov_text(rng, rng.randrange(2, 120))) for n in range(200)
    ] + edge_case_texts(rng)
    rows.append((202, markov_text(rng, 20_000)))
    actual = collect_sorted(score_documents(documents(spark, rows), held_out()))
    expected = brute_force(rows)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert [row[6] for row in actual] == pytest.approx(
        [row[6] for row in expected], rel=0.03
    )
    held_out_rows = [row for row in actual if row[1]]
    assert sum(row[6] for row in held_out_rows) > 0.75 * sum(
        row[5] for row in held_out_rows
    )


def test_held_out_documents_do_not_leak_into_training(spark):
    rng = random.Random(4)
    rows = [(n, markov_text(rng, 50)) for n in range(30)]
    scores = [
        collect_sorted(
            score_documents(documents(spark, rows + extra_rows), held_out(), 2),
            "doc_id",
            "score",
        )
        for extra_rows in ([], [(32, "w1 w2 novel " * 500)])
    ]
    assert dict(scores[0]) == pytest.approx(dict(scores[1][:-1]), rel=1e-9)


def test_expectation_maximization_recovers_mixture_weights():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]]).T
    weights = fit_mixture(components, 1e7 * components @ [0.25, 0.75])
    assert weights == pytest.approx([0.25, 0.75], abs=1e-4)


def test_handles_empty_training_set_or_empty_input(spark):
    scores_df = score_documents(documents(spark, [(2, "all new")]), held_out(), 2)
    assert collect_sorted(scores_df) == [(2, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert score_documents(documents(spark, []), held_out(), 1).count() == 0


def test_both_passes_join_blocks_and_counts_without_a_shuffle(spark, monkeypatch):
    plans, original_meet = [], BlockTable.meet

    def meet_spy(*args):
        result_df = original_meet(*args)
        plans.append(executed_plan(result_df))
        return result_df

    monkeypatch.setattr(BlockTable, "meet", meet_spy)
    rows = edge_case_texts(random.Random(5))
    tables_before = spark.catalog.listTables()
    actual = collect_sorted(score_documents(documents(spark, rows), held_out()))
    assert [row[:5] for row in actual] == [row[:5] for row in brute_force(rows)]
    assert len(plans) >= 2 and not any("Exchange" in plan for plan in plans)
    assert spark.catalog.listTables() == tables_before
