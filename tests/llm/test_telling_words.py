"""Tests for discriminative word selection: only the injected marker words are learned."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelkin.llm.telling_words import DiscriminativeWords, learn_discriminative_words
from tests.helpers import make_df
from tests.llm.corpora import documents, edge_case_texts, random_text

LABELS_SCHEMA = "doc_id bigint, label int"
# Synthetic placeholders for insults.
MARKER_WORDS = [b"blorp", b"grunk", b"snarf"]


def test_learns_marker_words_despite_edge_cases_and_duplicates(spark):
    rng, rows, labels = random.Random(5), [], []
    for doc_id in range(900):
        marker = f"{rng.choice(MARKER_WORDS).decode().title()}! " * (doc_id % 5 == 0)
        rows.append((doc_id, f"{random_text(rng, 30)} {marker}{random_text(rng, 30)}"))
        labels.append((doc_id, int(bool(marker))))
    rows += [(doc_id, "one much copied text") for doc_id in range(1000, 1200)]
    labels += [(doc_id, 1) for doc_id in range(1000, 1200)]
    rows += [*edge_case_texts(rng), (2000, random_text(rng, 80_000))]
    labels += [
        (9000, 0),
        (9001, 0),
        (9003, None),
        (9005, 0),
        (None, 1),
        (2000, 0),
        (3000, 1),
    ]
    input_dfs = documents(spark, rows), make_df(spark, labels, LABELS_SCHEMA)
    vocab = learn_discriminative_words(*input_dfs, max_labeled=5000, max_words=100)
    assert sorted(vocab.words.to_pylist()) == MARKER_WORDS and vocab.speaks_for.all()
    assert (
        learn_discriminative_words(*input_dfs, max_labeled=5000, max_words=2).words
        == vocab.words[:2]
    )


@pytest.mark.parametrize(
    ("rows", "verdicts"),
    [
        ([], [(1, 1)]),
        ([(1, "some words")], []),
        ([(1, None), (2, "")], [(1, 0), (2, 1)]),
        ([(n, f"all alike {n}") for n in range(50)], [(n, 1) for n in range(50)]),
    ],
    ids=["no documents", "no labels", "no words", "one class"],
)
def test_degenerate_training_data_yields_empty_vocabulary(spark, rows, verdicts):
    vocab = learn_discriminative_words(
        documents(spark, rows), make_df(spark, verdicts, LABELS_SCHEMA), 99, 8
    )
    assert (
        len(vocab.words) == 0
        and not vocab.evidence(pa.array([b"some words", b""])).any()
    )


def test_counts_distinct_whole_word_matches_at_any_position():
    vocab = DiscriminativeWords(pa.array(MARKER_WORDS), np.array([1, 1, 0]))
    texts = pa.array(
        [b"Blorp, blorp and grunk", b"blorps", b"", b"x " * 9999 + b"(snarf)"]
    )
    log_counts, density = np.hsplit(vocab.evidence(texts), 2)
    assert np.expm1(log_counts).round().tolist() == [[0, 2], [0, 0], [0, 0], [1, 0]]
    assert density**2 == pytest.approx(np.array([[0, 0.5], [0, 0], [0, 0], [1e-4, 0]]))
