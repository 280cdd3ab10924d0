"""Tests for co-training accuracy on unlabeled documents."""

import random

import pytest

from reelkin.llm.co_training import CoTrainingConfig, classify_quality
from tests.helpers import make_df, collect_sorted
from tests.llm.corpora import documents, edge_case_texts, random_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, source string, lang string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_both_views_add_pseudo_labels_and_classify_unlabeled_documents(spark):
    rng, rows = random.Random(11), []
    for doc_id in range(1500):
        is_high_quality, text = doc_id % 3 > 0, random_text(rng, rng.randrange(30, 90))
        # Most low-quality documents are uppercase with exclamation marks and use separate sources.
        if not is_high_quality and rng.random() < 0.85:
            text = text.upper().replace(" ", "!! ")
        source = rng.choice(
            ["news", "books"]
            if is_high_quality or rng.random() < 0.15
            else ["farm", "ads"]
        )
        rows.append((doc_id, text, source, "en", len(text)))
    rows += [
        (*row, None, None, None)
        for row in [*edge_case_texts(rng), (2000, random_text(rng, 80_000))]
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(300)]
    labels += [(1, 1), (300, 0), (300, 1), (301, None), (None, 1)]
    config = CoTrainingConfig(max_labeled=250, turns=2, growth=100)
    docs_df = documents(spark, rows, DOCUMENTS_SCHEMA)
    scores = classify_quality(
        docs_df, documents(spark, labels, LABELS_SCHEMA), plan=config
    ).toPandas()

    assert len(scores) == len(rows) and scores.score.between(0, 1).all()
    assert scores.label.count() == 300
    unlabeled = scores[scores.doc_id.between(300, 1499)]
    is_high_quality = unlabeled.doc_id % 3 > 0
    accuracy = {
        column: ((unlabeled[column] >= 0.5) == is_high_quality).mean()
        for column in ("score", "content_score", "metadata_score")
    }
    assert accuracy["score"] > 0.97 and accuracy["score"] == max(accuracy.values())
    assert unlabeled.score.mean() == pytest.approx(is_high_quality.mean(), abs=0.05)
    pseudo_labeled = unlabeled.dropna(subset="taught_by")
    assert (
        set(pseudo_labeled.taught_by) == {"content", "metadata"}
        and 300 < len(pseudo_labeled) <= 400
    )
    assert (pseudo_labeled.pseudo_label == (pseudo_labeled.doc_id % 3 > 0)).mean() > 0.9


def test_handles_empty_labels_or_documents(spark):
    labels_df = make_df(spark, [], LABELS_SCHEMA)
    config = CoTrainingConfig(turns=1)
    docs_df = documents(spark, [(1, "Some text.", "news", "en", 10)], DOCUMENTS_SCHEMA)
    assert collect_sorted(
        classify_quality(docs_df, labels_df, plan=config), "score", "kept"
    ) == [(0.5, True)]
    assert (
        classify_quality(
            documents(spark, [], DOCUMENTS_SCHEMA), labels_df, plan=config
        ).count()
        == 0
    )
