"""Test the corpus queries on the sample tables against SQL, brute force or held-out labels."""

import hashlib
import html
import re
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelkin.llm import queries
from reelkin.llm.__main__ import main
from reelkin.llm.co_training import classify_quality
from reelkin.llm.tables import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import collect_sorted
from tests.llm import test_decontamination, test_quality_rules, test_suffix_dedup


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    values = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pydict()
    return sorted(zip(*values.values()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return table(sample_dir, "documents", "doc_id", "text")


def test_quality_verdicts(spark, sample_dir, texts):
    verdicts = collect_sorted(queries.quality_verdicts(spark, sample_dir))
    counts = [
        (doc_id, *test_quality_rules.expected_counts(text)) for doc_id, text in texts
    ]
    assert [row[:7] for row in verdicts] == [
        (*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in counts
    ]
    assert not any(row[6] and row[7] for row in verdicts)
    labels = dict(table(sample_dir, "labels", "doc_id", "quality"))
    matches = [
        row[7] == labels[row[0]] for row in verdicts if row[0] in labels and not row[6]
    ]
    assert sum(matches) > 0.99 * len(matches)


def test_language_model_scores(spark, sample_dir, texts):
    scores = (
        queries.language_model_scores(spark, sample_dir)
        .toPandas()
        .sort_values("doc_id")
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id, _ in texts
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )


def test_page_texts_match_article_content(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<.*?>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(text).split()) for text in blocks if text.strip()
        )

    pages = table(sample_dir, "pages", "page_id", "html")
    actual = collect_sorted(queries.page_texts(spark, sample_dir), "page_id", "text")
    assert actual == [(page_id, extract_article_text(page)) for page_id, page in pages]


def test_near_duplicate_groups(spark, sample_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_quality_classifier_accuracy_on_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores = classify_quality(docs, labels.where("doc_id % 2 = 0"))
    held_out = collect_sorted(
        scores.join(labels.where("doc_id % 2 = 1"), "doc_id"), "kept", "quality"
    )
    assert sum(predicted == label for predicted, label in held_out) > 0.97 * len(
        held_out
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(
    spark, sample_dir, tmp_path
):
    large_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs, labels = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.where("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    scores = queries.quality_scores(spark, str(tmp_path)).withColumnRenamed(
        "toxic", "flagged"
    )
    assert scores.count() == docs.count()
    held_out = scores.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert held_out.flagged[held_out.toxic == 1].mean() > 0.9
    assert held_out.flagged[held_out.toxic == 0].mean() < 0.01


def test_benchmark_overlap(spark, sample_dir, texts):
    ngram_index = {}
    for item_id, text in table(sample_dir, "benchmark", "item_id", "text"):
        terms = test_decontamination.tokenize(text)
        for start in range(len(terms) - 9):
            ngram_index.setdefault(tuple(terms[start : start + 10]), set()).add(
                str(item_id)
            )
    expected = []
    for doc_id, text in texts:
        words = test_decontamination.tokenize(text)
        covered = set()
        item_ids = set()
        for start in range(len(words)):
            if matched_ids := ngram_index.get(tuple(words[start : start + 10])):
                covered.update(range(start, start + 10))
                item_ids |= matched_ids
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (doc_id, len(words), len(covered), len(item_ids), digest, bool(covered))
        )
    assert (
        collect_sorted(
            queries.benchmark_overlap(spark, sample_dir).drop("n_near_items")
        )
        == expected
    )


def test_repeated_passages(spark, sample_dir, texts):
    assert collect_sorted(queries.repeated_passages(spark, sample_dir)) == [
        (*counts, len(spans), hashlib.sha256(deduplicated).hexdigest())
        for *counts, spans, deduplicated in test_suffix_dedup.brute_force(texts, 200)
    ]


def test_cli_saves_query_result(spark, sample_dir, texts, tmp_path):
    main(
        [
            "training-batches",
            f"--data-dir={sample_dir}",
            f"--save-to={tmp_path}/batches",
        ]
    )
    batches = pq.read_table(tmp_path / "batches").to_pandas()
    assert sorted(batches.doc_id[batches.piece == 0]) == [doc_id for doc_id, _ in texts]
    assert batches.n_tokens.sum() > 0.9 * batches.padded_length.sum()
