"""Tests for the Jaccard similarity join, checked against an all-pairs comparison."""

import random

import pytest
from pyspark.sql.functions import array_repeat, col, concat_ws, get, lit

from reelkin.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from reelkin.settings import MAX_GROUP_ROWS, session_settings
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    documents,
    sort_rows,
    ascii_lower,
    edge_case_texts,
    random_text,
    split_words,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def brute_force(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    def make_shingles(words: list[str]) -> set:
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [make_shingles(split_words(ascii_lower(text))) for _, text in rows]
    neighbors = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if a and i != j and 100 * len(a & b) >= threshold_pct * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    results = []
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while frontier := set().union(*(neighbors[j] for j in component)) - component:
            component |= frontier
        component_id = min(
            (rows[j][0] for j in component if rows[j][0] is not None), default=None
        )
        results.append((doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])))
    return sort_rows(results)


def make_corpus(rng: random.Random) -> list[tuple]:
    """Build a corpus of near-duplicates.

    It contains one large cluster, several small clusters, a chain of overlapping texts,
    texts with shared boilerplate, and a pair of very long texts.
    """

    def apply_edits(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = rng.choice(["", "other", "two more"])
        return " ".join(words)

    common_text, boilerplate, long_text, chain_text = (
        random_text(rng, n) for n in (80, 30, 8000, 200)
    )
    texts = [apply_edits(common_text, rng.randrange(4)) for _ in range(90)]
    for original in (random_text(rng, rng.randrange(1, 150)) for _ in range(30)):
        texts += [apply_edits(original, rng.randrange(3)) for _ in range(3)]
    texts += [
        " ".join(chain_text.split()[start : start + 60]) for start in range(0, 140, 5)
    ]
    texts += [f"{boilerplate} {random_text(rng, rng.randrange(8))}" for _ in range(25)]
    texts += [
        long_text,
        apply_edits(long_text, 50),
        "ONE",
        "a b",
        "a  B\n",
        "a b a b a b",
        "b a b a b a b a",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, common_text), *edge_case_texts(rng)]


@pytest.mark.parametrize(
    "width, percent, group_rows", [(5, 80, 250_000), (5, 80, 1600), (2, 50, 2500)]
)
def test_clusters_and_link_counts_match_brute_force(spark, width, percent, group_rows):
    rows = make_corpus(random.Random(group_rows))
    with session_settings(spark, {MAX_GROUP_ROWS: str(group_rows)}):
        clusters_df = cluster_near_duplicates(
            documents(spark, rows), width, percent / 100
        )
    assert collect_sorted(clusters_df, *RESULT_COLUMNS) == brute_force(
        rows, width, percent
    )


def test_templated_documents_avoid_all_pairs_comparison(spark):
    """Comparing all pairs in this input would take billions of comparisons."""
    template_index = (col("id") % 2).cast("int")
    template = get(
        lit([random_text(random.Random(seed), 16) for seed in (0, 1)]), template_index
    )
    # With one unique word each, two texts share 12 of 14 shingles; with two, 12 of 16.
    text = concat_ws(
        " ", template, array_repeat(col("id").cast("string"), 1 + template_index)
    )
    docs_df = spark.range(100_000).select(col("id").alias("doc_id"), text.alias("text"))
    clusters_df = cluster_near_duplicates(docs_df).selectExpr(
        "doc_id % 2", "component_id = doc_id", "n_links"
    )
    assert collect_sorted(clusters_df.groupBy(*clusters_df.columns).count()) == [
        (0, False, 49_999, 49_999),
        (0, True, 49_999, 1),
        (1, True, 0, 50_000),
    ]


def test_keeps_one_document_per_cluster(spark):
    words = [f"w{n}" for n in range(15)]
    # Sharing 8 of 10 shingles is exactly the 0.8 threshold; 8 of 11 is below it.
    superset = " ".join(words[:14])
    subset = " ".join(words[:12])
    dissimilar = " ".join(words[:12] + [*"xyz"])
    docs_df = documents(
        spark,
        [(5, superset), (3, subset), (3, subset), (4, dissimilar), (6, ""), (7, None)],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (3, subset),
        (4, dissimilar),
        (6, ""),
        (7, None),
    ]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
