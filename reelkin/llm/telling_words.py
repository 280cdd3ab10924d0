"""Feature selection of words that predict a binary label, such as insults or spam terms.

Feature hashing dilutes a rare word among the other words in its bucket, and per-word weights would
need many examples of each word. Instead, words strongly associated with a label are pooled into
aggregate count features.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from reelkin.llm.arrays import distinct, get_parent_indices
from reelkin.llm.blocks import Block, BlockTable
from reelkin.llm.columns import text_or_empty
from reelkin.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    TokenizedTexts,
    hash_strings,
    split_words,
)
from reelkin.sources.workspace import scratch_scope

# A word is discriminative if its G-test statistic is significant at p < 0.001 and it shifts the
# log-odds of the label by more than _MIN_ASSOCIATION.
_SIGNIFICANCE_THRESHOLD = 12
_MIN_ASSOCIATION = 2.5


@dataclass(frozen=True)
class DiscriminativeWords:
    """Lowercase ``words``, split on punctuation, and the 0/1 label each predicts (``speaks_for``)."""

    words: pa.Array
    speaks_for: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return per-text log1p counts and sqrt densities of distinct words predicting 0 and 1."""
        tokens = split_words(texts, PUNCTUATION_SPLIT_TABLE)
        doc_indices, word_ids = _get_distinct_doc_words(tokens)
        match_indices = (
            pc.index_in(tokens.vocabulary, self.words).fill_null(-1).to_numpy()
        )
        word_labels = np.append(self.speaks_for, -1)[match_indices][word_ids]
        hits = np.column_stack(
            [
                np.bincount(doc_indices[word_labels == n], minlength=len(texts))
                for n in (0, 1)
            ]
        )
        density = hits / np.maximum(np.diff(tokens.bounds), 1)[:, None]
        return np.column_stack([np.log1p(hits), np.sqrt(density)])


def learn_discriminative_words(
    docs: DataFrame, labels: DataFrame, max_labeled: int, max_words: int
) -> DiscriminativeWords:
    """Select the top ``max_words`` words for predicting ``labels`` (one ``label`` per ``doc_id``).

    Words are counted in Spark over the full text of at most ``max_labeled`` documents, sampled by
    hash. Null IDs and labels are ignored, an ID with multiple texts uses the lexicographically
    smallest, and identical texts with the same label are deduplicated. Ties are broken by word in
    ascending order. Null texts have no words, and the result is empty unless both labels occur.
    """
    sampled_labels = (
        labels.dropna().orderBy(xxhash64("doc_id"), "doc_id").limit(max_labeled)
    )
    examples = (
        docs.select(col("doc_id").cast("long"), text_or_empty().cast("binary"))
        .toDF("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
        .distinct()
    )
    with scratch_scope(docs.sparkSession):
        blocks = BlockTable.store(
            examples,
            _count_words_by_label,
            n_words=lambda block: len(block["words"]),
            n_texts=lambda block: len(block["label"]),
            n_ones=lambda block: block["label"].to_numpy().sum(),
        )
        n_words, n_texts, n_positive = map(
            blocks.figures.get, ("n_words", "n_texts", "n_ones")
        )
        if not 0 < n_positive < n_texts:
            return DiscriminativeWords(pa.array([], pa.binary()), np.empty(0, np.int32))
        significant_words = blocks.map(
            partial(_select_significant_words, n_positive / n_texts),
            "word binary, ratio double, speaks_for int",
            [blocks.count(_get_word_counts, n_words)],
        )
        top_words = (
            significant_words.distinct()
            .orderBy(desc("ratio"), "word")
            .limit(max_words)
            .toArrow()
        )
    return DiscriminativeWords(
        top_words["word"].combine_chunks(), top_words["speaks_for"].to_numpy()
    )


def _count_words_by_label(rows: pa.RecordBatch) -> dict:
    """Return a block's words, sorted by hash, with their document frequency for each label."""
    tokens = split_words(rows["text"], PUNCTUATION_SPLIT_TABLE)
    doc_indices, word_ids = _get_distinct_doc_words(tokens)
    hashes = hash_strings(tokens.vocabulary)
    labels = rows["label"].to_numpy()
    counts = np.bincount(
        2 * word_ids + labels[doc_indices], minlength=2 * len(hashes)
    ).reshape(-1, 2)
    order = np.argsort(hashes)
    return {
        "words": tokens.vocabulary.take(order),
        "hashes": hashes[order],
        "counts": counts[order].ravel(),
        "label": labels,
    }


def _get_word_counts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return block["hashes"].to_numpy(), block["counts"].to_numpy().reshape(-1, 2)


def _select_significant_words(
    share: float, _: int, block: Block, totals: np.ndarray
) -> pa.Table:
    """Select a block's discriminative words by a G-test against the positive rate ``share``."""
    counts = totals.reshape(-1, 2)
    priors = np.array([1 - share, share])
    expected = counts.sum(axis=1, keepdims=True) * priors
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    log_odds_shift = np.diff(np.log1p(counts / priors))[:, 0]
    columns = {
        "word": block["words"],
        "ratio": g_statistic,
        "speaks_for": (log_odds_shift > 0).astype(np.int32),
    }
    return pa.table(columns).filter(
        (g_statistic > _SIGNIFICANCE_THRESHOLD)
        & (np.abs(log_odds_shift) > _MIN_ASSOCIATION)
    )


def _get_distinct_doc_words(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, word ID) pairs as two parallel arrays."""
    pairs = distinct(get_parent_indices(np.diff(tokens.bounds)) << 32 | tokens.ids)
    return pairs >> 32, pairs & 0xFFFFFFFF
