"""Text scoring using an n-gram model with deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted mean of the uniform distribution and the maximum-likelihood
estimates of every order. The weights are bucketed by the longest context seen in training and the
log2 of its frequency. They are fitted by leave-one-out estimation: each training document is
removed from the counts and predicted from the rest, and expectation-maximization then finds the
weights that maximize the likelihood of those held-out tokens.

N-grams are not pruned, and are identified by 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, shiftright

from reelkin.llm.arrays import HASH_MULTIPLIER, get_parent_indices, hash_uint64
from reelkin.llm.blocks import Block, BlockTable
from reelkin.llm.columns import select_text_bytes
from reelkin.llm.words import hash_strings, word_block
from reelkin.sources.workspace import materialize, scratch_scope

MAX_ORDER = 6

# Words never contain whitespace, so these sentinel tokens cannot clash with a real word.
_START, _END = hash_strings(pa.array([b" start", b" end"]))
_BUCKETS_PER_ORDER = 64
# Held-out tokens are aggregated into histogram cells. A cell packs a bucket with one byte per
# order, holding the estimate quantized to quarter powers of two. This bounds the input to weight
# fitting regardless of corpus size.
_STEPS_PER_HALVING = 4
_ZERO_STEP = 255
_CONVERGENCE_TOLERANCE = 1e-6

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double, perplexity double"
)


class _TrainingStats(NamedTuple):
    n_tokens: int
    n_documents: int
    n_distinct: int


def score_documents(docs: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Tokens are the ASCII-lowercased words plus one end token. For each row, returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score``
    (the log10 probability of the text), ``perplexity``, and ``base_score``, the score of an add-one
    unigram baseline.

    A null or empty text consists of the end token only. Every row is counted and scored, even with
    a null or duplicate id, and rows where ``held_out`` is null are used for training. With no
    training rows, every score is 0. Long texts are not truncated.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {MAX_ORDER}, not {order}.")
    rows = select_text_bytes(docs, coalesce(held_out, lit(False)).alias("held_out"))
    with scratch_scope(docs.sparkSession) as keep:
        blocks = BlockTable.store(
            rows,
            word_block,
            bucketed=True,
            n_tokens=lambda block: _get_token_counts(block).sum(),
            train_tokens=lambda block: _get_token_counts(block)[
                _get_training_mask(block)
            ].sum(),
            train_documents=lambda block: _get_training_mask(block).sum(),
        )
        stats = blocks.figures
        ngram_counts = [
            blocks.count(partial(_count_ngrams, n + 1), stats["n_tokens"])
            for n in range(order)
        ]
        training = _TrainingStats(
            stats["train_tokens"], stats["train_documents"], ngram_counts[0].n_positive
        )
        cells = blocks.map(
            partial(_compute_leave_one_out_cells, training),
            "cell long, n long",
            ngram_counts,
        )
        weights = _fit_interpolation_weights(cells, training, order)
        return keep(
            blocks.map(
                partial(_score_block, training, weights), _SCORES_SCHEMA, ngram_counts
            )
        )


def fit_mixture(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates`` by EM, weighting rows by ``counts``.

    Each column gets a pseudocount of one, so that no weight falls to zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    delta = 1.0
    while delta > _CONVERGENCE_TOLERANCE:
        expected_counts = weights * (counts / (estimates @ weights) @ estimates) + 1
        new_weights = expected_counts / expected_counts.sum()
        weights, delta = new_weights, np.abs(new_weights - weights).max()
    return weights


def _fit_interpolation_weights(
    cells: DataFrame, training: _TrainingStats, order: int
) -> np.ndarray:
    """Fit per-bucket weights for the uniform distribution and each n-gram order."""

    def fit_bucket(group: pa.Table) -> pa.Table:
        group = group.sort_by("cell")
        bucket = group["bucket"][0].as_py()
        cell_keys = group["cell"].to_numpy()
        estimates = [np.full(len(cell_keys), 1 / (training.n_distinct + 1))]
        for n in range(bucket // _BUCKETS_PER_ORDER):
            quantized = cell_keys >> 8 * n & 255
            estimates.append(
                np.where(
                    quantized == _ZERO_STEP, 0, 0.5 ** (quantized / _STEPS_PER_HALVING)
                )
            )
        bucket_weights = fit_mixture(np.column_stack(estimates), group["n"].to_numpy())
        return pa.table({"bucket": [bucket], "weights": [bucket_weights]})

    # Buckets with no held-out tokens default to equal weights over their available orders.
    weights = np.repeat(np.tri(order + 1), _BUCKETS_PER_ORDER, axis=0)
    weights /= weights.sum(axis=1, keepdims=True)
    histogram = cells.groupBy("cell").agg(F.sum("n").alias("n"))
    buckets = histogram.withColumn("bucket", shiftright("cell", 8 * order)).groupBy(
        "bucket"
    )
    fitted = materialize(
        buckets.applyInArrow(fit_bucket, "bucket long, weights array<double>")
    )
    for bucket, bucket_weights in fitted.collect():
        weights[bucket, : len(bucket_weights)] = bucket_weights
    return weights


def _get_token_counts(block: Block) -> np.ndarray:
    return np.diff(block["bounds"].to_numpy()) + 1


def _get_training_mask(block: Block) -> np.ndarray:
    return ~block["held_out"].to_numpy(zero_copy_only=False)


def _lag_tokens(values: np.ndarray, sizes: np.ndarray, fill_value: int) -> np.ndarray:
    """Lag ``values`` by one token within each document, using ``fill_value`` for the first."""
    lagged = np.roll(values, 1)
    lagged[np.cumsum(sizes) - sizes] = fill_value
    return lagged


def _hash_ngrams(block: Block, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n from 1 to ``order``."""
    word_hashes = block["hashes"].to_numpy()[block["ids"].to_numpy()]
    ngrams = tokens = np.insert(word_hashes, block["bounds"].to_numpy()[1:], _END)
    yield ngrams
    for _ in range(1, order):
        ngrams = hash_uint64(
            _lag_tokens(ngrams, _get_token_counts(block), _START) * HASH_MULTIPLIER
            + tokens
        )
        yield ngrams


def _count_ngrams(order: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return all distinct n-grams of one order in the block, with their training-text counts."""
    *_, ngrams = _hash_ngrams(block, order)
    keys, counts = np.unique(ngrams, return_counts=True)
    is_held_out = np.repeat(~_get_training_mask(block), _get_token_counts(block))
    held_out_keys, held_out_counts = np.unique(ngrams[is_held_out], return_counts=True)
    counts[np.searchsorted(keys, held_out_keys)] -= held_out_counts
    return keys, counts


def _estimate_probabilities(
    counts: Sequence[np.ndarray],
    sizes: np.ndarray,
    n_tokens: np.ndarray,
    n_documents: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute each token's bucket and per-order probability estimates from its n-gram ``counts``.

    The context count is the count of the (n-1)-gram ending at the previous token, or the number of
    documents for a document's first token.
    """
    buckets = np.where(n_tokens > 0, _BUCKETS_PER_ORDER, 0)
    estimates = [counts[0] / np.maximum(n_tokens, 1)]
    for order in range(2, len(counts) + 1):
        context_counts = _lag_tokens(counts[order - 2], sizes, n_documents)
        estimates.append(counts[order - 1] / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts > 0,
            order * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
            buckets,
        )
    return buckets, estimates


def _compute_leave_one_out_cells(
    training: _TrainingStats, _: int, block: Block, *totals: np.ndarray
) -> pa.Table:
    """Count the block's training tokens per cell, predicting each without its own document."""
    sizes = _get_token_counts(block)
    doc_idx = get_parent_indices(sizes)
    is_training = np.repeat(_get_training_mask(block), sizes)
    counts = []
    for ngrams, global_counts in zip(_hash_ngrams(block, len(totals)), totals):
        ngram_idx = np.unique(ngrams, return_inverse=True)[1][is_training]
        pairs = doc_idx[is_training] << 32 | ngram_idx
        _, pair_idx, in_doc_counts = np.unique(
            pairs, return_inverse=True, return_counts=True
        )
        counts.append(global_counts[ngram_idx] - in_doc_counts[pair_idx])
    sizes = sizes[_get_training_mask(block)]
    n_other_tokens = np.repeat(training.n_tokens - sizes, sizes)
    cell_keys, estimates = _estimate_probabilities(
        counts, sizes, n_other_tokens, training.n_documents - 1
    )
    for estimate in reversed(estimates):
        is_seen = estimate > 0
        quantized = np.full(len(estimate), _ZERO_STEP)
        quantized[is_seen] = np.rint(-_STEPS_PER_HALVING * np.log2(estimate[is_seen]))
        cell_keys = cell_keys << 8 | quantized
    return pa.table(list(np.unique(cell_keys, return_counts=True)), ["cell", "n"])


def _score_block(
    training: _TrainingStats,
    weights: np.ndarray,
    _: int,
    block: Block,
    *totals: np.ndarray,
) -> pa.Table:
    sizes = _get_token_counts(block)
    counts = [
        global_counts[np.unique(ngrams, return_inverse=True)[1]]
        for ngrams, global_counts in zip(_hash_ngrams(block, len(totals)), totals)
    ]
    n_train_tokens = np.full(sizes.sum(), training.n_tokens)
    buckets, estimates = _estimate_probabilities(
        counts, sizes, n_train_tokens, training.n_documents
    )
    interpolated_probs = weights[buckets, 0] / (training.n_distinct + 1)
    for order, estimate in enumerate(estimates, 1):
        interpolated_probs += weights[buckets, order] * estimate
    add_one_probs = (counts[0] + 1) / (training.n_tokens + training.n_distinct + 1)

    doc_starts = np.cumsum(sizes) - sizes
    scores = np.add.reduceat(np.log10(interpolated_probs), doc_starts)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": sizes,
            "n_known": np.add.reduceat(counts[0] > 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(sizes), training.n_tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probs), doc_starts),
            "score": scores,
            "perplexity": 10 ** (-scores / sizes),
        }
    )
