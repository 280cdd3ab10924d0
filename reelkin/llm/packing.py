"""Pack documents into length-bucketed training batches with minimal padding."""

import base64
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    xxhash64,
)

from reelkin.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_strings,
    get_run_offsets,
    segment_sums,
)
from reelkin.llm.blocks import split_batches_by_bytes
from reelkin.llm.columns import select_text_bytes
from reelkin.operators.ordering import assign_row_numbers
from reelkin.sources.workspace import materialize, scratch_scope

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_BYTES_PER_BATCH = 16 << 20


def count_tokens(docs: DataFrame, vocabulary_path: str | Path) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per row, using a byte-level BPE vocabulary in tiktoken format.

    The vocabulary file is read on the driver. Null and empty texts have zero tokens.
    """
    count_fn = partial(_count_batch_tokens, Path(vocabulary_path).read_bytes())
    return select_text_bytes(docs).mapInArrow(count_fn, "doc_id long, n_tokens long")


def pack_batches(
    token_counts: DataFrame,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign documents (``doc_id``, ``n_tokens``) to batches of at most ``token_budget`` tokens.

    Each document is split into sequences of ``max_length`` tokens plus a remainder. Each sequence is
    padded to the length of its bucket, and the ``n_buckets`` lengths are chosen to minimize padding
    over the whole corpus. Within a bucket, sequences are shuffled deterministically and fill
    batches in order, so only the last batch can be partially filled.

    Returns one row per sequence: ``doc_id``, ``piece`` (zero-based), ``token_start``, ``n_tokens``,
    ``bucket``, ``padded_length``, ``batch_id`` and its ``slot`` in the batch. A document with a null
    or zero token count gets one row, with nulls in the last four columns. Duplicate rows and null
    ids are packed like any other row.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "There must be a bucket, and a batch must hold a sequence of max_length."
        )
    total_tokens = greatest(col("n_tokens").cast("long"), lit(0))
    last_piece_idx = greatest(ceil(total_tokens / max_length) - 1, lit(0))
    token_start = col("piece") * max_length
    sequences_df = (
        token_counts.select(
            "doc_id", "n_tokens", explode(sequence(lit(0), last_piece_idx))
        )
        .toDF("doc_id", "n_tokens", "piece")
        .select(
            "doc_id",
            "piece",
            token_start.alias("token_start"),
            least(total_tokens - token_start, lit(max_length)).alias("n_tokens"),
        )
    )
    with scratch_scope(token_counts.sparkSession) as persist_result:
        sequences_df = materialize(
            sequences_df.withColumn("row", monotonically_increasing_id())
        )
        non_empty_df = sequences_df.filter(col("n_tokens") > 0)
        # Safe to collect: the histogram has at most max_length rows.
        histogram = sorted(non_empty_df.groupBy("n_tokens").count().collect())
        lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
        bucket_lengths = find_optimal_buckets(lengths, counts, n_buckets)
        bucket_offsets = sizes_to_offsets(counts)[
            np.searchsorted(lengths, np.append(0, bucket_lengths), "right")
        ]
        batch_sizes = token_budget // bucket_lengths
        first_batch_ids = sizes_to_offsets(-(-np.diff(bucket_offsets) // batch_sizes))

        bucket = size(
            F.filter(
                _long_array_literal(bucket_lengths),
                lambda length: length < col("n_tokens"),
            )
        )
        sort_keys = [
            "bucket",
            xxhash64("doc_id", "piece"),
            "doc_id",
            "piece",
            "n_tokens",
            "row",
        ]
        numbered_df, _ = assign_row_numbers(
            non_empty_df.withColumn("bucket", bucket), sort_keys, "number"
        )
        padded_length, bucket_offset, batch_size, first_batch_id = (
            get(_long_array_literal(values), "bucket")
            for values in (bucket_lengths, bucket_offsets, batch_sizes, first_batch_ids)
        )
        index_in_bucket = col("number") - 1 - bucket_offset
        packed_df = numbered_df.withColumns(
            {
                "padded_length": padded_length,
                "batch_id": first_batch_id + floor(index_in_bucket / batch_size),
                "slot": index_in_bucket % batch_size,
            }
        )
        empty_df = sequences_df.filter(col("n_tokens") == 0)
        return persist_result(
            packed_df.unionByName(empty_df, allowMissingColumns=True).drop(
                "row", "number"
            )
        )


def find_optimal_buckets(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return the bucket lengths that minimize padding, given ascending ``lengths`` and their ``counts``.

    Uses dynamic programming: the optimum for a prefix of the lengths with k buckets is the optimum
    for a shorter prefix with k - 1 buckets, plus one bucket for the rest. Ties favor smaller buckets.
    """
    n_buckets = min(n_buckets, len(lengths))
    cumulative_counts = sizes_to_offsets(counts)
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    best_split = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        min_cost[1:, end], best_split[1:, end] = costs.min(axis=1), costs.argmin(axis=1)
    bucket_lengths = np.empty(n_buckets, np.int64)
    end = len(lengths)
    for bucket in range(n_buckets, 0, -1):
        bucket_lengths[bucket - 1], end = lengths[end - 1], best_split[bucket, end]
    return bucket_lengths


def _long_array_literal(values: np.ndarray) -> Column:
    return lit(values.tolist()).cast("array<long>")


def _count_batch_tokens(
    vocabulary: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count tokens per document, encoding each distinct word only once per batch.

    This is safe because no token extends from a word into the following space.
    """
    encoding = None
    for batch in split_batches_by_bytes(batches, _BYTES_PER_BATCH):
        encoding = encoding or _build_encoding(vocabulary)
        data, doc_offsets = flatten_strings(batch["text"])
        is_word_start = data == 0x20
        is_word_start[1:] &= (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        is_word_start[doc_offsets[doc_offsets < len(data)]] = True
        word_offsets = get_run_offsets(is_word_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        n_tokens = [
            len(encoding.encode_ordinary(word.decode(errors="replace")))
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        tokens_per_word = np.array(n_tokens, np.int64)[words.indices.to_numpy()]
        tokens_per_doc = segment_sums(
            tokens_per_word, np.searchsorted(word_offsets, doc_offsets)
        )
        yield pa.record_batch([batch["doc_id"], tokens_per_doc], ["doc_id", "n_tokens"])


def _build_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    fields = vocabulary.split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
