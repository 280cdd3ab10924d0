"""Tests for sequence packing: optimal length buckets, and batches that hold every token once."""

import base64
import random
from itertools import combinations

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm.packing import (
    SPLIT_PATTERN,
    count_tokens,
    find_optimal_buckets,
    pack_batches,
)
from reelkin.llm.tables import get_vocabulary_path
from tests.helpers import collect_sorted
from tests.llm.corpora import documents, sort_rows, edge_case_texts, random_text

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_buckets_minimize_padding(histogram, n_buckets):
    def count_padded_tokens(boundaries) -> int:
        return sum(
            n * min(x for x in boundaries if x >= length)
            for length, n in histogram.items()
        )

    lengths, counts = np.array(sorted(histogram.items())).T
    candidates = combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
    boundaries = find_optimal_buckets(lengths, counts, n_buckets)
    assert len(boundaries) <= n_buckets
    assert count_padded_tokens(boundaries) == min(
        count_padded_tokens([*candidate, lengths[-1]]) for candidate in candidates
    )


def test_token_counts_match_full_text_encoding(spark):
    rng = random.Random(8)
    fragments = [" ", " ", "\n", " ", "it's", "é", "42", "?!", "word"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ] + edge_case_texts(rng)
    rows.append((300, random_text(rng, 100_000)))
    vocab_entries = map(bytes.split, get_vocabulary_path().read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in vocab_entries}
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = sort_rows(
        (doc_id, len(encoding.encode_ordinary(text or ""))) for doc_id, text in rows
    )
    assert (
        collect_sorted(count_tokens(documents(spark, rows), get_vocabulary_path()))
        == expected
    )


def test_batches_are_full_and_preserve_all_tokens(spark):
    rng = random.Random(9)
    rows = [(n, 17 if n % 3 == 0 else int(rng.expovariate(1 / 40))) for n in range(900)]
    rows += [(1000, None), (1001, 64), (1001, 64), (None, 65), (1002, 20_000)]
    lengths_df = documents(spark, rows, LENGTHS_SCHEMA)
    result_df = pack_batches(lengths_df, max_length=64, n_buckets=4, token_budget=500)
    assert collect_sorted(result_df) == collect_sorted(
        pack_batches(lengths_df.repartition(5), 64, 4, 500)
    )

    result_pdf = result_df.toPandas()
    assert result_pdf.n_tokens.sum() == sum(n or 0 for _, n in rows)
    assert (result_pdf.piece == 0).sum() == len(rows)
    assert (result_pdf.batch_id.isna() == (result_pdf.n_tokens == 0)).all()
    packed_pdf = result_pdf.dropna(subset="batch_id")
    boundaries = find_optimal_buckets(
        *np.unique(packed_pdf.n_tokens, return_counts=True), 4
    )
    assert (
        packed_pdf.padded_length
        == boundaries[np.searchsorted(boundaries, packed_pdf.n_tokens)]
    ).all()
    assert sorted(set(packed_pdf.batch_id)) == list(
        range(packed_pdf.batch_id.nunique())
    )
    for padded_length, bucket_pdf in packed_pdf.groupby("padded_length"):
        *full_batches, last_batch = bucket_pdf.groupby("batch_id").slot.agg(sorted)
        assert all(
            slots == list(range(500 // int(padded_length))) for slots in full_batches
        )
        assert (
            last_batch == list(range(len(last_batch)))
            and len(last_batch) * padded_length <= 500
        )
    assert packed_pdf.groupby("batch_id").bucket.nunique().max() == 1


def test_handles_empty_input(spark):
    assert (
        pack_batches(count_tokens(documents(spark, []), get_vocabulary_path())).count()
        == 0
    )
