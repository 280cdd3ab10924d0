"""Semi-supervised quality classifier based on co-training (Blum and Mitchell, COLT 1998).

Two logistic regressions are trained on separate views: a document's text and its metadata. They
take turns scoring all unlabeled documents, and each adds its most confident predictions to the
other's training set as pseudo-labels. Each view's scores are calibrated by cross-validation on the
true labels, and the calibrated views are combined into one probability.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exp,
    floor,
    lit,
    log2,
    signum,
    when,
    xxhash64,
)

from reelkin.llm.arrays import (
    distinct,
    flatten_strings,
    get_parent_indices,
    segment_sums,
)
from reelkin.llm.blocks import split_batches_by_bytes
from reelkin.llm.columns import select_text_bytes, text_key
from reelkin.llm.logistic import LogisticModel
from reelkin.llm.telling_words import DiscriminativeWords, learn_discriminative_words
from reelkin.llm.words import hash_strings, split_words
from reelkin.operators.ordering import top_n_per_group
from reelkin.operators.skew import lookup_join
from reelkin.sources.workspace import materialize, scratch_scope

VIEWS = ("content", "metadata")

_FEATURES_SCHEMA = (
    "doc_id long, text_key long, content array<float>, metadata array<float>"
)
_WORD_BUCKETS = 48
_METADATA_BUCKETS = 64
# Scale up shape and discriminative-word features so the L2 penalty affects them less than hashed words.
_SHAPE_WEIGHT = 4
# A prediction is confident only if it shifts the prior odds by this factor. Otherwise an
# uninformative view would assign the majority class to every document.
_EVIDENCE_WEIGHT = 3
# Byte classes whose relative frequencies are features. All remaining bytes form one extra class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"#*$%&|<>",
)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings, which together bound the size of the training set.

    At most ``max_labeled`` labeled documents are sampled by hash. In each of ``turns`` iterations,
    a view pseudo-labels up to ``growth`` documents whose calibrated probability is at least
    ``confidence``, preserving the class proportions of the labels. The text view also uses up to
    ``max_words`` discriminative words, likewise learned from at most ``max_labeled`` documents.
    """

    max_labeled: int = 20_000
    turns: int = 3
    growth: int = 1000
    confidence: float = 0.9
    max_words: int = 10_000


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = ("source", "lang", "n_chars"),
    plan: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Score all ``docs`` using ``labels`` (``doc_id``, and ``label`` as 1 or 0) for a subset.

    The text view uses shape statistics of the whole text, hashed word frequencies, and counts of
    each label's ``DiscriminativeWords``. The metadata view uses the ``metadata`` columns, with
    numbers bucketed by order of magnitude. Each output row has ``doc_id``, ``text_key``, the
    positive-class probability per view (``content_score``, ``metadata_score``) and combined
    (``score``), a ``kept`` flag (score of at least 0.5), and the input ``label``. For
    pseudo-labeled rows, ``pseudo_label`` is the assigned label and ``taught_by`` the source view.

    Null text is treated as empty, and null metadata as a regular value. Labels that are null, have
    no id or conflict are ignored. Duplicate rows are used once for training but are all scored.
    Without labels, every score is 0.5.
    """
    metadata_hashes = array(
        *(_hash_metadata_column(docs, name) for name in metadata)
    ).cast("array<long>")
    texts = select_text_bytes(docs, text_key(), metadata_hashes.alias("described"))
    label_col = col(label).try_cast("int")
    resolved_labels = (
        labels.filter(label_col.isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(
            when(F.min(label_col) == F.max(label_col), F.min(label_col)).alias("label")
        )
    )
    with scratch_scope(docs.sparkSession) as keep:
        words = learn_discriminative_words(
            docs, resolved_labels, plan.max_labeled, plan.max_words
        )
        features = texts.mapInArrow(partial(_extract_features, words), _FEATURES_SCHEMA)
        keyed = features.withColumn("key", xxhash64("doc_id", "text_key"))
        examples = materialize(lookup_join(keyed, resolved_labels, ["doc_id"], "left"))
        labeled = examples.filter(col("label").isNotNull()).select(
            "key", "label", *VIEWS
        )
        sample = _select_smallest_keys(labeled, plan.max_labeled)
        feature_dims = (
            _extract_content_features(pa.array([b""]), words).shape[1],
            _METADATA_BUCKETS,
        )
        models, pseudo_labels = _co_train(
            examples, sample, dict(zip(VIEWS, feature_dims)), plan
        )

        # Log-odds of independent views add up. Both include the prior, so subtract it once.
        log_odds = [models[view].column(view) for view in VIEWS]
        combined = sum(log_odds) - _prior_log_odds(sample)
        return keep(
            examples.join(broadcast(pseudo_labels), "key", "left").select(
                *("doc_id", "text_key"),
                *(
                    _sigmoid(value).alias(f"{view}_score")
                    for view, value in zip(VIEWS, log_odds)
                ),
                _sigmoid(combined).alias("score"),
                (combined >= 0).alias("kept"),
                *("label", "pseudo_label", "taught_by"),
            )
        )


def _select_smallest_keys(labeled: DataFrame, limit: int) -> pa.Table:
    """Collect one row for each of the ``limit`` smallest keys, without comparing feature vectors."""
    keys = labeled.select("key").distinct().orderBy("key").limit(limit)
    sample = labeled.filter(col("key") <= lit(keys.agg(F.max("key")).first()[0]))
    return sample.dropDuplicates(["key"]).toArrow().sort_by("key")


def _co_train(
    examples: DataFrame,
    training: pa.Table,
    feature_dims: dict[str, int],
    plan: CoTrainingConfig,
) -> tuple[dict[str, LogisticModel], DataFrame]:
    """Return each view's calibrated model and at most ``2 * turns * growth`` pseudo-labels."""
    spark = examples.sparkSession
    prior = _prior_log_odds(training)
    positive_rate = 1 / (1 + math.exp(-prior))
    quota = (
        when(col("label") == 1, positive_rate).otherwise(1 - positive_rate)
        * plan.growth
    )
    pseudo_labeled = training[:0].append_column("taught_by", pa.array([], pa.string()))

    def fit(view: str) -> LogisticModel:
        from_other_view = pseudo_labeled.filter(
            pc.not_equal(pseudo_labeled["taught_by"], view)
        )
        features = np.vstack(
            [
                _to_feature_matrix(table[view], feature_dims[view])
                for table in (training, from_other_view)
            ]
        )
        targets = np.append(_is_positive(training), _is_positive(from_other_view))
        return LogisticModel.calibrated(features, targets, len(training))

    def get_pseudo_labels() -> DataFrame:
        names = ["key", "pseudo_label", "taught_by"]
        return spark.createDataFrame(
            pseudo_labeled.drop_columns(list(VIEWS)).rename_columns(names)
        )

    models = {view: fit(view) for view in VIEWS}
    for _ in range(plan.turns):
        for teacher, student in (VIEWS, VIEWS[::-1]):
            log_odds = col("odds")
            confident = (
                examples.filter(col("label").isNull())
                .join(broadcast(get_pseudo_labels()), "key", "left_anti")
                .withColumn("odds", models[teacher].column(teacher))
                .filter(_sigmoid(F.abs(log_odds)) >= plan.confidence)
                .filter(
                    (log_odds - prior) * signum(log_odds) >= math.log(_EVIDENCE_WEIGHT)
                )
                .withColumn("label", (log_odds > 0).cast("int"))
            )
            ranked = top_n_per_group(
                confident, ["label"], [-F.abs(log_odds), "key"], plan.growth
            )
            most_confident = (
                ranked.filter(col("rank") <= quota).select("key", "label").distinct()
            )
            new_examples = (
                examples.select("key", *VIEWS)
                .join(broadcast(most_confident), "key")
                .dropDuplicates(["key"])
                .select("key", "label", *VIEWS, lit(teacher).alias("taught_by"))
                .toArrow()
            )
            pseudo_labeled = pa.concat_tables(
                [
                    pseudo_labeled,
                    new_examples.sort_by("key").cast(pseudo_labeled.schema),
                ]
            )
            models[student] = fit(student)
    return models, get_pseudo_labels()


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _is_positive(examples: pa.Table) -> np.ndarray:
    return examples["label"].to_numpy() == 1


def _prior_log_odds(examples: pa.Table) -> float:
    return math.log(
        (_is_positive(examples).sum() + 1) / ((~_is_positive(examples)).sum() + 1)
    )


def _to_feature_matrix(vectors: pa.ChunkedArray, n_features: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(-1, n_features)


def _hash_metadata_column(docs: DataFrame, name: str) -> Column:
    """Hash a metadata column's name and value, bucketing numeric values on a log scale."""
    value = col(name)
    if docs.select(value).schema[0].dataType.typeName() in (
        "integer",
        "long",
        "float",
        "double",
    ):
        value = floor(log2(F.abs(value.cast("double")) + 1))
    return xxhash64(lit(name), value)


def _extract_features(
    words: DiscriminativeWords, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        metadata_hashes = (
            batch["described"].flatten().to_numpy().reshape(len(batch), -1)
        )
        metadata = np.zeros((len(batch), _METADATA_BUCKETS))
        # Hash each value into two buckets so that a single collision does not conflate two values.
        for hashes in (metadata_hashes, metadata_hashes >> 32):
            np.put_along_axis(metadata, hashes % _METADATA_BUCKETS, 1, axis=1)
        vectors = [
            pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * view.shape[1],
                view.astype(np.float32).ravel(),
            )
            for view in (_extract_content_features(batch["text"], words), metadata)
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["text_key"], *vectors],
            ["doc_id", "text_key", *VIEWS],
        )


def _extract_content_features(
    texts: pa.Array, words: DiscriminativeWords
) -> np.ndarray:
    """Compute byte-class, repetition, word-frequency and discriminative-word features per text."""
    data, byte_offsets = flatten_strings(texts)
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES):
        byte_to_class[list(members)] = class_id
    vocabulary, word_ids, word_offsets = split_words(texts)
    n_words = np.diff(word_offsets)
    text_idx = get_parent_indices(n_words)
    inv_n_words = 1 / np.maximum(n_words, 1)
    hashes = hash_strings(vocabulary)[word_ids]
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[word_offsets[:-1][n_words > 0]] = 0

    def distinct_ratio(values: np.ndarray) -> np.ndarray:
        parent_idx = distinct(text_idx << 40 | (values >> 24).astype(np.int64)) >> 40
        return np.bincount(parent_idx, minlength=len(n_words)) * inv_n_words

    frequencies = _sqrt_frequencies(
        (hashes % _WORD_BUCKETS).astype(np.int64), n_words, _WORD_BUCKETS
    )
    shape_features = np.column_stack(
        [
            _sqrt_frequencies(
                byte_to_class[data], np.diff(byte_offsets), len(_BYTE_CLASSES) + 1
            ),
            distinct_ratio(hashes),
            distinct_ratio(3 * prev_hashes + hashes),
            segment_sums(hashes == prev_hashes, word_offsets) * inv_n_words,
            np.log1p(np.diff(byte_offsets) * inv_n_words),
            np.log1p(n_words) / 10,
            words.evidence(texts),
        ]
    )
    return np.column_stack([_SHAPE_WEIGHT * shape_features, frequencies])


def _sqrt_frequencies(
    bucket_ids: np.ndarray, sizes: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return relative bucket frequencies per sequence, square-rooted to upweight rare buckets."""
    counts = np.bincount(
        get_parent_indices(sizes) * n_buckets + bucket_ids,
        minlength=len(sizes) * n_buckets,
    )
    return np.sqrt(counts.reshape(-1, n_buckets) / np.maximum(sizes, 1)[:, None])
