"""Queries that run the corpus operators with production settings on full tables in a data directory.

Where a query can be expressed in DuckDB, the reference SQL it is tested against is defined next to it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    sha2,
    size,
    struct,
)

from reelkin.llm.co_training import classify_quality
from reelkin.llm.decontamination import contamination
from reelkin.llm.html_extraction import extract_main_text
from reelkin.llm.jaccard_join import cluster_near_duplicates
from reelkin.llm.language_model import score_documents
from reelkin.llm.line_dedup import dedup_lines
from reelkin.llm.packing import count_tokens, pack_batches
from reelkin.llm.quality_rules import apply_rules
from reelkin.llm.suffix_dedup import remove_duplicate_substrings
from reelkin.llm.tables import read_table, get_vocabulary_path
from reelkin.operators.skew import lookup_join, repartition_if_needed


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, failed rules and ``kept`` flag.

    ``base_failed`` flags either basic failure: fewer than 10 words, or over 20% in repeated phrases.
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    base_failed = arrays_overlap("failed_rules", lit(["too_short", "repeated_phrases"]))
    results_df = (
        apply_rules(repartition_if_needed(documents))
        .drop("text", "lang")
        .withColumn("base_failed", base_failed)
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *stat_columns, "base_failed", "kept"]
    return results_df.select(
        *leading_columns, *results_df.drop(*leading_columns).columns
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the documents."""
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents"), is_held_out)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's token sequences to a length bucket, batch and slot."""
    return pack_batches(
        count_tokens(read_table(spark, data_dir, "documents"), get_vocabulary_path())
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    clusters_df = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")


_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[at_word:at_word + 4], ' ')
        FOR at_word IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other)
SELECT doc_id, n_shingles,
    (SELECT min(other) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality and toxicity probabilities, training on the labeled documents.

    The two are labeled and classified independently, so a document can be both ``kept`` and ``toxic``.
    """
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    quality_df, toxicity_df = (
        classify_quality(documents, labels, label).withColumn(
            "key", struct("doc_id", "text_key")
        )
        for label in ("quality", "toxic")
    )
    toxic_scores_df = toxicity_df.groupBy("key").agg(
        F.max("score").alias("toxic_score")
    )
    return lookup_join(quality_df, toxic_scores_df, ["key"]).select(
        *("doc_id", "kept", "score", "content_score", "metadata_score", "taught_by"),
        (col("toxic_score") > 0.5).alias("toxic"),
        "toxic_score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 3 of an earlier line from each document's text."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing duplicate substrings of at least 200 bytes."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
