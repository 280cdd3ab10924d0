"""Turn raw documents into training batches: filter, deduplicate, decontaminate and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the schema of ``docs``, including any extra columns. Empty input produces
empty output, and long texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelkin.llm.decontamination import drop_contaminated
from reelkin.llm.jaccard_join import drop_near_duplicates
from reelkin.llm.line_dedup import drop_duplicate_lines
from reelkin.llm.packing import count_tokens, pack_batches
from reelkin.llm.quality_rules import filter_passing_documents
from reelkin.llm.tables import read_table, get_vocabulary_path
from reelkin.operators.skew import repartition_if_needed
from reelkin.session import build_session
from reelkin.sources.workspace import release, scratch_scope


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_passing_documents(repartition_if_needed(docs))


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents with no words left."""
    return drop_duplicate_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact or near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's token sequences to positions in training batches."""
    return pack_batches(count_tokens(docs, get_vocabulary_path()))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", remove_duplicate_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as materialize_output:
            result = materialize_output(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("save_to", help="a new folder for the batches")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.save_to)
