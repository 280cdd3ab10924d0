"""Helpers for reading corpus tables and locating the tokenizer vocabulary."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelkin.sources.location import FolderPath

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: FolderPath, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``benchmark`` or ``labels`` from ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_vocabulary_path(folder: FolderPath | None = None) -> Path:
    """Return the path of the multilingual vocabulary in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
