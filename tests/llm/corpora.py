"""Helpers for building small synthetic corpora, including edge-case rows."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

TEXTS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = "row block key words kept n_words score place rank others document a.b `odd`".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi tre sun ér ßa 文 Vo qui".split()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate synthetic text in which about a quarter of the words are English stop words."""

    def random_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(_SYLLABLES, k=3)) + rng.choice(
            ["", "", "", "", ",", "."]
        )

    return " ".join(random_word() for _ in range(n_words))


def edge_case_texts(rng: random.Random) -> list[tuple]:
    """Return rows with null/empty/blank text, null/extreme/duplicate IDs, and a duplicate row."""
    duplicate_row = (9005, random_text(rng, 60))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\t\r\n"),
        (9003, "One"),
        (9004, "ÄÖ non breaking\x00 \U0001f3ac\x0bword\x0cs"),
        duplicate_row,
        duplicate_row,
        (9005, random_text(rng, 50)),
        (None, random_text(rng, 40)),
        (None, None),
        (-(2**63), random_text(rng, 30)),
        (2**63 - 1, random_text(rng, 30)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, with extra columns to expose name collisions."""
    return make_df(spark, rows, schema).select(
        "*", *(lit(7).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching ``collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
