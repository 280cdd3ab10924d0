"""Column expressions and projections shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from reelkin.operators.skew import repartition_if_needed

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Columns that identify a tile (a pair of bands) in a group's self-join.
TILE_COLUMNS = ["low_band", "high_band"]


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def text_key() -> Column:
    """Hash the text. Together with ``doc_id``, this identifies a document even if ids repeat."""
    return xxhash64(text_or_empty()).alias("text_key")


def document_key() -> Column:
    """Combine ``doc_id`` and ``text_key`` into a null-safe struct join key."""
    return struct(col("doc_id").cast("long").alias("doc_id"), text_key())


def select_text_bytes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes and ``extra_cols``, partitioned across all cores."""
    text = text_or_empty().cast("binary").alias("text")
    return repartition_if_needed(
        docs.select(col("doc_id").cast("long"), text, *extra_cols)
    )


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns not in ``names`` (given in lowercase), ignoring column name case."""
    excluded = set(names)
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [col(f"`{name}`") for name in escaped_names]


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def replicate_to_pair_tiles(
    df: DataFrame, member_col: str, n_bands: Column
) -> DataFrame:
    """Hash each group's members into ``n_bands`` and replicate them to one tile per band pair.

    Adds the member's own ``band`` and the ``TILE_COLUMNS``. A single-band group has one tile.
    """
    return replicate_to_band_tiles(df, pmod(xxhash64(member_col), n_bands), n_bands)


def replicate_to_band_tiles(df: DataFrame, band: Column, n_bands: Column) -> DataFrame:
    """Replicate each row to the tiles pairing its ``band`` with each of the first ``n_bands``."""
    return (
        df.withColumn("band", band)
        .withColumn("other_band", explode(sequence(lit(0), n_bands - 1)))
        .withColumn(TILE_COLUMNS[0], least("band", "other_band"))
        .withColumn(TILE_COLUMNS[1], greatest("band", "other_band"))
        .drop("other_band")
    )
