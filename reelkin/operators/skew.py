"""Skew-safe joins and salting that spread a hot key, such as a popular movie or a bot, over tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from reelkin import settings
from reelkin.sources.workspace import materialize, materialize_with_count

TILE_COLUMNS = ["_tile_row", "_tile_column"]

# Expected number of sampled rows for a key at the size limit, when estimating group sizes.
_SAMPLES_PER_GROUP = 200
# Size of the Bloom filter bitmap, in 64-bit words.
_BLOOM_FILTER_WORDS = 2**18


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has few rows per key.

    Spark broadcasts the lookup table if it is small, and otherwise splits skewed partitions. It
    will not split them if an aggregation on the same keys precedes or follows the join. Adding the
    key hash as an extra join key gives the join its own shuffles, so it can always be split.
    """
    key_hash = F.hash(*(col(key).cast(df.schema[key].dataType) for key in keys))
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def materialize_distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct keys of ``df``, materialized so that Spark knows their actual size."""
    return materialize(df.select(*keys).distinct())


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match one of the distinct keys in ``keys_df``.

    Keys from ``materialize_distinct_keys`` that fit Spark's broadcast threshold filter a large
    table in the scan stage. Larger key sets use a shuffle join.
    """
    return lookup_join(df, keys_df, keys_df.columns, "left_semi").select(*df.columns)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows matching ``keys_df``, plus a few false positives, without shuffling ``df``.

    The key hashes are broadcast as a bitmap of bounded size. Follow this with an exact join.
    """
    key_hash = xxhash64(
        *(col(key).cast(df.schema[key].dataType) for key in keys_df.columns)
    )
    word_index = pmod(shiftright(key_hash, 6), lit(_BLOOM_FILTER_WORDS)).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    bitmap = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined = df.select("*", word_index).join(broadcast(bitmap), "_word")
    return joined.filter(col("_bits").bitwiseAND(bit_mask) != 0).select(*df.columns)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if ``df`` is streaming or has few input files."""
    spark = df.sparkSession
    if df.isStreaming or len(df.inputFiles()) < spark.sparkContext.defaultParallelism:
        return df.repartition(settings.task_count(spark))
    return df


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys too large for one task with their ``_shards`` count, or None if none are.

    Sizes are estimated from a sample. They only affect partitioning; all rows are still processed.
    """
    max_rows = settings.max_group_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_GROUP / max_rows)
    num_shards = ceil(count("*") / (max_rows * fraction)).cast("int").alias("_shards")
    shard_counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(*keys).agg(num_shards)
    )
    hot_keys, num_hot_keys = materialize_with_count(
        shard_counts.filter(col("_shards") > 1)
    )
    return hot_keys if num_hot_keys else None


class KeySalter:
    """Salts each hot value of ``key`` into shards small enough for one task.

    ``keys`` lists the columns to group or join by. It includes ``_shard`` only if a key is hot.
    """

    def __init__(self, df: DataFrame, key: str):
        self._hot = find_hot_keys(df, [key])
        self.keys = [key] if self._hot is None else [key, "_shard"]

    def split(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Assign each row to a shard of its key by hashing ``salt_column``."""
        return self._with_shard(
            df, lambda num_shards: pmod(F.hash(salt_column), num_shards)
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every shard of its key."""
        return self._with_shard(
            df, lambda num_shards: explode(sequence(lit(0), num_shards - 1))
        )

    def _with_shard(
        self, df: DataFrame, shard_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self._hot is None:
            return df
        with_shard_counts = lookup_join(df, self._hot, self.keys[:1], "left").select(
            *df.columns, "_shards"
        )
        return with_shard_counts.withColumn(
            "_shard", shard_fn(coalesce("_shards", lit(1)))
        ).drop("_shards")


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    tile_size: int,
    right_tile_size: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Partition a many-to-many join on ``key`` into tiles of about ``tile_size`` rows per side.

    Both results include ``TILE_COLUMNS``. A left and a right row with the same key share exactly
    one tile. Each input is scanned twice, and its rows should be distinct. ``right_tile_size``
    overrides the tile size for the right side.
    """

    def count_buckets(df: DataFrame, name: str, bucket_size: int) -> DataFrame:
        num_buckets = ceil(count("*") / bucket_size).cast("int")
        return df.groupBy(key).agg(num_buckets.alias(name)).filter(col(name) > 1)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        num_salts, num_replicas = (
            coalesce(name, lit(1)) for name in (salt_col, replica_col)
        )
        return (
            lookup_join(df, grid_sizes, [key], "left")
            .withColumn(salt_col, pmod(F.hash(*df.columns), num_salts))
            .withColumn(replica_col, explode(sequence(lit(0), num_replicas - 1)))
            .repartition(settings.task_count(df.sparkSession), key, *TILE_COLUMNS)
        )

    tile_row, tile_column = TILE_COLUMNS
    right_buckets = count_buckets(right, tile_column, right_tile_size or tile_size)
    grid_sizes, _ = materialize_with_count(
        count_buckets(left, tile_row, tile_size).join(right_buckets, key, "full")
    )
    return salt_and_replicate(left, tile_row, tile_column), salt_and_replicate(
        right, tile_column, tile_row
    )


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may be hot on both sides, spreading its large output over tiles."""
    left, right = assign_tiles(
        left, right, key, settings.tile_side_length(left.sparkSession)
    )
    return left.join(right.hint("merge"), [key, *TILE_COLUMNS]).drop(*TILE_COLUMNS)
