"""Ranks, row numbers and running totals that never sort an unbounded group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from reelkin import settings
from reelkin.functions.row_ids import get_row_index, get_partition_id
from reelkin.operators.skew import find_hot_keys, lookup_join
from reelkin.sources.workspace import materialize, materialize_with_count

SortOrder = Sequence[Column | str]

# Number of top rows that each task sends to the single task that merges them.
_HEAD_SAMPLE_SIZE = 2000


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Each task truncates its portion of a group to ``limit`` rows before the shuffle. Spark only does
    this for small limits; for larger ones a salted first pass has the same effect.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return input_df.withColumn("rank", rank).filter(col("rank") <= limit)

    spark = df.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df, *keys, pmod(xxhash64(*df.columns), lit(settings.task_count(spark)))
        )
    return rank_and_limit(df, *keys)


def top_n_overall(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of a DataFrame, with a 1-based ``rank``."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.select(row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def take_first_rows(
    df: DataFrame, sort_key: Column, limit: int, output_col: str
) -> tuple[DataFrame, int]:
    """Return the first ``limit`` rows by a unique ``sort_key``, numbered from 1, and their count.

    If ``limit`` is too large for one task, a cutoff key is estimated from a sample and only the
    rows up to that cutoff are sorted.
    """
    if limit <= _HEAD_SAMPLE_SIZE:
        head = top_n_overall(df, [sort_key], limit)
        return materialize_with_count(
            head.withColumn(output_col, col("rank").cast("bigint")).drop("rank")
        )
    key_sample = df.select(sort_key.alias("key")).sample(
        _HEAD_SAMPLE_SIZE / limit, seed=0
    )
    for offset in count(int(1.2 * _HEAD_SAMPLE_SIZE), _HEAD_SAMPLE_SIZE):
        cutoff = materialize(key_sample.orderBy("key").offset(offset).limit(1))
        within_cutoff = coalesce(sort_key <= cutoff.scalar(), lit(True))
        head, n_rows = assign_row_numbers(
            df.filter(within_cutoff), [sort_key], output_col
        )
        if n_rows >= limit or cutoff.isEmpty():
            return head.filter(col(output_col) <= limit), min(n_rows, limit)


def assign_row_numbers(
    df: DataFrame, order: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Number all rows from 1 in a total order. Returns the numbered rows and their count.

    Range partitions are numbered in parallel, and only one count per partition is collected.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = get_partition_id(col(output_col))
    row_index = get_row_index(col(output_col))
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=1,
        )
    )
    return indexed_df.withColumn(
        output_col, get(lit(offsets), partition_id) + row_index
    ), sum(partition_sizes.values())


@dataclass(frozen=True)
class SkewSafeWindow:
    """Window functions over groups of any size.

    A hot group is split into consecutive slices of its sort order. Each slice is a separate window
    partition, and the state carried over from earlier slices is computed from one summary row per
    slice.
    """

    _rows: DataFrame
    _keys: list[str]
    _order: SortOrder
    _sliced: bool

    @classmethod
    def of(cls, df: DataFrame, keys: list[str], order: SortOrder) -> SkewSafeWindow:
        """Create a window over ``df``, partitioned by non-null ``keys`` in an ``order`` without ties."""
        spark = df.sparkSession
        hot_keys = find_hot_keys(df, keys)
        if hot_keys is None:
            return cls(df, keys, order, False)
        slice_bits = settings.max_group_rows(spark).bit_length() - 1
        sliced_df = (
            lookup_join(df, hot_keys, keys, "left_semi")
            .repartitionByRange(settings.task_count(spark), *keys, *order)
            .sortWithinPartitions(*keys, *order)
            .withColumn("_slice", shiftright(monotonically_increasing_id(), slice_bits))
        )
        unsliced_df = lookup_join(df, hot_keys, keys, "left_anti").select(*df.columns)
        df = unsliced_df.unionByName(materialize(sliced_df), allowMissingColumns=True)
        return cls(df, keys, order, True)

    @property
    def rows(self) -> DataFrame:
        """The input rows, with the columns added so far."""
        return self._rows.drop("_slice")

    def with_number(self, output_col: str) -> SkewSafeWindow:
        """Add the 1-based row number within each group."""
        return self.with_running_count(output_col, lit(True))

    def with_running_count(self, output_col: str, condition: Column) -> SkewSafeWindow:
        """Add a per-group running count of rows matching ``condition``, including the current row."""
        running_window = self._within_slice().rowsBetween(Window.unboundedPreceding, 0)
        df = self._rows.withColumn(output_col, count_if(condition).over(running_window))
        if self._sliced:
            preceding_slices = self._across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            df = self._with_carry(
                df, count_if(condition), F.sum("_carry").over(preceding_slices)
            )
            df = df.withColumn(output_col, col(output_col) + coalesce("_carry", lit(0)))
        return replace(self, _rows=df.drop("_carry"))

    def with_previous(self, output_col: str, input_col: str) -> SkewSafeWindow:
        """Add the previous row's value of a non-null ``input_col``. The order must be ascending."""
        df = self._rows.withColumn(
            output_col, lag(input_col).over(self._within_slice())
        )
        if self._sliced:
            last_value = max_by(input_col, struct(*self._order))
            df = self._with_carry(
                df, last_value, lag("_carry").over(self._across_slices())
            )
            df = df.withColumn(output_col, coalesce(output_col, "_carry"))
        return replace(self, _rows=df.drop("_carry"))

    def _within_slice(self) -> WindowSpec:
        partition_cols = [*self._keys, "_slice"] if self._sliced else self._keys
        return Window.partitionBy(*partition_cols).orderBy(*self._order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy("_slice")

    def _with_carry(self, df: DataFrame, slice_agg: Column, carry: Column) -> DataFrame:
        slice_keys = [*self._keys, "_slice"]
        hot_rows = self._rows.filter(col("_slice").isNotNull())
        carry_df = (
            hot_rows.groupBy(*slice_keys)
            .agg(slice_agg.alias("_carry"))
            .withColumn("_carry", carry)
        )
        return lookup_join(df, materialize(carry_df), slice_keys, "left")
