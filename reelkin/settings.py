"""Session settings for partitioning and skew handling. They do not affect exact results."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.reelkin.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as hot and split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def tile_side_length(spark: SparkSession) -> int:
    """Return the rows per side of a many-to-many join tile, capping output at ``max_group_rows``."""
    return math.isqrt(max_group_rows(spark))


def task_count(spark: SparkSession, num_rows: int | None = None) -> int:
    """Return the partition count for a stage that is compute-heavy relative to its input size.

    ``num_rows`` is the estimated workload in rows, if known.

    Adaptive query execution sizes partitions by input size, so it would run such a stage in too
    few tasks. Repartitioning to an explicit count prevents that.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_rows is not None:
        num_partitions = min(
            num_partitions, math.ceil(num_rows / max_group_rows(spark))
        )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
