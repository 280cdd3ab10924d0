"""Split Spark's ``monotonically_increasing_id`` into a partition id and a row index."""

from pyspark.sql import Column
from pyspark.sql.functions import monotonically_increasing_id, shiftright

_INDEX_BITS = 33


def get_partition_id(row_id: Column) -> Column:
    """Return the id of the partition that generated ``row_id``."""
    return shiftright(row_id, _INDEX_BITS).cast("int")


def get_row_index(row_id: Column) -> Column:
    """Return the zero-based index of ``row_id`` within the partition that generated it."""
    return row_id.bitwiseAND((1 << _INDEX_BITS) - 1)


def current_row_index() -> Column:
    """Return the zero-based index of the current row within its partition."""
    return get_row_index(monotonically_increasing_id())
