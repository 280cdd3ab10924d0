"""Read and write the append-only rating log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    floor,
    lower,
    lpad,
    when,
)
from pyspark.sql.types import StructType

from reelkin import schemas
from reelkin.sources.location import Location, LocationLike

MONTH, UNDATED = "rated_month", "undated"

_DAY, _END_OF_9999 = 86_400, 253_402_300_799


def read_log(spark: SparkSession, log: LocationLike, traced: bool = False) -> DataFrame:
    """Read the full log. ``traced`` adds each row's source post or message, where known."""
    return Location.of(log).read(
        spark, schemas.TRACED_RATINGS if traced else schemas.RATINGS
    )


def read_by_month(
    spark: SparkSession, log: LocationLike, month: str | None = None
) -> DataFrame:
    """Read the log with ``rated_month``, optionally for one month, such as 2021-03 or undated.

    On a compacted log, partition pruning limits the scan to that month and any later appends.
    """
    log_df = Location.of(log).read(spark, f"{schemas.RATINGS}, {MONTH} string")
    stored_month = col(MONTH)
    resolved_month = coalesce(MONTH, month_partition(col("rated_at")))
    if month is not None:
        log_df = log_df.filter((stored_month == month) | stored_month.isNull()).filter(
            resolved_month == month
        )
    return log_df.withColumn(MONTH, resolved_month)


def month_partition(epoch_seconds: Column) -> Column:
    """Return the UTC month, or ``UNDATED`` if the time is null or outside the years 1970-9999."""
    month = date_from_unix_date(floor(epoch_seconds / _DAY)).cast("string").substr(1, 7)
    return when(epoch_seconds.between(0, _END_OF_9999), month).otherwise(UNDATED)


def new_doc_id(epoch_seconds: Column, sequence_number: Column) -> Column:
    """Build an ObjectId-style key: 24 hex digits that sort by time, then by sequence number."""
    return lower(
        concat(
            lpad(F.hex(epoch_seconds), 8, "0"), lpad(F.hex(sequence_number), 16, "0")
        )
    )


def append_to_log(
    ratings_df: DataFrame, log: LocationLike, doc_id: Column, load_id: str | None = None
) -> None:
    """Append ratings with new keys, without merging. Idempotent when ``load_id`` is given."""
    keyed_df = ratings_df.withColumn("doc_id", doc_id)
    log_columns = StructType.fromDDL(schemas.TRACED_RATINGS).names
    Location.of(log).append(
        keyed_df.select(*(name for name in log_columns if name in keyed_df.columns)),
        load_id,
    )
