"""Maintenance jobs for the rating log: backfill and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_timestamp, xxhash64

from reelkin import schemas
from reelkin.operators.documents import compute_backfill_outcomes
from reelkin.operators.payloads import LOG_FIELDS
from reelkin.sources.location import Location, LocationLike
from reelkin.sources.rating_log import (
    MONTH,
    append_to_log,
    month_partition,
    new_doc_id,
    read_log,
)
from reelkin.sources.tables import read_documents
from reelkin.sources.workspace import materialize


def backfill_rating_log(
    spark: SparkSession,
    collection: LocationLike,
    log: LocationLike,
    rejects: LocationLike,
) -> DataFrame:
    """Append ratings from a schemaless collection to the log, skipping those already present.

    Documents without a user, movie or rating go to ``rejects``. The job is idempotent.
    Returns every document's values, and its ``outcome``: rejected, present, repeated or appended.
    """
    documents = read_documents(spark, collection)
    rejects = Location.of(rejects)
    outcomes = materialize(compute_backfill_outcomes(documents, read_log(spark, log)))
    rejected = outcomes.filter(col("outcome") == "rejected").select("doc_id", "body")
    if rejects.exists(spark):
        rejected = rejected.join(
            rejects.read(spark, schemas.DOCUMENTS), "doc_id", "left_anti"
        )
    rejects.append(rejected)
    doc_id = new_doc_id(unix_timestamp(), xxhash64("doc_id", *LOG_FIELDS))
    append_to_log(outcomes.filter(col("outcome") == "appended"), log, doc_id)
    return outcomes.drop("body")


def compact_rating_log(spark: SparkSession, log: LocationLike) -> None:
    """Compact the log's small files into large ones, partitioned by rating month.

    No row is changed or dropped, and concurrent appends are safe. Skewed months are split across
    several write tasks.
    """

    def rebalance_by_month(df: DataFrame) -> DataFrame:
        return df.withColumn(MONTH, month_partition(col("rated_at"))).hint(
            "rebalance", MONTH
        )

    log = Location.of(log)
    if log.path is None:
        raise ValueError("Only a log that is kept in a folder can be compacted.")
    log.rewrite(spark, rebalance_by_month, schemas.TRACED_RATINGS, partition_by=[MONTH])
