"""Import and export jobs for ratings and movies: CSV files, posted ratings and the rating topic."""

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    struct,
    to_json,
    trim,
    unix_timestamp,
    when,
    xxhash64,
)

from reelkin import schemas
from reelkin.functions.numbers import finite_number, whole_number
from reelkin.operators import payloads
from reelkin.sources import topics
from reelkin.sources.csv_files import read_csv_folder
from reelkin.sources.location import FolderPath, Location, LocationLike
from reelkin.sources.rating_log import append_to_log, new_doc_id, read_log
from reelkin.sources.workspace import materialize

RATING_CSV_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
MOVIE_CSV_COLUMNS = ("movie_id", "title", "genres")


def import_ratings_csv(
    spark: SparkSession,
    csv_folder: FolderPath,
    log: LocationLike,
    rejects: LocationLike,
    load: str | None = None,
) -> None:
    """Append the lines of CSV exports (userId, movieId, rating, timestamp) to the rating log.

    A line needs a user, a whole movie id and a finite rating; its time is whole or empty. Other
    lines go to ``rejects``. Name the ``load`` to make the import safe to repeat.
    """
    lines = read_csv_folder(spark, csv_folder, RATING_CSV_COLUMNS)
    typed_row = struct(
        "user_id",
        whole_number(trim("movie_id")).alias("movie_id"),
        finite_number(trim("rating")).alias("rating"),
        whole_number(trim("rated_at")).alias("rated_at"),
    )
    is_invalid = (
        isnull("typed.user_id")
        | isnull("typed.movie_id")
        | isnull("typed.rating")
        | (isnull("typed.rated_at") & (trim("rated_at") != ""))
    )
    valid_ratings = quarantine_invalid_lines(
        lines, typed_row, is_invalid, rejects, load
    )
    # A random sequence offset avoids id collisions between imports that run in the same second.
    doc_id = new_doc_id(unix_timestamp(), col("origin.row") + secrets.randbits(62))
    append_to_log(valid_ratings, log, doc_id, load)


def derive_load_name(spark: SparkSession, csv_folder: FolderPath) -> str:
    """Derive a load name from the row count and checksum of rating exports, regardless of their path."""
    lines = read_csv_folder(spark, csv_folder, RATING_CSV_COLUMNS).drop("origin")
    checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38)"))
    return "export-{}-{}".format(*lines.agg(count("*"), checksum).first())


def quarantine_invalid_lines(
    lines: DataFrame,
    typed_row: Column,
    is_invalid: Column,
    rejects: LocationLike,
    load: str | None = None,
) -> DataFrame:
    """Write malformed and invalid CSV lines to ``rejects`` and return the rest parsed by ``typed_row``."""
    reason = when(col("misshapen_line").isNotNull(), "field_count").when(
        is_invalid, "invalid_field"
    )
    validated = materialize(
        payloads.with_columns_computed_once(lines, typed=typed_row).withColumn(
            "reason", reason
        )
    )
    Location.of(rejects).append(
        validated.filter(col("reason").isNotNull()).drop("typed"), load
    )
    return validated.filter(col("reason").isNull()).select("typed.*", "origin")


def import_movies_csv(
    spark: SparkSession,
    csv_folder: FolderPath,
    collection: LocationLike,
    load: str | None = None,
) -> None:
    """Append the lines of CSV files (movieId, title, genres) to a collection, as plain text."""
    lines = read_csv_folder(spark, csv_folder, MOVIE_CSV_COLUMNS)
    Location.of(collection).append(lines.select(*MOVIE_CSV_COLUMNS), load)


def quarantine_invalid_posts(
    spark: SparkSession,
    posts: LocationLike,
    rejects: LocationLike,
    load: str | None = None,
) -> DataFrame:
    """Write invalid posts to ``rejects`` with a reason and return the rest as timestamped ratings."""
    validated = materialize(
        payloads.validate_posts(Location.of(posts).read(spark, schemas.POSTS))
    )
    Location.of(rejects).append(payloads.filter_rejected(validated), load)
    return payloads.filter_valid(validated)


def ingest_ratings(
    spark: SparkSession,
    posts: LocationLike,
    log: LocationLike,
    rejects: LocationLike,
    load: str | None = None,
) -> None:
    """Append valid posted ratings to the log, timestamped with the time they were received.

    Invalid posts go to ``rejects``. Pass a ``load`` name to make the job idempotent.
    """
    doc_id = new_doc_id(col("rated_at"), col("request_id"))
    append_to_log(
        quarantine_invalid_posts(spark, posts, rejects, load), log, doc_id, load
    )


def publish_ratings(
    spark: SparkSession, source: LocationLike, topic: LocationLike
) -> None:
    """Publish every row of a ratings table to the rating topic as an unkeyed JSON message."""
    topics.publish(payloads.encode_payloads(read_log(spark, source)), topic)
