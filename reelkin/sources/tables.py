"""Schemas and primary keys of the tables that the jobs read and maintain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from reelkin import schemas
from reelkin.sources.keyed_table import KeyedTable
from reelkin.sources.location import FolderPath, Location, LocationLike


def catalog_table(spark: SparkSession, path: FolderPath) -> KeyedTable:
    """Return the movie catalog table. Also supports a plain Parquet catalog with no commits."""
    return KeyedTable(spark, path, schemas.MOVIES, ["movie_id"])


def read_catalog(spark: SparkSession, catalog: LocationLike) -> DataFrame:
    """Read the catalog from any source, applying all commits if it is a ``catalog_table``."""
    catalog = Location.of(catalog)
    if catalog.path and (table := catalog_table(spark, catalog.path)).exists():
        return table.read()
    return catalog.read(spark, schemas.MOVIES)


def read_documents(spark: SparkSession, collection: LocationLike) -> DataFrame:
    """Read a schemaless collection from any source as ``doc_id`` and a JSON ``body``."""
    collection = Location.of(collection)
    return with_json_body(collection.read(spark), collection).select("doc_id", "body")


def with_json_body(df: DataFrame, collection: Location) -> DataFrame:
    """Serialize all columns except ``doc_id`` to a JSON ``body``, unless one already exists."""
    if "body" in df.columns:
        return df
    field_names = {
        name: stored_name
        for name, stored_name in collection.names.items()
        if name != "doc_id"
    }
    body = to_json(struct("*").dropFields("doc_id"))
    return df.withColumnsRenamed(field_names).select(
        col("doc_id").cast("string"), body.alias("body")
    )


def current_ratings_table(spark: SparkSession, path: FolderPath) -> KeyedTable:
    """Return the table of current ratings, keyed by user and movie."""
    schema = "user_id string, movie_id bigint, rating double, rated_at bigint"
    return KeyedTable(spark, path, schema, ["user_id", "movie_id"])


def latest_ratings_table(spark: SparkSession, path: FolderPath) -> KeyedTable:
    """Return the table of latest streamed ratings per user and movie, with full-precision times."""
    schema = "user_id string, movie_id bigint, rating double, sent_at timestamp"
    return KeyedTable(spark, path, schema, ["user_id", "movie_id"])


def neighbor_table(spark: SparkSession, path: FolderPath) -> KeyedTable:
    """Return the neighbor table, keyed by user and neighbor."""
    schema = "user_id string, neighbor_id string, weight bigint, n_common bigint"
    return KeyedTable(spark, path, schema, ["user_id", "neighbor_id"])


def similarity_table(spark: SparkSession, path: FolderPath) -> KeyedTable:
    """Return the similarity table for user pairs with a co-rated movie (``user_a < user_b``)."""
    schema = "user_a string, user_b string, similarity double, n_common bigint"
    return KeyedTable(spark, path, schema, ["user_a", "user_b"])


def averages_table(spark: SparkSession, path: FolderPath) -> KeyedTable:
    """Return the table of movie averages. ``logged_stars`` is the sum of pre-stream ratings."""
    schema = (
        "movie_id bigint, n_ratings bigint, n_streamed bigint, average_rating double,"
        " logged_stars double"
    )
    return KeyedTable(spark, path, schema, ["movie_id"])


def health_table(spark: SparkSession, path: FolderPath) -> KeyedTable:
    """Return the table of message counts per UTC hour and validation result."""
    schema = "hour_start timestamp, verdict string, n_messages bigint"
    return KeyedTable(spark, path, schema, ["hour_start", "verdict"])


def trending_table(spark: SparkSession, path: FolderPath) -> KeyedTable:
    """Return the table of the most-rated movies per time window."""
    schema = "period_start timestamp, rank int, movie_id bigint, n_ratings bigint, average_rating double"
    return KeyedTable(spark, path, schema, ["period_start", "rank"])


def sessions_table(spark: SparkSession, path: FolderPath) -> KeyedTable:
    """Return the table of rating sessions, including those that are still open."""
    schema = (
        "user_id string, first_at timestamp, last_at timestamp, n_ratings bigint, n_movies bigint,"
        " average_rating double"
    )
    return KeyedTable(spark, path, schema, ["user_id", "first_at"])


def user_recommendations_table(spark: SparkSession, path: FolderPath) -> KeyedTable:
    """Return the table of top unseen movies per streamed user, scored as of their last rating."""
    schema = "user_id string, picks array<struct<rank: int, movie_id: bigint, score: double>>"
    return KeyedTable(spark, path, schema, ["user_id"])
