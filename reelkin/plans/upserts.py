"""Idempotent jobs that initialize, upsert into and migrate stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    max_by,
    struct,
    trim,
    unix_timestamp,
    when,
)

from reelkin import schemas
from reelkin.functions.numbers import whole_number
from reelkin.operators.catalog import deduplicate_catalog
from reelkin.operators.documents import convert_documents
from reelkin.operators.log import (
    USER_MOVIE_KEY,
    get_current_ratings,
    get_latest_ratings,
)
from reelkin.operators.neighbors import (
    NeighborhoodConfig,
    find_changed_neighbors,
    find_nearest_neighbors,
)
from reelkin.operators.skew import materialize_distinct_keys, semi_join
from reelkin.plans.imports import (
    MOVIE_CSV_COLUMNS,
    quarantine_invalid_lines,
    quarantine_invalid_posts,
)
from reelkin.sources.csv_files import read_csv_folder
from reelkin.sources.keyed_table import DELETED_COLUMN, KeyedTable
from reelkin.sources.location import FolderPath, Location, LocationLike
from reelkin.sources.rating_log import new_doc_id, read_log
from reelkin.sources.tables import (
    catalog_table,
    current_ratings_table,
    neighbor_table,
    with_json_body,
)
from reelkin.sources.workspace import materialize


def store_current_ratings(
    spark: SparkSession, log: LocationLike, table: FolderPath
) -> None:
    """Initialize the current ratings table from the full rating log."""
    current_ratings_table(spark, table).replace(
        get_latest_ratings(read_log(spark, log))
    )


def merge_current_ratings(
    spark: SparkSession, posts: LocationLike, table: FolderPath, rejects: LocationLike
) -> DataFrame:
    """Upsert valid posts into the current ratings table, keeping the latest rating per key.

    Returns the changed rows, with ``inserted`` or ``updated`` as their ``outcome``.
    """
    posted_ratings = get_latest_ratings(quarantine_invalid_posts(spark, posts, rejects))
    is_newer = struct("rated_at", "rating") > struct("old.rated_at", "old.rating")
    target = current_ratings_table(spark, table).required()
    changes = materialize(_detect_changes(target, posted_ratings, is_newer).drop("old"))
    target.upsert(changes)
    return changes


def store_catalog(
    spark: SparkSession, movies: LocationLike, catalog: FolderPath
) -> None:
    """Initialize a catalog with one row per movie from a collection that may have duplicate or null ids."""
    entries = deduplicate_catalog(Location.of(movies).read(spark, schemas.MOVIES))
    catalog_table(spark, catalog).replace(entries)


def upsert_catalog(
    spark: SparkSession,
    csv_folder: FolderPath,
    catalog: FolderPath,
    rejects: LocationLike,
) -> DataFrame:
    """Merge CSV deliveries (movieId, title, genres) into the catalog. A movie's last line wins.

    Returns the changed rows, with ``inserted`` or ``updated`` as their ``outcome``.
    """
    target = catalog_table(spark, catalog).required()
    if not target.exists():
        store_catalog(spark, catalog, catalog)
    lines = read_csv_folder(spark, csv_folder, MOVIE_CSV_COLUMNS)
    typed_row = struct(
        whole_number(trim("movie_id")).alias("movie_id"), "title", "genres"
    )
    incoming = (
        quarantine_invalid_lines(lines, typed_row, isnull("typed.movie_id"), rejects)
        .groupBy("movie_id")
        .agg(*(max_by(name, "origin").alias(name) for name in ("title", "genres")))
    )
    has_changed = struct("title", "genres") != struct("old.title", "old.genres")
    doc_id = coalesce("old.doc_id", new_doc_id(unix_timestamp(), col("movie_id")))
    changes = _detect_changes(target, incoming, has_changed).withColumn(
        "doc_id", doc_id
    )
    changes = materialize(changes.drop("old"))
    target.upsert(changes)
    return changes


def _detect_changes(
    table: KeyedTable, incoming: DataFrame, update_condition: Column
) -> DataFrame:
    """Return the ``incoming`` rows that are new or satisfy ``update_condition``.

    The condition can refer to the existing row through the struct column ``old``.
    """
    existing = table.read()
    old_rows = existing.select(
        *table.keys, struct(*existing.drop(*table.keys).columns).alias("old")
    )
    outcome = when(col("old").isNull(), "inserted").when(update_condition, "updated")
    joined = incoming.join(old_rows, table.keys, "left").withColumn("outcome", outcome)
    return joined.filter(col("outcome").isNotNull())


def with_merge_outcomes(table: KeyedTable, changes: DataFrame) -> DataFrame:
    """Return the merged table with each row's ``outcome`` from ``changes``, or ``kept`` if unchanged."""
    outcomes = changes.select(*table.keys, "outcome")
    return table.read().join(outcomes, table.keys, "left").fillna({"outcome": "kept"})


def migrate_rating_types(spark: SparkSession, collection: LocationLike) -> None:
    """Convert every document of a schemaless collection to the rating log's types, in place.

    The raw text is preserved as ``original_body``, so unparseable values are not lost. Reruns
    convert from that column and produce the same result.
    """
    collection = Location.of(collection)

    def convert(df: DataFrame) -> DataFrame:
        documents = with_json_body(df, collection)
        if "original_body" in documents.columns:
            documents = documents.withColumn("body", coalesce("original_body", "body"))
        return convert_documents(documents.select("doc_id", "body"))

    collection.rewrite(spark, convert)


def store_neighbors(
    spark: SparkSession,
    log: LocationLike,
    table: FolderPath,
    rule: NeighborhoodConfig = NeighborhoodConfig(),
) -> None:
    """Initialize the neighbor table from the full rating log."""
    current_ratings = get_current_ratings(read_log(spark, log))
    neighbor_table(spark, table).replace(find_nearest_neighbors(current_ratings, rule))


def update_neighbors(
    spark: SparkSession,
    log: LocationLike,
    posts: LocationLike,
    table: FolderPath,
    rejects: LocationLike,
    rule: NeighborhoodConfig = NeighborhoodConfig(),
) -> DataFrame:
    """Incrementally update the neighbor table for a batch of posts, which may already be in the log.

    Neighbors are recomputed only for users who are or were in the sample of a movie the posts change.
    Returns the added, removed and reweighted neighbors, with ``old_weight`` and ``new_weight``.
    """
    posted_ratings = quarantine_invalid_posts(spark, posts, rejects)
    extended_log = read_log(spark, log).unionByName(
        posted_ratings, allowMissingColumns=True
    )
    current_ratings = materialize(get_current_ratings(extended_log))
    sample = materialize(rule.sample(current_ratings))
    posted_pairs = materialize_distinct_keys(posted_ratings, *USER_MOVIE_KEY)
    changed_movies = materialize_distinct_keys(
        semi_join(sample, posted_pairs), "movie_id"
    )
    # Resampling without the posted pairs covers every other user in the old or new sample of these movies.
    unchanged_ratings = semi_join(current_ratings, changed_movies).join(
        posted_pairs, USER_MOVIE_KEY, "left_anti"
    )
    affected_users = materialize_distinct_keys(
        rule.sample(unchanged_ratings).select(*USER_MOVIE_KEY).union(posted_pairs),
        "user_id",
    )

    target = neighbor_table(spark, table).required()
    changes = materialize(
        find_changed_neighbors(target.read(), sample, rule, affected_users)
    )
    same_weight = col("weight").eqNullSafe(col("old_weight"))
    target.upsert(changes.withColumn(DELETED_COLUMN, col("weight").isNull()))
    return changes.filter(~same_weight).select(
        *target.keys, "old_weight", col("weight").alias("new_weight")
    )
