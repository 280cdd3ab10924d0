"""Jobs that compute, store and maintain the recommendations table.

The table has one row per user: ``UserId``, and ``Recommendation`` with ids as text, best first.
"""

from pyspark.sql import DataFrame, SparkSession

from reelkin import schemas
from reelkin.operators.catalog import join_movie_details
from reelkin.operators.lists import (
    detailed_answers,
    list_entries,
    prune_lists,
    ranked_lists,
    served_lists,
)
from reelkin.operators.log import get_current_ratings
from reelkin.operators.neighbors import (
    NeighborhoodConfig,
    find_first_pair_neighbors,
    rank_by_mean_rating,
)
from reelkin.operators.recommend import MAX_RECOMMENDATIONS, UserBasedRecommender
from reelkin.plans.imports import derive_load_name, import_ratings_csv
from reelkin.settings import session_settings
from reelkin.sources.location import FolderPath, Location, LocationLike
from reelkin.sources.rating_log import read_log
from reelkin.sources.tables import read_catalog
from reelkin.sources.workspace import materialize, scratch_scope

STORED_COLUMN_NAMES = {"user_id": "UserId", "recommendation": "Recommendation"}

_RECOMMENDATIONS_SCHEMA = "user_id string, recommendation array<string>"
# String ids are digits with few repeated sequences, so Snappy (no entropy coding) compresses them poorly.
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def read_recommendations(spark: SparkSession, table: LocationLike) -> DataFrame:
    """``user_id, recommendation`` from the recommendations table or an export of it."""
    table = Location.of(table)
    if not table.exists(spark):
        return spark.createDataFrame([], _RECOMMENDATIONS_SCHEMA)
    df = table.read(spark)
    if "doc_id" in df.columns:
        return served_lists(df)
    return df.select(*STORED_COLUMN_NAMES.values()).toDF(*STORED_COLUMN_NAMES)


def overwrite_recommendations(lists: DataFrame, table: LocationLike) -> DataFrame:
    """Overwrite the recommendations table, unless ``lists`` is empty. Returns them materialized.

    They are complete before the old table is touched, so a failed computation leaves it as it is.
    A folder that holds some other table, such as the log, is refused.
    """
    table = Location.of(table)
    if _is_unrelated_table(lists.sparkSession, table):
        raise ValueError(
            f"{table.path} is not a recommendations table and is left alone."
        )
    with session_settings(lists.sparkSession, _COMPRESSION_SETTINGS):
        lists = materialize(lists)
        if not lists.isEmpty():
            table.overwrite(
                lists.select(*STORED_COLUMN_NAMES).toDF(*STORED_COLUMN_NAMES.values())
            )
    return lists


def _is_unrelated_table(spark: SparkSession, table: Location) -> bool:
    if not (
        table.path
        and table.exists(spark)
        and table.read(spark, _RECOMMENDATIONS_SCHEMA).inputFiles()
    ):
        return False
    return "recommendation" not in map(str.lower, table.read(spark).columns)


def refresh_recommendations(
    spark: SparkSession,
    log: LocationLike,
    result: LocationLike,
    length: int = MAX_RECOMMENDATIONS,
    rule: NeighborhoodConfig = NeighborhoodConfig(),
) -> None:
    """Recompute every user's recommendations from the full rating log and overwrite the table."""
    with scratch_scope(spark):
        current_ratings = materialize(get_current_ratings(read_log(spark, log)))
        overwrite_recommendations(
            UserBasedRecommender(current_ratings, rule).lists(length), result
        )


def serve_recommendations(
    spark: SparkSession,
    lists: LocationLike,
    requests: LocationLike,
    catalog: LocationLike,
) -> DataFrame:
    """Serve every recommendation request from the stored lists, enriched with catalog details."""
    requests_df = Location.of(requests).read(spark, schemas.REQUESTS)
    return detailed_answers(
        requests_df, read_recommendations(spark, lists), read_catalog(spark, catalog)
    )


def serve_refreshed_recommendations(
    spark: SparkSession,
    log: LocationLike,
    lists: LocationLike,
    requests: LocationLike,
    catalog: LocationLike,
) -> DataFrame:
    """Refresh the stored lists, then serve every recommendation request from the new table."""
    refresh_recommendations(spark, log, lists)
    return serve_recommendations(spark, lists, requests, catalog)


def rank_neighbors(
    spark: SparkSession, log: LocationLike, result: LocationLike
) -> DataFrame:
    """Store the user ids of each user's first-pair neighbors, ordered by descending mean rating.

    Returns the ranking with its scores.
    """
    current_ratings = materialize(get_current_ratings(read_log(spark, log)))
    ranking = materialize(
        rank_by_mean_rating(find_first_pair_neighbors(current_ratings), current_ratings)
    )
    overwrite_recommendations(ranked_lists(ranking, "neighbor_id"), result)
    return ranking


def prune_recommendations(
    spark: SparkSession,
    table: LocationLike,
    catalog: LocationLike,
    log: LocationLike,
    source: LocationLike | None = None,
) -> DataFrame:
    """Remove delisted, already rated, duplicate and unparseable entries from the stored lists.

    Reads from ``source`` if given, else from ``table``. Returns the pruned lists with ``n_removed``.
    """
    lists = read_recommendations(spark, source or table)
    movies = read_catalog(spark, catalog)
    return overwrite_recommendations(
        prune_lists(lists, movies, read_log(spark, log)), table
    )


def rebuild_from_csv(
    spark: SparkSession,
    csv_folder: FolderPath,
    catalog: LocationLike,
    log: LocationLike,
    result: LocationLike,
    rejects: LocationLike,
) -> DataFrame:
    """Bootstrap the service from a CSV export: import it, then store and return recommendations.

    Returns ``user_id, rank, movie_id, title``. Movies outside the catalog leave gaps in the ranks.
    Raises ``ValueError`` unless the log is missing, empty or already contains this export's load.
    """
    movies = read_catalog(spark, catalog)
    log = Location.of(log)
    load_name = derive_load_name(spark, csv_folder)
    if (
        log.exists(spark)
        and not log.has_load(spark, load_name)
        and not read_log(spark, log).isEmpty()
    ):
        raise ValueError(
            "The log holds other ratings already. A rebuild needs a new one."
        )
    import_ratings_csv(spark, csv_folder, log, rejects, load_name)
    refresh_recommendations(spark, log, result)
    entries = list_entries(read_recommendations(spark, result)).withColumnRenamed(
        "position", "rank"
    )
    return join_movie_details(entries, movies, "title")
