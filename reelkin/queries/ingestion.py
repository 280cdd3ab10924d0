"""Queries that validate, convert and store incoming ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from reelkin import schemas
from reelkin.operators import documents, payloads
from reelkin.operators.log import USER_MOVIE_KEY
from reelkin.plans import imports, log_upkeep, upserts
from reelkin.queries import sql_parts as sql
from reelkin.sources import tables
from reelkin.sources.location import Location
from reelkin.sources.rating_log import read_by_month, read_log
from reelkin.sources.snapshot import Snapshot
from reelkin.sources.workspace import new_work_folder

_DOCUMENTS = f"objects AS (SELECT doc_id, {sql.json_object_sql('body')} AS doc FROM rating_documents)"


def validate_rating_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each posted rating."""
    return payloads.validate_posts(Snapshot(spark, data_dir).posts).select(
        "request_id", "verdict"
    )


VALIDATE_RATING_PAYLOADS_SQL = (
    f"WITH {sql.VALIDATED_POSTS_CTES} SELECT request_id, verdict FROM checked"
)


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the posted ratings into a new log and return the appended rows."""
    work_dir = new_work_folder(spark, "ingest")
    posts_path = Snapshot(spark, data_dir).path("rating_posts")
    imports.ingest_ratings(spark, posts_path, f"{work_dir}/log", f"{work_dir}/rejects")
    log_df = read_log(spark, f"{work_dir}/log", traced=True)
    return log_df.select("request_id", *USER_MOVIE_KEY, "rating", "rated_at")


INGEST_RATINGS_SQL = f"""
WITH {sql.VALIDATED_POSTS_CTES} SELECT request_id, user_id, movie_id, rating, rated_at FROM accepted
"""


def merge_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert posts into the current ratings table and return it with each row's merge outcome."""
    snapshot = Snapshot(spark, data_dir)
    work_dir = new_work_folder(spark, "merge")
    table_path = f"{work_dir}/table"
    posts_path = snapshot.path("rating_posts")
    upserts.store_current_ratings(spark, snapshot.path("ratings"), table_path)
    changes_df = upserts.merge_current_ratings(
        spark, posts_path, table_path, f"{work_dir}/rejects"
    )
    return upserts.with_merge_outcomes(
        tables.current_ratings_table(spark, table_path), changes_df
    )


MERGE_CURRENT_RATINGS_SQL = f"""
WITH {sql.VALIDATED_POSTS_CTES}, {sql.current_ratings_cte()}, {sql.current_ratings_cte(sql.EXTENDED_LOG_SQL, "merged")}
SELECT m.*, CASE WHEN l.rating IS NULL THEN 'inserted'
    WHEN l.rating = m.rating AND l.rated_at IS NOT DISTINCT FROM m.rated_at THEN 'kept'
    ELSE 'updated' END AS outcome
FROM merged m LEFT JOIN latest l USING (user_id, movie_id)
"""


def decode_rating_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message with the topic's declared schema, which types ratings as integers."""
    return payloads.decode_with_declared_schema(Snapshot(spark, data_dir).messages)


DECODE_RATING_JSON_SQL = f"""
SELECT partition_id, message_offset, doc ->> 'userId' AS user_id,
    CASE WHEN json_type(doc, '$.movieId') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> 'movieId' AS INTEGER) END AS movie_id,
    CASE WHEN json_type(doc, '$.rating') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> 'rating' AS INTEGER) END AS rating
FROM (SELECT *, {sql.json_object_sql("try(decode(payload))")} AS doc FROM rating_messages)
"""


def publish_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rating log to a topic and return each payload with its parsed fields."""
    topic = Location(new_work_folder(spark, "topic"))
    imports.publish_ratings(spark, Snapshot(spark, data_dir).path("ratings"), topic)
    payload_json = col("payload").cast("string")
    parsed = from_json(payload_json, "userId string, movieId bigint, rating double")
    messages_df = topic.read(spark, schemas.MESSAGES).select(
        payload_json, parsed.alias("values")
    )
    return messages_df.select("payload", "values.*").toDF(
        "payload", *USER_MOVIE_KEY, "rating"
    )


def scan_collection_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schemaless collection's schema and report type conflicts between documents."""
    return documents.infer_field_types(Snapshot(spark, data_dir).documents)


SCAN_COLLECTION_SCHEMA_SQL = f"""
WITH {_DOCUMENTS}, counts AS (
    SELECT member.key AS field, CASE member.type
        WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
        WHEN 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS kind, count(*) AS n_documents
    FROM objects, json_each(doc) member GROUP BY ALL
), fields AS (
    SELECT field, list(kind ORDER BY kind) AS kinds FROM counts WHERE kind <> 'null' GROUP BY ALL
)
SELECT counts.*, CASE WHEN kinds IS NULL THEN 'null' WHEN len(kinds) = 1 THEN kinds[1]
    WHEN kinds = ['float', 'integer'] THEN 'float' ELSE 'string' END AS merged_kind
FROM counts LEFT JOIN fields USING (field)
"""


def scan_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the schemaless collection into one row per document field."""
    return documents.explode_document_fields(Snapshot(spark, data_dir).documents)


def migrate_rating_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a copy of the schemaless collection in place and return the stored result."""
    collection = Location(new_work_folder(spark, "documents"))
    collection.append(Snapshot(spark, data_dir).documents)
    upserts.migrate_rating_types(spark, collection)
    return collection.read(spark, f"{schemas.RATINGS}, n_lost int")


MIGRATE_RATING_TYPES_SQL = f"""
WITH {_DOCUMENTS}
SELECT doc_id, {sql.RATING_FIELDS_SQL}, {sql.whole_number_sql("(doc ->> 'timestamp')")} AS rated_at,
    (list_count([doc ->> 'userId', doc ->> 'movieId', doc ->> 'rating', doc ->> 'timestamp'])
        - list_count([len(user_id), movie_id, rating, rated_at]))::INTEGER AS n_lost
FROM objects
"""


def backfill_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the log from the schemaless documents and return each one's outcome."""
    snapshot = Snapshot(spark, data_dir)
    work_dir = new_work_folder(spark, "backfill")
    log_location = Location(f"{work_dir}/log")
    collection_path = snapshot.path("rating_documents")
    log_location.append(snapshot.ratings)
    return log_upkeep.backfill_rating_log(
        spark, collection_path, log_location, f"{work_dir}/rejects"
    )


BACKFILL_RATING_LOG_SQL = f"""
SELECT * EXCLUDE (n_lost), CASE
    WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL THEN 'rejected'
    WHEN EXISTS (
        FROM ratings r WHERE r.user_id = d.user_id AND r.movie_id = d.movie_id
            AND r.rating = d.rating AND r.rated_at IS NOT DISTINCT FROM d.rated_at) THEN 'present'
    WHEN doc_id > min(doc_id) OVER (PARTITION BY user_id, movie_id, rating, rated_at)
        THEN 'repeated'
    ELSE 'appended' END AS outcome
FROM ({MIGRATE_RATING_TYPES_SQL}) d
"""


def compact_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the log and return its rows with their month partition."""
    log_location = Location(new_work_folder(spark, "log"))
    log_location.append(Snapshot(spark, data_dir).ratings)
    log_upkeep.compact_rating_log(spark, log_location)
    return read_by_month(spark, log_location)


COMPACT_RATING_LOG_SQL = """
SELECT *, CASE WHEN rated_at BETWEEN 0 AND 253402300799
    THEN strftime(make_timestamp(rated_at * 1000000), '%Y-%m') ELSE 'undated' END AS rated_month
FROM ratings
"""
