"""Parse and validate rating payloads: JSON objects with ``movieId``, ``rating`` and ``userId``.

The same rules apply to posts and topic messages, in both batch and streaming jobs.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    encode,
    from_json,
    inline_outer,
    isnull,
    struct,
    to_json,
    when,
)

from reelkin.functions import json_members as json
from reelkin.functions.numbers import is_finite
from reelkin.functions.times import to_epoch_seconds
from reelkin.operators.skew import repartition_if_needed

OK = "ok"


class JsonField(NamedTuple):
    """A column's JSON key and the function that converts its raw token."""

    key: str
    convert: Callable[[Column], Column]


LOG_FIELDS = {
    "user_id": JsonField("userId", json.as_identifier),
    "movie_id": JsonField("movieId", json.as_whole_number),
    "rating": JsonField("rating", json.as_finite_number),
    "rated_at": JsonField("timestamp", json.as_whole_number),
}
PAYLOAD_COLUMNS = ["user_id", "movie_id", "rating"]


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, evaluating each expression once. Names must be new.

    Spark would inline a regular column's expensive expression into every downstream filter that
    references it. Wrapping the expressions in a generator prevents this.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline_outer(array(values)))


def with_log_fields(df: DataFrame, json_text: Column, columns: list[str]) -> DataFrame:
    """Parse ``json_text`` and add the given log columns, plus ``members`` and raw ``tokens``."""
    values = {name: LOG_FIELDS[name].convert(col("tokens")[name]) for name in columns}
    return with_columns_computed_once(_with_tokens(df, json_text, columns), **values)


def _with_tokens(df: DataFrame, json_text: Column, columns: list[str]) -> DataFrame:
    tokens = [
        json.get_token(col("members"), LOG_FIELDS[name].key).alias(name)
        for name in columns
    ]
    parsed = with_columns_computed_once(df, members=json.parse_json_members(json_text))
    return with_columns_computed_once(parsed, tokens=struct(*tokens))


def validate_payloads(df: DataFrame, json_text: Column) -> DataFrame:
    """Parse ``json_text`` into ``user_id``, ``movie_id``, ``rating`` and a validation ``verdict``.

    The verdict is the first match among ``malformed`` (not a single JSON object), ``unknown_key``,
    ``invalid_field`` (missing, null or invalid) and ``ok``. The rating is not range-checked.
    """
    members = col("members")
    expected_keys = [LOG_FIELDS[name].key for name in PAYLOAD_COLUMNS]
    verdict = (
        when(members.isNull(), "malformed")
        .when(json.has_unexpected_keys(members, expected_keys), "unknown_key")
        .when(
            isnull("user_id") | isnull("movie_id") | isnull("rating"), "invalid_field"
        )
        .otherwise(OK)
    )
    validated = with_log_fields(df, json_text, PAYLOAD_COLUMNS).withColumn(
        "verdict", verdict
    )
    return validated.drop("members", "tokens")


def validate_posts(posts: DataFrame) -> DataFrame:
    """Validate post bodies and derive ``rated_at`` from ``received_at``."""
    validated = validate_payloads(repartition_if_needed(posts), col("body"))
    return validated.withColumn("rated_at", to_epoch_seconds(col("received_at")))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Validate topic messages and derive ``rated_at`` from ``sent_at``."""
    validated = validate_payloads(messages, json.decode_utf8(col("payload")))
    return validated.withColumn("rated_at", to_epoch_seconds(col("sent_at")))


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the valid rows without their raw payload."""
    return validated.filter(col("verdict") == OK).drop("verdict", "body", "payload")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid rows in their original form, with the verdict as ``reason``."""
    rejected = validated.filter(col("verdict") != OK).drop(*LOG_FIELDS)
    return rejected.withColumnRenamed("verdict", "reason")


def decode_with_declared_schema(messages: DataFrame) -> DataFrame:
    """Decode messages with the topic's declared schema: ``userId string, movieId int, rating int``.

    This matches what a consumer relying on that schema sees. For example, a half-star rating
    becomes null.
    """
    json_text = json.decode_utf8(col("payload"))
    user_token = col("tokens.user_id")
    fallback_user_id = when(
        user_token.isNotNull(), from_json(json_text, "userId string")["userId"]
    )
    return _with_tokens(
        repartition_if_needed(messages), json_text, PAYLOAD_COLUMNS
    ).select(
        "partition_id",
        "message_offset",
        coalesce(json.as_identifier(user_token), fallback_user_id).alias("user_id"),
        json.token_to_int(col("tokens.movie_id")).alias("movie_id"),
        json.token_to_int(col("tokens.rating")).alias("rating"),
    )


def encode_payloads(ratings: DataFrame) -> DataFrame:
    """Encode rows as unvalidated UTF-8 JSON payloads, omitting nulls and non-finite ratings."""
    document = struct(
        col("movie_id").alias("movieId"),
        when(is_finite(col("rating")), col("rating")).alias("rating"),
        col("user_id").alias("userId"),
    )
    return ratings.select(encode(to_json(document), "UTF-8").alias("payload"))
