"""Operators for schemaless collections with one JSON ``body`` per ``doc_id``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    explode_outer,
    format_string,
    get,
    length,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from reelkin.functions import json_members as json
from reelkin.operators.log import is_complete_rating
from reelkin.operators.payloads import (
    LOG_FIELDS,
    with_columns_computed_once,
    with_log_fields,
)
from reelkin.operators.skew import lookup_join, repartition_if_needed
from reelkin.sources.workspace import materialize


def infer_field_types(documents: DataFrame) -> DataFrame:
    """Count documents by field and value type, and infer a common type for each field.

    Integers and floats widen to float, any other mix to string; nulls are compatible with any type.
    """
    members = col("members")
    type_counts = (
        with_columns_computed_once(
            repartition_if_needed(documents),
            members=json.parse_json_members(col("body")),
        )
        .select(members, explode(json.get_member_keys(members)).alias("field"))
        .groupBy(
            "field",
            json.get_token_type(json.get_token(members, col("field"))).alias("kind"),
        )
        .agg(count("*").alias("n_documents"))
    )
    observed_types = collect_set(nullif("kind", lit("null"))).over(
        Window.partitionBy("field")
    )
    merged_type = (
        when(size("kinds") == 0, "null")
        .when(size("kinds") == 1, get("kinds", 0))
        .when(sort_array("kinds") == lit(["float", "integer"]), "float")
        .otherwise("string")
    )
    return (
        type_counts.withColumn("kinds", observed_types)
        .withColumn("merged_kind", merged_type)
        .drop("kinds")
    )


def explode_document_fields(documents: DataFrame) -> DataFrame:
    """Return one ``doc_id, field, kind, value`` row per document key, for any number of keys.

    ``value`` is a string's content, a number's original text, null, or otherwise the value's JSON.
    A document that has no keys or is not a JSON object produces one row of nulls.
    """
    members, token = col("members"), col("token")
    parsed = with_columns_computed_once(
        repartition_if_needed(documents), members=json.parse_json_members(col("body"))
    )
    fields = parsed.withColumn("field", explode_outer(json.get_member_keys(members)))
    value = coalesce(json.token_to_text(token), json.token_to_json(token))
    return with_columns_computed_once(
        fields, token=json.get_token(members, col("field"))
    ).select(
        "doc_id",
        "field",
        when(col("field").isNotNull(), json.get_token_type(token)).alias("kind"),
        when(token.isNotNull(), value).alias("value"),
    )


def convert_documents(documents: DataFrame) -> DataFrame:
    """Cast documents to the log schema, as four columns and a new ``body`` that keeps other keys.

    ``n_lost`` counts the values that were present but failed to convert. They are preserved in
    ``original_body``.
    """
    converted = with_log_fields(
        repartition_if_needed(documents), col("body"), list(LOG_FIELDS)
    )
    members = col("members")
    cast_failures = [
        col("tokens")[name].isNotNull() & col(name).isNull() for name in LOG_FIELDS
    ]

    def serialize_member(key: Column) -> Column:
        return concat_ws(
            ":",
            json.quote_json_string(key),
            json.token_to_json(json.get_token(members, key)),
        )

    json_keys = {name: field.key for name, field in LOG_FIELDS.items()}
    typed_json = to_json(
        struct(*(col(name).alias(key) for name, key in json_keys.items()))
    )
    other_keys = array_except(
        json.get_member_keys(members), lit(list(json_keys.values()))
    )
    typed_members = nullif(substr(typed_json, lit(2), length(typed_json) - 2), lit(""))
    body = format_string(
        "{%s}", concat_ws(",", typed_members, transform(other_keys, serialize_member))
    )
    return converted.select(
        "doc_id",
        *LOG_FIELDS,
        sum(failed.cast("int") for failed in cast_failures).alias("n_lost"),
        body.alias("body"),
        col("body").alias("original_body"),
    )


def compute_backfill_outcomes(documents: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each document's rating and the ``outcome`` of backfilling it into the log.

    A document missing a user, movie or rating is ``rejected`` and keeps its ``body``. Otherwise it
    is ``present`` if the log already has the same values, ``repeated`` if it duplicates an earlier
    document, or else ``appended``.
    """
    parsed = with_log_fields(
        repartition_if_needed(documents), col("body"), list(LOG_FIELDS)
    )
    rejected_body = when(~is_complete_rating().eqNullSafe(True), col("body")).alias(
        "body"
    )
    # Use a struct as the join key so that null timestamps compare equal.
    join_key = struct(*LOG_FIELDS).alias("values")
    parsed = materialize(parsed.select("doc_id", *LOG_FIELDS, rejected_body)).select(
        "*", join_key
    )
    existing_keys = ratings.select(join_key, lit(True).alias("present"))
    first_occurrences = (
        parsed.filter(is_complete_rating())
        .unionByName(existing_keys, allowMissingColumns=True)
        .groupBy("values")
        .agg(F.min("doc_id").alias("first"), bool_or("present").alias("present"))
        .filter(col("first").isNotNull())
    )
    outcome = (
        when(col("first").isNull(), "rejected")
        .when(col("present"), "present")
        .when(col("first") < col("doc_id"), "repeated")
        .otherwise("appended")
    )
    joined = lookup_join(parsed, first_occurrences, ["values"], "left")
    return joined.select("doc_id", *LOG_FIELDS, outcome.alias("outcome"), "body")
