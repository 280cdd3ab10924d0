"""Schemas of the service's tables, as DDL strings."""

RATINGS = (
    "doc_id string, user_id string, movie_id bigint, rating double, rated_at bigint"
)
MOVIES = "doc_id string, movie_id bigint, title string, genres string"
STORED_LISTS = "doc_id string, user_id string, recommendation array<string>"
MESSAGES = (
    "partition_id bigint, message_offset bigint, sent_at timestamp, payload binary"
)
RECORDS = f"{MESSAGES}, key binary"
POSTS = "request_id bigint, received_at timestamp, body string"
DOCUMENTS = "doc_id string, body string"
REQUESTS = (
    "request_id bigint, requested_at timestamp, route string, user_id string, movie_id bigint,"
    " page_offset int, page_limit int"
)

# Rows that jobs append to the rating log include lineage columns for the source post or message.
TRACED_RATINGS = (
    f"{RATINGS}, request_id bigint, partition_id bigint, message_offset bigint"
)
