"""Explicit schemas for all readers, so that no job scans data just for schema inference."""

DIMENSION = 384
KEY_BITS = 10

POST = "tweet_id bigint, user_id string, text string"
MESSAGE = "message_id bigint, shard int, sent_at timestamp_ntz, arrived_at timestamp_ntz, value binary"
REJECTED_MESSAGE = "message_id bigint, value binary, reason string"
PAIR = "tweet_id_1 bigint, user_id_1 string, tweet_id_2 bigint, user_id_2 string, similarity double"
LIKE = "like_id bigint, user_id string, tweet_id bigint, ts timestamp_ntz"
REQUEST = "request_id bigint, user_id string, tweet_id bigint, top_k int, requested_at timestamp_ntz"
VECTOR = "row_id bigint, batch_id bigint, tweet_id bigint, user_id string, embedding array<float>"
PLANE = "plane_no bigint, weights array<double>"

POST_COLUMNS = ("tweet_id", "user_id", "text")
PAIR_COLUMNS = ("tweet_id_1", "user_id_1", "tweet_id_2", "user_id_2", "similarity")

# The tables of a data folder, each stored as `<name>.parquet`.
TABLES = {
    "csv_records": "record_id bigint, csv_line string",
    "post_log": f"line_id bigint, {POST}, logged_at timestamp_ntz",
    "post_messages": MESSAGE,
    "post_vectors": VECTOR,
    "stored_pairs": PAIR,
    "like_events": LIKE,
    "feed_views": "view_id bigint, feed_id bigint, viewer_id string, slot int, tweet_id bigint, shown_at timestamp_ntz",
    "rec_requests": REQUEST,
    "hyperplanes": PLANE,
    "search_vectors": "query_id bigint, embedding array<float>",
    "open_sessions": "session_id bigint, viewer_id string",
}
