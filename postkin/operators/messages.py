"""Serialize posts to topic messages, and parse and validate incoming messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.functions.messages import json_integer, parse_message, post_json
from postkin.operators.groups import first_per_key
from postkin.schemas import POST_COLUMNS

# Fields that only newer clients send.
OPTIONAL_FIELDS = ("lang", "reply_to")


def encode_posts(posts: DataFrame) -> DataFrame:
    """Serialize each post as a keyless message in the `value` column."""
    return posts.select(post_json().cast("binary").alias("value"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each message, adding a `status` and, when it is 'ok', the post's fields.

    A rejected message's status is its first validation error: 'unreadable', 'bad_id', 'no_user' or 'no_text'.
    """
    # Wrapping the parse in `explode` stops the optimizer from inlining it into every downstream filter.
    parsed = messages.withColumn(
        "_fields", F.explode(F.array(parse_message(F.col("value"))))
    )
    fields = {
        "tweet_id": json_integer(F.col("_fields.tweet_id")),
        "user_id": F.col("_fields.user_id"),
        "text": F.col("_fields.text"),
        "lang": F.col("_fields.lang"),
        "reply_to": json_integer(F.col("_fields.reply_to")),
    }
    status = (
        F.when(F.col("_fields").isNull(), "unreadable")
        .when(fields["tweet_id"].isNull(), "bad_id")
        .when(fields["user_id"].isNull(), "no_user")
        .when(fields["text"].isNull(), "no_text")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    post_cols = {name: F.when(is_valid, value) for name, value in fields.items()}
    return parsed.withColumn("status", status).withColumns(post_cols).drop("_fields")


def get_valid_posts(decoded: DataFrame) -> DataFrame:
    """Return the post and `message_id` of each valid message, including redeliveries."""
    return decoded.filter("status = 'ok'").select("message_id", *POST_COLUMNS)


def deduplicate_posts(decoded: DataFrame) -> DataFrame:
    """Deduplicate posts by `tweet_id`, keeping the version from the first valid message."""
    return first_per_key(get_valid_posts(decoded), ["tweet_id"], "message_id").select(
        *POST_COLUMNS
    )


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw payload and rejection reason."""
    return decoded.filter("status != 'ok'").selectExpr(
        "message_id", "value", "status AS reason"
    )


def detect_optional_fields(valid_messages: DataFrame) -> list[str]:
    """Return the optional fields whose JSON key appears in at least one message."""
    json_keys = valid_messages.select(
        F.json_object_keys(F.col("value").cast("string")).alias("keys")
    )
    is_present = json_keys.agg(
        *[
            F.bool_or(F.array_contains("keys", name)).alias(name)
            for name in OPTIONAL_FIELDS
        ]
    ).first()
    return [name for name in OPTIONAL_FIELDS if is_present[name]]
