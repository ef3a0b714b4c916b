"""The wire format of a post: one UTF-8 JSON object."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postkin.schemas import POST_COLUMNS

# Parse ids as variants to distinguish 12, 12.0 and "12".
_FIELDS = "tweet_id variant, user_id string, text string, lang string, reply_to variant"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def post_json() -> Column:
    """Serialize the post columns to JSON, including null fields."""
    return F.to_json(F.struct(*POST_COLUMNS), {"ignoreNullFields": "false"})


def parse_message(value: Column) -> Column:
    """Parse a message's known fields into a struct. Return null unless it is exactly one UTF-8 JSON object.

    `from_json` ignores trailing content after the first value. To detect such content, the message is
    wrapped in an array and followed by a sentinel element containing the message's checksum. The sentinel
    is parsed as the second element only if the message has no trailing content.
    """
    checksum = F.xxhash64(value).cast("string")
    text = F.try_validate_utf8(value.cast("string"))
    wrapped_json = F.concat(F.lit("["), text, F.lit(',{"text":'), checksum, F.lit("}]"))
    elements = F.from_json(wrapped_json, f"array<struct<{_FIELDS}>>", _STRICT_JSON)
    # Bind the array to a lambda variable so the JSON is parsed once despite being referenced twice.
    return F.transform(
        F.array(elements),
        lambda parsed: F.when(F.get(parsed, 1)["text"] == checksum, F.get(parsed, 0)),
    )[0]


def json_integer(field: Column) -> Column:
    """Cast a variant to bigint if it is an unquoted 64-bit integer; otherwise return null."""
    return F.when(F.schema_of_variant(field) == "BIGINT", field.try_cast("bigint"))
