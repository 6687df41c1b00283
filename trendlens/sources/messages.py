"""Decoding topic records into typed posts.

A topic record is identified by ``(topic, kafka_partition, msg_offset)``; a
redelivered record is an exact copy and counts once, while the same payload
under a new offset (a producer retry) is another record.  Payloads are UTF-8
JSON objects, possibly spread over many lines and with ``\\uXXXX`` escapes.

Only the handful of fields the jobs use are declared, so the JSON reader
skips the rest of each post.  A payload that is not a JSON object (cut off,
``{bad``, an array or a scalar) or is null is set aside with a reason instead
of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A field of another type than declared reads as null.
POST_FIELDS = """id BIGINT, created_at STRING, lang STRING, user STRUCT<screen_name: STRING>, extended_tweet STRUCT<
    full_text: STRING, entities: STRUCT<hashtags: ARRAY<STRUCT<text: STRING>>, user_mentions: ARRAY<STRUCT<screen_name: STRING>>>>"""

# Only what JSON itself allows; Spark's reader would also take 'id' for "id" and NaN for a number.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

RECORD_KEY = ("kafka_partition", "msg_offset")

POST_COLUMNS = (
    "kafka_partition",
    "msg_offset",
    "post_id",
    "ts",
    "screen_name",
    "is_extended",
    "full_text",
    "hashtags",
)

# A post's created_at, e.g. 'Mon Nov 03 14:02:11 +0000 2025': its shape, and the
# parse format of the part after the day name (Spark parses no day names).
CREATED_AT_SHAPE = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def parse_object(text: Column, fields: str) -> Column:
    """``text`` as a struct of ``fields``, or null unless it is one JSON object in UTF-8 and nothing else.

    Spark's reader ignores what follows a value.  So the text becomes the first entry of a list that ends with a
    checksum of the text: only if the list has two entries and the last one is that checksum, the text was one value.
    """
    check = F.xxhash64(text)
    listed = F.concat(F.lit("["), text, F.lit(',{"_check":'), check.cast("string"), F.lit("}]"))
    entries = F.from_json(listed, f"ARRAY<STRUCT<{fields}, _check: BIGINT>>", STRICT_JSON)
    return F.when(F.is_valid_utf8(text) & (F.size(entries) == 2) & (F.get(entries, 1)["_check"] == check), F.get(entries, 0))


def parse_payload(value: Column | str = "value") -> Column:
    """The payload as a struct of :data:`POST_FIELDS`, null if it is not a JSON object."""
    v = F.col(value) if isinstance(value, str) else value
    return parse_object(v.cast("string"), POST_FIELDS)


def reject_reason(value: Column) -> Column:
    """``null_value`` or ``invalid_json`` for a record that does not decode, else null."""
    return F.when(value.isNull(), F.lit("null_value")).when(parse_object(value.cast("string"), "id STRING").isNull(), F.lit("invalid_json"))


def is_extended(parsed: Column, value: Column) -> Column:
    """Whether the payload has an ``extended_tweet``; the text is looked at again only where it is no object."""
    other = F.get_json_object(value.cast("string"), "$.extended_tweet").isNotNull()
    return F.when(parsed["extended_tweet"].isNotNull(), F.lit(True)).otherwise(other)


def post_fields(parsed: Column, value: Column) -> list[Column]:
    """Flat post columns from a parsed payload."""
    entities = parsed["extended_tweet"]["entities"]
    return [
        parsed["id"].alias("post_id"),
        parsed["user"]["screen_name"].alias("screen_name"),
        is_extended(parsed, value).alias("is_extended"),
        parsed["extended_tweet"]["full_text"].alias("full_text"),
        F.coalesce(entities["hashtags"]["text"], F.array().cast(T.ArrayType(T.StringType()))).alias("hashtags"),
        entities["user_mentions"]["screen_name"].alias("mentions"),
        parsed["lang"].alias("lang"),
        parsed["created_at"].alias("created_at"),
    ]


def decode_records(messages: DataFrame, ts_col: str = "arrived_at") -> DataFrame:
    """Decoded, de-duplicated records with every post field the jobs use.

    Columns: ``kafka_partition, msg_offset, post_id, ts, screen_name,
    is_extended, full_text, hashtags, mentions, lang, created_at``.

    One projection parses each payload and takes the fields and a
    decodability flag from it (a shared subexpression, parsed once); the
    de-duplicating shuffle then moves only the fields a job reads, and the flag is tested after
    the shuffle, where the filter cannot be pushed below the parse and run it
    a second time.  Copies of one record are identical, so which copy
    survives is immaterial; their time is part of the key, so that a report's
    time range reaches the scan.
    """
    parsed = parse_payload("value")
    ok = parsed.isNotNull().alias("_ok")
    return (
        messages.where(F.col("value").isNotNull())
        .select("kafka_partition", "msg_offset", F.col(ts_col).alias("ts"), ok, *post_fields(parsed, F.col("value")))
        .dropDuplicates([*RECORD_KEY, "ts"])
        .where(F.col("_ok"))
        .drop("_ok")
    )


def decode_posts(messages: DataFrame, ts_col: str = "arrived_at") -> DataFrame:
    """Typed posts, one row per distinct decodable record (contract columns only)."""
    return decode_records(messages, ts_col).select(*POST_COLUMNS)


def extended_only(posts: DataFrame) -> DataFrame:
    """Posts that carry a top-level ``extended_tweet`` (``{}`` counts, null does not)."""
    return posts.where(F.col("is_extended"))


def quarantine_records(messages: DataFrame, keep_value: bool = True) -> DataFrame:
    """Distinct records that do not decode, with ``reason`` and, optionally, the raw value.

    ``reason`` is ``null_value`` for a null payload and ``invalid_json`` for
    anything that is not a JSON object.
    """
    value = F.col("value")
    cols = ["kafka_partition", "msg_offset", "arrived_at", reject_reason(value).alias("reason")]
    if keep_value:
        cols.append("value")
    return (
        messages.select(*cols)
        .where(F.col("reason").isNotNull())
        .dropDuplicates(list(RECORD_KEY))
    )


def created_at_ts(created_at: Column | str = "created_at") -> Column:
    """Parse the post's ``created_at`` text; null when it does not have the expected shape."""
    c = F.col(created_at) if isinstance(created_at, str) else created_at
    parsed = F.try_to_timestamp(F.substring(c, 5, 1 << 16), F.lit(CREATED_AT_FORMAT))
    return F.when(c.rlike(CREATED_AT_SHAPE), parsed)
