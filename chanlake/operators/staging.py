"""Staging models: typed, filtered views over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions.json import field, field_as_spelled, is_json_integer, type_name
from chanlake.functions.numbers import integer_from_json, integer_from_text
from chanlake.operators.rows import keep_where

STRICT = "strict"
LENIENT = "lenient"


def view_count(views, mode: str):
    """message_views from the ``views`` value.

    strict: a JSON integer or integer string, 0 when missing or null, and
    anything else (or a value outside INT) fails the job.  lenient: anything
    unusable becomes 0.
    """
    t = type_name(views)
    missing = views.isNull() | (t == "VOID")
    value = integer_from_json(views, "int")
    if mode == LENIENT:
        return F.when(missing, F.lit(0)).otherwise(F.coalesce(value, F.lit(0)))
    readable = is_json_integer(views) | ((t == "STRING") & integer_from_text(views.try_cast("string")).isNotNull())
    bad = F.raise_error(F.concat(F.lit("malformed views value: "), views.try_cast("string")))
    return (F.when(missing, F.lit(0))
            .when(readable & value.isNotNull(), value)
            .otherwise(bad.cast("int")))


def message_fields(raw_messages: DataFrame, carried: tuple[str, ...], key_aliases: bool = True) -> DataFrame:
    """The ``carried`` columns and the fields of ``raw_json``; ``_views`` is still a JSON value."""
    def text_of(key: str):
        return field_as_spelled("_json", "_doc", key)

    text, media_path = text_of("message"), text_of("media_path")
    if key_aliases:
        text = F.coalesce(text, text_of("text"))
        media_path = F.coalesce(media_path, text_of("file_path"))
    documents = raw_messages.select(*carried, F.col("raw_json").alias("_json"), F.try_parse_json("raw_json").alias("_doc"))
    return documents.select(
        *carried,
        text_of("sender_id").alias("sender_id"),
        text.alias("message_text"),
        field("_doc", "views").alias("_views"),
        text_of("media_type").alias("attached_media_type"),
        media_path.alias("attached_media_path"))


def stg_messages(raw_messages: DataFrame, key_aliases: bool = True, views: str = STRICT) -> DataFrame:
    """Stage raw messages: fields from the stored JSON, derived length and media flags.

    ``key_aliases`` reads ``text`` and ``file_path`` when ``message`` and
    ``media_path`` are missing or null (the landing job writes those names).
    A message is kept when its text has a character other than U+0020 or its
    media type is not null (even empty).  ``views`` is ``"strict"`` or
    ``"lenient"`` (see ``view_count``).
    """
    return stage_fields(staged_fields(raw_messages, key_aliases), views)


def staged_fields(raw_messages: DataFrame, key_aliases: bool = True) -> DataFrame:
    """The parsed fields of the messages that staging keeps; ``stage_fields`` makes the model of them."""
    fields = message_fields(raw_messages, ("message_id", "message_timestamp", "channel_username"), key_aliases)
    return keep_where(fields, F.coalesce(F.col("message_text").rlike("[^ ]"), F.lit(False))
                      | F.col("attached_media_type").isNotNull())


def stage_fields(fields: DataFrame, views: str = STRICT) -> DataFrame:
    """The staging model of ``staged_fields``, just parsed or stored."""
    return fields.select(
        "message_id", "message_timestamp", "channel_username", "sender_id", "message_text",
        view_count(F.col("_views"), views).alias("message_views"),
        "attached_media_type", "attached_media_path",
        F.length("message_text").cast("int").alias("message_length"),
        F.col("attached_media_type").isNotNull().alias("has_media_attachment"),
        F.coalesce(F.col("attached_media_type") == "photo", F.lit(False)).alias("has_image_attachment"))


def stg_images(raw_images: DataFrame) -> DataFrame:
    """The four raw image columns, without rows lacking an image path."""
    return (raw_images.where(F.col("image_path").isNotNull())
            .select("message_id", "image_path", "channel_username", "image_date"))


# Reference SQL (DuckDB) over the stored raw tables, for tests of the models.
STG_MESSAGES_SQL = """
SELECT message_id, message_timestamp, channel_username, sender_id, message_text,
       CASE WHEN v IS NULL OR json_type(v) = 'NULL' THEN 0
            WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN CAST(v AS INTEGER)
            WHEN json_type(v) = 'VARCHAR' AND regexp_matches(json_extract_string(v, '$'), '^\\s*[+-]?[0-9]+\\s*$')
                 THEN CAST(trim(json_extract_string(v, '$')) AS INTEGER)
            ELSE error('malformed views value') END AS message_views,
       media_type AS attached_media_type, media_path AS attached_media_path,
       CAST(length(message_text) AS INTEGER) AS message_length,
       media_type IS NOT NULL AS has_media_attachment,
       coalesce(media_type = 'photo', false) AS has_image_attachment
FROM (
    SELECT message_id, message_timestamp, channel_username,
           json_extract_string(raw_json, '$.sender_id') AS sender_id,
           coalesce(json_extract_string(raw_json, '$.message'), json_extract_string(raw_json, '$.text')) AS message_text,
           json_extract(raw_json, '$.views') AS v,
           json_extract_string(raw_json, '$.media_type') AS media_type,
           coalesce(json_extract_string(raw_json, '$.media_path'),
                    json_extract_string(raw_json, '$.file_path')) AS media_path
    FROM stored_messages)
WHERE coalesce(regexp_matches(message_text, '[^ ]'), false) OR media_type IS NOT NULL
"""

STG_IMAGES_SQL = """
SELECT message_id, image_path, channel_username, image_date FROM stored_images WHERE image_path IS NOT NULL
"""
