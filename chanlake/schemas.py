"""Declared schemas of the inputs, raw tables, marts and reports."""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType,
                               VariantType)

_TYPES = {"STRING": StringType(), "BIGINT": LongType(), "INT": IntegerType(),
          "DOUBLE": DoubleType(), "BOOLEAN": BooleanType(), "DATE": DateType(),
          "TIMESTAMP": TimestampType(), "BINARY": BinaryType(), "VARIANT": VariantType()}


def _struct(spec: str) -> StructType:
    """A StructType from 'name TYPE, ...' with the flat column types used here."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

# Inputs
FILE_LISTING = _struct("path STRING, modified TIMESTAMP, content STRING")
IMAGE_LISTING = _struct("path STRING, modified TIMESTAMP, content BINARY")
FEED = _struct(
    "channel_id BIGINT, username STRING, id BIGINT, date TIMESTAMP, text STRING, "
    "sender_id BIGINT, photo_id BIGINT, content BINARY")
TRACKED_CHANNELS = _struct("username STRING, channel_id BIGINT")
DETECTOR_CLASSES = _struct("class_id INT, class_name STRING")
REPORT_REQUESTS = _struct(
    "request_id BIGINT, requested_at TIMESTAMP, endpoint STRING, param STRING, row_limit INT")

# Raw tables
RAW_MESSAGES = _struct(
    "message_id BIGINT, channel_username STRING, message_timestamp TIMESTAMP, raw_json STRING")
RAW_IMAGES = _struct(
    "message_id BIGINT, channel_username STRING, image_path STRING, image_date DATE")
DETECTIONS = _struct(
    "message_id BIGINT, image_path STRING, detected_object_class STRING, "
    "confidence_score DOUBLE, detection_timestamp TIMESTAMP")
QUARANTINE = _struct("path STRING, reason STRING, content STRING")
INDEXED_LOADS = _struct("load STRING")
LOAD_AUDIT = _struct("status STRING, files BIGINT")
LANDED_FILES = _struct(
    "channel_username STRING, message_id BIGINT, at TIMESTAMP, is_photo BOOLEAN, image_path STRING")
PHOTO_MATCHES = _struct(
    "channel_username STRING, message_id BIGINT, image_path STRING, matched_at TIMESTAMP")
DETECTION_AUDIT = _struct(
    "message_id BIGINT, image_path STRING, status STRING, boxes INT")

PARSED_MESSAGES = _struct(
    "message_id BIGINT, message_timestamp TIMESTAMP, channel_username STRING, sender_id STRING, "
    "message_text STRING, _views VARIANT, attached_media_type STRING, attached_media_path STRING")

# Models
STG_MESSAGES = _struct(
    "message_id BIGINT, message_timestamp TIMESTAMP, channel_username STRING, sender_id STRING, "
    "message_text STRING, message_views INT, attached_media_type STRING, "
    "attached_media_path STRING, message_length INT, has_media_attachment BOOLEAN, "
    "has_image_attachment BOOLEAN")
STG_IMAGES = _struct(
    "message_id BIGINT, image_path STRING, channel_username STRING, image_date DATE")
DIM_CHANNELS = _struct("channel_sk STRING, channel_username STRING")
DIM_DATES = _struct(
    "date_pk DATE, date_id INT, full_date DATE, year INT, month INT, month_name_short STRING, "
    "month_name_full STRING, day_of_month INT, day_of_week INT, day_name_short STRING, "
    "day_name_full STRING, week_of_year INT, quarter INT, quarter_name STRING, "
    "is_weekend BOOLEAN, year_month STRING")
FCT_MESSAGES = _struct(
    "message_id BIGINT, channel_fk STRING, date_fk DATE, sender_id STRING, message_text STRING, "
    "message_views INT, attached_media_type STRING, attached_media_path STRING, "
    "message_length INT, has_media_attachment BOOLEAN, has_image_attachment BOOLEAN, "
    "full_message_timestamp TIMESTAMP, num_images_attached BIGINT, dbt_loaded_at TIMESTAMP")
FCT_IMAGE_DETECTIONS = _struct(
    "message_id BIGINT, channel_fk STRING, date_fk DATE, image_path STRING, "
    "detected_object_class STRING, confidence_score DOUBLE, detection_timestamp TIMESTAMP, "
    "dbt_loaded_at TIMESTAMP")

# Reports
TOP_PRODUCTS = _struct("detected_object_class STRING, detection_count BIGINT")
CHANNEL_ACTIVITY = _struct(
    "channel_username STRING, date_fk DATE, total_messages BIGINT, total_views BIGINT, "
    "messages_with_images BIGINT, avg_message_length DOUBLE")
ACTIVITY_PARTS = _struct(
    "channel_username STRING, date_fk DATE, total_messages BIGINT, total_views BIGINT, "
    "messages_with_images BIGINT, length_sum BIGINT, length_count BIGINT")
SEARCH_MESSAGES = _struct(
    "message_id BIGINT, channel_username STRING, message_text STRING, message_views INT, "
    "full_message_timestamp TIMESTAMP")


def columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
