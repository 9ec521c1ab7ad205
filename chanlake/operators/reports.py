"""Reports over the marts: the serving layer's three endpoints and batch analytics.

Dimensions are broadcast (the calendar always, channels behind a size
check); the facts are scanned once per report.  Top-k reports use
``orderBy().limit()`` (Spark's per-partition take-ordered) or a
``row_number() <= k`` window with a literal k, which Spark turns into a
partial per-partition group limit before the shuffle, so a hot channel or
query sends at most k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions.patterns import contains_pattern, matches
from chanlake.functions.sql import with_views
from chanlake.operators.joins import broadcast_if_small, is_small
from chanlake.operators.marts import DETECTION_VIEWS, MART_VIEWS, MESSAGE_STAR_BODY

TOP_PRODUCTS_DEFAULT, TOP_PRODUCTS_MAX = 10, 100
SEARCH_DEFAULT, SEARCH_MAX, SEARCH_MIN_CHARS = 100, 500, 2


def check_limit(limit, default: int, maximum: int) -> int:
    if limit is None:
        return default
    if isinstance(limit, bool) or not isinstance(limit, int) or not 1 <= limit <= maximum:
        raise ValueError(f"limit must be an integer from 1 to {maximum}, got {limit!r}")
    return limit


def check_query(query) -> str:
    if not isinstance(query, str) or len(query) < SEARCH_MIN_CHARS:
        raise ValueError(f"query must have at least {SEARCH_MIN_CHARS} characters, got {query!r}")
    return query


# ---------------------------------------------------------------- endpoints

def class_counts(fct_detections: DataFrame) -> DataFrame:
    """Rows (images) per non-null detected class."""
    return (fct_detections.where(F.col("detected_object_class").isNotNull())
            .groupBy("detected_object_class").agg(F.count(F.lit(1)).alias("detection_count")))


def top_products(fct_detections: DataFrame, limit: int | None = TOP_PRODUCTS_DEFAULT) -> DataFrame:
    """The most frequently detected classes; ties go to the smaller class name."""
    n = check_limit(limit, TOP_PRODUCTS_DEFAULT, TOP_PRODUCTS_MAX)
    return (class_counts(fct_detections)
            .orderBy(F.desc("detection_count"), F.asc("detected_object_class")).limit(n))


def channel_names(channels: DataFrame) -> DataFrame:
    """The channel dimension keyed for joining on ``channel_fk``, broadcast when small."""
    return broadcast_if_small(channels.select(F.col("channel_sk").alias("channel_fk"),
                                              F.col("channel_username").alias("_channel")))


def _activity(fct: DataFrame, channels: DataFrame, dates: DataFrame) -> DataFrame:
    """Daily activity per channel, aggregated before the dimensions are joined.

    Facts are combined map-side into one row per (channel key, day); only
    those rows meet the dimensions, so a channel with a tenth of all
    messages is one row per day in the joins.
    """
    per_day = fct.groupBy("channel_fk", "date_fk").agg(
        F.count(F.lit(1)).alias("total_messages"),
        F.sum("message_views").cast("bigint").alias("total_views"),
        F.count_if("has_image_attachment").cast("bigint").alias("messages_with_images"),
        F.sum("message_length").alias("_length_sum"), F.count("message_length").alias("_length_n"))
    cal = F.broadcast(dates.select(F.col("date_pk").alias("date_fk")))
    names = channels.select(F.col("channel_sk").alias("channel_fk"), F.col("channel_username").alias("_channel"))
    joined = per_day.join(names, "channel_fk", "inner").join(cal, "date_fk", "inner")
    return joined.select(
        F.col("_channel").alias("channel_username"), "date_fk", "total_messages", "total_views",
        "messages_with_images",
        F.when(F.col("_length_n") > 0, F.col("_length_sum") / F.col("_length_n")).alias("avg_message_length"))


def channel_activity(fct: DataFrame, channels: DataFrame, dates: DataFrame,
                     channel_name: str) -> DataFrame:
    """Daily activity of channels whose whole name matches ``channel_name``, ignoring case."""
    if channel_name is None:
        raise ValueError("channel_name is required")
    matching = channels.where(matches(F.col("channel_username"), channel_name))
    names = matching.select(F.col("channel_sk").alias("channel_fk"), F.col("channel_username").alias("_channel"))
    if not is_small(names):
        facts = fct.join(names.select("channel_fk"), "channel_fk", "left_semi")
        return _activity(facts, matching, dates).orderBy("date_fk", "channel_username")
    # Few matching channels: broadcast them, filter the facts, then aggregate.
    cal = F.broadcast(dates.select(F.col("date_pk").alias("date_fk")))
    facts = fct.join(F.broadcast(names), "channel_fk", "inner").join(cal, "date_fk", "inner")
    per_day = facts.groupBy(F.col("_channel").alias("channel_username"), "date_fk").agg(
        F.count(F.lit(1)).alias("total_messages"),
        F.sum("message_views").cast("bigint").alias("total_views"),
        F.count_if("has_image_attachment").cast("bigint").alias("messages_with_images"),
        F.avg("message_length").alias("avg_message_length"))
    return per_day.orderBy("date_fk", "channel_username")


def channel_activity_all(fct: DataFrame, channels: DataFrame, dates: DataFrame) -> DataFrame:
    """Daily activity of every channel at once."""
    return _activity(fct, channels, dates)


def search_messages(fct: DataFrame, channels: DataFrame, query: str,
                    limit: int | None = SEARCH_DEFAULT, literal: bool = False) -> DataFrame:
    """The newest facts whose text contains ``query`` ignoring case.

    ``%`` and ``_`` in the query are wildcards and a backslash escapes the
    next character, unless ``literal``.  Ties go to the larger message id.
    """
    q = check_query(query)
    n = check_limit(limit, SEARCH_DEFAULT, SEARCH_MAX)
    hits = fct.where(contains_pattern(F.col("message_text"), q, literal)).select(
        "message_id", "channel_fk", "message_text", "message_views", "full_message_timestamp")
    joined = hits.join(channel_names(channels), "channel_fk", "inner")
    return (joined.select("message_id", F.col("_channel").alias("channel_username"), "message_text",
                          "message_views", "full_message_timestamp")
            .orderBy(F.desc_nulls_first("full_message_timestamp"), F.desc("message_id")).limit(n))


# ---------------------------------------------------------------- analytics

def top_products_by_channel(fct_detections: DataFrame, channels: DataFrame, k: int = 3) -> DataFrame:
    """Per channel, the k classes detected in most of its images."""
    if not isinstance(k, int) or k < 1:
        raise ValueError("k must be a positive integer")
    per_key = (fct_detections.where(F.col("detected_object_class").isNotNull())
               .groupBy("channel_fk", "detected_object_class")
               .agg(F.count(F.lit(1)).alias("detection_count")))
    names = channels.select(F.col("channel_sk").alias("channel_fk"), F.col("channel_username").alias("_channel"))
    counts = per_key.join(names, "channel_fk", "inner").select(
        F.col("_channel").alias("channel_username"), "detected_object_class", "detection_count")
    w = Window.partitionBy("channel_username").orderBy(F.desc("detection_count"),
                                                       F.asc("detected_object_class"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("channel_username", F.col("rank").cast("int"), "detected_object_class",
                    "detection_count"))


def daily_detections_by_class(fct_detections: DataFrame) -> DataFrame:
    """Images (rows) and distinct messages per calendar day and class."""
    rows = fct_detections.where(F.col("date_fk").isNotNull()
                                & F.col("detected_object_class").isNotNull())
    return rows.groupBy("date_fk", "detected_object_class").agg(
        F.count(F.lit(1)).alias("images"), F.countDistinct("message_id").alias("messages"))


def channel_monthly_summary(star: DataFrame) -> DataFrame:
    """Messages, views, photo messages, active days and mean views per channel and month."""
    return star.groupBy("channel_username", "year_month").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("message_views").cast("bigint").alias("total_views"),
        F.count_if("has_image_attachment").cast("bigint").alias("image_messages"),
        F.countDistinct("full_date").alias("active_days"),
        F.avg("message_views").alias("avg_views"))


def weekday_activity(star: DataFrame) -> DataFrame:
    """Messages, mean views and share of the channel's messages per day of week."""
    per_day = star.groupBy("channel_username", "day_of_week").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("message_views").alias("avg_views"))
    w = Window.partitionBy("channel_username")
    return per_day.select("channel_username", "day_of_week", "messages", "avg_views",
                          (F.col("messages") / F.sum("messages").over(w)).alias("share"))


def message_detection_summary(fct_detections: DataFrame) -> DataFrame:
    """Per message: its distinct detected classes (sorted), images and highest confidence."""
    rows = fct_detections.where(F.col("detected_object_class").isNotNull())
    return rows.groupBy("message_id").agg(
        F.first("channel_fk").alias("channel_fk"),
        F.array_sort(F.collect_set("detected_object_class")).alias("classes"),
        F.countDistinct("image_path").alias("images"),
        F.max("confidence_score").alias("max_confidence"))


def channel_detection_coverage(fct: DataFrame, fct_detections: DataFrame,
                               channels: DataFrame) -> DataFrame:
    """Per channel: photo messages, those with stored images, and messages with detections."""
    detected = fct_detections.select("message_id").distinct().select(
        "message_id", F.lit(True).alias("_detected"))
    per_message = fct.select("message_id", "channel_fk", "has_image_attachment",
                             "num_images_attached").join(detected, "message_id", "left")
    counts = per_message.groupBy("channel_fk").agg(
        F.count_if("has_image_attachment").alias("photo_messages"),
        F.count_if(F.col("has_image_attachment") & (F.col("num_images_attached") > 0)).alias("with_images"),
        F.count_if(F.coalesce("_detected", F.lit(False))).alias("with_detections"))
    dims = channels.select(F.col("channel_sk").alias("channel_fk"),
                           F.col("channel_username").alias("_channel"))
    return (dims.join(counts, "channel_fk", "left")
            .select(F.col("_channel").alias("channel_username"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("photo_messages", "with_images", "with_detections")]))


# Reference SQL (DuckDB) over the stored raw tables, for tests of the reports.
TOP_PRODUCTS_SQL = with_views("""
SELECT detected_object_class, count(*) AS detection_count FROM fct_image_detections
WHERE detected_object_class IS NOT NULL GROUP BY detected_object_class
ORDER BY detection_count DESC, detected_object_class LIMIT 10
""", *DETECTION_VIEWS)

_ACTIVITY_BODY = """
SELECT c.channel_username, f.date_fk, count(*) AS total_messages, CAST(sum(f.message_views) AS BIGINT) AS total_views,
       count(*) FILTER (WHERE f.has_image_attachment) AS messages_with_images,
       avg(f.message_length) AS avg_message_length
FROM fct_messages f JOIN dim_channels c ON f.channel_fk = c.channel_sk JOIN calendar d ON f.date_fk = d.date_pk
{where}
GROUP BY c.channel_username, f.date_fk
"""
CHANNEL_ACTIVITY_ALL_SQL = with_views(_ACTIVITY_BODY.format(where=""), *MART_VIEWS)
# The registered activity report asks for the channel pattern 'FILOMED'.
CHANNEL_ACTIVITY_SQL = with_views(
    _ACTIVITY_BODY.format(where="WHERE c.channel_username ILIKE 'FILOMED' ESCAPE '\\'")
    + "ORDER BY f.date_fk, c.channel_username", *MART_VIEWS)
# The registered search asks for 'vitamin' (wildcards) and '50%' (literal).
_SEARCH_BODY = """
SELECT f.message_id, c.channel_username, f.message_text, f.message_views, f.full_message_timestamp
FROM fct_messages f JOIN dim_channels c ON f.channel_fk = c.channel_sk
WHERE {cond}
ORDER BY f.full_message_timestamp DESC NULLS FIRST, f.message_id DESC LIMIT 100
"""
SEARCH_MESSAGES_SQL = with_views(
    _SEARCH_BODY.format(cond="f.message_text ILIKE '%vitamin%' ESCAPE '\\'"), *MART_VIEWS)
SEARCH_MESSAGES_LITERAL_SQL = with_views(
    _SEARCH_BODY.format(cond="contains(lower(f.message_text), lower('50%'))"), *MART_VIEWS)

DAILY_DETECTIONS_BY_CLASS_SQL = with_views("""
SELECT date_fk, detected_object_class, count(*) AS images, count(DISTINCT message_id) AS messages
FROM fct_image_detections WHERE date_fk IS NOT NULL AND detected_object_class IS NOT NULL
GROUP BY date_fk, detected_object_class
""", *DETECTION_VIEWS)

CHANNEL_MONTHLY_SUMMARY_SQL = with_views("""
SELECT channel_username, year_month, count(*) AS messages, CAST(sum(message_views) AS BIGINT) AS total_views,
       count(*) FILTER (WHERE has_image_attachment) AS image_messages, count(DISTINCT full_date) AS active_days,
       avg(message_views) AS avg_views
FROM message_star GROUP BY channel_username, year_month
""", *MART_VIEWS, ("message_star", MESSAGE_STAR_BODY))

WEEKDAY_ACTIVITY_SQL = with_views("""
SELECT channel_username, day_of_week, count(*) AS messages, avg(message_views) AS avg_views,
       count(*) / sum(count(*)) OVER (PARTITION BY channel_username) AS share
FROM message_star GROUP BY channel_username, day_of_week
""", *MART_VIEWS, ("message_star", MESSAGE_STAR_BODY))

TOP_PRODUCTS_BY_CHANNEL_SQL = with_views("""
SELECT channel_username, CAST(rank AS INTEGER) AS rank, detected_object_class, detection_count FROM (
    SELECT channel_username, detected_object_class, detection_count,
           row_number() OVER (PARTITION BY channel_username ORDER BY detection_count DESC, detected_object_class) AS rank
    FROM (SELECT c.channel_username, d.detected_object_class, count(*) AS detection_count
          FROM fct_image_detections d JOIN dim_channels c ON d.channel_fk = c.channel_sk
          WHERE d.detected_object_class IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
""", *DETECTION_VIEWS)

MESSAGE_DETECTION_SUMMARY_SQL = with_views("""
SELECT message_id, min(channel_fk) AS channel_fk, list_sort(list(DISTINCT detected_object_class)) AS classes,
       count(DISTINCT image_path) AS images, max(confidence_score) AS max_confidence
FROM fct_image_detections WHERE detected_object_class IS NOT NULL GROUP BY message_id
""", *DETECTION_VIEWS)

CHANNEL_DETECTION_COVERAGE_SQL = with_views("""
SELECT c.channel_username,
       count(f.message_id) FILTER (WHERE f.has_image_attachment) AS photo_messages,
       count(f.message_id) FILTER (WHERE f.has_image_attachment AND f.num_images_attached > 0) AS with_images,
       count(f.message_id) FILTER (WHERE f.message_id IN (SELECT message_id FROM fct_image_detections))
           AS with_detections
FROM dim_channels c LEFT JOIN fct_messages f ON f.channel_fk = c.channel_sk
GROUP BY c.channel_username
""", *DETECTION_VIEWS)

CHECK_IMAGE_CONSISTENCY_SQL = with_views("""
SELECT message_id FROM fct_messages WHERE has_image_attachment AND num_images_attached = 0
""", *MART_VIEWS)


def channel_posting_gaps(star: DataFrame) -> DataFrame:
    """Per channel: active days and the longest run of days without posts between two
    active days (0 when the active days are consecutive), with the days that bound it.

    The window runs over distinct active days, so a channel's work is bounded
    by its days, however many messages it posts; ties go to the earliest gap.
    """
    days = star.select("channel_username", "full_date").distinct()
    w = Window.partitionBy("channel_username").orderBy("full_date")
    gaps = days.select("channel_username", "full_date",
                       F.lag("full_date").over(w).alias("_prev"))
    gaps = gaps.withColumn("_gap", F.coalesce(F.datediff("full_date", "_prev") - 1, F.lit(-1)))
    best = gaps.groupBy("channel_username").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.max(F.struct(F.col("_gap"), (-F.unix_date("_prev")).alias("_o"), "_prev", "full_date")).alias("_b"))
    return best.select(
        "channel_username", "active_days",
        F.greatest(F.col("_b._gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
        F.when(F.col("_b._gap") > 0, F.col("_b._prev")).alias("gap_after"),
        F.when(F.col("_b._gap") > 0, F.col("_b.full_date")).alias("gap_before"))
