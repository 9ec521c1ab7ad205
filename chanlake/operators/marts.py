"""The star schema: channel and calendar dimensions, message and detection facts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake import DEFAULT_RUN_TS
from chanlake.functions.dates import utc_date
from chanlake.functions.keys import surrogate_key
from chanlake.functions.sql import with_views
from chanlake.operators.ingest import MESSAGE_KEY
from chanlake.operators.staging import STG_IMAGES_SQL, STG_MESSAGES_SQL, STRICT, stg_images, stg_messages

CALENDAR_START = date(2021, 10, 1)
CALENDAR_END = date(2025, 12, 31)
UNKNOWN_CHANNEL = "-1"


def dim_channels(stg: DataFrame) -> DataFrame:
    """Distinct non-null staged channel names (compared exactly) with an MD5 key."""
    names = stg.select("channel_username").where(F.col("channel_username").isNotNull()).distinct()
    return names.select(surrogate_key("channel_username").alias("channel_sk"), "channel_username")


def dim_dates(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Inclusive daily calendar from ``start`` to ``end``.

    Month and day names are padded to nine characters, day_of_week counts
    from Sunday = 0, week_of_year is the ISO week while year is the calendar
    year, quarter_name reads like '2024-Q1'.
    """
    n_days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    days = spark.range(0, max(n_days, 0), 1, numPartitions=1).select(d.alias("d"))
    return days.select(
        F.col("d").alias("date_pk"),
        F.date_format("d", "yyyyMMdd").cast("int").alias("date_id"),
        F.col("d").alias("full_date"),
        F.year("d").alias("year"),
        F.month("d").alias("month"),
        F.date_format("d", "MMM").alias("month_name_short"),
        F.rpad(F.date_format("d", "MMMM"), 9, " ").alias("month_name_full"),
        F.dayofmonth("d").alias("day_of_month"),
        (F.dayofweek("d") - 1).alias("day_of_week"),
        F.date_format("d", "EEE").alias("day_name_short"),
        F.rpad(F.date_format("d", "EEEE"), 9, " ").alias("day_name_full"),
        F.weekofyear("d").alias("week_of_year"),
        F.quarter("d").alias("quarter"),
        F.format_string("%d-Q%d", F.year("d"), F.quarter("d")).alias("quarter_name"),
        (F.dayofweek("d") - 1).isin(0, 6).alias("is_weekend"),
        F.date_format("d", "yyyy-MM").alias("year_month"))


def date_key(instant: Column, start: date = CALENDAR_START, end: date = CALENDAR_END) -> Column:
    """The day of the calendar that an instant falls on, null outside it."""
    day = utc_date(instant)
    return F.when(day.between(F.lit(start), F.lit(end)), day)


def image_counts(stg_imgs: DataFrame, key=MESSAGE_KEY) -> DataFrame:
    """Number of staged image paths per ``key``; by default per message id, across channels."""
    return stg_imgs.groupBy(*key).agg(F.count("image_path").alias("num_images_attached"))


def fct_messages(stg: DataFrame, stg_imgs: DataFrame, run_ts: datetime = DEFAULT_RUN_TS,
                 start: date = CALENDAR_START, end: date = CALENDAR_END,
                 channels: DataFrame | None = None, key=MESSAGE_KEY) -> DataFrame:
    """One row per staged message with channel and calendar keys and its image count.

    When ``channels`` is None the channel dimension is the one built from
    the same staging rows, whose key is the MD5 of every non-null name, so
    the key is computed in place instead of joined; likewise the calendar is
    the contiguous ``start``..``end`` range, so the date key is a range test.
    Only the image counts need a join: a shuffle on the message's ``key`` of the
    fact against the already-aggregated counts.
    """
    facts = stg
    if channels is None:
        channel_fk = F.when(F.col("channel_username").isNotNull(), surrogate_key("channel_username"))
    else:
        keys = channels.select(F.col("channel_username").alias("_name"), F.col("channel_sk").alias("_sk"))
        facts = stg.join(keys, stg["channel_username"] == keys["_name"], "left")
        channel_fk = F.col("_sk")
    counts = image_counts(stg_imgs, key)
    joined = facts.join(counts, list(key), "left")
    return joined.select(
        "message_id",
        F.coalesce(channel_fk, F.lit(UNKNOWN_CHANNEL)).alias("channel_fk"),
        date_key(F.col("message_timestamp"), start, end).alias("date_fk"),
        "sender_id", "message_text", "message_views", "attached_media_type",
        "attached_media_path", "message_length", "has_media_attachment", "has_image_attachment",
        F.col("message_timestamp").alias("full_message_timestamp"),
        F.coalesce("num_images_attached", F.lit(0)).cast("bigint").alias("num_images_attached"),
        F.lit(run_ts).cast("timestamp").alias("dbt_loaded_at"))


def latest_detections(detections: DataFrame) -> DataFrame:
    """The newest row per (image_path, class) of the append-only detection log.

    A null timestamp counts as newer than any time; ties go to the higher
    confidence, then the smaller message id.  Written as a max-aggregate
    over an ordering struct, so Spark combines rows map-side and a class or
    image with many repeats never lands in one task whole.
    """
    order = F.struct(
        F.col("detection_timestamp").isNull().alias("k0"),
        F.col("detection_timestamp").alias("k1"),
        F.coalesce("confidence_score", F.lit(float("-inf"))).alias("k2"),
        (-F.col("message_id")).alias("k3"),
        F.col("message_id"), F.col("confidence_score"), F.col("detection_timestamp"))
    best = detections.groupBy("image_path", "detected_object_class").agg(F.max(order).alias("_b"))
    return best.select(
        F.col("_b.message_id").alias("message_id"), "image_path", "detected_object_class",
        F.col("_b.confidence_score").alias("confidence_score"),
        F.col("_b.detection_timestamp").alias("detection_timestamp"))


def with_channel(detections: DataFrame, images: DataFrame) -> DataFrame:
    """Detections with ``channel_fk``, the channel key of the raw image they were made on."""
    channel = F.coalesce(F.when(F.col("channel_username").isNotNull(), surrogate_key("channel_username")),
                         F.lit(UNKNOWN_CHANNEL))
    return detections.join(images.select("image_path", channel.alias("channel_fk")).distinct(), "image_path")


def fct_image_detections(detections: DataFrame, fct: DataFrame, run_ts: datetime = DEFAULT_RUN_TS,
                         images: DataFrame | None = None) -> DataFrame:
    """Latest detections of messages present in the message fact, with its keys.

    With ``images`` (the raw images) a detection belongs to the message that has
    its id and the channel of its image, otherwise to any message with its id.
    """
    keys = fct.select("message_id", "channel_fk", "date_fk")
    latest = latest_detections(detections)
    on = ["message_id"]
    if images is not None:
        latest = with_channel(latest, images)
        on = ["channel_fk", "message_id"]
    return latest.join(keys, on, "inner").select(
        "message_id", "channel_fk", "date_fk", "image_path", "detected_object_class",
        "confidence_score", "detection_timestamp",
        F.lit(run_ts).cast("timestamp").alias("dbt_loaded_at"))


def calendar_of(stg: DataFrame) -> tuple[date, date]:
    """The first and last day of staged messages; the default calendar when there are none."""
    days = stg.select(utc_date(F.col("message_timestamp")).alias("day")).agg(F.min("day"), F.max("day")).first()
    return tuple(days) if days[0] else (CALENDAR_START, CALENDAR_END)


def messages_with_classes(fct: DataFrame, channels: DataFrame, detections: DataFrame, images: DataFrame) -> DataFrame:
    """Message facts with their channel name and the object classes that any run detected in their images."""
    key = ["channel_fk", "message_id"]
    classes = with_channel(detections, images).groupBy(*key).agg(F.array_sort(F.collect_set("detected_object_class")).alias("_classes"))
    return (fct.join(classes, key, "left").join(channels.withColumnRenamed("channel_sk", "channel_fk"), "channel_fk", "left")
            .select("channel_username", "message_id", "date_fk", "message_views", "num_images_attached",
                    F.coalesce("_classes", F.expr("cast(array() as array<string>)")).alias("detected_classes")))


def message_star(fct: DataFrame, channels: DataFrame, dates: DataFrame) -> DataFrame:
    """Facts joined to both dimensions (inner), with channel name and calendar attributes.

    The calendar's size is fixed by its bounds, so it is always broadcast;
    the channel dimension is broadcast behind ``broadcast_if_small``.
    """
    from chanlake.operators.joins import broadcast_if_small
    ch = broadcast_if_small(channels.select(F.col("channel_sk").alias("channel_fk"),
                                            F.col("channel_username").alias("_channel")))
    cal = F.broadcast(dates.select(F.col("date_pk").alias("date_fk"), "full_date", "year_month",
                                   "day_of_week", "is_weekend"))
    facts = fct.select("message_id", "channel_fk", "date_fk", "message_views",
                       "has_image_attachment", "message_length")
    joined = facts.join(ch, "channel_fk", "inner").join(cal, "date_fk", "inner")
    return joined.select(
        "message_id", F.col("_channel").alias("channel_username"), "full_date", "year_month",
        "day_of_week", "is_weekend", "message_views", "has_image_attachment", "message_length")


@dataclass
class Marts:
    """The staging models and marts of one build, as DataFrames."""

    stg_messages: DataFrame
    stg_images: DataFrame
    dim_channels: DataFrame
    dim_dates: DataFrame
    fct_messages: DataFrame
    fct_image_detections: DataFrame

    def named(self) -> dict[str, DataFrame]:
        return {"stg_messages": self.stg_messages, "stg_images": self.stg_images,
                "dim_channels": self.dim_channels, "dim_dates": self.dim_dates,
                "fct_messages": self.fct_messages,
                "fct_image_detections": self.fct_image_detections}


def model(raw_messages: DataFrame, raw_images: DataFrame, detections: DataFrame,
          run_ts: datetime = DEFAULT_RUN_TS, start: date = CALENDAR_START,
          end: date = CALENDAR_END, key_aliases: bool = True, views: str = STRICT) -> Marts:
    """Build every model lazily from the three raw tables."""
    spark = raw_messages.sparkSession
    stg = stg_messages(raw_messages, key_aliases=key_aliases, views=views)
    imgs = stg_images(raw_images)
    fct = fct_messages(stg, imgs, run_ts, start, end)
    return Marts(stg, imgs, dim_channels(stg), dim_dates(spark, start, end), fct,
                 fct_image_detections(detections, fct, run_ts))



# Reference SQL (DuckDB) over the stored raw tables, for tests of the marts.
CALENDAR_SQL = """
SELECT CAST(d AS DATE) AS date_pk, CAST(d AS DATE) AS full_date, strftime(d, '%Y-%m') AS year_month,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend
FROM range(DATE '2021-10-01', DATE '2026-01-01', INTERVAL 1 DAY) AS t(d)
"""

_DIM_CHANNELS_BODY = """
SELECT md5(channel_username) AS channel_sk, channel_username
FROM (SELECT DISTINCT channel_username FROM stg_messages WHERE channel_username IS NOT NULL)
"""
DIM_CHANNELS_SQL = with_views(_DIM_CHANNELS_BODY, ("stg_messages", STG_MESSAGES_SQL))

IMAGE_COUNTS_SQL = with_views("""
SELECT message_id, count(image_path) AS num_images_attached FROM stg_images GROUP BY message_id
""", ("stg_images", STG_IMAGES_SQL))

_FCT_MESSAGES_BODY = """
SELECT s.message_id, coalesce(c.channel_sk, '-1') AS channel_fk, d.date_pk AS date_fk,
       s.sender_id, s.message_text, s.message_views, s.attached_media_type, s.attached_media_path,
       s.message_length, s.has_media_attachment, s.has_image_attachment,
       s.message_timestamp AS full_message_timestamp,
       coalesce(i.num_images_attached, 0) AS num_images_attached,
       TIMESTAMPTZ '2026-06-01 00:00:00+00' AS dbt_loaded_at
FROM stg_messages s
LEFT JOIN dim_channels c ON c.channel_username = s.channel_username
LEFT JOIN calendar d ON d.date_pk = CAST(timezone('UTC', s.message_timestamp) AS DATE)
LEFT JOIN (SELECT message_id, count(image_path) AS num_images_attached FROM stg_images GROUP BY message_id) i
       ON i.message_id = s.message_id
"""
MART_VIEWS = (("stg_messages", STG_MESSAGES_SQL), ("stg_images", STG_IMAGES_SQL), ("calendar", CALENDAR_SQL),
              ("dim_channels", _DIM_CHANNELS_BODY), ("fct_messages", _FCT_MESSAGES_BODY))

FCT_MESSAGES_SQL = with_views("SELECT * FROM fct_messages", *MART_VIEWS)

LATEST_DETECTIONS_SQL = """
SELECT message_id, image_path, detected_object_class, confidence_score, detection_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY image_path, detected_object_class
                                   ORDER BY detection_timestamp DESC NULLS FIRST, confidence_score DESC,
                                            message_id) AS rn
      FROM detection_log)
WHERE rn = 1
"""

_FCT_IMAGE_DETECTIONS_BODY = """
SELECT l.message_id, f.channel_fk, f.date_fk, l.image_path, l.detected_object_class, l.confidence_score,
       l.detection_timestamp, TIMESTAMPTZ '2026-06-01 00:00:00+00' AS dbt_loaded_at
FROM latest_detections l JOIN fct_messages f ON f.message_id = l.message_id
"""
DETECTION_VIEWS = MART_VIEWS + (("latest_detections", LATEST_DETECTIONS_SQL),
                                ("fct_image_detections", _FCT_IMAGE_DETECTIONS_BODY))

FCT_IMAGE_DETECTIONS_SQL = with_views("SELECT * FROM fct_image_detections", *DETECTION_VIEWS)

MESSAGE_STAR_BODY = """
SELECT f.message_id, c.channel_username, d.full_date, d.year_month, d.day_of_week, d.is_weekend,
       f.message_views, f.has_image_attachment, f.message_length
FROM fct_messages f JOIN dim_channels c ON f.channel_fk = c.channel_sk JOIN calendar d ON f.date_fk = d.date_pk
"""
MESSAGE_STAR_SQL = with_views(MESSAGE_STAR_BODY, *MART_VIEWS)
