"""The channel feed: posts as returned by the messaging service, and landing them.

A feed row belongs to a tracked channel when its username equals a tracked
username ignoring case, when its decimal channel id equals a tracked
username, or when its channel id equals a tracked channel id.  The three
rules become one equi-join on an exploded (rule, value) key against the
tracked list (broadcast behind a size check), instead of a join on OR.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake import DEFAULT_RUN_TS
from chanlake.functions.dates import utc_date, utc_iso_seconds
from chanlake.operators.joins import broadcast_if_small

DOCUMENT_IMAGE_ROOT = "data/images/"


def channel_name() -> F.Column:
    """The channel's username, or its decimal id when it has none."""
    return F.coalesce(F.col("username"), F.col("channel_id").cast("string"))


def _feed_keys() -> F.Column:
    return F.filter(F.array(
        F.struct(F.lit("u").alias("rule"), F.lower("username").alias("value")),
        F.struct(F.lit("n").alias("rule"), F.col("channel_id").cast("string").alias("value")),
        F.struct(F.lit("i").alias("rule"), F.col("channel_id").cast("string").alias("value")),
    ), lambda k: k["value"].isNotNull())


def _tracked_keys() -> F.Column:
    return F.filter(F.array(
        F.struct(F.lit("u").alias("rule"), F.lower("username").alias("value")),
        F.struct(F.lit("n").alias("rule"), F.col("username").alias("value")),
        F.struct(F.lit("i").alias("rule"), F.col("channel_id").cast("string").alias("value")),
    ), lambda k: k["value"].isNotNull())


def tracked_identities(feed: DataFrame, tracked: DataFrame) -> DataFrame:
    """(channel_id, username, channel, tracked_username) for every feed identity a tracked row matches.

    Identities are the distinct (channel_id, username) pairs of the feed, so
    this joins a table the size of the channel list, never the posts.
    """
    keys = tracked.select(F.col("username").alias("tracked_username"),
                          F.explode(_tracked_keys()).alias("_k")).select(
        "tracked_username", F.col("_k.rule").alias("_rule"), F.col("_k.value").alias("_value"))
    ids = feed.select("channel_id", "username").distinct()
    rows = ids.select("channel_id", "username", F.explode(_feed_keys()).alias("_k")).select(
        "channel_id", "username", F.col("_k.rule").alias("_rule"), F.col("_k.value").alias("_value"))
    matched = rows.join(broadcast_if_small(keys), ["_rule", "_value"], "inner")
    return (matched.select("channel_id", "username", channel_name().alias("channel"), "tracked_username")
            .distinct())


def _join_identities(feed: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = broadcast_if_small(ids.withColumnRenamed("channel_id", "_cid").withColumnRenamed("username", "_un"))
    cond = (feed["channel_id"] == ids["_cid"]) & feed["username"].eqNullSafe(ids["_un"])
    return feed.join(ids, cond, how)


def tracked_feed(feed: DataFrame, tracked: DataFrame) -> DataFrame:
    """Feed rows of tracked channels, with their ``channel`` name."""
    ids = tracked_identities(feed, tracked).select("channel_id", "username").distinct()
    return _join_identities(feed, ids, "left_semi").withColumn("channel", channel_name())


def _has_photo() -> F.Column:
    """True when a post has a photo whose bytes arrived; bytes without a photo id name no file."""
    return F.col("photo_id").isNotNull() & F.col("content").isNotNull()


def latest_versions(rows: DataFrame) -> DataFrame:
    """One version per (channel, id); a version with photo bytes is preferred.

    The feed may return a post twice with different text; which version is
    landed is not significant, so the choice is a max over a fixed ordering.
    """
    version = F.struct(_has_photo().alias("_has_photo"), "date", "photo_id", "text",
                       "sender_id", "content")
    return rows.groupBy("channel", "id").agg(F.max(version).alias("_v")).select(
        "channel", "id", F.col("_v.date").alias("date"), F.col("_v.text").alias("text"),
        F.col("_v.sender_id").alias("sender_id"), F.col("_v.photo_id").alias("photo_id"),
        F.col("_v.content").alias("content"))


def _photo_name() -> F.Column:
    return F.format_string("%s/%s/message_%d_%d.jpg", utc_date(F.col("date")).cast("string"),
                           F.col("channel"), F.col("id"), F.col("photo_id"))


def landed_documents(versions: DataFrame) -> DataFrame:
    """path, channel, message_id, document for each landed post, plus photo columns."""
    has_photo = _has_photo()
    doc = F.struct(
        F.col("id").alias("id"), utc_iso_seconds(F.col("date")).alias("date"), F.col("text").alias("text"),
        F.col("sender_id").alias("sender_id"),
        F.when(F.col("content").isNotNull(), F.lit("photo")).alias("media_type"),
        F.when(has_photo, F.concat(F.lit(DOCUMENT_IMAGE_ROOT), _photo_name())).alias("file_path"))
    return versions.select(
        F.format_string("%s/%s/%d.json", utc_date(F.col("date")).cast("string"), F.col("channel"),
                        F.col("id")).alias("path"),
        "channel", F.col("id").alias("message_id"),
        F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"),
        utc_date(F.col("date")).cast("string").alias("lake_date"),
        F.when(has_photo, _photo_name()).alias("image_lake_path"), "content")


def media(versions: DataFrame) -> DataFrame:
    """Photo posts: channel, message_id, photo_id, image_path and media_type when bytes arrived, byte_count."""
    has_photo = F.col("content").isNotNull()
    return versions.where(F.col("photo_id").isNotNull()).select(
        "channel", F.col("id").alias("message_id"), "photo_id",
        F.when(has_photo, _photo_name()).alias("image_path"),
        F.when(has_photo, F.lit("photo")).alias("media_type"),
        F.length("content").cast("bigint").alias("byte_count"), "content",
        utc_date(F.col("date")).cast("string").alias("lake_date"))


def landing_manifest(feed: DataFrame, tracked: DataFrame, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One row per tracked channel: its name, the run time and the posts downloaded."""
    ids = tracked_identities(feed, tracked)
    posts = _join_identities(feed.select("channel_id", "username", "id"), ids, "inner")
    per_channel = posts.groupBy("tracked_username").agg(
        F.min("channel").alias("channel"),
        F.countDistinct("channel", "id").alias("messages_downloaded"))
    return (tracked.select(F.col("username").alias("tracked_username"))
            .join(per_channel, "tracked_username", "left")
            .select(F.coalesce("channel", "tracked_username").alias("channel"),
                    F.lit(run_ts).cast("timestamp").alias("scrape_date"),
                    F.coalesce("messages_downloaded", F.lit(0)).cast("bigint").alias("messages_downloaded")))


def recent_per_channel(feed: DataFrame, n: int | None = None) -> DataFrame:
    """Per channel (tracked or not), the ``n`` posts with the largest ids; all when ``n`` is None."""
    from pyspark.sql import Window
    posts = feed.select(channel_name().alias("channel"), "id", "date").groupBy("channel", "id").agg(
        F.max("date").alias("date"))
    if n is None:
        return posts
    if not isinstance(n, int) or n < 1:
        raise ValueError("n must be a positive integer or None")
    w = Window.partitionBy("channel").orderBy(F.desc("id"))
    return posts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def write_image_lake(photos: DataFrame, root: str, landing_id: str | None = None) -> str:
    """Write photo bytes as Parquet partitioned by date folder and channel, as one landing.

    Rows carry the image lake path (``<date>/<channel>/<file>``) and the
    bytes.  As for the message lake, each call is a new ``landing=<id>``
    folder and readers take each partition from its newest landing.
    """
    from chanlake import storage
    from chanlake.session import new_run_id
    landing_id = landing_id or new_run_id("landing")
    rows = (photos.select(F.col("image_lake_path").alias("path"), "content",
                          F.col("lake_date").alias("date_folder"), "channel"))
    storage.write_once(storage.deal_for_writing(rows, ("date_folder", "channel"), "path", "content"),
                       f"{root.rstrip('/')}/{storage.LANDING_COLUMN}={landing_id}", partition_by=("date_folder", "channel"))
    return landing_id


def read_image_lake(spark, root: str) -> DataFrame:
    """A listing (path, modified, content) over an image lake written by ``write_image_lake``."""
    from chanlake import storage
    df = (spark.read.schema("path STRING, content BINARY, landing STRING, date_folder STRING, channel STRING")
          .option("basePath", root).parquet(root)
          .select("*", F.col("_metadata.file_modification_time").alias("modified")))
    current = storage.newest_landing(df, root, ("date_folder", "channel"))
    return current.select("path", "modified", "content")


def read_image_files(spark, root: str) -> DataFrame:
    """A listing (path, modified, content) of a one-file-per-photo image lake.

    Uses the ``binaryFile`` source; ``content`` is read only when a query
    selects it, so scans and loads that need paths alone never touch bytes.
    """
    df = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/*/*/*")
    prefix = F.regexp_replace(F.lit(root.rstrip("/")), "^file:", "")
    rel = F.regexp_replace(F.regexp_replace(F.col("path"), "^file:", ""), F.concat(F.lit("^"), prefix, F.lit("/")), "")
    return df.select(rel.alias("path"), F.col("modificationTime").alias("modified"), "content")


# Reference SQL (DuckDB) over the feed, for tests: every distinct post, no cap.
RECENT_PER_CHANNEL_SQL = """
SELECT coalesce(username, CAST(channel_id AS VARCHAR)) AS channel, id, max(date) AS date
FROM channel_feed GROUP BY 1, 2
"""
