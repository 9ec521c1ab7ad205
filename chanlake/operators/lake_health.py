"""Lake health: late files, posts landed more than once, incomplete runs, and where documents get lost."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake import DEFAULT_RUN_TS
from chanlake.functions.dates import parse_iso_instant, utc_date
from chanlake.functions.json import field, is_json_integer, parse_object, type_name
from chanlake.functions.numbers import integer_from_json
from chanlake.operators.ingest import classify_documents
from chanlake.operators.marts import date_key
from chanlake.operators.rows import keep_where

LATE_AFTER_HOURS = 48
MANIFEST_NAME = "_scrape_metadata.json"


def _valid(listing: DataFrame, run_ts: datetime) -> DataFrame:
    return keep_where(classify_documents(listing, run_ts), F.col("status") == "valid")


def late_arrivals(listing: DataFrame, run_ts: datetime = DEFAULT_RUN_TS,
                  late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per channel folder and UTC day of the post: valid documents, those written
    more than ``late_after_hours`` after the post, and the longest delay in hours.

    Documents whose timestamp fell back to the run time are left out: their
    delay is unknown.  Sizes backfills and watches the landing job.
    """
    docs = _valid(listing, run_ts).where(~F.col("defaulted"))
    delay = (F.unix_micros("modified") - F.unix_micros("message_timestamp")) / 3_600_000_000
    return (docs.select("channel_username", utc_date(F.col("message_timestamp")).alias("day"),
                        delay.alias("_delay"))
            .groupBy("channel_username", "day")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count_if(F.col("_delay") > late_after_hours).alias("late_documents"),
                 F.max("_delay").alias("max_delay_hours")))


def duplicate_landings(listing: DataFrame, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Posts (channel folder and message id) found in more than one lake file.

    Columns: channel_username, message_id, copies, paths (sorted), min_views
    and max_views over the copies (views read leniently, null when none is
    usable).  The first-loaded copy wins the raw table, so a spread between
    the view counts measures how stale it is.  A post has a handful of
    copies, so collecting its paths is bounded.
    """
    docs = _valid(listing, run_ts)
    views = docs.select("channel_username", "message_id", "path",
                        integer_from_json(field(F.try_parse_json("raw_json"), "views"), "bigint").alias("_views"))
    grouped = views.groupBy("channel_username", "message_id").agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("path")).alias("paths"),
        F.min("_views").alias("min_views"), F.max("_views").alias("max_views"))
    return grouped.where(F.col("copies") > 1)


def detector_drift(detections: DataFrame) -> DataFrame:
    """Per detected class and month of detection: rows, their share of the month's
    rows, and the mean confidence, to notice a detector change between runs.

    Rows without a class or a detection time are left out.
    """
    rows = detections.where(F.col("detected_object_class").isNotNull() & F.col("detection_timestamp").isNotNull())
    month = F.date_format(utc_date(F.col("detection_timestamp")), "yyyy-MM")
    per_class = rows.groupBy(month.alias("month"), "detected_object_class").agg(
        F.count(F.lit(1)).alias("detections"), F.avg("confidence_score").alias("mean_confidence"))
    from pyspark.sql import Window
    return per_class.select("month", "detected_object_class", "detections",
                            (F.col("detections") / F.sum("detections").over(Window.partitionBy("month")))
                            .alias("share"), "mean_confidence")


def document_outcomes(classified: DataFrame, raw_messages: DataFrame, stg: DataFrame) -> DataFrame:
    """How far each scanned document got on its way to the reports.

    The first that applies: 'corrupt' or 'no_id' (rejected by the load),
    'id_taken' (another channel's post holds its id in the raw table), 'empty'
    (dropped by staging), 'no_day' (outside the calendar), else 'reported'.
    """
    in_calendar = date_key(F.col("message_timestamp")).isNotNull()
    staged = stg.select("message_id", F.when(in_calendar, "reported").otherwise("no_day").alias("_staged"))
    held = raw_messages.select("message_id", F.col("channel_username").alias("_holder")).join(staged, "message_id", "left")
    outcome = (F.when(F.col("status") != "valid", F.col("status"))
               .when(~F.col("_holder").eqNullSafe(F.col("channel_username")), "id_taken")
               .otherwise(F.coalesce("_staged", F.lit("empty"))))
    documents = classified.select("path", "channel_username", "message_id", "status")
    return documents.join(held, "message_id", "left").select("path", "channel_username", "message_id", outcome.alias("outcome"))


def run_manifests(classified: DataFrame) -> DataFrame:
    """``path``, ``channel_username``, ``scrape_date`` and ``messages_downloaded`` of each manifest of the landing job."""
    found = keep_where(classified.select("path", "channel_username", "file_name", "status", "raw_json"),
                       (F.col("file_name") == MANIFEST_NAME) & (F.col("status") != "corrupt"))
    fields = (found.select("path", "channel_username", parse_object("raw_json").alias("_doc"))
              .select("path", "channel_username", field("_doc", "scrape_date").alias("_date"),
                      field("_doc", "messages_downloaded").alias("_number")))
    scraped = F.when(type_name("_date") == "STRING", parse_iso_instant(F.col("_date").try_cast("string")))
    number = F.when(is_json_integer("_number"), F.col("_number").try_cast("bigint"))
    return fields.select("path", "channel_username", scraped.alias("scrape_date"), number.alias("messages_downloaded"))


def audit_runs(classified: DataFrame) -> DataFrame:
    """Each run manifest with the posts that its channel had by then, and how many of them the run missed.

    A post counts from its own date, whenever its file was written, and once,
    however often it was landed.  Posts are summed up per channel and day;
    only those of one day are put in order together.
    """
    manifests = run_manifests(classified).checkpoint()
    dated = keep_where(classified.select("channel_username", "message_id", "message_timestamp", "status", "defaulted"),
                       (F.col("status") == "valid") & ~F.col("defaulted"))
    posts = dated.groupBy("channel_username", "message_id").agg(F.min("message_timestamp").alias("at"))
    runs = manifests.where("scrape_date IS NOT NULL").select("channel_username", F.col("scrape_date").alias("at"), "path")
    events = (posts.select("channel_username", "at", F.lit(1).alias("post"))
              .unionByName(runs.withColumn("post", F.lit(0)), allowMissingColumns=True)
              .withColumn("day", utc_date(F.col("at"))))
    until = F.sum("posts").over(Window.partitionBy("channel_username").orderBy("day"))
    before = (events.groupBy("channel_username", "day").agg(F.sum("post").alias("posts"))
              .select("channel_username", "day", (until - F.col("posts")).alias("before")))
    of_day = (Window.partitionBy("channel_username", "day").orderBy("at", F.desc("post"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = (events.withColumn("within", F.sum("post").over(of_day)).where("post = 0")
             .join(before, ["channel_username", "day"])
             .select("path", (F.col("before") + F.col("within")).alias("posts_known")))
    missing = F.greatest(F.col("posts_known") - F.col("messages_downloaded"), F.lit(0))
    both = F.col("posts_known").isNotNull() & F.col("messages_downloaded").isNotNull()
    return (manifests.join(known, "path", "left")
            .select("path", "channel_username", "scrape_date", "messages_downloaded", "posts_known",
                    F.when(both, missing).alias("missing_posts")))
