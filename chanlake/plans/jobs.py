"""Read-only jobs over a folder of input tables.

Each job takes a session and the folder holding the input tables
(``message_files``, ``stored_messages``, ... as ``<name>.parquet``) and
returns a lazy DataFrame; the jobs that write tables live in
``chanlake.plans.loads``.  Marts are built lazily from the stored raw
tables (``stored_messages``, ``stored_images``, ``detection_log``), so
Catalyst plans each report from the raw tables down.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake import DEFAULT_RUN_TS
from chanlake.functions.patterns import matches
from chanlake.operators import (as_of, bursts, documents, history, ingest, lake_health, marts, prices, quality, reports,
                                sketches, staging, vision)
from chanlake.session import checkpoint_root, prepare
from chanlake.sources.message_lake import scan
from chanlake.sources.tables import read_table

# Parameters a report job uses when its caller gives none.
DEFAULT_CHANNEL_PATTERN = "FILOMED"
DEFAULT_SEARCH_QUERY = "vitamin"
DEFAULT_LITERAL_QUERY = "50%"


def raw_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    prepare(spark)
    return (read_table(spark, folder, "stored_messages"), read_table(spark, folder, "stored_images"),
            read_table(spark, folder, "detection_log"))


def build(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS,
          views: str = staging.STRICT, key_aliases: bool = True) -> marts.Marts:
    """All models over the stored raw tables, lazily."""
    msgs, imgs, dets = raw_tables(spark, folder)
    return marts.model(msgs, imgs, dets, run_ts, views=views, key_aliases=key_aliases)


def _files(spark: SparkSession, folder: str, name: str = "message_files") -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- lake scans

def scan_message_lake(spark: SparkSession, folder: str) -> DataFrame:
    return scan(_files(spark, folder)).drop("modified")


def resolve_message_ids(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.resolve_message_ids(_files(spark, folder))


def resolve_timestamps(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    return ingest.resolve_timestamps(_files(spark, folder), run_ts)


def quarantine_bad_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.quarantine(ingest.classify_documents(_files(spark, folder)))


def message_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.message_id_collisions(_files(spark, folder))


def load_audit_messages(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    files = _files(spark, folder)
    classified = ingest.classify_documents(files, run_ts)
    new_docs = ingest.new_message_documents(classified, read_table(spark, folder, "stored_messages"))
    return ingest.load_audit_messages(files, classified, new_docs)


def scan_image_lake(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.scan_image_lake(_files(spark, folder, "image_files"))


def parse_image_paths(spark: SparkSession, folder: str) -> DataFrame:
    parsed = ingest.parse_image_paths(ingest.scan_image_lake(_files(spark, folder, "image_files")))
    return parsed.select("image_path", "image_date", "message_id", "accepted")


def _parsed_images(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_image_paths(ingest.scan_image_lake(_files(spark, folder, "image_files"), keep_path=True))


def images_with_parent(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.images_with_parent(_parsed_images(spark, folder), read_table(spark, folder, "stored_messages"))


def orphan_images(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.orphan_images(_parsed_images(spark, folder), read_table(spark, folder, "stored_messages"))


def load_audit_images(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.load_audit_images(_files(spark, folder, "image_files"), _parsed_images(spark, folder),
                                    read_table(spark, folder, "stored_messages"),
                                    read_table(spark, folder, "stored_images"))


# ---------------------------------------------------------------- models

def stg_messages(spark: SparkSession, folder: str) -> DataFrame:
    return build(spark, folder).stg_messages


def stg_messages_literal(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_messages(raw_tables(spark, folder)[0], key_aliases=False)


def stg_messages_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_messages(raw_tables(spark, folder)[0], views=staging.LENIENT)


def stg_images(spark: SparkSession, folder: str) -> DataFrame:
    return build(spark, folder).stg_images


def dim_channels(spark: SparkSession, folder: str) -> DataFrame:
    return build(spark, folder).dim_channels


def dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    return build(spark, folder).dim_dates


def fct_messages(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    return build(spark, folder, run_ts).fct_messages


def fct_image_detections(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    return build(spark, folder, run_ts).fct_image_detections


def image_counts(spark: SparkSession, folder: str) -> DataFrame:
    return marts.image_counts(build(spark, folder).stg_images)


def latest_detections(spark: SparkSession, folder: str) -> DataFrame:
    return marts.latest_detections(raw_tables(spark, folder)[2])


def message_star(spark: SparkSession, folder: str) -> DataFrame:
    m = build(spark, folder)
    return marts.message_star(m.fct_messages, m.dim_channels, m.dim_dates)


def document_keys(spark: SparkSession, folder: str) -> DataFrame:
    return documents.document_keys(raw_tables(spark, folder)[0])


# ---------------------------------------------------------------- reports

def top_products(spark: SparkSession, folder: str, limit: int | None = 10) -> DataFrame:
    return reports.top_products(build(spark, folder).fct_image_detections, limit)


def channel_activity(spark: SparkSession, folder: str,
                     channel_name: str = DEFAULT_CHANNEL_PATTERN) -> DataFrame:
    """Daily activity of matching channels; documents of other channels are not parsed."""
    msgs, imgs, dets = raw_tables(spark, folder)
    if channel_name is not None:  # the report itself rejects a missing name
        msgs = msgs.where(matches(F.col("channel_username"), channel_name))
    m = marts.model(msgs, imgs, dets)
    return reports.channel_activity(m.fct_messages, m.dim_channels, m.dim_dates, channel_name)


def channel_activity_all(spark: SparkSession, folder: str) -> DataFrame:
    m = build(spark, folder)
    return reports.channel_activity_all(m.fct_messages, m.dim_channels, m.dim_dates)


def search_messages(spark: SparkSession, folder: str, query: str = DEFAULT_SEARCH_QUERY,
                    limit: int | None = 100) -> DataFrame:
    m = build(spark, folder)
    return reports.search_messages(m.fct_messages, m.dim_channels, query, limit)


def search_messages_literal(spark: SparkSession, folder: str, query: str = DEFAULT_LITERAL_QUERY,
                            limit: int | None = 100) -> DataFrame:
    m = build(spark, folder)
    return reports.search_messages(m.fct_messages, m.dim_channels, query, limit, literal=True)


def top_products_by_channel(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    m = build(spark, folder)
    return reports.top_products_by_channel(m.fct_image_detections, m.dim_channels, k)


def daily_detections_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_detections_by_class(build(spark, folder).fct_image_detections)


def channel_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_monthly_summary(message_star(spark, folder))


def weekday_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_activity(message_star(spark, folder))


def message_detection_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.message_detection_summary(build(spark, folder).fct_image_detections)


def channel_detection_coverage(spark: SparkSession, folder: str) -> DataFrame:
    m = build(spark, folder)
    return reports.channel_detection_coverage(m.fct_messages, m.fct_image_detections, m.dim_channels)


# ---------------------------------------------------------------- sketches

def approx_distinct_senders(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_senders(build(spark, folder).stg_messages)


def approx_view_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_view_percentiles(build(spark, folder).stg_messages)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_products(raw_tables(spark, folder)[2])


# ---------------------------------------------------------------- quality

def _quality_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    msgs, imgs, _ = raw_tables(spark, folder)
    return quality.tables_of(build(spark, folder), msgs, imgs)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unique_violations(_quality_tables(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.not_null_violations(_quality_tables(spark, folder))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return quality.relationship_violations(_quality_tables(spark, folder))


def check_expressions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.expression_violations(build(spark, folder).fct_messages)


def check_image_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_image_consistency(build(spark, folder).fct_messages)


def run_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    return quality.run_suite(_quality_tables(spark, folder))


# ---------------------------------------------------------------- vision

def pending_images(spark: SparkSession, folder: str) -> DataFrame:
    """The detection work list, ordered by message id."""
    _, imgs, dets = raw_tables(spark, folder)
    return vision.pending_images(imgs, dets).orderBy("message_id", "image_path")


def attach_image_bytes(spark: SparkSession, folder: str) -> DataFrame:
    return vision.attach_image_bytes(pending_images(spark, folder), read_table(spark, folder, "image_files"))


def missing_image_files(spark: SparkSession, folder: str) -> DataFrame:
    return vision.missing_image_files(pending_images(spark, folder), read_table(spark, folder, "image_files"))


def detect_objects_standin(spark: SparkSession, folder: str, threshold: float = vision.DEFAULT_THRESHOLD) -> DataFrame:
    return vision.standin_boxes(attach_image_bytes(spark, folder), read_table(spark, folder, "detector_classes"),
                                threshold)


def detect_objects(spark: SparkSession, folder: str, detector_factory=vision.StandinDetector,
                   conf: float = vision.DEFAULT_THRESHOLD) -> DataFrame:
    """The pluggable detector path (``mapInPandas``); the stand-in unless a factory is given."""
    return vision.detect_objects(attach_image_bytes(spark, folder), read_table(spark, folder, "detector_classes"),
                                 detector_factory, conf)


def detection_audit(spark: SparkSession, folder: str) -> DataFrame:
    return vision.detection_audit(pending_images(spark, folder), read_table(spark, folder, "image_files"),
                                  read_table(spark, folder, "detector_classes"))


def detection_candidates(spark: SparkSession, folder: str, pending_only: bool,
                         threshold: float = vision.DEFAULT_THRESHOLD) -> DataFrame:
    """Stand-in boxes of pending images, or of every stored image with a file."""
    _, imgs, dets = raw_tables(spark, folder)
    images = vision.pending_images(imgs, dets) if pending_only else (
        imgs.where(F.col("image_path").isNotNull()).select("message_id", "image_path").distinct())
    with_bytes = vision.attach_image_bytes(images, read_table(spark, folder, "image_files"))
    return vision.standin_boxes(with_bytes, read_table(spark, folder, "detector_classes"), threshold)


# ---------------------------------------------------------------- channel feed

def landing_manifest(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    from chanlake.sources import feed
    return feed.landing_manifest(read_table(spark, folder, "channel_feed"),
                                 read_table(spark, folder, "tracked_channels"), run_ts)


def recent_per_channel(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    from chanlake.sources import feed
    return feed.recent_per_channel(read_table(spark, folder, "channel_feed"), n)


# ---------------------------------------------------------------- lake health

def late_arrivals(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    from chanlake.operators import lake_health
    return lake_health.late_arrivals(_files(spark, folder), run_ts)


def duplicate_landings(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    from chanlake.operators import lake_health
    return lake_health.duplicate_landings(_files(spark, folder), run_ts)


def detector_drift(spark: SparkSession, folder: str) -> DataFrame:
    from chanlake.operators import lake_health
    return lake_health.detector_drift(raw_tables(spark, folder)[2])


def channel_posting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_posting_gaps(message_star(spark, folder))


def audit_landing_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every run manifest of the landing job with the posts known by then; missing ones show a run cut short."""
    checkpoint_root(spark)
    return lake_health.audit_runs(ingest.classify_documents(_files(spark, folder)))


def posting_bursts(spark: SparkSession, folder: str, gap: timedelta = bursts.DEFAULT_GAP) -> DataFrame:
    """Each channel's bursts of posts at most ``gap`` apart, with their views."""
    raw, _, _ = raw_tables(spark, folder)
    return bursts.posting_bursts(staging.stg_messages(raw, views=staging.LENIENT), gap)


def product_prices(spark: SparkSession, folder: str, currency: str = "ETB") -> DataFrame:
    """Median price quoted in posts, per class detected in their photos and month."""
    built = build(spark, folder, views=staging.LENIENT)
    return prices.product_prices(built.fct_messages, built.fct_image_detections, currency)


def detections_at_post_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct detection with the version of its post that held when the photo was examined."""
    _, images, detections = raw_tables(spark, folder)
    channels = images.groupBy("image_path").agg(F.min("channel_username").alias("channel_username"))
    examined = detections.distinct().join(channels, "image_path", "left")
    versions = history.message_versions(ingest.classify_documents(_files(spark, folder)))
    found = as_of.as_of_join(examined, versions, ingest.CHANNEL_MESSAGE_KEY, "detection_timestamp", "valid_from", ("version",))
    return found.select(*detections.columns, "channel_username", "state.version", "state.message_text", "state.message_views")
