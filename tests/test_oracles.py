"""Spark queries against their reference SQL run by DuckDB over the same tables."""

import math
from datetime import date, datetime, timezone

import duckdb
import pytest

from chanlake.operators import documents, ingest, marts, quality, reports, staging, vision
from chanlake.plans import jobs
from chanlake.sources import feed

TABLES = ["message_files", "image_files", "stored_messages", "stored_images", "detection_log",
          "channel_feed", "report_requests", "tracked_channels", "detector_classes"]

# name: (reference SQL, job, ordered)
CASES = {
    "stg_messages": (staging.STG_MESSAGES_SQL, jobs.stg_messages, False),
    "stg_images": (staging.STG_IMAGES_SQL, jobs.stg_images, False),
    "dim_channels": (marts.DIM_CHANNELS_SQL, jobs.dim_channels, False),
    "image_counts": (marts.IMAGE_COUNTS_SQL, jobs.image_counts, False),
    "fct_messages": (marts.FCT_MESSAGES_SQL, jobs.fct_messages, False),
    "latest_detections": (marts.LATEST_DETECTIONS_SQL, jobs.latest_detections, False),
    "fct_image_detections": (marts.FCT_IMAGE_DETECTIONS_SQL, jobs.fct_image_detections, False),
    "message_star": (marts.MESSAGE_STAR_SQL, jobs.message_star, False),
    "top_products": (reports.TOP_PRODUCTS_SQL, jobs.top_products, True),
    "channel_activity": (reports.CHANNEL_ACTIVITY_SQL, jobs.channel_activity, True),
    "channel_activity_all": (reports.CHANNEL_ACTIVITY_ALL_SQL, jobs.channel_activity_all, False),
    "search_messages": (reports.SEARCH_MESSAGES_SQL, jobs.search_messages, True),
    "search_messages_literal": (reports.SEARCH_MESSAGES_LITERAL_SQL, jobs.search_messages_literal, True),
    "daily_detections_by_class": (reports.DAILY_DETECTIONS_BY_CLASS_SQL, jobs.daily_detections_by_class, False),
    "channel_monthly_summary": (reports.CHANNEL_MONTHLY_SUMMARY_SQL, jobs.channel_monthly_summary, False),
    "weekday_activity": (reports.WEEKDAY_ACTIVITY_SQL, jobs.weekday_activity, False),
    "top_products_by_channel": (reports.TOP_PRODUCTS_BY_CHANNEL_SQL, jobs.top_products_by_channel, False),
    "message_detection_summary": (reports.MESSAGE_DETECTION_SUMMARY_SQL, jobs.message_detection_summary, False),
    "channel_detection_coverage": (reports.CHANNEL_DETECTION_COVERAGE_SQL, jobs.channel_detection_coverage, False),
    "check_image_consistency": (reports.CHECK_IMAGE_CONSISTENCY_SQL, jobs.check_image_consistency, False),
    "pending_images": (vision.PENDING_IMAGES_SQL, jobs.pending_images, False),
    "missing_image_files": (vision.MISSING_IMAGE_FILES_SQL, jobs.missing_image_files, False),
    "scan_image_lake": (ingest.SCAN_IMAGE_LAKE_SQL, jobs.scan_image_lake, False),
    "parse_image_paths": (ingest.PARSE_IMAGE_PATHS_SQL, jobs.parse_image_paths, False),
    "images_with_parent": (ingest.IMAGES_WITH_PARENT_SQL, jobs.images_with_parent, False),
    "orphan_images": (ingest.ORPHAN_IMAGES_SQL, jobs.orphan_images, False),
    "scan_message_lake": (ingest.SCAN_MESSAGE_LAKE_SQL, jobs.scan_message_lake, False),
    "recent_per_channel": (feed.RECENT_PER_CHANNEL_SQL, jobs.recent_per_channel, False),
    "document_keys": (documents.DOCUMENT_KEYS_SQL, jobs.document_keys, False),
    "check_expressions": (quality.CHECK_EXPRESSIONS_SQL, jobs.check_expressions, False),
    "check_unique_keys": (quality.CHECK_UNIQUE_KEYS_SQL, jobs.check_unique_keys, False),
    "check_relationships": (quality.CHECK_RELATIONSHIPS_SQL, jobs.check_relationships, False),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        return (v if v.tzinfo else v.replace(tzinfo=timezone.utc)).astimezone(timezone.utc)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, date):
        return v
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = f"{data_root}/{request.param}"
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    sql, job, ordered = CASES[name]
    df = job(spark, folder)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    cur = con.execute(sql)
    want = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    assert [d[0] for d in cur.description] == df.columns
    if ordered:
        assert got == want
    else:
        def key(r):
            return tuple((x is None, str(x)) for x in r)
        assert sorted(got, key=key) == sorted(want, key=key)
