"""Jobs that keep posts current and searchable: version history, upserts, the word index."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake import DEFAULT_RUN_TS, schemas, storage
from chanlake.operators import activity, history, ingest, lake_health, staging, word_index
from chanlake.plans.loads import Warehouse, load_messages, open_warehouse
from chanlake.sources.tables import read_table


def store_versions(wh: Warehouse, listing: DataFrame) -> DataFrame:
    """Write the history of all posts of a listing as the table ``message_versions``."""
    versions = history.message_versions(ingest.classify_documents(listing))
    return wh.spark.read.parquet(storage.write_snapshot(versions, wh.path("message_versions"), "history"))


def upsert(wh: Warehouse, listing: DataFrame, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write ``current_messages``, the raw messages with each post's newest document; the rows that changed.

    The first run starts from the loaded raw messages, later ones from the
    table as the run before left it.
    """
    table = wh.path("current_messages")
    stored = (storage.read_snapshot(wh.spark, table, schemas.RAW_MESSAGES) if storage.latest_snapshot(wh.spark, table)
              else wh.read("raw_messages"))
    updated = history.upsert_messages(stored, ingest.classify_documents(listing, run_ts))
    return wh.spark.read.parquet(storage.write_snapshot(updated, table, "upsert")).where("action is not null")


def correct_activity(wh: Warehouse) -> list[str]:
    """Bring the stored activity report up to the newest ``current_messages``; the loads this added to it.

    The report ``daily_activity`` is a table of parts (see ``operators.activity``).
    The first call sums up all messages.  Later ones add a part per snapshot
    written since, from the posts that it changed, so a run that stopped
    between the two tables is made up for, and no part counts twice.
    """
    spark, report = wh.spark, wh.path("daily_activity")
    states = storage.snapshots(spark, wh.path("current_messages"))

    def messages(number: int) -> DataFrame:
        return spark.read.parquet(states[number - 1]) if number else wh.read("raw_messages")

    def add(parts: DataFrame, number: int) -> str:
        return storage.append_load(parts, report, f"state-{number:010d}", skip_empty=False)

    def staged(rows: DataFrame) -> DataFrame:
        return staging.stg_messages(rows.select(*schemas.columns(schemas.RAW_MESSAGES)), views=staging.LENIENT)

    known = storage.committed(spark, report)
    if not known:
        return [add(activity.activity_parts(staged(messages(len(states)))), len(states))]
    added, reached = [], max(int(load.split(".")[0].removeprefix("state-")) for load in known)
    for number in range(reached + 1, len(states) + 1):
        changed = messages(number).where("action IS NOT NULL")
        before = messages(number - 1).join(changed.select(*ingest.CHANNEL_MESSAGE_KEY), list(ingest.CHANNEL_MESSAGE_KEY), "left_semi")
        added.append(add(activity.corrections(staged(before), staged(changed)), number))
    return added


def update_reports(wh: Warehouse, listing: DataFrame, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load a listing's new and edited posts and correct the activity report; the report rows that changed."""
    correct_activity(wh)
    report = wh.path("daily_activity")
    before = storage.committed(wh.spark, report)
    upsert(wh, listing, run_ts)
    added = correct_activity(wh)

    def parts(loads: list[str]) -> DataFrame:
        return storage.read_loads(wh.spark, report, schemas.ACTIVITY_PARTS, only=loads)

    touched = parts(added).select(*activity.KEY).distinct()
    old, new = (activity.activity_report(parts(loads).join(touched, list(activity.KEY), "left_semi"))
                for loads in (before, before + added))
    return activity.report_changes(old, new)


def trace(wh: Warehouse, listing: DataFrame, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load a listing and store how far each document got (``document_outcomes``), and how many per channel."""
    classified = load_messages(wh, listing, run_ts).classified
    raw = wh.read("raw_messages")
    outcomes = lake_health.document_outcomes(classified, raw, staging.stg_messages(raw, views=staging.LENIENT))
    stored = wh.spark.read.parquet(storage.write_snapshot(outcomes, wh.path("document_outcomes"), "trace"))
    storage.write_snapshot(stored.groupBy("channel_username", "outcome").agg(F.count("*").alias("documents")),
                           wh.path("document_outcome_counts"), "trace")
    return stored


def index_posts(wh: Warehouse) -> DataFrame:
    """Write the word index of the raw messages as the table ``message_words``."""
    staged = staging.stg_messages(wh.read("raw_messages"), views=staging.LENIENT)
    return wh.spark.read.parquet(storage.write_snapshot(word_index.index_words(staged), wh.path("message_words"), "words"))


# ---------------------------------------------------------------- (spark, folder) jobs

def message_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every post in the message lake, with the time it held."""
    wh = open_warehouse(spark, folder, "message-versions", ())
    return store_versions(wh, read_table(spark, folder, "message_files"))


def upsert_raw_messages(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Bring the stored messages up to the newest landing of every post; what was inserted or updated."""
    wh = open_warehouse(spark, folder, "upsert-messages", ("raw_messages",))
    return upsert(wh, read_table(spark, folder, "message_files"), run_ts)


def full_text_search(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every logged search request with the newest posts that hold all its words."""
    wh = open_warehouse(spark, folder, "text-search", ("raw_messages",))
    return word_index.answer(word_index.search_requests(read_table(spark, folder, "report_requests")), index_posts(wh))


def keep_reports_current(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load the lake's new and edited posts, and correct only the channel-days of the activity report they touch."""
    wh = open_warehouse(spark, folder, "current-reports", ("raw_messages",))
    return update_reports(wh, read_table(spark, folder, "message_files"), run_ts)


def trace_landed_posts(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Where every landed document got on its way through load, staging and marts to the reports."""
    wh = open_warehouse(spark, folder, "trace-posts", ("raw_messages",))
    return trace(wh, read_table(spark, folder, "message_files"), run_ts)
