"""Running aggregates over streams, with state in the checkpoint."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake import DEFAULT_RUN_TS, storage
from chanlake.functions.dates import utc_date
from chanlake.operators import ingest
from chanlake.operators.rows import keep_where


def _snapshot_sink(table: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        storage.write_once(batch, f"{table}/{storage.SNAPSHOT_PREFIX}{batch_id:010d}")
    return handle


def _run_complete(counts: DataFrame, table: str, checkpoint: str, available_now: bool):
    query = (counts.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(table))
             .option("checkpointLocation", checkpoint))
    query = (query.trigger(availableNow=True) if available_now else query).start()
    if available_now:
        query.awaitTermination()
        return storage.read_snapshot(counts.sparkSession, table)
    return query


def channel_activity_stream(listing: DataFrame, table: str, checkpoint: str,
                            run_ts: datetime = DEFAULT_RUN_TS, available_now: bool = True):
    """Distinct accepted message ids per channel folder and UTC day, kept running.

    Copies of a message (re-landed, backed up) count once; late files count
    at any age.  Returns the latest complete result when run to the end.
    """
    docs = keep_where(ingest.classify_documents(listing, run_ts), F.col("status") == "valid")
    keys = docs.select("channel_username", utc_date(F.col("message_timestamp")).alias("day"), "message_id")
    counts = (keys.dropDuplicates(["channel_username", "day", "message_id"])
              .groupBy("channel_username", "day").agg(F.count(F.lit(1)).alias("messages")))
    return _run_complete(counts, table, checkpoint, available_now)


def top_products_stream(detections: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Distinct images per detected class over an append-only detection stream."""
    pairs = (detections.where(F.col("detected_object_class").isNotNull())
             .select("detected_object_class", "image_path"))
    counts = (pairs.dropDuplicates(["detected_object_class", "image_path"])
              .groupBy("detected_object_class").agg(F.count(F.lit(1)).alias("images")))
    return _run_complete(counts, table, checkpoint, available_now)
