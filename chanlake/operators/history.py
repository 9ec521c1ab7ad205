"""Posts over their landings: every version of a post, and the raw table brought up to its newest one.

A post is identified by channel folder and message id.  Both operators take the
output of ``ingest.classify_documents`` over a listing with ``modified``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions.json import compact_json
from chanlake.operators.ingest import CHANNEL_MESSAGE_KEY
from chanlake.operators.rows import keep_where
from chanlake.operators.staging import LENIENT, message_fields, view_count

VERSIONED = ("message_text", "message_views", "attached_media_type")


def message_versions(classified: DataFrame) -> DataFrame:
    """One row per version of a post, with the time it held.

    Documents are taken in order of ``modified``, then path; one whose text,
    views or media type differ from the document before it starts a version.
    ``valid_to`` is null for the version that holds now.
    """
    carried = (*CHANNEL_MESSAGE_KEY, "modified", "path")
    valid = keep_where(classified.select("status", "raw_json", *carried), F.col("status") == "valid")
    docs = message_fields(valid, carried).withColumn("message_views", view_count(F.col("_views"), LENIENT))
    in_order = Window.partitionBy(*CHANNEL_MESSAGE_KEY).orderBy("modified", "path")
    state = F.struct(*VERSIONED)
    before = F.lag(state).over(in_order)
    starts = (docs.select(*carried, *VERSIONED, before.isNull().alias("_first"), before.alias("_before"))
              .where(F.col("_first") | ~state.eqNullSafe(F.col("_before"))))
    return starts.select(
        *CHANNEL_MESSAGE_KEY, F.row_number().over(in_order).alias("version"), *VERSIONED,
        F.col("modified").alias("valid_from"), F.lead("modified").over(in_order).alias("valid_to"))


def upsert_messages(stored: DataFrame, classified: DataFrame) -> DataFrame:
    """The raw message table with each post as its newest document has it.

    ``action`` says what happened to a row: 'inserted', 'updated' when the
    stored document differs in value, null when nothing changed.  An update
    without a usable date keeps the stored time.  Of stored rows with the same
    channel and id the latest stays; rows that lack either are kept as they are.
    """
    key = list(CHANNEL_MESSAGE_KEY)
    documents = keep_where(classified.select("status", *key, "modified", "path", "message_timestamp", "defaulted",
                                             "raw_json"), F.col("status") == "valid")
    newest = documents.groupBy(*key).agg(
        F.max(F.struct("modified", "path", "message_timestamp", "defaulted", "raw_json")).alias("_new"))
    has_key = F.col("channel_username").isNotNull() & F.col("message_id").isNotNull()
    held = stored.where(has_key).groupBy(*key).agg(F.max(F.struct("message_timestamp", "raw_json")).alias("_old"))
    old, new = F.col("_old.raw_json"), F.col("_new.raw_json")
    # A number such as 1e3 is spelled anew each time it is written, so texts that differ are read once more.
    same = compact_json(old).eqNullSafe(new) | compact_json(compact_json(old)).eqNullSafe(compact_json(new))
    action = (F.when(F.col("_new").isNull(), F.lit(None).cast("string"))
              .when(F.col("_old").isNull(), "inserted").when(~same, "updated"))
    merged = held.join(newest, key, "full").select(*key, "_old", "_new", action.alias("action"))
    keeps_time = F.col("action").isNull() | ((F.col("action") == "updated") & F.col("_new.defaulted"))
    rows = merged.select(
        "action", "message_id", "channel_username",
        F.when(keeps_time, F.col("_old.message_timestamp")).otherwise(F.col("_new.message_timestamp"))
        .alias("message_timestamp"),
        F.when(F.col("action").isNull(), old).otherwise(new).alias("raw_json"))
    return rows.unionByName(stored.where(~has_key).withColumn("action", F.lit(None).cast("string")))
