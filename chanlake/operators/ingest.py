"""Loading lake documents and image files into the append-only raw tables.

A load classifies every listed file once (ignored, corrupt, no_id, valid),
keeps the winning document per key, and anti-joins the target's keys:
insert-if-absent, so the first row for a key wins and later copies never
update it.  All of this is one shuffle per side on the key; within-batch
winners use a min-aggregate, which Spark pre-aggregates map-side, so a key
with many copies never gathers its rows in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake import DEFAULT_RUN_TS
from chanlake.functions.dates import instant_from_parts, iso_parts, parse_iso_instant
from chanlake.functions.json import field, is_truthy, parse_object, type_name
from chanlake.functions.numbers import integer_from_json, integer_from_text
from chanlake.operators.rows import keep_where
from chanlake.sources.message_lake import is_document_path, scan

MESSAGE_KEY = ("message_id",)
CHANNEL_MESSAGE_KEY = ("channel_username", "message_id")

MESSAGE_STATUSES = ("ignored", "corrupt", "no_id", "duplicate", "inserted")
IMAGE_STATUSES = ("ignored", "bad_folder", "bad_name", "orphan", "duplicate", "inserted")
IMAGE_PREFIX = "lake/images/"


# ---------------------------------------------------------------- messages

def resolve_message_id(doc) -> F.Column:
    """``id`` when truthy, else ``message_id`` when truthy, read as a 64-bit integer."""
    ident, alt = field(doc, "id"), field(doc, "message_id")
    candidate = F.when(is_truthy(ident), ident).when(is_truthy(alt), alt)
    return integer_from_json(candidate, "bigint")


def resolve_timestamp(doc, run_ts: datetime = DEFAULT_RUN_TS) -> tuple[F.Column, F.Column]:
    """(message_timestamp, defaulted): the ISO 8601 ``date``, or ``run_ts`` when unusable."""
    date = field(doc, "date")
    parsed = F.when(type_name(date) == "STRING", parse_iso_instant(date.try_cast("string")))
    return F.coalesce(parsed, F.lit(run_ts)), parsed.isNull()


def _resolved(scanned: DataFrame, run_ts: datetime, keep: list[str]) -> DataFrame:
    """``keep`` plus _is_object, message_id, message_timestamp, defaulted and raw_json.

    Each JSON field is read once, in its own projection, so the generated
    code stays small and no field is looked up twice.
    """
    docs = scanned.select(*keep, parse_object(F.col("document")).alias("_doc"))
    fields = docs.select(*keep, "_doc", field("_doc", "id").alias("_id"),
                         field("_doc", "message_id").alias("_mid"), field("_doc", "date").alias("_date"))
    typed = fields.select(*keep, "_doc", "_id", "_mid", "_date",
                          type_name("_id").alias("_id_t"), type_name("_mid").alias("_mid_t"),
                          F.when(type_name("_date") == "STRING", F.col("_date").try_cast("string"))
                          .alias("_date_text"))
    picked = typed.select(
        *keep, "_doc", iso_parts(F.col("_date_text")).alias("_date_parts"),
        F.when(is_truthy(F.col("_id"), F.col("_id_t")), F.col("_id"))
        .when(is_truthy(F.col("_mid"), F.col("_mid_t")), F.col("_mid")).alias("_cand"),
        F.when(is_truthy(F.col("_id"), F.col("_id_t")), F.col("_id_t"))
        .when(is_truthy(F.col("_mid"), F.col("_mid_t")), F.col("_mid_t")).alias("_cand_t"))
    parsed = instant_from_parts(F.col("_date_parts"))
    return picked.select(
        *keep, F.col("_doc").isNotNull().alias("_is_object"),
        integer_from_json(F.col("_cand"), "bigint", F.col("_cand_t")).alias("message_id"),
        F.coalesce(parsed, F.lit(run_ts)).alias("message_timestamp"), parsed.isNull().alias("defaulted"),
        F.to_json(F.col("_doc")).alias("raw_json"))


def classify_documents(listing: DataFrame, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Every scanned document with its load status and resolved fields.

    status is 'corrupt' (not a JSON object), 'no_id' (no usable id) or
    'valid'.  Columns: path, lake_date, channel_username, file_name,
    content, [modified], status, message_id, message_timestamp, defaulted,
    raw_json (compact JSON equal in value to the document).
    """
    scanned = scan(listing)
    extra = ["modified"] if "modified" in scanned.columns else []
    keep = ["path", "lake_date", "channel_username", "file_name", "document", *extra]
    resolved = _resolved(scanned, run_ts, keep).withColumnRenamed("document", "content")
    status = (F.when(~F.col("_is_object"), F.lit("corrupt"))
              .when(F.col("message_id").isNull(), F.lit("no_id"))
              .otherwise(F.lit("valid")))
    return resolved.withColumn("status", status).drop("_is_object")


def resolve_message_ids(listing: DataFrame) -> DataFrame:
    """path and message_id of every scanned document that is a JSON object."""
    resolved = _resolved(scan(listing), DEFAULT_RUN_TS, ["path"])
    return keep_where(resolved, F.col("_is_object")).select("path", "message_id")


def resolve_timestamps(listing: DataFrame, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """path, message_timestamp, defaulted for every document with a resolved id."""
    resolved = _resolved(scan(listing), run_ts, ["path"])
    return (keep_where(resolved, F.col("_is_object") & F.col("message_id").isNotNull())
            .select("path", "message_timestamp", "defaulted"))


def winning_documents(classified: DataFrame, key=MESSAGE_KEY, order=("path",)) -> DataFrame:
    """One valid document per key: the smallest by ``order`` (binary string order)."""
    payload = [c for c in ("path", "channel_username", "message_id", "message_timestamp",
                           "raw_json", "defaulted") if c not in order]
    best = F.min(F.struct(*order, *payload)).alias("_w")
    valid = keep_where(classified, F.col("status") == "valid")
    won = valid.groupBy(*key).agg(best)
    return won.select(*[F.col(f"_w.{c}").alias(c) for c in (*order, *payload)])


def new_message_documents(classified: DataFrame, target: DataFrame, key=MESSAGE_KEY,
                          order=("path",)) -> DataFrame:
    """Winning documents whose key the target does not hold yet, with their path."""
    winners = winning_documents(classified, key, order)
    return winners.join(target.select(*key), list(key), "left_anti")


def new_messages(classified: DataFrame, target: DataFrame, key=MESSAGE_KEY,
                 order=("path",)) -> DataFrame:
    """Rows to append to the raw message table (insert-if-absent on ``key``)."""
    return new_message_documents(classified, target, key, order).select(
        "message_id", "channel_username", "message_timestamp", "raw_json")


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected documents: path, reason ('corrupt' or 'no_id'), original content."""
    return (keep_where(classified, F.col("status").isin("corrupt", "no_id"))
            .select("path", F.col("status").alias("reason"), "content"))


def _status_counts(statuses, labelled: DataFrame, counted: bool = False) -> DataFrame:
    """One row per status in order, 0 when absent; ``labelled`` has a status per file,
    or already (status, files) when ``counted``."""
    spark = labelled.sparkSession
    names = spark.createDataFrame([(s, i) for i, s in enumerate(statuses)], "status STRING, _o INT")
    counts = labelled if counted else labelled.groupBy("status").agg(F.count(F.lit(1)).alias("files"))
    return (names.join(F.broadcast(counts), "status", "left")
            .select("status", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"), "_o"))


def load_audit_messages(listing: DataFrame, classified: DataFrame, new_documents: DataFrame) -> DataFrame:
    """File counts per load status, plus valid documents whose timestamp fell back.

    ``new_documents`` is the output of ``new_message_documents`` for the
    same load; paths are unique in a listing, so a valid document is
    'inserted' exactly when its path is among them.  One grouped aggregate
    gives both counts; ignored files are counted from their paths alone.
    """
    inserted = new_documents.select("path", F.lit(True).alias("_ins"))
    labelled = classified.join(inserted, "path", "left").select(
        F.when(F.col("status") != "valid", F.col("status"))
        .when(F.col("_ins"), F.lit("inserted")).otherwise(F.lit("duplicate")).alias("status"),
        ((F.col("status") == "valid") & F.col("defaulted").eqNullSafe(True)).alias("_fell_back"))
    per_status = labelled.groupBy("status").agg(F.count(F.lit(1)).alias("files"),
                                                 F.count_if("_fell_back").alias("_fell_back"))
    ignored = listing.where(~is_document_path(F.col("path"))).agg(
        F.lit("ignored").alias("status"), F.count(F.lit(1)).alias("files"), F.lit(0).cast("bigint").alias("_fell_back"))
    counted = per_status.unionByName(ignored)
    audit = _status_counts(MESSAGE_STATUSES, counted.select("status", "files"), counted=True)
    fell_back = counted.agg(F.sum("_fell_back").cast("bigint").alias("files")).select(
        F.lit("timestamp_defaulted").alias("status"), F.coalesce("files", F.lit(0)).alias("files"),
        F.lit(len(MESSAGE_STATUSES)).alias("_o"))
    return audit.unionByName(fell_back).orderBy("_o").drop("_o")


def message_id_collisions(listing: DataFrame) -> DataFrame:
    """Message ids found in documents of more than one channel folder."""
    resolved = _resolved(scan(listing), DEFAULT_RUN_TS, ["channel_username"])
    ids = keep_where(resolved.select("channel_username", "message_id"), F.col("message_id").isNotNull())
    return (ids.groupBy("message_id")
            .agg(F.countDistinct("channel_username").alias("channels"),
                 F.count(F.lit(1)).alias("documents"))
            .where(F.col("channels") > 1))


# ---------------------------------------------------------------- images

def scan_image_lake(listing: DataFrame, prefix: str = IMAGE_PREFIX, keep_path: bool = False,
                    carried: tuple[str, ...] = ()) -> DataFrame:
    """Image files exactly two folders deep ending in '.jpg' or '.png' (case-sensitive).

    Columns: image_path (``prefix`` + lake path), date_folder,
    channel_username, file_name; ``keep_path`` adds the lake path.  Bytes
    are never read: only ``path`` and the ``carried`` columns are selected.
    """
    parts = F.split(F.col("path"), "/")
    name = F.get(parts, 2)
    keep = ((F.size(parts) == 3) & (F.get(parts, 0) != "") & (F.get(parts, 1) != "")
            & (name != "") & (name.endswith(".jpg") | name.endswith(".png")))
    cols = [F.concat(F.lit(prefix), F.col("path")).alias("image_path"),
            F.get(parts, 0).alias("date_folder"), F.get(parts, 1).alias("channel_username"),
            name.alias("file_name")]
    if keep_path:
        cols.append("path")
    return listing.select("path", *carried).where(keep).select(*cols, *carried)


DATE_FOLDER = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_image_paths(scanned: DataFrame) -> DataFrame:
    """image_path, image_date, message_id, accepted (+ the scan's other columns).

    The date folder is year-month-day with optional leading zeros; the
    message id is the second '_'-separated part of the file name.
    """
    folder = F.col("date_folder")
    image_date = F.when(folder.rlike(DATE_FOLDER),
                        F.call_function("try_to_date", folder, F.lit("yyyy-M-d")))
    message_id = integer_from_text(F.get(F.split(F.col("file_name"), "_"), 1), "bigint")
    parsed = scanned.select("*", image_date.alias("image_date"), message_id.alias("message_id"))
    return parsed.withColumn("accepted", F.col("image_date").isNotNull() & F.col("message_id").isNotNull())


def images_with_parent(parsed: DataFrame, raw_messages: DataFrame, key=MESSAGE_KEY) -> DataFrame:
    """Accepted images whose ``key`` is that of a raw message; by default its id, whatever the channel."""
    accepted = parsed.where("accepted")
    return (accepted.join(raw_messages.select(*key), list(key), "left_semi")
            .select("message_id", "channel_username", "image_path", "image_date"))


def orphan_images(parsed: DataFrame, raw_messages: DataFrame) -> DataFrame:
    """Accepted images whose message id no raw message has."""
    return (parsed.where("accepted").join(raw_messages.select("message_id"), "message_id", "left_anti")
            .select("image_path", "message_id", "image_date"))


def new_images(parsed: DataFrame, raw_messages: DataFrame, target: DataFrame, key=MESSAGE_KEY) -> DataFrame:
    """Rows to append to the raw image table: images with a parent, not yet in the target."""
    with_parent = images_with_parent(parsed, raw_messages, key)
    return with_parent.join(target.select("image_path"), "image_path", "left_anti").select(
        "message_id", "channel_username", "image_path", "image_date")


def load_audit_images(listing: DataFrame, parsed: DataFrame, raw_messages: DataFrame,
                      target: DataFrame, key=MESSAGE_KEY) -> DataFrame:
    """Image file counts per status; each file takes the first status that applies.

    ``parsed`` must come from ``scan_image_lake(..., keep_path=True)``.
    """
    ids = raw_messages.select(*key).distinct().select(*key, F.lit(True).alias("_parent"))
    paths = target.select("image_path").distinct().select("image_path", F.lit(True).alias("_stored"))
    labelled = (parsed.join(ids, list(key), "left").join(paths, "image_path", "left")
                .select(F.when(F.col("image_date").isNull(), F.lit("bad_folder"))
                        .when(F.col("message_id").isNull(), F.lit("bad_name"))
                        .when(F.col("_parent").isNull(), F.lit("orphan"))
                        .when(F.col("_stored").isNotNull(), F.lit("duplicate"))
                        .otherwise(F.lit("inserted")).alias("status")))
    ignored = listing.select("path").join(parsed.select("path"), "path", "left_anti").select(
        F.lit("ignored").alias("status"))
    return _status_counts(IMAGE_STATUSES, labelled.unionByName(ignored)).orderBy("_o").drop("_o")


# Reference SQL (DuckDB) over the lake listings, for tests of the path rules.
SCAN_IMAGE_LAKE_SQL = """
SELECT 'lake/images/' || path AS image_path, p[1] AS date_folder, p[2] AS channel_username, p[3] AS file_name
FROM (SELECT path, string_split(path, '/') AS p FROM image_files)
WHERE len(p) = 3 AND p[1] <> '' AND p[2] <> '' AND p[3] <> '' AND (suffix(p[3], '.jpg') OR suffix(p[3], '.png'))
"""

PARSE_IMAGE_PATHS_SQL = """
SELECT image_path, image_date, message_id, image_date IS NOT NULL AND message_id IS NOT NULL AS accepted FROM (
    SELECT image_path,
           CASE WHEN regexp_matches(date_folder, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                THEN CAST(try_strptime(date_folder, '%Y-%m-%d') AS DATE) END AS image_date,
           CASE WHEN regexp_matches(string_split(file_name, '_')[2], '^\\s*[+-]?[0-9]+\\s*$')
                THEN TRY_CAST(trim(string_split(file_name, '_')[2]) AS BIGINT) END AS message_id
    FROM (""" + SCAN_IMAGE_LAKE_SQL + """))
"""

IMAGES_WITH_PARENT_SQL = """
SELECT p.message_id, s.channel_username, p.image_path, p.image_date
FROM (""" + PARSE_IMAGE_PATHS_SQL + """) p
JOIN (""" + SCAN_IMAGE_LAKE_SQL + """) s USING (image_path)
WHERE p.accepted AND p.message_id IN (SELECT message_id FROM stored_messages)
"""

ORPHAN_IMAGES_SQL = """
SELECT image_path, message_id, image_date FROM (""" + PARSE_IMAGE_PATHS_SQL + """)
WHERE accepted AND message_id NOT IN (SELECT message_id FROM stored_messages)
"""

SCAN_MESSAGE_LAKE_SQL = """
SELECT path, p[1] AS lake_date, p[2] AS channel_username, p[3] AS file_name, content AS document
FROM (SELECT path, content, string_split(path, '/') AS p FROM message_files)
WHERE len(p) = 3 AND p[1] <> '' AND p[2] <> '' AND p[3] <> '' AND suffix(p[3], '.json')
"""
