"""Jobs that write tables: loads, detection, mart builds, refreshes, backfills, landing.

A warehouse is a folder of tables (see ``chanlake.storage``): the raw
tables, quarantine and audits are append-only and partitioned by load;
marts are rebuilt as new snapshots.  Each load materialises its inputs once
with ``checkpoint()`` (a reliable checkpoint in the shared checkpoint
folder), so its audit, quarantine and appended rows all describe the same
computation, and a lost executor recomputes from the checkpoint, not from
the lake.  What is new is decided by key against the committed rows, never
by load id: rerunning a load appends only what the table still lacks.

The ``(spark, folder)`` jobs at the end open a new warehouse under the
session's checkpoint root, initialised from the input tables in
``folder``, run the plan and return what it wrote.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake import DEFAULT_RUN_TS, schemas, storage
from chanlake.key_tables import KeyTable
from chanlake.operators import ingest, marts, staging, vision
from chanlake.session import new_run_id, new_work_dir, prepare
from chanlake.sources import feed as feed_source
from chanlake.sources import lake_files, message_lake
from chanlake.sources.tables import read_table

RAW_TABLES = {"raw_messages": schemas.RAW_MESSAGES, "raw_images": schemas.RAW_IMAGES,
              "detections": schemas.DETECTIONS}
SEED_FROM = {"raw_messages": "stored_messages", "raw_images": "stored_images",
             "detections": "detection_log"}
CALENDAR = (marts.CALENDAR_START, marts.CALENDAR_END)
MART_TABLES = ("dim_channels", "dim_dates", "fct_messages", "fct_image_detections")


def load_id_for(run_ts: datetime, label: str = "run") -> str:
    """The load id of a scheduled run: reruns of one run share it."""
    return f"{label}-{run_ts.strftime('%Y%m%dT%H%M%S')}"


class Warehouse:
    """The table folders under one root.

    With ``key_buckets``, loads find the keys that a raw table holds in a
    bucketed copy of them (see ``chanlake.key_tables``) instead of the table.
    That pays off for warehouses that are loaded many times; give the same
    number each time.
    """

    def __init__(self, spark: SparkSession, root: str, key_buckets: int | None = None):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")
        self.key_buckets = key_buckets

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema=None, only: list[str] | None = None) -> DataFrame:
        return storage.read_loads(self.spark, self.path(name), schema or RAW_TABLES[name], only=only)

    def keys(self, name: str, key: tuple[str, ...]) -> DataFrame:
        """At least the ``key`` columns of a raw table's rows."""
        if not self.key_buckets:
            return self.read(name)
        return KeyTable(self.spark, self.path(name), RAW_TABLES[name], key, self.key_buckets).read()

    def append(self, name: str, df: DataFrame, load_id: str, schema=None) -> DataFrame:
        """Append ``df`` (materialised) and return exactly the rows written."""
        attempt = storage.append_load(df, self.path(name), load_id)
        return self.read(name, schema or df.schema, only=[attempt] if attempt else [])

    def seed(self, folder: str, tables=tuple(SEED_FROM)) -> "Warehouse":
        """Initialise raw tables (all by default) from the stored tables of ``folder`` (once)."""
        for table in tables:
            if not storage.committed(self.spark, self.path(table)):
                storage.append_load(read_table(self.spark, folder, SEED_FROM[table]), self.path(table), "seed",
                                    skip_empty=False)
        return self

    def mart(self, name: str) -> DataFrame:
        return storage.read_snapshot(self.spark, self.path(name))


def open_warehouse(spark: SparkSession, folder: str, label: str, tables=tuple(SEED_FROM),
                   key_buckets: int | None = None) -> Warehouse:
    """A new warehouse under the checkpoint root, its raw ``tables`` seeded from ``folder``."""
    return Warehouse(spark, new_work_dir(spark, label), key_buckets).seed(folder, tables)


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- loads

@dataclass
class LoadResult:
    appended: DataFrame
    audit: DataFrame
    quarantined: DataFrame | None = None
    classified: DataFrame | None = None


def load_messages(wh: Warehouse, listing: DataFrame, run_ts: datetime = DEFAULT_RUN_TS,
                  load_id: str | None = None, key=ingest.MESSAGE_KEY, order=("path",)) -> LoadResult:
    """Insert-if-absent of lake documents into ``raw_messages``, with quarantine and audit."""
    load_id = load_id or load_id_for(run_ts)
    target = wh.keys("raw_messages", key)
    classified = _checkpointed(ingest.classify_documents(listing, run_ts))
    new_docs = _checkpointed(ingest.new_message_documents(classified, target, key, order))
    audit = _checkpointed(ingest.load_audit_messages(listing, classified, new_docs))
    rejected = ingest.quarantine(classified)
    wh.append("message_load_audit", audit, load_id)
    quarantined = wh.append("quarantine", rejected, load_id, schemas.QUARANTINE)
    appended = wh.append("raw_messages", new_docs.select(*schemas.columns(schemas.RAW_MESSAGES)), load_id)
    return LoadResult(appended, audit, quarantined, classified)


def load_days(wh: Warehouse, root: str, first_day: str, last_day: str, run_ts: datetime = DEFAULT_RUN_TS) -> LoadResult:
    """Load the date folders from ``first_day`` to ``last_day`` of a lake of files; others are not opened.

    The documents are fetched once and kept in the checkpoint folder for the load.
    """
    listing = _checkpointed(lake_files.read_documents(wh.spark, root, first_day, last_day))
    return load_messages(wh, listing, run_ts, f"days-{first_day}-{last_day}")


def load_images(wh: Warehouse, listing: DataFrame, load_id: str, key=ingest.MESSAGE_KEY) -> LoadResult:
    """Register new image files (with a raw parent message by ``key``) in ``raw_images``, with audit."""
    target = wh.keys("raw_images", ("image_path",))
    raw = wh.keys("raw_messages", key)
    parsed = _checkpointed(ingest.parse_image_paths(ingest.scan_image_lake(listing, keep_path=True)))
    new = _checkpointed(ingest.new_images(parsed, raw, target, key))
    audit = _checkpointed(ingest.load_audit_images(listing, parsed, raw, target, key))
    wh.append("image_load_audit", audit, load_id)
    return LoadResult(wh.append("raw_images", new, load_id), audit)


def detect_pending(wh: Warehouse, image_files: DataFrame, classes: DataFrame,
                   run_ts: datetime = DEFAULT_RUN_TS, threshold: float = vision.DEFAULT_THRESHOLD,
                   load_id: str | None = None,
                   detector: vision.DetectorFactory | None = None) -> LoadResult:
    """Run a detector (the stand-in by default) over pending images and append new detections.

    Each pending image gets a status in ``detection_audit``; images without
    boxes, unreadable ones and missing files write nothing to the log and
    stay pending.  An empty batch appends nothing.
    """
    load_id = load_id or load_id_for(run_ts)
    dets = wh.read("detections")
    pending = _checkpointed(vision.pending_images(wh.read("raw_images"), dets))
    # One pass over the photo bytes; the batch and the audit both read the summary.
    summary = _checkpointed(
        vision.summarise_files(pending, image_files, threshold) if detector is None else
        vision.summary_of(vision.detect_with_status(vision.attach_image_bytes(pending, image_files), detector, threshold),
                          threshold))
    batch = _checkpointed(vision.detection_batch(vision.boxes_of(summary, classes), dets, run_ts))
    audit = _checkpointed(vision.audit_from_summary(pending, summary))
    wh.append("detection_audit", audit, load_id)
    return LoadResult(wh.append("detections", batch, load_id), audit)


# ---------------------------------------------------------------- marts

def parsed_messages(wh: Warehouse) -> DataFrame:
    """Fields of all raw messages that staging keeps, each document parsed once in the warehouse's life.

    ``parsed_messages`` holds one folder per committed load of ``raw_messages``;
    loads without one are parsed and added, so a build after a small load reads
    the text of that load only.
    """
    path = wh.path("parsed_messages")
    done = storage.committed(wh.spark, path)
    for load in storage.committed(wh.spark, wh.path("raw_messages")):
        if load not in done:
            storage.write_once(staging.staged_fields(wh.read("raw_messages", only=[load])), f"{path}/{storage.LOAD_COLUMN}={load}")
    return storage.read_loads(wh.spark, path, schemas.PARSED_MESSAGES)


def publish_marts(wh: Warehouse, built: marts.Marts, snapshot_id: str, run_ts: datetime = DEFAULT_RUN_TS,
                  images: DataFrame | None = None) -> dict[str, DataFrame]:
    """Write the four marts as new snapshots and expose every model by name.

    The message fact is written first and read back, so the detection fact
    joins the stored fact instead of recomputing staging.  Staging models
    are registered as temporary views; marts are registered from the
    written snapshots.  ``images`` is as in ``marts.fct_image_detections``.
    """
    spark = wh.spark
    out = {}
    for name in ("fct_messages", "dim_channels", "dim_dates"):
        out[name] = spark.read.parquet(storage.write_snapshot(getattr(built, name), wh.path(name), snapshot_id))
    detections = wh.read("detections")
    fct_det = marts.fct_image_detections(detections, out["fct_messages"], run_ts, images)
    out["fct_image_detections"] = spark.read.parquet(
        storage.write_snapshot(fct_det, wh.path("fct_image_detections"), snapshot_id))
    built.stg_messages.createOrReplaceTempView("stg_messages")
    built.stg_images.createOrReplaceTempView("stg_images")
    for name in MART_TABLES:
        out[name].createOrReplaceTempView(name)
    out["stg_messages"] = spark.table("stg_messages")
    out["stg_images"] = spark.table("stg_images")
    return out


def build_all(wh: Warehouse, run_ts: datetime = DEFAULT_RUN_TS, views: str = staging.STRICT,
              snapshot_id: str | None = None, calendar: tuple[date, date] | None = CALENDAR,
              key=ingest.MESSAGE_KEY) -> dict[str, DataFrame]:
    """Rebuild staging and marts from the warehouse's raw tables.

    ``calendar`` is the first and last day of the date dimension; posts outside
    it have no date key.  None covers every post.  ``key`` identifies a message:
    its id, or its channel and id.

    Staging reads the stored fields of each document (see ``parsed_messages``).
    A malformed view count under strict staging fails the message fact, which
    is written before any other mart.
    """
    stg = staging.stage_fields(parsed_messages(wh), views)
    imgs = staging.stg_images(wh.read("raw_images"))
    calendar = calendar or marts.calendar_of(stg)
    fct = marts.fct_messages(stg, imgs, run_ts, *calendar, key=key)
    images = imgs if "channel_username" in key else None
    built = marts.Marts(stg, imgs, marts.dim_channels(stg), marts.dim_dates(wh.spark, *calendar), fct,
                        marts.fct_image_detections(wh.read("detections"), fct, run_ts, images))
    return publish_marts(wh, built, snapshot_id or new_run_id("marts"), run_ts, images)


def table_sizes(tables: dict[str, DataFrame], label: str = "model") -> DataFrame:
    """Rows of each table, all counted by one job."""
    counts = [df.agg(F.lit(name).alias(label), F.count("*").alias("row_count")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- (spark, folder) jobs

def ingest_raw_messages(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load the message lake into a warehouse seeded with the stored raw messages; the appended rows."""
    wh = open_warehouse(spark, folder, "ingest-messages", ("raw_messages",))
    return load_messages(wh, read_table(spark, folder, "message_files"), run_ts).appended


def ingest_raw_messages_channel_key(spark: SparkSession, folder: str,
                                    run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """As ``ingest_raw_messages`` keyed on (channel, message id)."""
    wh = open_warehouse(spark, folder, "ingest-channel-key", ("raw_messages",))
    return load_messages(wh, read_table(spark, folder, "message_files"), run_ts,
                         key=ingest.CHANNEL_MESSAGE_KEY).appended


def ingest_raw_images(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Register the image lake's new files against the stored raw tables; the appended rows."""
    wh = open_warehouse(spark, folder, "ingest-images", ("raw_messages", "raw_images"))
    return load_images(wh, read_table(spark, folder, "image_files"), load_id_for(run_ts)).appended


def load_detection_batch(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Stand-in detections of every stored image with a file, appended insert-if-absent."""
    wh = open_warehouse(spark, folder, "detection-batch", ("raw_images", "detections"))
    dets = wh.read("detections")
    images = wh.read("raw_images").where(F.col("image_path").isNotNull()).select(
        "message_id", "image_path").distinct()
    summary = vision.summarise_files(images, read_table(spark, folder, "image_files"))
    boxes = vision.boxes_of(summary, read_table(spark, folder, "detector_classes"))
    batch = _checkpointed(vision.detection_batch(boxes, dets, run_ts))
    return wh.append("detections", batch, load_id_for(run_ts))


def detect_pending_images(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS,
                          threshold: float = vision.DEFAULT_THRESHOLD) -> DataFrame:
    """Detect objects on pending stored images and append them to the detection log."""
    wh = open_warehouse(spark, folder, "detect-pending", ("raw_images", "detections"))
    return detect_pending(wh, read_table(spark, folder, "image_files"),
                          read_table(spark, folder, "detector_classes"), run_ts, threshold).appended


def build_marts(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rebuild staging and marts from the stored raw tables; row counts per model."""
    wh = open_warehouse(spark, folder, "build-marts")
    out = build_all(wh, run_ts)
    names = ("stg_messages", "stg_images", *MART_TABLES)
    return table_sizes({n: out[n] for n in names})


def daily_refresh(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load messages, load images, detect, rebuild the marts; final table sizes."""
    wh = open_warehouse(spark, folder, "daily-refresh")
    return refresh(wh, read_table(spark, folder, "message_files"), read_table(spark, folder, "image_files"),
                   read_table(spark, folder, "detector_classes"), run_ts)


def update_all(wh: Warehouse, message_files: DataFrame, image_files: DataFrame, classes: DataFrame,
               run_ts: datetime = DEFAULT_RUN_TS, detector: vision.DetectorFactory | None = None,
               calendar: tuple[date, date] | None = CALENDAR, key=ingest.MESSAGE_KEY,
               threshold: float = vision.DEFAULT_THRESHOLD) -> dict[str, DataFrame]:
    """Load messages and images, detect, rebuild the marts; running it again appends only what has arrived since."""
    load_id = load_id_for(run_ts)
    load_messages(wh, message_files, run_ts, load_id, key)
    load_images(wh, image_files, load_id, key)
    detect_pending(wh, image_files, classes, run_ts, threshold, load_id, detector)
    return build_all(wh, run_ts, staging.LENIENT, load_id, calendar, key)


def update_by_channel(wh: Warehouse, message_files: DataFrame, image_files: DataFrame, classes: DataFrame,
                      run_ts: datetime = DEFAULT_RUN_TS, detector: vision.DetectorFactory | None = None,
                      threshold: float = vision.DEFAULT_THRESHOLD) -> dict[str, DataFrame]:
    """``update_all`` with messages identified by channel and id and a calendar that covers them all.

    Appends to ``key_checks`` how many keys of the message fact repeat and how
    many detection facts lack their message; both should be 0.
    """
    out = update_all(wh, message_files, image_files, classes, run_ts, detector, None, ingest.CHANNEL_MESSAGE_KEY, threshold)
    key = ["channel_fk", "message_id"]
    facts = out["fct_messages"]
    repeated = facts.groupBy(*key).count().where("count > 1")
    orphans = out["fct_image_detections"].join(facts, key, "left_anti")
    checks = [found.agg(F.lit(name).alias("check"), F.count("*").alias("failures"))
              for name, found in (("repeated_message_keys", repeated), ("detections_without_message", orphans))]
    wh.append("key_checks", checks[0].unionByName(checks[1]), load_id_for(run_ts))
    return out


def refresh_channel_keyed_warehouse(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The daily refresh by channel and id; every message with its images and the classes detected in them."""
    wh = open_warehouse(spark, folder, "channel-refresh")
    out = update_by_channel(wh, *(read_table(spark, folder, name) for name in
                                  ("message_files", "image_files", "detector_classes")), run_ts)
    return marts.messages_with_classes(out["fct_messages"], out["dim_channels"], wh.read("detections"),
                                       wh.read("raw_images"))


def refresh(wh: Warehouse, message_files: DataFrame, image_files: DataFrame, classes: DataFrame,
            run_ts: datetime = DEFAULT_RUN_TS, detector: vision.DetectorFactory | None = None,
            calendar: tuple[date, date] | None = CALENDAR) -> DataFrame:
    """One daily pass over a warehouse, and the sizes of its tables after it."""
    out = update_all(wh, message_files, image_files, classes, run_ts, detector, calendar)
    sizes = {"raw_messages": wh.read("raw_messages"), "raw_images": wh.read("raw_images"),
             "detection_log": wh.read("detections")}
    sizes.update({n: out[n] for n in ("stg_messages", "stg_images", *MART_TABLES)})
    return table_sizes(sizes, "table_name")


# ---------------------------------------------------------------- backfill

BACKFILL_PREFIX = "backfill-"


def backfill(wh: Warehouse, listing: DataFrame, run_ts: datetime = DEFAULT_RUN_TS,
             loads: int = 8, max_loads: int | None = None) -> DataFrame:
    """Backfill ``raw_messages`` one first-level folder after another, oldest first.

    Folders are taken in ascending binary order and grouped into ``loads``
    consecutive loads, each incremental to the table as the loads before it
    left it; within a load the earlier folder wins an id.  The listing is
    classified once and checkpointed.  Every call looks at every folder and
    adds what the table lacks, so a backfill that was stopped anywhere resumes
    exactly, and files that arrived late in a finished folder are loaded.
    ``max_loads`` stops after that many loads.  Returns every row appended by
    backfills so far.
    """
    spark = wh.spark
    classified = _checkpointed(ingest.classify_documents(listing, run_ts))
    folders = sorted(r[0] for r in classified.select("lake_date").distinct().collect())
    size = max(1, -(-len(folders) // max(1, loads)))
    for start in range(0, len(folders), size)[:max_loads]:
        chunk = folders[start:start + size]
        part = classified.where(F.col("lake_date").between(chunk[0], chunk[-1]))
        new = _checkpointed(ingest.new_message_documents(part, wh.keys("raw_messages", ingest.MESSAGE_KEY),
                                                          order=("lake_date", "path")))
        wh.append("raw_messages", new.select(*schemas.columns(schemas.RAW_MESSAGES)), f"{BACKFILL_PREFIX}{start:06d}")
    attempts = [load for load in storage.committed(spark, wh.path("raw_messages")) if load.startswith(BACKFILL_PREFIX)]
    return wh.read("raw_messages", only=attempts)


def backfill_by_day(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Backfill the stored raw messages from the lake folder by folder; all appended rows."""
    wh = open_warehouse(spark, folder, "backfill", ("raw_messages",))
    return backfill(wh, read_table(spark, folder, "message_files"), run_ts)


# ---------------------------------------------------------------- incremental fact

def changed_facts(recomputed: DataFrame, stored: DataFrame, run_ts: datetime) -> DataFrame:
    """Recomputed fact rows that are new or differ from their stored version (null-safe)."""
    compare = [c for c in schemas.columns(schemas.FCT_MESSAGES) if c not in ("message_id", "dbt_loaded_at")]
    old = stored.select("message_id", *[F.col(c).alias(f"_old_{c}") for c in compare],
                        F.lit(True).alias("_stored"))
    joined = recomputed.join(old, "message_id", "left")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    return (joined.where(F.col("_stored").isNull() | ~same)
            .select(*[c for c in schemas.columns(schemas.FCT_MESSAGES) if c != "dbt_loaded_at"],
                    F.lit(run_ts).cast("timestamp").alias("dbt_loaded_at")))


def current_facts(versions: DataFrame) -> DataFrame:
    """The newest version of each fact row (by dbt_loaded_at, then load id)."""
    cols = schemas.columns(schemas.FCT_MESSAGES)
    best = F.max(F.struct("dbt_loaded_at", "load_id", *[c for c in cols if c != "dbt_loaded_at"]))
    return versions.groupBy("message_id").agg(best.alias("_v")).select(
        *[F.col(f"_v.{c}").alias(c) if c != "message_id" else F.col("message_id") for c in cols])


def merge_fct_messages(wh: Warehouse, new_messages: DataFrame, new_images: DataFrame,
                       run_ts: datetime, load_id: str, views: str = staging.LENIENT) -> DataFrame:
    """Upsert the facts of messages touched by a load into the versioned ``fct_messages`` table.

    Only messages with a new raw row or a new image are recomputed; rows
    whose columns all equal their stored version are left as they are.  The
    table keeps one version per load (merge on read), so unchanged rows are
    never rewritten; ``current_facts`` reads the newest version per message.
    """
    spark = wh.spark
    path = wh.path("fct_messages_versions")
    touched = (new_messages.select("message_id").unionByName(new_images.select("message_id"))
               .distinct())
    raw_msgs = wh.read("raw_messages").join(touched, "message_id", "left_semi")
    raw_imgs = wh.read("raw_images").join(touched, "message_id", "left_semi")
    stg = staging.stg_messages(raw_msgs, views=views)
    recomputed = marts.fct_messages(stg, staging.stg_images(raw_imgs), run_ts)
    versions = storage.read_loads(spark, path, schemas.FCT_MESSAGES, with_load_id=True)
    stored = current_facts(versions).join(touched, "message_id", "left_semi")
    changed = _checkpointed(changed_facts(recomputed, stored, run_ts))
    storage.append_load(changed, path, load_id)
    return current_facts(storage.read_loads(spark, path, schemas.FCT_MESSAGES, with_load_id=True))


def incremental_fct_messages(spark: SparkSession, folder: str,
                             prev_run_ts: datetime = datetime(2026, 5, 31, tzinfo=DEFAULT_RUN_TS.tzinfo),
                             run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Store the fact of the stored raw tables, load the lakes, merge the touched facts.

    Staging reads views leniently, as the daily refresh does: the lake holds
    view counts such as '1.2K' that would fail a strict build.
    """
    wh = open_warehouse(spark, folder, "incremental-fact")
    base = marts.model(wh.read("raw_messages"), wh.read("raw_images"), wh.read("detections"),
                       prev_run_ts, views=staging.LENIENT).fct_messages
    storage.append_load(base, wh.path("fct_messages_versions"), "base", skip_empty=False)
    load_id = load_id_for(run_ts)
    msgs = load_messages(wh, read_table(spark, folder, "message_files"), run_ts, load_id)
    imgs = load_images(wh, read_table(spark, folder, "image_files"), load_id)
    return merge_fct_messages(wh, msgs.appended, imgs.appended, run_ts, load_id)


# ---------------------------------------------------------------- lake layout and landing

def convert_lake_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the message lake as partitioned JSON Lines; the converted records."""
    prepare(spark)
    root = new_work_dir(spark, "converted-lake")
    records = _checkpointed(message_lake.converted_records(
        message_lake.scan(read_table(spark, folder, "message_files"))))
    message_lake.convert_layout(records, root)
    return records


def land_feed(spark: SparkSession, feed: DataFrame, tracked: DataFrame, lake_root: str,
              image_root: str, manifest_root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land tracked posts as JSON Lines, their photos as Parquet, and one manifest per channel.

    Each landing is a new version of the date-and-channel partitions it
    holds; readers of the lakes see those partitions replaced and the others
    unchanged.  A rerun of one run's manifests is written once.
    """
    versions = feed_source.latest_versions(feed_source.tracked_feed(feed, tracked))
    docs = _checkpointed(feed_source.landed_documents(versions))
    message_lake.convert_layout(
        docs.select(F.col("path").alias("source_path"), "lake_date", "channel", "document"), lake_root)
    feed_source.write_image_lake(docs.where(F.col("image_lake_path").isNotNull()), image_root)
    manifest = feed_source.landing_manifest(feed, tracked, run_ts)
    storage.write_once(manifest, f"{manifest_root}/scrape={run_ts.strftime('%Y%m%dT%H%M%S')}",
                       fmt="json", partition_by=("channel",))
    return docs.select("path", "channel", "message_id", "document")


def land_channel_feed(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land the feed into a new lake under the checkpoint root; the landed documents."""
    prepare(spark)
    root = new_work_dir(spark, "landing")
    return land_feed(spark, read_table(spark, folder, "channel_feed"),
                     read_table(spark, folder, "tracked_channels"), f"{root}/messages",
                     f"{root}/images", f"{root}/manifests", run_ts)


def land_media(spark: SparkSession, folder: str) -> DataFrame:
    """Derive image lake paths of tracked photo posts and write the bytes that arrived."""
    prepare(spark)
    root = new_work_dir(spark, "media")
    versions = feed_source.latest_versions(feed_source.tracked_feed(
        read_table(spark, folder, "channel_feed"), read_table(spark, folder, "tracked_channels")))
    photos = _checkpointed(feed_source.media(versions))
    feed_source.write_image_lake(
        photos.where(F.col("content").isNotNull()).withColumnRenamed("image_path", "image_lake_path"), root)
    return photos.select("channel", "message_id", "photo_id", "image_path", "media_type", "byte_count")


def feed_to_report(spark: SparkSession, folder: str, detector: vision.DetectorFactory,
                   threshold: float = vision.DEFAULT_THRESHOLD, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """From feed to report: land posts and photos, load them, detect objects, count photos per channel and class.

    The lakes have a file per day and channel, so each is read once and kept in
    the checkpoint folder for the load.
    """
    wh = open_warehouse(spark, folder, "feed-to-report", ())
    messages, images = wh.path("lake/messages"), wh.path("lake/images")
    land_feed(spark, read_table(spark, folder, "channel_feed"), read_table(spark, folder, "tracked_channels"),
              messages, images, wh.path("lake/manifests"), run_ts)
    out = update_by_channel(wh, _checkpointed(message_lake.read_converted(spark, messages)),
                            _checkpointed(feed_source.read_image_lake(spark, images)),
                            read_table(spark, folder, "detector_classes"), run_ts, detector, threshold)
    counts = out["fct_image_detections"].groupBy("channel_fk", "detected_object_class").agg(
        F.count("*").alias("detection_count"))
    return (counts.join(out["dim_channels"].withColumnRenamed("channel_sk", "channel_fk"), "channel_fk")
            .select("channel_username", "detected_object_class", "detection_count"))
