"""Object detection over photos, on the executors.

The work list is the raw images with no detection row yet.  Their bytes are
fetched from the image lake by joining on the lake path with the work list
broadcast (behind a size check), so photo bytes are never shuffled.

Two detectors share one output shape (message_id, image_path,
detected_object_class, confidence_score):

* ``standin_boxes`` - a deterministic stand-in computed from the MD5 of the
  bytes with built-in expressions only.  It exercises thresholding, class
  mapping and unreadable input, and says nothing about vision.
* ``detect_objects`` - any caller-supplied detector, run with
  ``mapInPandas``: the detector is built once per task and fed Arrow batches
  of images; an image that fails is reported, not raised.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake import DEFAULT_RUN_TS
from chanlake.operators.ingest import IMAGE_PREFIX
from chanlake.operators.joins import broadcast_if_small

DEFAULT_THRESHOLD = 0.01
JPEG_MAGIC = bytes.fromhex("FFD8FF")
PNG_MAGIC = bytes.fromhex("89504E470D0A1A0A")
MAX_BOXES = 3

# The detector closure and the stand-in class travel to the Python workers
# by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOX_SCHEMA = ("message_id BIGINT, image_path STRING, status STRING, class_id INT, "
              "confidence_score DOUBLE")


def pending_images(raw_images: DataFrame, detections: DataFrame) -> DataFrame:
    """Distinct (message_id, image_path) of raw images no detection row names, by message id.

    The anti join shuffles on image_path; the distinct that follows reuses
    that partitioning instead of shuffling again.
    """
    imgs = raw_images.where(F.col("image_path").isNotNull()).select("message_id", "image_path")
    left = imgs.join(detections.select("image_path"), "image_path", "left_anti")
    return left.dropDuplicates(["image_path", "message_id"]).select("message_id", "image_path")


def lake_path(image_path) -> F.Column:
    """The image lake path of a warehouse image path."""
    col = F.col(image_path) if isinstance(image_path, str) else image_path
    stripped = F.when(col.startswith(IMAGE_PREFIX), F.substring(col, len(IMAGE_PREFIX) + 1, 1 << 30)).otherwise(col)
    return F.regexp_replace(stripped, "^/+", "")


def attach_image_bytes(images: DataFrame, image_files: DataFrame) -> DataFrame:
    """message_id, image_path, content for images whose file is in the lake."""
    wanted = broadcast_if_small(images.select("message_id", "image_path",
                                              lake_path("image_path").alias("_lake_path")))
    files = image_files.select(F.col("path").alias("_lake_path"), "content")
    return files.join(wanted, "_lake_path", "inner").select("message_id", "image_path", "content")


def missing_image_files(images: DataFrame, image_files: DataFrame) -> DataFrame:
    """Images whose file is not in the lake (only paths are read)."""
    wanted = images.select("message_id", "image_path", lake_path("image_path").alias("_lake_path"))
    return (wanted.join(image_files.select(F.col("path").alias("_lake_path")), "_lake_path", "left_anti")
            .select("message_id", "image_path"))


def is_readable(content) -> F.Column:
    """True when the bytes start with a JPEG or PNG signature."""
    c = F.col(content) if isinstance(content, str) else content
    return ((F.substring(c, 1, 3) == F.lit(JPEG_MAGIC))
            | (F.substring(c, 1, 8) == F.lit(PNG_MAGIC)))


def _hex_value(h, start, length) -> F.Column:
    return F.conv(F.substr(h, start, F.lit(length)), 16, 10).cast("int")


def standin_summary(images: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per image: message_id, image_path, readable, and its kept stand-in boxes.

    With h the hex MD5 of the bytes: the box count is h[0] mod 4; box i has
    class h[1+3i] and score h[2+3i]h[3+3i] / 255; boxes scoring below
    ``threshold`` are dropped.  ``boxes`` is an array of (class_id,
    confidence_score), empty for unreadable images.  The bytes are read once;
    everything downstream works from this small summary.
    """
    h = F.md5(F.col("content"))
    readable = is_readable("content")

    def box(i):
        start = i * 3 + 2
        return F.struct(_hex_value(F.col("_h"), start, 1).alias("class_id"),
                        (_hex_value(F.col("_h"), start + 1, 2) / 255.0).alias("confidence_score"))

    hashed = images.select("message_id", "image_path", readable.alias("readable"),
                           F.when(readable, h).alias("_h"))
    candidates = F.transform(F.sequence(F.lit(0), F.lit(MAX_BOXES - 1)),
                             lambda i: F.when(i < _hex_value(F.col("_h"), F.lit(1), 1) % 4, box(i)))
    kept = F.filter(candidates, lambda b: b.isNotNull() & (b["confidence_score"] >= threshold))
    return hashed.select("message_id", "image_path", "readable",
                         F.when(F.col("readable"), kept).otherwise(F.array()).alias("boxes"))


def summarise_files(images: DataFrame, image_files: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``standin_summary`` of the ``images`` (message_id, image_path) whose file is in the lake.

    Files are summarised where they are read; only the summaries are joined
    with the images, so no photo bytes are shuffled.
    """
    files = standin_summary(image_files.select(F.lit(None).cast("bigint").alias("message_id"),
                                               F.col("path").alias("image_path"), "content"), threshold)
    files = files.select(F.col("image_path").alias("_lake_path"), "readable", "boxes")
    wanted = images.select("message_id", "image_path", lake_path("image_path").alias("_lake_path"))
    return wanted.join(files, "_lake_path").select("message_id", "image_path", "readable", "boxes")


def summary_of(results: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The output of ``detect_with_status`` as one row per image, like ``standin_summary``."""
    box = F.when((F.col("status") == "detected") & (F.col("confidence_score") >= threshold), F.struct("class_id", "confidence_score"))
    return results.groupBy("message_id", "image_path").agg(
        (~F.bool_or(F.col("status") == "failed")).alias("readable"), F.collect_list(box).alias("boxes"))


def boxes_of(summary: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per kept box of a summary, with its class name."""
    rows = summary.select("message_id", "image_path", F.explode("boxes").alias("_b")).select(
        "message_id", "image_path", F.col("_b.class_id").alias("class_id"),
        F.col("_b.confidence_score").alias("confidence_score"))
    return name_classes(rows, classes)


def name_classes(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """Map class ids to names; the class list is a detector's fixed vocabulary."""
    names = F.broadcast(classes.select("class_id", F.col("class_name").alias("detected_object_class")))
    return scored.join(names, "class_id", "inner").select(
        "message_id", "image_path", "detected_object_class", "confidence_score")


def standin_boxes(images: DataFrame, classes: DataFrame,
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Stand-in detections of ``images`` (message_id, image_path, content) at ``threshold``."""
    return boxes_of(standin_summary(images, threshold), classes)


# ---------------------------------------------------------------- pluggable detector

class StandinDetector:
    """The stand-in rule as a Python detector, for the ``mapInPandas`` path.

    ``detect`` takes a batch of image bytes and returns, per image, a list of
    (class_id, score) boxes, raising ``ValueError`` for unreadable bytes.
    """

    def __init__(self, conf: float = DEFAULT_THRESHOLD):
        self.conf = conf

    def detect_one(self, content: bytes) -> list[tuple[int, float]]:
        if not (content.startswith(JPEG_MAGIC) or content.startswith(PNG_MAGIC)):
            raise ValueError("not a JPEG or PNG image")
        h = hashlib.md5(content).hexdigest()
        boxes = []
        for i in range(int(h[0], 16) % 4):
            score = int(h[2 + 3 * i:4 + 3 * i], 16) / 255.0
            if score >= self.conf:
                boxes.append((int(h[1 + 3 * i], 16), score))
        return boxes

    def detect(self, batch: Sequence[bytes]) -> list[list[tuple[int, float]]]:
        return [self.detect_one(b) for b in batch]


DetectorFactory = Callable[[float], object]


def detect_objects(images: DataFrame, classes: DataFrame,
                   detector_factory: DetectorFactory = StandinDetector,
                   conf: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Run a caller's detector over images (message_id, image_path, content) on the executors.

    ``detector_factory(conf)`` is called once per task and must return an
    object whose ``detect(list_of_bytes)`` returns per image a list of
    (class_id, score).  Returns one row per box with its class name; see
    ``detect_with_status`` for per-image outcomes.
    """
    rows = detect_with_status(images, detector_factory, conf)
    boxes = rows.where(F.col("class_id").isNotNull() & (F.col("confidence_score") >= conf))
    return name_classes(boxes, classes)


def detect_with_status(images: DataFrame, detector_factory: DetectorFactory = StandinDetector,
                       conf: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per image either its boxes (status 'detected') or one row with status 'empty' or 'failed'."""

    def run(batches: Iterator) -> Iterator:
        import pandas as pd
        detector = detector_factory(conf)
        for pdf in batches:
            out = {"message_id": [], "image_path": [], "status": [], "class_id": [], "confidence_score": []}
            contents = [bytes(c) if c is not None else b"" for c in pdf["content"]]
            try:
                results = detector.detect(contents)
                errors = [None] * len(contents)
            except Exception:
                results, errors = [], []
                for c in contents:
                    try:
                        results.append(detector.detect([c])[0])
                        errors.append(None)
                    except Exception as exc:
                        results.append([])
                        errors.append(exc)
            for mid, path, boxes, err in zip(pdf["message_id"], pdf["image_path"], results, errors):
                entries = [(None, None, "failed")] if err is not None else (
                    [(int(c), float(s), "detected") for c, s in boxes] or [(None, None, "empty")])
                for class_id, score, status in entries:
                    out["message_id"].append(mid)
                    out["image_path"].append(path)
                    out["status"].append(status)
                    out["class_id"].append(class_id)
                    out["confidence_score"].append(score)
            yield pd.DataFrame(out).astype({"class_id": "Int32", "confidence_score": "float64"})

    return images.select("message_id", "image_path", "content").mapInPandas(run, BOX_SCHEMA)


# ---------------------------------------------------------------- loading and audit

def detection_batch(boxes: DataFrame, detections: DataFrame,
                    run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rows to append to the detection log.

    Boxes are grouped by (message_id, image_path, class) keeping the highest
    confidence; a group is new unless the log already has that key.
    """
    key = ["message_id", "image_path", "detected_object_class"]
    groups = boxes.groupBy(*key).agg(F.max("confidence_score").alias("confidence_score"))
    fresh = groups.join(detections.select(*key), key, "left_anti")
    return fresh.select(*key, "confidence_score",
                        F.lit(run_ts).cast("timestamp").alias("detection_timestamp"))


def audit_from_summary(pending: DataFrame, summary: DataFrame) -> DataFrame:
    """Per pending image: status (missing, failed, empty, detected) and kept box count."""
    outcome = summary.select("message_id", "image_path", "readable",
                             F.size("boxes").alias("_boxes"))
    joined = pending.join(outcome, ["message_id", "image_path"], "left")
    status = (F.when(F.col("readable").isNull(), F.lit("missing"))
              .when(~F.col("readable"), F.lit("failed"))
              .when(F.col("_boxes") == 0, F.lit("empty"))
              .otherwise(F.lit("detected")))
    return joined.select("message_id", "image_path", status.alias("status"),
                         F.when(status == "detected", F.col("_boxes")).otherwise(F.lit(0))
                         .cast("int").alias("boxes"))


def detection_audit(pending: DataFrame, image_files: DataFrame, classes: DataFrame,
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per pending image: status (missing, failed, empty, detected) and kept box count.

    ``classes`` is accepted for symmetry with the detector; every stand-in
    class id is in the detector's vocabulary.
    """
    return audit_from_summary(pending, standin_summary(attach_image_bytes(pending, image_files), threshold))


# Reference SQL (DuckDB) over the stored tables, for tests of the work list.
PENDING_IMAGES_SQL = """
SELECT DISTINCT message_id, image_path FROM stored_images s
WHERE image_path IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM detection_log d WHERE d.image_path = s.image_path)
ORDER BY message_id
"""

MISSING_IMAGE_FILES_SQL = """
SELECT message_id, image_path FROM (""" + PENDING_IMAGES_SQL.replace("ORDER BY message_id", "") + """) p
WHERE NOT EXISTS (SELECT 1 FROM image_files f
                  WHERE f.path = regexp_replace(regexp_replace(p.image_path, '^lake/images/', ''), '^/+', ''))
"""
