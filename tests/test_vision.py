"""Detection: the built-in stand-in equals the pluggable Python path; audits and loads."""

import hashlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from chanlake import schemas
from chanlake.operators import vision
from chanlake.sources.tables import read_table


def _python_boxes(content: bytes, threshold=0.01):
    if not (content.startswith(vision.JPEG_MAGIC) or content.startswith(vision.PNG_MAGIC)):
        return None
    h = hashlib.md5(content).hexdigest()
    out = []
    for i in range(int(h[0], 16) % 4):
        score = int(h[2 + 3 * i:4 + 3 * i], 16) / 255
        if score >= threshold:
            out.append((int(h[1 + 3 * i], 16), score))
    return out


def test_standin_rule_matches_python(spark, sf0001):
    files = read_table(spark, sf0001, "image_files").select(
        F.lit(1).cast("bigint").alias("message_id"), F.col("path").alias("image_path"), "content")
    classes = read_table(spark, sf0001, "detector_classes")
    got = sorted((r.image_path, r.detected_object_class, round(r.confidence_score, 9))
                 for r in vision.standin_boxes(files, classes).collect())
    names = {r["class_id"]: r["class_name"] for r in pq.read_table(f"{sf0001}/detector_classes.parquet").to_pylist()}
    want = []
    for r in pq.read_table(f"{sf0001}/image_files.parquet").to_pylist():
        for cid, score in _python_boxes(r["content"]) or []:
            want.append((r["path"], names[cid], round(score, 9)))
    assert got == sorted(want)
    plugged = sorted((r.image_path, r.detected_object_class, round(r.confidence_score, 9))
                     for r in vision.detect_objects(files, classes).collect())
    assert plugged == got


def test_unreadable_image_is_reported_not_raised(spark):
    rows = [(1, "a.jpg", b"not an image"), (2, "b.jpg", vision.JPEG_MAGIC + b"made-up bytes")]
    df = spark.createDataFrame(rows, "message_id BIGINT, image_path STRING, content BINARY")
    status = {r.image_path: r.status for r in vision.detect_with_status(df).collect()}
    assert status["a.jpg"] == "failed" and status["b.jpg"] in ("detected", "empty")


def test_detection_batch_keeps_best_box_and_skips_known(spark):
    boxes = spark.createDataFrame([(1, "p", "cup", 0.2), (1, "p", "cup", 0.6), (1, "p", "pen", 0.3)],
                                  "message_id BIGINT, image_path STRING, detected_object_class STRING, "
                                  "confidence_score DOUBLE")
    log = spark.createDataFrame([(1, "p", "pen", 0.9, None)], schemas.DETECTIONS)
    rows = vision.detection_batch(boxes, log).collect()
    assert [(r.detected_object_class, r.confidence_score) for r in rows] == [("cup", 0.6)]


def test_detection_audit_matches_python(spark, sf001):
    from chanlake.plans import jobs
    logged = {r["image_path"] for r in pq.read_table(f"{sf001}/detection_log.parquet").to_pylist()}
    files = {r["path"]: r["content"] for r in pq.read_table(f"{sf001}/image_files.parquet").to_pylist()}
    want = {}
    for r in pq.read_table(f"{sf001}/stored_images.parquet").to_pylist():
        if r["image_path"] is None or r["image_path"] in logged:
            continue
        lake = r["image_path"][len("lake/images/"):].lstrip("/") if r["image_path"].startswith(
            "lake/images/") else r["image_path"].lstrip("/")
        content = files.get(lake)
        if content is None:
            status, n = "missing", 0
        else:
            boxes = _python_boxes(content)
            status, n = ("failed", 0) if boxes is None else (("detected", len(boxes)) if boxes else ("empty", 0))
        want[(r["message_id"], r["image_path"])] = (status, n)
    got = {(r.message_id, r.image_path): (r.status, r.boxes) for r in jobs.detection_audit(spark, sf001).collect()}
    assert got == want
    assert {s for s, _ in want.values()} >= {"detected", "empty"}


class _PickyDetector:
    """A made-up detector for the test: fails a whole batch if any image is not a JPEG."""

    def __init__(self, conf):
        self.conf = conf

    def detect(self, batch):
        if any(not b.startswith(vision.JPEG_MAGIC) for b in batch):
            raise ValueError("bad image in batch")
        return [[(3, 0.9), (12, 0.005)] for _ in batch]


def test_caller_detector_failing_a_batch_falls_back_per_image(spark):
    rows = [(1, "good.jpg", vision.JPEG_MAGIC + b"made-up bytes"), (2, "bad.jpg", b"made-up broken bytes")]
    df = spark.createDataFrame(rows, "message_id BIGINT, image_path STRING, content BINARY").coalesce(1)
    status = {r.image_path: r.status for r in vision.detect_with_status(df, _PickyDetector).collect()}
    assert status == {"good.jpg": "detected", "bad.jpg": "failed"}
    classes = spark.createDataFrame([(3, "cream_tube"), (12, "person")], "class_id INT, class_name STRING")
    boxes = [(r.image_path, r.detected_object_class) for r in vision.detect_objects(df, classes, _PickyDetector).collect()]
    assert boxes == [("good.jpg", "cream_tube")]
