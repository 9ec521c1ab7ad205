"""A small hand-written lake with one file per edge case (all content made up for the tests)."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from chanlake import schemas

T0 = datetime(2024, 3, 5, tzinfo=timezone.utc)


def _doc(obj) -> str:
    return json.dumps(obj, indent=4, ensure_ascii=False)


MESSAGE_FILES = [
    ("2024-03-01/chan_a/1.json", _doc({"id": 1, "date": "2024-03-01T08:00:00+00:00", "message": "Cream 50% off",
                                      "views": 100, "sender_id": -1001, "media_type": "photo"})),
    ("2024-03-01/chan_a/2.json", _doc({"id": 2, "date": "2024-03-01T09:00:00+00:00", "message": "ሰላም cream"})),
    ("2024-03-01/chan_a/3.json", _doc({"id": 3, "date": "2024-03-01T10:00:00+00:00", "message": "   "})),
    ("2024-03-01/chan_a/4.json", _doc({"id": 4, "date": "2024-03-02T01:30:00+03:00", "views": "7",
                                      "media_type": "photo"})),
    ("2024-03-02/chan_b/1.json", _doc({"id": 1, "date": "2024-03-02T11:00:00+00:00", "message": "clash"})),
    ("2024-03-02/chan_b/5.json", _doc({"id": 0, "message_id": 5, "date": "2024-03-02T12:00:00+00:00",
                                      "message": "\n"})),
    ("2024-03-02/chan_b/6.json", _doc({"id": 6, "date": "junk", "message": "late cream"})),
    ("2024-03-02/chan_b/7.json", _doc({"id": 7, "date": "2024-03-02T13:00:00+00:00", "text": "scraper shape",
                                      "media_type": None, "file_path": None})),
    ("2024-03-02/chan_b/8.json", _doc({"date": "2024-03-02T14:00:00+00:00"})),
    ("2024-03-02/chan_b/9.json", "{bad"),
    ("2024-03-02/chan_b/_scrape_metadata.json", _doc({"channel": "chan_b", "messages_downloaded": 6})),
    ("2024-03-02/chan_b/old/10.json", _doc({"id": 10, "date": "2024-03-02T14:00:00+00:00", "message": "deep"})),
    ("2024-03-02/chan_b/11.json.bak", _doc({"id": 11, "date": "2024-03-02T14:00:00+00:00", "message": "bak"})),
]

JPEG = bytes.fromhex("FFD8FFE000104A464946") + b"made-up image bytes"
IMAGE_FILES = [
    ("2024-03-01/chan_a/message_1_11.jpg", JPEG + b"a"),
    ("2024-03-01/chan_a/x_1_12.png", JPEG + b"b"),
    ("2024-03-01/chan_a/message_3_13.jpg", JPEG + b"c"),
    ("2024-03-01/chan_a/message_99_14.jpg", JPEG + b"d"),
    ("2024-03-01/chan_a/message_2.jpg", JPEG + b"e"),
    ("2024-03-01/chan_a/message_2_15.JPG", JPEG + b"f"),
    ("misc/chan_a/message_2_16.jpg", JPEG + b"g"),
]

A = "lake/images/2024-03-01/chan_a/message_1_11.jpg"
B = "lake/images/2024-03-01/chan_a/x_1_12.png"
C = "lake/images/2024-03-01/chan_a/message_3_13.jpg"
DETECTIONS = [
    (1, A, "bottle", 0.9, datetime(2024, 3, 3, tzinfo=timezone.utc)),
    (1, A, "bottle", 0.4, datetime(2024, 3, 4, tzinfo=timezone.utc)),
    (1, A, "person", 0.3, datetime(2024, 3, 3, tzinfo=timezone.utc)),
    (1, B, "bottle", 0.7, datetime(2024, 3, 3, tzinfo=timezone.utc)),
    (3, C, "cup", 0.8, datetime(2024, 3, 3, tzinfo=timezone.utc)),
]


def message_listing(spark):
    return spark.createDataFrame([(p, T0, c) for p, c in MESSAGE_FILES], schemas.FILE_LISTING)


def image_listing(spark):
    return spark.createDataFrame([(p, T0, c) for p, c in IMAGE_FILES], schemas.IMAGE_LISTING)


def detections(spark):
    return spark.createDataFrame(DETECTIONS, schemas.DETECTIONS)


def empty(spark, schema):
    return spark.createDataFrame([], schema)
