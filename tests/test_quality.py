"""Each check reports exactly the violations planted in small made-up tables."""

from datetime import date, datetime, timezone

from chanlake import schemas
from chanlake.operators import marts, quality

WHEN = datetime(2024, 3, 1, 8, tzinfo=timezone.utc)


def _tables(spark):
    # Made-up rows: message 1 stored twice, message 3 with negative views, message 4 without a
    # channel, an image of message 9 that has no fact row, and a detection with no class.
    raw = spark.createDataFrame([
        (1, "chan_a", WHEN, '{"id": 1, "message": "one", "views": 5}'),
        (1, "chan_a", WHEN, '{"id": 1, "message": "one again", "views": 6}'),
        (3, "chan_b", WHEN, '{"id": 3, "message": "three", "views": -2, "media_type": "photo"}'),
        (4, None, WHEN, '{"id": 4, "message": "four"}'),
    ], schemas.RAW_MESSAGES)
    imgs = spark.createDataFrame([(9, "chan_a", "lake/images/x/chan_a/message_9_1.jpg", date(2024, 3, 1))],
                                 schemas.RAW_IMAGES)
    dets = spark.createDataFrame([(9, "lake/images/x/chan_a/message_9_1.jpg", None, 0.5, WHEN),
                                  (3, "lake/images/x/chan_b/message_3_1.jpg", None, 0.5, WHEN)], schemas.DETECTIONS)
    built = marts.model(raw, imgs, dets)
    return built, quality.tables_of(built, raw, imgs)


def test_unique_violations(spark):
    _, tables = _tables(spark)
    got = {(r.model, r.column_name, r.value): r.occurrences for r in quality.unique_violations(tables).collect()}
    assert got == {("raw_messages", "message_id", "1"): 2, ("fct_messages", "message_id", "1"): 2}


def test_relationship_and_expression_violations(spark):
    built, tables = _tables(spark)
    rel = {(r.model, r.column_name, r.value): r.child_rows for r in quality.relationship_violations(tables).collect()}
    assert rel == {("fct_messages", "channel_fk", "-1"): 1}
    exprs = {(r.message_id, r.rule) for r in quality.expression_violations(built.fct_messages).collect()}
    assert exprs == {(3, "message_views >= 0")}
    nulls = {(r.model, r.column_name): r.null_rows for r in quality.not_null_violations(tables).collect()}
    assert nulls == {("fct_image_detections", "detected_object_class"): 1}


def test_orphan_keys_counted_per_key(spark):
    child = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k STRING")
    parent = spark.createDataFrame([("b",)], "p STRING")
    got = {r.k: r.child_rows for r in quality.orphan_keys(child, "k", parent, "p").collect()}
    assert got == {"a": 2}


def test_suite_counts_each_rule(spark):
    _, tables = _tables(spark)
    suite = {(r.test, r.model, r.column_name): r.failures for r in quality.run_suite(tables).collect()}
    assert len(suite) == 29
    failing = {k: v for k, v in suite.items() if v}
    assert failing == {("unique", "raw_messages", "message_id"): 1, ("unique", "fct_messages", "message_id"): 1,
                       ("expression", "fct_messages", "message_views"): 1,
                       ("relationships", "fct_messages", "channel_fk"): 1,
                       ("not_null", "fct_image_detections", "detected_object_class"): 1,
                       ("image_consistency", "fct_messages", "has_image_attachment"): 1}
