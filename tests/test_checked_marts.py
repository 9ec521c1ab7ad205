"""Published marts hold no failing row, and nothing else is held back."""

import os

import pytest

from chanlake import storage
from chanlake.operators import marts, quality, staging
from chanlake.plans import checked
from chanlake.plans.loads import MART_TABLES, Warehouse


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_failing_rows_are_held_back(spark, data_root, tmp_path, table):
    wh = Warehouse(spark, str(tmp_path)).seed(os.path.join(data_root, table))
    held = checked.publish_checked(wh).collect()
    raw = {"raw_messages": wh.read("raw_messages"), "raw_images": wh.read("raw_images")}
    built = marts.model(*raw.values(), wh.read("detections"), views=staging.LENIENT)

    want = {}
    for row in built.fct_messages.collect():
        failed = [name for name, fails in {
            "expression.message_views": row.message_views < 0,
            "image_consistency.has_image_attachment": row.has_image_attachment and row.num_images_attached == 0,
            "not_null.date_fk": row.date_fk is None}.items() if fails]
        if failed:
            want["fct_messages", row.message_id, None, None] = failed
    messages = {key[1] for key in want}
    for row in built.fct_image_detections.collect():
        failed = ["not_null.detected_object_class"] * (row.detected_object_class is None) + ["relationships.message_id"] * (row.message_id in messages)
        if failed:
            want["fct_image_detections", row.message_id, row.image_path, row.detected_object_class] = failed
    assert len(held) == len(want) and {tuple(row)[:4]: row.failed_checks for row in held} == want and want

    published = {name: wh.mart(name) for name in MART_TABLES}
    assert {row.failures for row in quality.run_suite(published | raw).collect()} == {0}
    assert published["fct_messages"].count() == built.fct_messages.count() - len(messages)

    counted = {tuple(row)[:3]: row.failures for row in storage.read_snapshot(spark, wh.path("check_results")).collect()}
    suite = quality.run_suite({name: getattr(built, name) for name in MART_TABLES} | raw).collect()
    assert len(counted) == 29 and counted == {tuple(row)[:3]: row.failures for row in suite}
