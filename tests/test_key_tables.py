"""Loads through bucketed key tables append the same rows, without moving the stored keys."""

import os

import pytest
from pyspark.sql import functions as F

from chanlake import schemas
from chanlake.key_tables import KeyTable
from chanlake.operators import ingest
from chanlake.plans.loads import Warehouse, load_images, load_messages
from chanlake.sources.tables import read_table


@pytest.mark.parametrize("key", [ingest.MESSAGE_KEY, ingest.CHANNEL_MESSAGE_KEY])
def test_same_rows_as_without_them(spark, data_root, tmp_path, key):
    folder = os.path.join(data_root, "odd")
    messages, images = read_table(spark, folder, "message_files"), read_table(spark, folder, "image_files")
    half = messages.where(F.pmod(F.xxhash64("path"), F.lit(2)) == 0)
    found = []
    for name, buckets in (("plain", None), ("keyed", 5)):
        wh = Warehouse(spark, f"{tmp_path}/it's {name}", buckets).seed(folder)
        rows = [load_messages(wh, arrived, key=key, load_id=f"load{place}").appended for place, arrived in enumerate((half, messages, messages))]
        rows.append(load_images(wh, images, "images", key).appended)
        rows.append(load_images(wh, images, "again", key).appended)
        found.append([sorted(map(tuple, part.collect()), key=str) for part in rows])
        assert rows[2].isEmpty() and rows[4].isEmpty() and not rows[1].isEmpty()
    assert found[0] == found[1]


def test_stored_keys_stay_where_they_are(spark, sf0001, tmp_path, capsys):
    wh = Warehouse(spark, str(tmp_path), 6).seed(sf0001, ("raw_messages",))
    classified = ingest.classify_documents(read_table(spark, sf0001, "message_files")).checkpoint()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with keys too many to broadcast
    try:
        ingest.new_message_documents(classified, wh.keys("raw_messages", ingest.MESSAGE_KEY)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    new_side, stored_side = capsys.readouterr().out.split("Scan ExistingRDD")
    assert "Exchange" in new_side and "Exchange" not in stored_side and "Bucketed: true" in stored_side


def test_keys_of_a_load_that_stopped_are_made_up_for(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    row = spark.createDataFrame([(1, "a", None, "{}")], schemas.RAW_MESSAGES)
    wh.append("raw_messages", row, "first")
    keys = KeyTable(spark, wh.path("raw_messages"), schemas.RAW_MESSAGES, ("message_id",), 3)
    assert [tuple(found) for found in keys.read().collect()] == [(1,)]
    wh.append("raw_messages", row.withColumn("message_id", F.lit(2).cast("bigint")), "second")
    assert sorted(found.message_id for found in keys.read().collect()) == [1, 2]
    assert keys.read().count() == 2
