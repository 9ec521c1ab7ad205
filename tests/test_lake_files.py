"""Reading lakes of real files, and the converted layout, give the same documents."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from chanlake import schemas, storage
from chanlake.operators import ingest
from chanlake.sources import feed, message_lake
from tests import golden


def _write_lake(root, files):
    for rel, content in files:
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(content if isinstance(content, bytes) else content.encode("utf-8"))


def test_message_lake_files_read_as_the_listing(spark):
    root = tempfile.mkdtemp(prefix="chanlake-lake-")
    _write_lake(root, golden.MESSAGE_FILES)
    got = {r.path: r.content for r in message_lake.read_listing(spark, root).collect()}
    # Spark's file listing skips '_' names, so the run manifest is not listed.
    want = {p: c for p, c in golden.MESSAGE_FILES
            if p.count("/") == 2 and p.endswith(".json") and not p.split("/")[-1].startswith("_")}
    assert got == want


def test_converted_layout_gives_the_same_loaded_rows(spark):
    listing = golden.message_listing(spark)
    records = message_lake.converted_records(message_lake.scan(listing))
    root = tempfile.mkdtemp(prefix="chanlake-converted-")
    message_lake.convert_layout(records, f"{root}/lake")
    reread = message_lake.read_converted(spark, f"{root}/lake")
    empty = spark.createDataFrame([], schemas.RAW_MESSAGES)

    def loaded(df):
        rows = ingest.new_messages(ingest.classify_documents(df), empty).collect()
        return sorted((r.message_id, r.channel_username, r.message_timestamp, r.raw_json) for r in rows)

    assert loaded(reread) == loaded(listing)
    # Landing one partition again replaces it for readers and keeps the others.
    changed = records.where("channel = 'chan_a'").withColumn("document", F.lit('{"id": 1, "message": "again"}'))
    message_lake.convert_layout(changed, f"{root}/lake")
    docs = {r.path: r.content for r in message_lake.read_converted(spark, f"{root}/lake").collect()}
    assert docs["2024-03-01/chan_a/1.json"] == '{"id": 1, "message": "again"}'
    assert "2024-03-02/chan_b/5.json" in docs and len(docs) == records.count()
    assert len(os.listdir(f"{root}/lake")) == 2


def test_image_lake_files_read_as_the_listing(spark):
    root = tempfile.mkdtemp(prefix="chanlake-images-")
    _write_lake(root, golden.IMAGE_FILES)
    listing = feed.read_image_files(spark, root)
    scanned = {r.image_path for r in ingest.scan_image_lake(listing).collect()}
    want = {"lake/images/" + p for p, _ in golden.IMAGE_FILES
            if p.count("/") == 2 and (p.endswith(".jpg") or p.endswith(".png"))}
    assert scanned == want
    sizes = {r.path: r.n for r in listing.select("path", F.length("content").alias("n")).collect()}
    assert sizes == {p: len(c) for p, c in golden.IMAGE_FILES}


def test_image_lake_landings_replace_partitions(spark):
    root = tempfile.mkdtemp(prefix="chanlake-image-lake-")
    rows = [("2024-03-01/chan_a/message_1_11.jpg", b"first", "2024-03-01", "chan_a"),
            ("2024-03-02/chan_b/message_5_12.jpg", b"other", "2024-03-02", "chan_b")]
    df = spark.createDataFrame(rows, "image_lake_path STRING, content BINARY, lake_date STRING, channel STRING")
    feed.write_image_lake(df, root)
    feed.write_image_lake(df.where("channel = 'chan_a'").withColumn("content", F.lit(b"second")), root)
    got = {r.path: bytes(r.content) for r in feed.read_image_lake(spark, root).collect()}
    assert got == {"2024-03-01/chan_a/message_1_11.jpg": b"second", "2024-03-02/chan_b/message_5_12.jpg": b"other"}


def test_lake_paths_with_spaces_and_plus_signs(spark):
    root = tempfile.mkdtemp(prefix="chanlake lake+odd-")
    files = [("2024-03-01/chan a+b/1.json", '{"id": 1, "message": "x"}'),
             ("2024-03-01/chan%20c/2.json", '{"id": 2, "message": "y"}')]
    _write_lake(root, files)
    got = sorted(r.path for r in message_lake.read_listing(spark, root).collect())
    assert got == sorted(p for p, _ in files)


def test_a_very_large_channel_day_is_written_by_several_tasks(spark, tmp_path):
    sizes = {("2024-01-01", "hot"): 400, ("2024-01-01", "small"): 3, ("2024-01-02", "hot"): 2}
    rows = [(f"{day}/{channel}/{number}.json", day, channel, "x" * 100) for (day, channel), count in sizes.items() for number in range(count)]
    records = spark.createDataFrame(rows, "source_path string, lake_date string, channel string, document string").checkpoint()
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # partitions of this size would be joined again
    try:
        dealt = storage.deal_for_writing(records, ("lake_date", "channel"), "source_path", "document", most_bytes=2000)
        assert dealt.columns == records.columns and sorted(dealt.collect()) == sorted(records.collect())
        tasks = dealt.select("lake_date", "channel", F.spark_partition_id().alias("task")).groupBy("lake_date", "channel").agg(
            F.countDistinct("task").alias("tasks")).collect()
    finally:
        spark.conf.set(coalesce, "true")
    found = {(row.lake_date, row.channel): row.tasks for row in tasks}
    assert found[("2024-01-01", "hot")] > 3
    assert found[("2024-01-01", "small")] == found[("2024-01-02", "hot")] == 1


def test_many_small_channel_days_are_written_by_several_tasks(spark, monkeypatch):
    rows = [(f"{day}/{channel}/1.json", f"day {day}", f"channel {channel}", "x") for day in range(40) for channel in range(6)]
    records = spark.createDataFrame(rows, "source_path string, lake_date string, channel string, document string").checkpoint()

    def tasks_of(*folder):
        dealt = storage.deal_for_writing(records, ("lake_date", "channel"), "source_path", "document")
        assert sorted(dealt.collect()) == sorted(records.collect())
        found = dealt.withColumn("task", F.spark_partition_id())
        return (found.select("task").distinct().count(),
                found.groupBy(*folder).agg(F.countDistinct("task").alias("tasks")).agg(F.max("tasks")).first()[0])

    cores = spark.sparkContext.defaultParallelism
    tasks, most = tasks_of("lake_date")
    assert tasks > cores // 2 and most == 1
    monkeypatch.setattr(storage, "FOLDERS_PER_TASK", 2)
    tasks, most = tasks_of("lake_date")
    assert tasks > 40 and most > 1 and tasks_of("lake_date", "channel")[1] == 1


def test_photo_bytes_without_an_id_are_still_a_photo_post(spark):
    posts = spark.createDataFrame([("shop", 1, None, bytearray(b"x")), ("shop", 2, 7, bytearray(b"x")), ("shop", 3, 7, None)],
                                  "channel string, id bigint, photo_id bigint, content binary")
    posts = posts.selectExpr("*", "timestamp'2024-01-01' AS date", "'t' AS text", "1L AS sender_id")
    found = {row.message_id: json.loads(row.document) for row in feed.landed_documents(posts).collect()}
    assert [(found[number]["media_type"], found[number]["file_path"]) for number in (1, 2, 3)] == [
        ("photo", None), ("photo", "data/images/2024-01-01/shop/message_2_7.jpg"), (None, None)]
