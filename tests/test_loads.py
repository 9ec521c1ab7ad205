"""Warehouse loads: idempotent reruns, backfill chains equal one load, stopped or not."""

import os
import tempfile
from collections import defaultdict
from datetime import timezone

import pytest
from pyspark.sql.types import StructType

from chanlake import DEFAULT_RUN_TS, schemas, storage
from chanlake.operators import marts
from chanlake.operators.staging import LENIENT, stg_messages
from chanlake.plans.loads import MART_TABLES, Warehouse, backfill, build_all, load_images, load_messages, refresh, update_by_channel
from chanlake.sources.tables import read_table


def _rows(df):
    return sorted((r.message_id, r.channel_username, r.message_timestamp, r.raw_json) for r in df.collect())


def test_rerun_of_a_load_appends_nothing(spark, sf0001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="chanlake-load-")).seed(sf0001)
    files = read_table(spark, sf0001, "message_files")
    first = load_messages(wh, files, DEFAULT_RUN_TS, "first").appended.count()
    assert first > 0
    assert load_messages(wh, files, DEFAULT_RUN_TS, "second").appended.count() == 0
    assert load_messages(wh, files, DEFAULT_RUN_TS, "first").appended.count() == 0
    images = load_images(wh, read_table(spark, sf0001, "image_files"), "first").appended.count()
    assert load_images(wh, read_table(spark, sf0001, "image_files"), "second").appended.count() == 0
    assert images > 0


def test_backfill_equals_one_load_even_when_stopped(spark, sf0001):
    files = read_table(spark, sf0001, "message_files")
    one = Warehouse(spark, tempfile.mkdtemp(prefix="chanlake-one-")).seed(sf0001)
    want = _rows(load_messages(one, files, DEFAULT_RUN_TS).appended)
    chained = Warehouse(spark, tempfile.mkdtemp(prefix="chanlake-chain-")).seed(sf0001)
    partial = backfill(chained, files, DEFAULT_RUN_TS, loads=5, max_loads=2)
    assert 0 < partial.count() < len(want)
    assert _rows(backfill(chained, files, DEFAULT_RUN_TS, loads=5)) == want


def test_daily_refresh_rerun_changes_no_count(spark, sf0001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="chanlake-refresh-")).seed(sf0001)
    args = (read_table(spark, sf0001, "message_files"), read_table(spark, sf0001, "image_files"),
            read_table(spark, sf0001, "detector_classes"))
    first = {r.table_name: r.row_count for r in refresh(wh, *args).collect()}
    again = {r.table_name: r.row_count for r in refresh(wh, *args).collect()}
    assert first == again
    assert first["raw_messages"] > read_table(spark, sf0001, "stored_messages").count()


def test_incremental_fact_equals_full_rebuild(spark, sf0001):
    from datetime import datetime, timezone

    from chanlake.operators import marts, staging
    from chanlake.plans.loads import current_facts, merge_fct_messages

    prev = datetime(2026, 5, 31, tzinfo=timezone.utc)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="chanlake-incremental-")).seed(sf0001)
    base = marts.model(wh.read("raw_messages"), wh.read("raw_images"), wh.read("detections"), prev,
                       views=staging.LENIENT).fct_messages
    storage.append_load(base, wh.path("fct_messages_versions"), "base", skip_empty=False)
    before = {r.message_id: r for r in base.collect()}
    msgs = load_messages(wh, read_table(spark, sf0001, "message_files"), DEFAULT_RUN_TS, "run")
    imgs = load_images(wh, read_table(spark, sf0001, "image_files"), "run")
    merged = {r.message_id: r for r in merge_fct_messages(wh, msgs.appended, imgs.appended, DEFAULT_RUN_TS, "run")
              .collect()}
    full = {r.message_id: r for r in marts.model(wh.read("raw_messages"), wh.read("raw_images"),
                                                  wh.read("detections"), DEFAULT_RUN_TS,
                                                  views=staging.LENIENT).fct_messages.collect()}
    assert merged.keys() == full.keys()
    cols = [c for c in schemas.columns(schemas.FCT_MESSAGES) if c != "dbt_loaded_at"]
    changed = 0
    for mid, row in full.items():
        assert [merged[mid][c] for c in cols] == [row[c] for c in cols]
        same = mid in before and all(before[mid][c] == row[c] for c in cols)
        want_ts = prev if same else DEFAULT_RUN_TS
        assert merged[mid].dbt_loaded_at.replace(tzinfo=timezone.utc) == want_ts
        changed += not same
    assert changed > 0
    assert current_facts(storage.read_loads(spark, wh.path("fct_messages_versions"), schemas.FCT_MESSAGES,
                                            with_load_id=True)).count() == len(full)


# Made-up lake files for the tests below.
def _files(spark, *numbers, day="2024-01-01"):
    return spark.createDataFrame(
        [(f"{day}/shop/{n}.json", DEFAULT_RUN_TS, f'{{"id": {n}, "date": "2024-01-01T00:00:00", "message": "m{n}"}}')
         for n in numbers], "path string, modified timestamp, content string")


def _ids(df):
    return sorted(row.message_id for row in df.collect())


def test_a_repeated_load_adds_exactly_the_new_file(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="chanlake-again-"))
    assert _ids(load_messages(wh, _files(spark, 1, 2)).appended) == [1, 2]
    again = load_messages(wh, _files(spark, 1, 2, 3))
    assert _ids(again.appended) == [3]
    assert {row.status: row.files for row in again.audit.collect()}["inserted"] == 1
    assert _ids(wh.read("raw_messages")) == [1, 2, 3]


def test_an_unfinished_write_is_neither_read_nor_in_the_way(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="chanlake-cut-"))
    lost = _files(spark, 7).selectExpr("7L AS message_id", "'shop' AS channel_username", "modified AS message_timestamp",
                                       "content AS raw_json")
    folder = f"{wh.path('raw_messages')}/load_id=run.cut"
    lost.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
    assert _ids(load_messages(wh, _files(spark, 7, 8)).appended) == [7, 8]
    assert _ids(wh.read("raw_messages")) == [7, 8]


def test_backfill_loads_late_files_of_finished_folders(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="chanlake-late-"))
    early, later = _files(spark, 1, 2), _files(spark, 5, day="2024-01-02")
    assert _ids(backfill(wh, early.union(later))) == [1, 2, 5]
    assert _ids(backfill(wh, _files(spark, 1, 2, 3).union(later))) == [1, 2, 3, 5]


def test_builds_read_back_what_they_wrote(spark):
    from datetime import timedelta

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="chanlake-marts-"))
    load_messages(wh, _files(spark, 1, 2))
    assert build_all(wh, DEFAULT_RUN_TS, snapshot_id="run-z")["fct_messages"].count() == 2
    load_messages(wh, _files(spark, 3))
    assert build_all(wh, DEFAULT_RUN_TS - timedelta(days=9), snapshot_id="a")["fct_messages"].count() == 3
    assert wh.mart("fct_messages").count() == 3


class OneBox:
    """A made-up detector that sees class 3 in every photo."""

    def __init__(self, conf):
        self.conf = conf

    def detect(self, contents):
        return [[(3, 0.75)] for _ in contents]


def test_a_callers_detector_and_calendar_reach_the_tables(spark):
    from datetime import date

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="chanlake-detector-"))
    photos = spark.createDataFrame([("2024-01-01/shop/message_1_9.jpg", DEFAULT_RUN_TS, bytearray(b"photo"))],
                                   "path string, modified timestamp, content binary")
    classes = spark.createDataFrame([(3, "bottle")], "class_id int, class_name string")
    refresh(wh, _files(spark, 1), photos, classes, detector=OneBox, calendar=(date(2024, 1, 2), date(2024, 1, 3)))
    found = wh.read("detections").first()
    assert (found.detected_object_class, found.confidence_score) == ("bottle", 0.75)
    assert wh.mart("fct_messages").first().date_fk is None and wh.mart("dim_dates").count() == 2
    refresh(wh, _files(spark, 1), photos, classes, detector=OneBox, calendar=(date(2024, 1, 1), date(2024, 1, 3)))
    assert wh.mart("fct_messages").first().date_fk == date(2024, 1, 1)
    assert wh.read("detections").count() == 1


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_channels_that_share_an_id_stay_apart_from_load_to_report(spark, data_root, name):
    """The report recomputed in plain Python from the raw tables that the refresh leaves."""
    folder = os.path.join(data_root, name)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="chanlake-keyed-")).seed(folder)
    files = [read_table(spark, folder, t) for t in ("message_files", "image_files", "detector_classes")]
    out = update_by_channel(wh, *files)
    rows = marts.messages_with_classes(out["fct_messages"], out["dim_channels"], wh.read("detections"),
                                       wh.read("raw_images")).collect()
    images, owners = defaultdict(set), defaultdict(set)
    for image in wh.read("raw_images").collect():
        images[image.channel_username, image.message_id].add(image.image_path)
        owners[image.image_path].add(image.channel_username)
    classes = defaultdict(set)
    for box in wh.read("detections").collect():
        for channel in owners[box.image_path] if box.detected_object_class is not None else ():
            classes[channel, box.message_id].add(box.detected_object_class)
    staged = stg_messages(wh.read("raw_messages"), views=LENIENT).collect()
    want = sorted((m.channel_username, m.message_id, m.message_timestamp.astimezone(timezone.utc).date(), m.message_views,
                   len(images[m.channel_username, m.message_id]), sorted(classes[m.channel_username, m.message_id]))
                  for m in staged)
    assert sorted(tuple(row) for row in rows) == want
    assert len({row[1] for row in want}) < len(want)
    if name != "odd":
        assert {r.failures for r in wh.read("key_checks", StructType.fromDDL("check string, failures bigint")).collect()} == {0}
    before = {table: wh.read(table).count() for table in ("raw_messages", "raw_images", "detections")}
    again = update_by_channel(wh, *files)
    assert before == {table: wh.read(table).count() for table in before}
    assert again["fct_messages"].exceptAll(out["fct_messages"]).count() == 0


def test_documents_of_earlier_loads_are_not_parsed_again(spark, sf0001, tmp_path):
    wh = Warehouse(spark, str(tmp_path)).seed(sf0001)
    build_all(wh, views=LENIENT)
    first = storage.committed(spark, wh.path("parsed_messages"))
    spelled = [(-1, "shop", DEFAULT_RUN_TS, '{"message": "x", "sender_id": 1.50, "views": "12"}'),
               (-2, "shop", DEFAULT_RUN_TS, '{"message": " ", "views": "1.2K"}')]
    wh.append("raw_messages", spark.createDataFrame(spelled, schemas.RAW_MESSAGES), "later")
    before = {load: sorted(os.listdir(f"{tmp_path}/parsed_messages/load_id={load}")) for load in first}
    out = build_all(wh, views=LENIENT)
    assert len(storage.committed(spark, wh.path("parsed_messages"))) == len(first) + 1
    assert before == {load: sorted(os.listdir(f"{tmp_path}/parsed_messages/load_id={load}")) for load in first}
    want = stg_messages(wh.read("raw_messages"), views=LENIENT).collect()
    assert sorted(out["stg_messages"].collect(), key=str) == sorted(want, key=str)
    assert out["fct_messages"].where("message_id = -1").first().sender_id == "1.50"


def test_a_malformed_view_count_stops_a_strict_build_before_any_mart(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.append("raw_messages", spark.createDataFrame([(1, "shop", DEFAULT_RUN_TS, '{"message": "x", "views": "1.2K"}')],
                                                    schemas.RAW_MESSAGES), "seed")
    with pytest.raises(Exception, match="malformed views value"):
        build_all(wh)
    assert not any(storage.snapshots(spark, wh.path(name)) for name in MART_TABLES)
