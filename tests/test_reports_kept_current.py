"""The stored activity report after loads equals one built anew, and only touched channel-days get new rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chanlake import schemas, storage
from chanlake.operators import activity, marts, reports, staging
from chanlake.plans import posts
from chanlake.plans.loads import Warehouse
from chanlake.sources.tables import read_table


def built_anew(wh, raw):
    stg = staging.stg_messages(raw.select(*schemas.columns(schemas.RAW_MESSAGES)), views=staging.LENIENT)
    images = wh.spark.createDataFrame([], schemas.STG_IMAGES)
    fct = marts.fct_messages(stg, images)
    return {row[:2]: row[2:] for row in map(tuple, reports.channel_activity_all(
        fct, marts.dim_channels(stg), marts.dim_dates(wh.spark)).collect())}


def stored(wh):
    parts = storage.read_loads(wh.spark, wh.path("daily_activity"), schemas.ACTIVITY_PARTS)
    return {row[:2]: row[2:] for row in map(tuple, activity.activity_report(parts).collect())}


def changes(before, after):
    return {key: ("added" if key not in before else "removed" if key not in after else "changed",
                  *after.get(key, (None,) * 4)) for key in before.keys() | after.keys() if before.get(key) != after.get(key)}


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_report_follows_the_loads(spark, data_root, table):
    folder = os.path.join(data_root, table)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="chanlake-current-")).seed(folder, ("raw_messages",))
    listing = read_table(spark, folder, "message_files")
    half = listing.where(F.pmod(F.xxhash64("path"), F.lit(2)) == 0)
    before = built_anew(wh, wh.read("raw_messages"))
    for arrived in (half, listing):
        found = [tuple(row) for row in posts.update_reports(wh, arrived).collect()]
        after = built_anew(wh, storage.read_snapshot(spark, wh.path("current_messages")))
        assert stored(wh) == after
        assert len(found) == len({row[:2] for row in found}) and {row[:2]: row[2:] for row in found} == changes(before, after)
        before = after
    assert posts.update_reports(wh, listing).collect() == []


def message(number, day, text="hello", views=1, channel="shop"):
    return (number, channel, day, f'{{"message":"{text}","views":{views}}}')


def test_edits_that_move_or_empty_posts(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="chanlake-edits-"))
    stored_rows = [message(1, "2024-01-01"), message(2, "2024-01-02"), message(3, "2024-01-03"), message(4, "2024-01-03")]
    raw = spark.createDataFrame(stored_rows, "message_id bigint, channel_username string, day string, raw_json string")
    wh.append("raw_messages", raw.selectExpr("message_id", "channel_username", "timestamp(day) AS message_timestamp", "raw_json"), "seed")
    # Post 1 moves to another day, post 2 loses its text, post 3 gains views, post 4 stays as it is.
    files = [("1", '{"id":1,"date":"2024-02-01","message":"hello","views":1}'), ("2", '{"id":2,"date":"2024-01-02","message":" ","views":1}'),
             ("3", '{"id":3,"date":"2024-01-03","message":"hello","views":9}'), ("4", '{"id":4,"date":"2024-01-03","message":"hello","views":1}')]
    listing = spark.createDataFrame([(f"2024-03-01/shop/{name}.json", text) for name, text in files], "path string, content string")
    found = posts.update_reports(wh, listing.selectExpr("path", "timestamp'2024-03-01' AS modified", "content")).collect()
    assert sorted((str(row.date_fk), row.change, row.total_messages, row.total_views) for row in found) == [
        ("2024-01-01", "removed", None, None), ("2024-01-02", "removed", None, None),
        ("2024-01-03", "changed", 2, 10), ("2024-02-01", "added", 1, 1)]


def test_a_load_that_stopped_before_the_report_is_made_up_for(spark, sf0001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="chanlake-stopped-")).seed(sf0001, ("raw_messages",))
    posts.correct_activity(wh)
    posts.upsert(wh, read_table(spark, sf0001, "message_files"))  # and nothing after it
    posts.correct_activity(wh)
    assert stored(wh) == built_anew(wh, storage.read_snapshot(spark, wh.path("current_messages")))
    assert posts.correct_activity(wh) == []
