"""Detections by post version, landing audits and document outcomes against plain-Python statements."""

import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chanlake import DEFAULT_RUN_TS
from chanlake.operators.as_of import as_of_join
from chanlake.operators.marts import CALENDAR_END, CALENDAR_START
from chanlake.plans import jobs, loads, posts
from chanlake.plans.loads import Warehouse
from chanlake.sources.tables import read_table
from tests.reference_rules import parse_object, resolve_id, resolve_ts, scanned


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_as_of_join_on_ties_and_edges(spark):
    states = spark.createDataFrame([("a", 10, 1), ("a", 20, 2), ("a", 20, 3), ("b", 5, 4), (None, 1, 5)], "k string, since int, n int")
    rows = [("a", 9), ("a", 10), ("a", 19), ("a", 20), ("a", None), ("b", 4), ("b", 5), ("c", 9), (None, 9), ("a", 10)]
    found = as_of_join(spark.createDataFrame(rows, "k string, at int"), states, ("k",), "at", "since", ("n",))
    want = [1 if at == 10 or at == 19 else 3 if key == "a" and at != 9 else 4 if (key, at) == ("b", 5) else None for key, at in rows]
    assert Counter((row.k, row.at, row.state and row.state.n) for row in found.collect()) == Counter(
        (*row, number) for row, number in zip(rows, want))


def test_detections_carry_the_version_of_their_time(spark, folder):
    versions = defaultdict(list)
    for row in posts.message_versions(spark, folder).collect():
        versions[row.channel_username, row.message_id].append(row)
    channel = {row.image_path: row.channel_username for row in read_table(spark, folder, "stored_images").collect()}
    want = Counter()
    for row in {tuple(row) for row in read_table(spark, folder, "detection_log").collect()}:
        at, name = row[4], channel.get(row[1])
        holds = [version for version in versions[name, row[0]]
                 if (version.valid_to is None if at is None else version.valid_from <= at and (version.valid_to is None or version.valid_to > at))]
        assert len(holds) <= 1
        want[(*row, name, *((holds[0].version, holds[0].message_text, holds[0].message_views) if holds else (None,) * 3))] += 1
    found = [tuple(row) for row in jobs.detections_at_post_version(spark, folder).collect()]
    assert Counter(found) == want
    assert any(row[6] for row in found)


def documents(spark, folder):
    return [(row.path, row.path.split("/")[1], parse_object(row.content)) for row in read_table(spark, folder, "message_files").collect()
            if scanned(row.path)]


def plain_audit(files):
    dates, want = defaultdict(dict), {}
    for path, channel, doc in files:
        if doc is not None and resolve_id(doc) is not None and not resolve_ts(doc, DEFAULT_RUN_TS)[1]:
            known = dates[channel]
            known[resolve_id(doc)] = min(known.get(resolve_id(doc), DEFAULT_RUN_TS.max.replace(tzinfo=DEFAULT_RUN_TS.tzinfo)), resolve_ts(doc, DEFAULT_RUN_TS)[0])
    for path, channel, doc in files:
        if doc is not None and path.endswith("/_scrape_metadata.json"):
            at, unusable = resolve_ts({"date": doc.get("scrape_date")}, DEFAULT_RUN_TS)
            number = doc.get("messages_downloaded")
            number = number if type(number) is int else None
            known = None if unusable else sum(date <= at for date in dates[channel].values())
            missing = None if known is None or number is None else max(known - number, 0)
            want[path] = (channel, None if unusable else at.timestamp(), number, known, missing)
    return want


def audit(found):
    return {row.path: (row.channel_username, row.scrape_date and row.scrape_date.timestamp(), row.messages_downloaded, row.posts_known,
                       row.missing_posts) for row in found.collect()}


def test_audit_of_the_landing_runs(spark, folder):
    assert audit(jobs.audit_landing_runs(spark, folder)) == plain_audit(documents(spark, folder))


def test_audit_counts_posts_by_their_own_date(spark, tmp_path):
    # Made-up posts and manifests: a copy, a post at the very instant of a run, junk dates and numbers.
    posts_said = [(1, "2024-01-01T10:00:00"), (2, "2024-01-02T10:00:00"), (2, "2024-01-03T10:00:00"), (3, "2024-01-02T12:00:00"),
                  (4, "2024-01-02T12:00:01"), (5, "junk"), (6, "2023-01-01")]
    runs = [("2024-01-02T12:00:00", 1), ("2024-01-02T12:00:00", 9), ("2022-01-01", 0), ("junk", 3), ("2024-06-01", 2.5), ("2024-06-01", None)]
    rows = [(f"2024-01-0{place + 1}/shop/{number}.json", json.dumps({"id": number, "date": date})) for place, (number, date) in enumerate(posts_said)]
    rows += [(f"run{place}/shop/_scrape_metadata.json", json.dumps({"scrape_date": date, "messages_downloaded": number}))
             for place, (date, number) in enumerate(runs)]
    rows += [("run9/empty/_scrape_metadata.json", json.dumps({"scrape_date": "2024-01-01", "messages_downloaded": 0}))]
    listing = spark.createDataFrame(rows, "path string, content string").withColumn("modified", F.lit(DEFAULT_RUN_TS))
    listing.write.parquet(str(tmp_path / "message_files.parquet"))
    found = audit(jobs.audit_landing_runs(spark, str(tmp_path)))
    assert found == plain_audit([(path, path.split("/")[1], parse_object(content)) for path, content in rows])
    assert [found[f"run{place}/shop/_scrape_metadata.json"][3:] for place in range(6)] == [(4, 3), (4, 0), (0, 0), (None, None), (5, None), (5, None)]


def test_outcome_of_every_document(spark, folder, tmp_path):
    wh = Warehouse(spark, str(tmp_path)).seed(folder, ("raw_messages",))
    found = {row.path: row for row in posts.trace(wh, read_table(spark, folder, "message_files")).collect()}
    holders = {row.message_id: row for row in wh.read("raw_messages").collect()}
    files = documents(spark, folder)
    assert len(found) == len(files)
    for path, channel, doc in files:
        number = resolve_id(doc) if doc is not None else None
        if number is None:
            want = "corrupt" if doc is None else "no_id"
        else:
            holder = holders[number]
            held = json.loads(holder.raw_json)
            text = held.get("message") if held.get("message") is not None else held.get("text")
            day = holder.message_timestamp.astimezone(DEFAULT_RUN_TS.tzinfo).date()
            want = ("id_taken" if holder.channel_username != channel else
                    "empty" if not str(text or "").strip(" ") and held.get("media_type") is None else
                    "reported" if CALENDAR_START <= day <= CALENDAR_END else "no_day")
        assert (found[path].channel_username, found[path].message_id, found[path].outcome) == (channel, number, want), path
    counts = loads.storage.read_snapshot(spark, wh.path("document_outcome_counts")).collect()
    assert {(row.channel_username, row.outcome): row.documents for row in counts} == Counter(
        (row.channel_username, row.outcome) for row in found.values())
