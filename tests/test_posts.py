"""Version history, upserts and word search against plain-Python statements of their rules."""

import json
import os
import re
import tempfile
import unicodedata
from collections import defaultdict

import pytest

from chanlake import DEFAULT_RUN_TS
from chanlake.operators import word_index
from chanlake.plans import posts
from chanlake.plans.loads import Warehouse
from chanlake.sources.tables import read_table
from tests.reference_rules import INT_TEXT, parse_object, resolve_id, resolve_ts, scanned


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _landings(spark, folder):
    """Documents of each post, oldest first."""
    found = defaultdict(list)
    for row in read_table(spark, folder, "message_files").collect():
        doc = parse_object(row.content) if row.path and row.content is not None and scanned(row.path) else None
        if doc is not None and resolve_id(doc) is not None:
            found[row.path.split("/")[1], resolve_id(doc)].append((row.modified, row.path, doc))
    return {post: sorted(docs, key=lambda d: (d[0] is not None, d[0], d[1].encode())) for post, docs in found.items()}


def _text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _state(doc):
    views = doc.get("views")
    if isinstance(views, str) and INT_TEXT.match(views):
        views = int(views)
    views = views if type(views) is int and -2 ** 31 <= views < 2 ** 31 else 0
    text = doc.get("message") if doc.get("message") is not None else doc.get("text")
    return _text(text), views, _text(doc.get("media_type"))


def test_versions_follow_the_landings(spark, folder):
    want = set()
    for post, docs in _landings(spark, folder).items():
        starts = [(modified, _state(doc)) for i, (modified, _, doc) in enumerate(docs)
                  if i == 0 or _state(doc) != _state(docs[i - 1][2])]
        ends = [modified for modified, _ in starts[1:]] + [None]
        want |= {(*post, i + 1, *state, start, end) for i, ((start, state), end) in enumerate(zip(starts, ends))}
    got = [tuple(row) for row in posts.message_versions(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_upsert_takes_the_newest_document_once(spark, folder):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="chanlake-upsert-")).seed(folder, ("raw_messages",))
    stored = {}
    for row in wh.read("raw_messages").collect():
        if row.channel_username is not None and row.message_id is not None:
            post = row.channel_username, row.message_id
            stored[post] = max(stored.get(post, (row.message_timestamp, row.raw_json)), (row.message_timestamp, row.raw_json))
    want = {}
    for post, docs in _landings(spark, folder).items():
        doc = docs[-1][2]
        time, defaulted = resolve_ts(doc, DEFAULT_RUN_TS)
        if post not in stored:
            want[post] = "inserted", time.timestamp(), doc
        elif parse_object(stored[post][1] or "") != doc:
            want[post] = "updated", (stored[post][0] if defaulted else time).timestamp(), doc
    files = read_table(spark, folder, "message_files")
    rows = posts.upsert(wh, files).collect()
    assert len(rows) == len(want)
    assert {(r.channel_username, r.message_id): (r.action, r.message_timestamp.timestamp(), json.loads(r.raw_json))
            for r in rows} == want
    assert posts.upsert(wh, files).count() == 0


def _words(text):
    """Runs of letters, digits and marks that start with a letter or digit."""
    kinds = "".join(unicodedata.category(c)[0] for c in text or "")
    return {text[m.start():m.end()].lower() for m in re.finditer("[LN][LNM]*", kinds)}


def test_word_search_equals_a_scan_of_all_posts(spark, folder):
    held = defaultdict(set)
    for row in read_table(spark, folder, "stored_messages").collect():
        doc = parse_object(row.raw_json or "") or {}
        for word in _words(_state(doc)[0]):
            held[word].add((row.message_timestamp, row.message_id))
    want = set()
    for row in read_table(spark, folder, "report_requests").collect():
        limit = 100 if row.row_limit is None else row.row_limit
        if row.endpoint == "search" and len(row.param or "") >= 2 and 1 <= limit <= 500 and _words(row.param):
            hits = set.intersection(*(held.get(word, set()) for word in _words(row.param)))
            want |= {(row.request_id, i + 1, hit[1]) for i, hit in enumerate(sorted(hits, reverse=True)[:limit])}
    got = [tuple(row) for row in posts.full_text_search(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_words_keep_their_marks_and_ignore_case_and_order(spark):
    texts = ["Crème, crème; CAFÉ 100%_off", "", None, "%_!"]  # made up: accents, marks and separators
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [row[0] for row in df.select(word_index.words_of(df.text)).collect()]
    assert got == [["100", "café", "crème", "off"], [], None, []]
