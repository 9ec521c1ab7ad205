"""Lake scanning and load rules against plain-Python statements of them."""

from datetime import timezone

import pyarrow.parquet as pq
import pytest

from chanlake import DEFAULT_RUN_TS
from chanlake.operators import ingest
from chanlake.sources.message_lake import scan
from chanlake.sources.tables import read_table
from tests import reference_rules as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def files(folder):
    return pq.read_table(f"{folder}/message_files.parquet").to_pylist()


def _utc(ts):
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def test_scan_matches_path_rule(spark, folder, files):
    got = {r.path for r in scan(read_table(spark, folder, "message_files")).collect()}
    assert got == {f["path"] for f in files if ref.scanned(f["path"])}


def test_message_ids_match_python_truthiness(spark, folder, files):
    got = {r.path: r.message_id for r in ingest.resolve_message_ids(read_table(spark, folder, "message_files")).collect()}
    want = {}
    for f in files:
        if ref.scanned(f["path"]):
            doc = ref.parse_object(f["content"])
            if doc is not None:
                want[f["path"]] = ref.resolve_id(doc)
    assert got == want


def test_timestamps_match_python_iso_parsing(spark, folder, files):
    rows = ingest.resolve_timestamps(read_table(spark, folder, "message_files")).collect()
    got = {r.path: (_utc(r.message_timestamp), r.defaulted) for r in rows}
    want = {}
    for f in files:
        if ref.scanned(f["path"]):
            doc = ref.parse_object(f["content"])
            if doc is not None and ref.resolve_id(doc) is not None:
                want[f["path"]] = ref.resolve_ts(doc, DEFAULT_RUN_TS)
    assert got == want


def test_new_messages_are_smallest_path_per_unseen_id(spark, folder, files):
    stored = {r["message_id"] for r in pq.read_table(f"{folder}/stored_messages.parquet").to_pylist()}
    best = {}
    for f in sorted(files, key=lambda f: f["path"].encode()):
        if not ref.scanned(f["path"]):
            continue
        doc = ref.parse_object(f["content"])
        mid = ref.resolve_id(doc) if doc is not None else None
        if mid is not None and mid not in best:
            best[mid] = (f["path"].split("/")[1], doc)
    want = {mid: v for mid, v in best.items() if mid not in stored}
    classified = ingest.classify_documents(read_table(spark, folder, "message_files"))
    rows = ingest.new_messages(classified, read_table(spark, folder, "stored_messages")).collect()
    got = {r.message_id: (r.channel_username, ref.parse_object(r.raw_json)) for r in rows}
    assert got.keys() == want.keys()
    assert got == want


def test_quarantine_reasons(spark, folder, files):
    got = {r.path: r.reason for r in ingest.quarantine(
        ingest.classify_documents(read_table(spark, folder, "message_files"))).collect()}
    want = {}
    for f in files:
        if ref.scanned(f["path"]):
            doc = ref.parse_object(f["content"])
            if doc is None:
                want[f["path"]] = "corrupt"
            elif ref.resolve_id(doc) is None:
                want[f["path"]] = "no_id"
    assert got == want


def test_load_audit_counts(spark, folder, files):
    from chanlake.plans import jobs
    stored = {r["message_id"] for r in pq.read_table(f"{folder}/stored_messages.parquet").to_pylist()}
    counts = dict.fromkeys(["ignored", "corrupt", "no_id", "duplicate", "inserted", "timestamp_defaulted"], 0)
    seen = set()
    for f in sorted(files, key=lambda f: f["path"].encode()):
        if not ref.scanned(f["path"]):
            counts["ignored"] += 1
            continue
        doc = ref.parse_object(f["content"])
        if doc is None:
            counts["corrupt"] += 1
            continue
        mid = ref.resolve_id(doc)
        if mid is None:
            counts["no_id"] += 1
            continue
        counts["timestamp_defaulted"] += ref.resolve_ts(doc, DEFAULT_RUN_TS)[1]
        if mid in stored or mid in seen:
            counts["duplicate"] += 1
        else:
            counts["inserted"] += 1
        seen.add(mid)
    got = {r.status: r.files for r in jobs.load_audit_messages(spark, folder).collect()}
    assert got == counts


def _image_date(folder_name):
    import re
    from datetime import date
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", folder_name)
    if not m:
        return None
    try:
        return date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def test_image_audit_counts(spark, folder):
    from chanlake.plans import jobs
    stored_ids = {r["message_id"] for r in pq.read_table(f"{folder}/stored_messages.parquet").to_pylist()}
    stored_paths = {r["image_path"] for r in pq.read_table(f"{folder}/stored_images.parquet").to_pylist()}
    counts = dict.fromkeys(["ignored", "bad_folder", "bad_name", "orphan", "duplicate", "inserted"], 0)
    for f in pq.read_table(f"{folder}/image_files.parquet", columns=["path"]).to_pylist():
        parts = f["path"].split("/")
        if not (len(parts) == 3 and all(parts) and (parts[2].endswith(".jpg") or parts[2].endswith(".png"))):
            counts["ignored"] += 1
            continue
        name = parts[2].split("_")
        mid = ref.as_int64(name[1]) if len(name) > 1 else None
        if _image_date(parts[0]) is None:
            counts["bad_folder"] += 1
        elif mid is None:
            counts["bad_name"] += 1
        elif mid not in stored_ids:
            counts["orphan"] += 1
        elif "lake/images/" + f["path"] in stored_paths:
            counts["duplicate"] += 1
        else:
            counts["inserted"] += 1
    got = {r.status: r.files for r in jobs.load_audit_images(spark, folder).collect()}
    assert got == counts
