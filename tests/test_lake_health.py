"""Lake health reports against plain-Python statements of them."""

from datetime import timezone

import pyarrow.parquet as pq

from chanlake import DEFAULT_RUN_TS
from chanlake.plans import jobs
from tests import reference_rules as ref


def _valid_docs(folder):
    out = []
    for f in pq.read_table(f"{folder}/message_files.parquet").to_pylist():
        if not ref.scanned(f["path"]):
            continue
        doc = ref.parse_object(f["content"])
        if doc is None or ref.resolve_id(doc) is None:
            continue
        ts, defaulted = ref.resolve_ts(doc, DEFAULT_RUN_TS)
        out.append((f, doc, ts, defaulted))
    return out


def test_late_arrivals(spark, sf001):
    want = {}
    for f, doc, ts, defaulted in _valid_docs(sf001):
        if defaulted:
            continue
        key = (f["path"].split("/")[1], ts.date())
        delay = (f["modified"].astimezone(timezone.utc) - ts).total_seconds() / 3600
        n, late, worst = want.get(key, (0, 0, None))
        want[key] = (n + 1, late + (delay > 48), delay if worst is None else max(worst, delay))
    got = {(r.channel_username, r.day): (r.documents, r.late_documents, r.max_delay_hours)
           for r in jobs.late_arrivals(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, (n, late, worst) in want.items():
        assert got[k][:2] == (n, late)
        assert abs(got[k][2] - worst) < 1e-6


def test_duplicate_landings(spark, sf001):
    groups = {}
    for f, doc, ts, defaulted in _valid_docs(sf001):
        key = (f["path"].split("/")[1], ref.resolve_id(doc))
        groups.setdefault(key, []).append((f["path"], ref.as_int64(doc.get("views"))))
    want = {k: (len(v), sorted(p for p, _ in v)) for k, v in groups.items() if len(v) > 1}
    got = {(r.channel_username, r.message_id): (r.copies, list(r.paths))
           for r in jobs.duplicate_landings(spark, sf001).collect()}
    assert got == want
    assert len(want) > 0


def test_detector_drift(spark, sf001):
    rows = [r for r in pq.read_table(f"{sf001}/detection_log.parquet").to_pylist()
            if r["detected_object_class"] is not None and r["detection_timestamp"] is not None]
    per, month_total = {}, {}
    for r in rows:
        m = r["detection_timestamp"].astimezone(timezone.utc).strftime("%Y-%m")
        k = (m, r["detected_object_class"])
        n, s = per.get(k, (0, 0.0))
        per[k] = (n + 1, s + r["confidence_score"])
        month_total[m] = month_total.get(m, 0) + 1
    got = {(r.month, r.detected_object_class): (r.detections, r.share, r.mean_confidence)
           for r in jobs.detector_drift(spark, sf001).collect()}
    assert got.keys() == per.keys()
    for k, (n, s) in per.items():
        assert got[k][0] == n
        assert abs(got[k][1] - n / month_total[k[0]]) < 1e-9
        assert abs(got[k][2] - s / n) < 1e-9


def test_channel_posting_gaps(spark, sf001):
    days = {}
    for r in jobs.message_star(spark, sf001).select("channel_username", "full_date").collect():
        days.setdefault(r[0], set()).add(r[1])
    want = {}
    for ch, ds in days.items():
        ds = sorted(ds)
        best = (0, None, None)
        for a, b in zip(ds, ds[1:]):
            g = (b - a).days - 1
            if g > best[0]:
                best = (g, a, b)
        want[ch] = (len(ds), *best)
    got = {r.channel_username: (r.active_days, r.longest_gap_days, r.gap_after, r.gap_before)
           for r in jobs.channel_posting_gaps(spark, sf001).collect()}
    assert got == want
