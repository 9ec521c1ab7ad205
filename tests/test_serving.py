"""Batch answers equal the single-request reports, request by request."""

import pytest

from chanlake.operators import reports, trigram_index
from chanlake.plans import jobs, serving
from chanlake.sources.tables import read_table


@pytest.fixture(scope="module")
def answered(spark, data_root):
    folder = f"{data_root}/odd"
    built = jobs.build(spark, folder)
    requests = read_table(spark, folder, "report_requests")
    rows = serving.answer(requests, built).collect()
    return built, requests.collect(), rows


def _single(built, req):
    try:
        if req.endpoint == "top_products":
            return "ok", [tuple(r) for r in reports.top_products(built.fct_image_detections, req.row_limit).collect()]
        if req.endpoint == "channel_activity":
            return "ok", [tuple(r) for r in reports.channel_activity(
                built.fct_messages, built.dim_channels, built.dim_dates, req.param).collect()]
        if req.endpoint == "search":
            return "ok", [tuple(r) for r in reports.search_messages(
                built.fct_messages, built.dim_channels, req.param, req.row_limit).collect()]
    except ValueError:
        return "invalid", []
    return "invalid", []


def test_every_request_matches_its_report(answered):
    built, requests, rows = answered
    by_request = {}
    for r in rows:
        by_request.setdefault(r.request_id, []).append(r)
    fields = {"top_products": ["detected_object_class", "detection_count"],
              "channel_activity": ["channel_username", "date_fk", "total_messages", "total_views",
                                   "messages_with_images", "avg_message_length"],
              "search": ["message_id", "channel_username", "message_text", "message_views",
                         "full_message_timestamp"]}
    checked = 0
    for req in requests[:60]:
        status, want = _single(built, req)
        got = sorted(by_request[req.request_id], key=lambda r: (r.rank is None, r.rank))
        if status == "invalid":
            assert [g.status for g in got] == ["invalid"], req
            continue
        if not want:
            assert len(got) == 1 and got[0].rank is None, req
            assert got[0].status == ("ok" if req.endpoint == "top_products" else "not_found"), req
            continue
        assert all(g.status == "ok" for g in got)
        assert [g.rank for g in got] == list(range(1, len(want) + 1)), req
        assert [tuple(g[f] for f in fields[req.endpoint]) for g in got] == want, req
        checked += 1
    assert checked > 10


def test_salted_expansion_is_exact(spark, monkeypatch):
    monkeypatch.setattr(serving, "REQUESTS_PER_SALT", 3)
    asks = spark.createDataFrame([(i, "hot") for i in range(40)] + [(100, "cold")], "request_id BIGINT, key STRING")
    answers = spark.createDataFrame([("hot", r) for r in range(5)] + [("cold", 0)], "key STRING, rank INT")
    got = sorted((r.request_id, r.rank) for r in serving.expand(asks, answers).collect())
    want = sorted([(i, r) for i in range(40) for r in range(5)] + [(100, 0)])
    assert got == want


def test_chunked_query_matching_gives_the_same_answers(spark, data_root, monkeypatch):
    folder = f"{data_root}/odd"
    built = jobs.build(spark, folder)
    requests = read_table(spark, folder, "report_requests").where("endpoint = 'search'")
    whole = sorted(tuple(r) for r in serving.answer(requests, built).collect())
    monkeypatch.setattr(trigram_index, "MAX_PATTERNS_PER_PASS", 1)
    chunked = sorted(tuple(r) for r in serving.answer(requests, built).collect())
    assert chunked == whole and len(whole) > 50
