"""Sketch estimates stay within their stated error bounds of the exact answers."""

from pyspark.sql import functions as F

from chanlake.plans import jobs


def test_distinct_senders_within_five_percent(spark, sf001):
    stg = jobs.stg_messages(spark, sf001)
    exact = {r[0]: r[1] for r in stg.groupBy("channel_username").agg(
        F.countDistinct(F.col("sender_id").cast("string"))).collect()}
    for r in jobs.approx_distinct_senders(spark, sf001).collect():
        assert abs(r.estimated_senders - exact[r.channel_username]) <= 0.05 * exact[r.channel_username]


def test_view_percentiles_within_rank_error(spark, sf001):
    views = {}
    for r in jobs.stg_messages(spark, sf001).select("channel_username", "message_views").collect():
        views.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_view_percentiles(spark, sf001).collect():
        vals = sorted(views[r.channel_username])
        n = len(vals)
        for q, v in ((0.5, r.p50_views), (0.9, r.p90_views)):
            assert v in vals
            exact_rank = next(i for i, x in enumerate(vals, 1) if i >= q * n)
            ranks = [i for i, x in enumerate(vals, 1) if x == v]
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1


def test_heavy_classes_found_with_counts_close(spark, sf001):
    dets = jobs.raw_tables(spark, sf001)[2].where(F.col("detected_object_class").isNotNull())
    n = dets.count()
    exact = {r[0]: r[1] for r in dets.groupBy("detected_object_class").count().collect()}
    got = {r.detected_object_class: r.estimated_rows for r in jobs.approx_top_products(spark, sf001).collect()}
    for cls, c in exact.items():
        if c >= 0.05 * n:
            assert cls in got
        if c < 0.04 * n:
            assert cls not in got
    for cls, est in got.items():
        assert abs(est - exact[cls]) <= 0.01 * n
