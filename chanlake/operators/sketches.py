"""Approximate aggregates with stated error bounds, all mergeable sketches.

Each sketch is built per partition and merged, so memory per group is
fixed whatever the group's size; a channel with a third of all rows costs
the same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 5% error is five deviations.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
# Frequent-items sketch size: count error at most about 3.5 N / size.
TOP_K_TRACKED = 10_000
HEAVY_SHARE, LIGHT_SHARE = 0.05, 0.04


def approx_distinct_senders(stg: DataFrame) -> DataFrame:
    """Estimated distinct non-null senders (compared as text) per channel."""
    return stg.groupBy("channel_username").agg(
        F.approx_count_distinct(F.col("sender_id").cast("string"), DISTINCT_RSD)
        .cast("double").alias("estimated_senders"))


def approx_view_percentiles(stg: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of views per channel."""
    q = F.percentile_approx("message_views", [0.5, 0.9], PERCENTILE_ACCURACY)
    return stg.groupBy("channel_username").agg(q.alias("_q")).select(
        "channel_username", F.col("_q")[0].cast("int").alias("p50_views"),
        F.col("_q")[1].cast("int").alias("p90_views"))


def approx_top_products(detections: DataFrame) -> DataFrame:
    """Classes holding at least about 5% of detection rows, with estimated row counts.

    A frequent-items sketch finds the heavy classes in one pass; a class is
    reported when its estimate reaches 4.5% of N, midway between the shares
    that must and must not appear.
    """
    rows = detections.where(F.col("detected_object_class").isNotNull())
    summary = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.call_function("approx_top_k", F.col("detected_object_class"),
                        F.lit(int(1 / LIGHT_SHARE) + 1), F.lit(TOP_K_TRACKED)).alias("top"))
    items = summary.select("n", F.explode("top").alias("t"))
    cut = (HEAVY_SHARE + LIGHT_SHARE) / 2
    return (items.where(F.col("t.count") >= F.col("n") * cut)
            .select(F.col("t.item").alias("detected_object_class"),
                    F.col("t.count").cast("double").alias("estimated_rows")))
