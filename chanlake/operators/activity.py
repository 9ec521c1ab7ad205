"""Daily channel activity kept as sums that can be added and taken back.

A stored report is a table of parts: one row per channel and day from each
load, to be added up.  A changed post is corrected by a part that takes its old
values away and adds the new ones, so days that a load doesn't touch get no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.operators.marts import date_key

KEY = ("channel_username", "date_fk")
REPORTED = ("total_messages", "total_views", "messages_with_images", "avg_message_length")
SUMS = (*REPORTED[:3], "length_sum", "length_count")


def activity_parts(stg: DataFrame, sign: int = 1) -> DataFrame:
    """Sums per channel and calendar day of staged messages; ``sign`` -1 takes them back."""
    days = stg.select("channel_username", date_key(F.col("message_timestamp")).alias("date_fk"), "message_views",
                      "has_image_attachment", "message_length")
    sums = (F.count("*"), F.sum("message_views"), F.count_if("has_image_attachment"),
            F.coalesce(F.sum("message_length"), F.lit(0)), F.count("message_length"))
    return (days.where("channel_username IS NOT NULL AND date_fk IS NOT NULL").groupBy(*KEY)
            .agg(*((sign * total).cast("bigint").alias(name) for total, name in zip(sums, SUMS))))


def corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to add to the report when the staged messages ``before`` have become ``after``."""
    moved = activity_parts(before, -1).unionByName(activity_parts(after)).groupBy(*KEY).agg(
        *(F.sum(name).alias(name) for name in SUMS))
    return moved.where(" OR ".join(f"{name} <> 0" for name in SUMS))


def activity_report(parts: DataFrame) -> DataFrame:
    """The report that parts add up to; a day whose posts have all gone has no row."""
    sums = parts.groupBy(*KEY).agg(*(F.sum(name).alias(name) for name in SUMS)).where("total_messages > 0")
    mean = F.when(F.col("length_count") > 0, F.col("length_sum") / F.col("length_count"))
    return sums.select(*KEY, *REPORTED[:3], mean.alias("avg_message_length"))


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of a report that differ between two states: 'added', 'removed' or 'changed', with the later values."""
    def state(report: DataFrame, name: str) -> DataFrame:
        return report.select(*KEY, F.struct(*REPORTED).alias(name))

    both = state(before, "_old").join(state(after, "_new"), list(KEY), "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return both.select(*KEY, change.alias("change"), *(F.col(f"_new.{name}").alias(name) for name in REPORTED))
