"""Bursts of posts: runs of a channel's posts that follow each other closely."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions.dates import utc_date

DEFAULT_GAP = timedelta(hours=6)


def posting_bursts(stg: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """One row per burst: its first and last time, number of posts and views.

    A post continues the burst of the post before it when it comes at most
    ``gap`` later.  Session windows first find the bursts within each day, so
    that a channel's posts are sorted by many tasks; the few bursts of each day
    are then joined to those they continue.
    """
    micros = int(gap / timedelta(microseconds=1))
    session = F.session_window("message_timestamp", f"{micros} microseconds")
    of_days = (stg.groupBy("channel_username", utc_date(F.col("message_timestamp")).alias("day"), session.alias("session"))
               .agg(F.min("message_timestamp").alias("start"), F.max("message_timestamp").alias("end"),
                    F.count("*").alias("messages"), F.sum("message_views").alias("views")))
    in_time = Window.partitionBy("channel_username").orderBy("start")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_time))
    numbered = (of_days.withColumn("begins", F.coalesce(pause > micros, F.lit(True)).cast("int"))
                .withColumn("burst", F.sum("begins").over(in_time)))
    return (numbered.groupBy("channel_username", "burst")
            .agg(F.min("start").alias("burst_start"), F.max("end").alias("burst_end"),
                 F.sum("messages").alias("messages"), F.sum("views").alias("total_views")).drop("burst"))
