"""Posting bursts and quoted prices against plain-Python statements."""

import random
from datetime import datetime, timedelta, timezone
from statistics import median

from pyspark.sql import functions as F

from chanlake.operators.bursts import posting_bursts
from chanlake.operators.prices import product_prices, quoted_prices

START = datetime(2024, 1, 1, 21, tzinfo=timezone.utc)
GAP = timedelta(hours=6)


def plain_bursts(posts):
    bursts = []
    for channel, at, views in sorted(posts, key=lambda post: (post[0] or "", post[1])):
        if bursts and bursts[-1][0] == channel and at - bursts[-1][2] <= GAP:
            bursts[-1][2:] = [at, bursts[-1][3] + 1, bursts[-1][4] + views]
        else:
            bursts.append([channel, at, at, 1, views])
    return sorted(map(tuple, bursts), key=str)


def test_bursts(spark):
    draw = random.Random(4)
    posts = [("edge", START, 1), ("edge", START + GAP, 2), ("edge", START + 2 * GAP + timedelta(microseconds=1), 4),
             ("edge", START + 2 * GAP + timedelta(microseconds=1), 8), (None, START, 1), ("Edge", START, 1)]
    posts += [("dense", START + timedelta(hours=5 * step), 1) for step in range(60)]
    posts += [(draw.choice("ab"), START + timedelta(minutes=draw.randrange(60 * 24 * 40)), draw.randrange(9)) for _ in range(300)]
    stg = spark.createDataFrame([(channel, at.isoformat(), views) for channel, at, views in posts],
                                "channel_username string, at string, message_views int")
    found = posting_bursts(stg.withColumn("message_timestamp", F.to_timestamp("at")), GAP)
    found = found.withColumns({name: F.unix_micros(name) for name in ("burst_start", "burst_end")})

    def micros(at):
        return (at - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)

    want = [(channel, micros(start), micros(end), *rest) for channel, start, end, *rest in plain_bursts(posts)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert posting_bursts(stg.withColumn("message_timestamp", F.to_timestamp("at")).where("false")).collect() == []


def test_quoted_prices(spark):
    texts = {
        "now 1,250 ETB only": [1250], "12.50etb, 3 \t\nEtb": [12.5, 3], "5 ETBs 6 ETB7 7 ETBé 8 ETB-": [8], "1.2.3 ETB": [], "12. ETB": [],
        ".5 ETB": [], ",5 ETB": [5], "x9ETB": [9], "100 200 ETB": [200], "ETB 5": [], "5 USD": [], "٣ ETB": [], "7\u00a0ETB": [], "": [], None: None,
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select(
        "n", quoted_prices(F.col("text"), "ETB")).orderBy("n").collect()
    assert [row[1] for row in rows] == list(texts.values())
    assert spark.range(1).select(quoted_prices(F.lit("5 $. 6 $x"), "$.")).first()[0] == [5]


def test_median_per_class_and_month(spark):
    posts = [(1, "10 ETB 20 ETB 20 ETB", "2024-01-31 23:00:00"), (2, "40 ETB", "2024-01-01 00:00:00"), (3, "no price", "2024-01-01 00:00:00"),
             (4, "7 ETB", "2024-02-01 00:00:00"), (5, None, "2024-02-01 00:00:00")]
    found = [(1, "pill"), (1, "pill"), (1, "box"), (2, "pill"), (3, "pill"), (4, None), (5, "box"), (4, "box")]
    fct = spark.createDataFrame(posts, "message_id bigint, message_text string, at string").withColumn(
        "full_message_timestamp", F.to_timestamp(F.concat("at", F.lit("+00:00"))))
    rows = product_prices(fct, spark.createDataFrame(found, "message_id bigint, detected_object_class string")).collect()
    assert sorted(map(tuple, rows)) == [("box", "2024-01", 1, 3, 20.0), ("box", "2024-02", 1, 1, 7.0),
                                        ("pill", "2024-01", 2, 4, median([10, 20, 20, 40]))]
