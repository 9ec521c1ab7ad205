"""Answering a log of report requests in one batch, as the serving layer would.

Each request is validated, then answered by its signature (endpoint and
normalised parameter), so a thousand requests for one channel share one
answer:

* top_products: the class ranking (at most 100 rows) is broadcast and each
  request takes ranks 1..limit through an equi-join on an exploded rank.
* channel_activity: distinct patterns are matched against the channel
  dimension (broadcast behind a size check); the matches join the daily
  activity table on the channel name.  Ranks come from per-day counts
  (cumulative over a pattern's days) plus the rank among one day's
  channels, so no task ever sorts a whole pattern's rows.
* search: distinct queries are looked up in a trigram index of the message
  facts, and only the posts found there are compared with the query; a
  ``row_number() <= 500`` window keeps each query's newest hits with a
  partial per-partition limit before the shuffle.

Expanding answers back to requests is an equi-join on the signature, salted
per signature: a signature asked N times is split over ceil(N / 50,000)
salts (at most 1,024), its requests spread over them and its answer rows
copied to each, so one hot channel's requests never expand in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake import DEFAULT_RUN_TS
from chanlake.functions.patterns import normalize_pattern_col
from chanlake.operators import marts as marts_ops
from chanlake.operators import reports, trigram_index
from chanlake.operators.joins import broadcast_if_small
from chanlake.plans import jobs
from chanlake.sources.tables import read_table

RESULT_COLUMNS = [
    ("detected_object_class", "string"), ("detection_count", "bigint"),
    ("channel_username", "string"), ("date_fk", "date"), ("total_messages", "bigint"),
    ("total_views", "bigint"), ("messages_with_images", "bigint"), ("avg_message_length", "double"),
    ("message_id", "bigint"), ("message_text", "string"), ("message_views", "int"),
    ("full_message_timestamp", "timestamp"),
]

# Requests of one signature expanded by one task, and the most salts per signature.
REQUESTS_PER_SALT, MAX_SALTS = 50_000, 1024


def expand(asks: DataFrame, answers: DataFrame) -> DataFrame:
    """Join requests (request_id, key, ...) to answer rows (key, ...), salting hot keys."""
    sizes = asks.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).select(
        "key", F.least(F.lit(MAX_SALTS), F.ceil(F.col("_n") / REQUESTS_PER_SALT)).cast("int").alias("_salts"))
    sizes = broadcast_if_small(sizes)
    left = asks.join(sizes, "key").withColumn("_salt", F.pmod(F.xxhash64("request_id"), F.col("_salts")))
    right = answers.join(sizes, "key").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
    return left.drop("_salts").join(right.drop("_salts"), ["key", "_salt"], "inner").drop("_salt")


def validate(requests: DataFrame) -> DataFrame:
    """request_id, endpoint, status ('valid' or 'invalid'), key (the signature), row_limit."""
    ep, param = F.col("endpoint"), F.col("param")
    top_limit = F.coalesce(F.col("row_limit"), F.lit(reports.TOP_PRODUCTS_DEFAULT))
    search_limit = F.coalesce(F.col("row_limit"), F.lit(reports.SEARCH_DEFAULT))
    limit = (F.when(ep == "top_products", top_limit).when(ep == "search", search_limit))
    valid = (F.when(ep == "top_products", top_limit.between(1, reports.TOP_PRODUCTS_MAX))
             .when(ep == "channel_activity", param.isNotNull())
             .when(ep == "search", param.isNotNull()
                   & (F.length(param) >= reports.SEARCH_MIN_CHARS)
                   & search_limit.between(1, reports.SEARCH_MAX))
             .otherwise(F.lit(False)))
    key = (F.when(ep == "channel_activity", normalize_pattern_col(param))
           .when(ep == "search", F.concat(F.lit("%"), normalize_pattern_col(param), F.lit("%"))))
    return requests.select("request_id", "endpoint", key.alias("key"), limit.alias("row_limit"),
                           F.when(F.coalesce(valid, F.lit(False)), "valid").otherwise("invalid")
                           .alias("status"))


def _result(df: DataFrame, **cols) -> DataFrame:
    out = [F.col("request_id"), F.col("status"), F.col("rank").cast("int").alias("rank")]
    for name, type_ in RESULT_COLUMNS:
        out.append((cols[name] if name in cols else F.lit(None)).cast(type_).alias(name))
    return df.select(*out)


def _top_answers(checked: DataFrame, fct_detections: DataFrame) -> DataFrame:
    ranking = (reports.class_counts(fct_detections)
               .withColumn("rank", F.row_number().over(
                   Window.orderBy(F.desc("detection_count"), F.asc("detected_object_class"))))
               .where(F.col("rank") <= reports.TOP_PRODUCTS_MAX))
    asks = checked.where((F.col("endpoint") == "top_products") & (F.col("status") == "valid"))
    wanted = asks.select("request_id", F.explode(F.sequence(F.lit(1), F.col("row_limit"))).alias("rank"))
    found = wanted.join(F.broadcast(ranking), "rank", "inner")
    rows = _result(found.withColumn("status", F.lit("ok")),
                   detected_object_class=F.col("detected_object_class"),
                   detection_count=F.col("detection_count"))
    empty = asks.join(found.select("request_id").distinct(), "request_id", "left_anti")
    return rows.unionByName(_result(empty.withColumn("status", F.lit("ok")).withColumn("rank", F.lit(None))))


def _activity_answers(checked: DataFrame, fct: DataFrame, channels: DataFrame, dates: DataFrame) -> DataFrame:
    asks = checked.where((F.col("endpoint") == "channel_activity") & (F.col("status") == "valid"))
    patterns = asks.select("key").distinct()
    names = broadcast_if_small(channels.select("channel_username"))
    matched = patterns.join(names, F.expr("channel_username ilike key"), "inner")
    activity = reports.channel_activity_all(fct, channels, dates)
    rows = matched.join(activity, "channel_username", "inner")
    # rank = rows on earlier days + rank among the day's channels
    per_day = rows.groupBy("key", "date_fk").agg(F.count(F.lit(1)).alias("_n"))
    before = per_day.select("key", "date_fk", (F.sum("_n").over(
        Window.partitionBy("key").orderBy("date_fk")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("key", "date_fk").orderBy("channel_username"))
    ranked = (rows.withColumn("_within", within).join(before, ["key", "date_fk"], "inner")
              .withColumn("rank", F.col("_before") + F.col("_within")))
    found = expand(asks.select("request_id", "key"), ranked)
    out = _result(found.withColumn("status", F.lit("ok")),
                  channel_username=F.col("channel_username"), date_fk=F.col("date_fk"),
                  total_messages=F.col("total_messages"), total_views=F.col("total_views"),
                  messages_with_images=F.col("messages_with_images"),
                  avg_message_length=F.col("avg_message_length"))
    hit_keys = ranked.select("key").distinct()
    missing = asks.join(hit_keys, "key", "left_anti")
    return out.unionByName(_result(missing.withColumn("status", F.lit("not_found"))
                                   .withColumn("rank", F.lit(None))))


def _search_answers(checked: DataFrame, fct: DataFrame, channels: DataFrame) -> DataFrame:
    asks = checked.where((F.col("endpoint") == "search") & (F.col("status") == "valid"))
    queries = asks.select("key", F.lower("key").alias("pattern")).distinct()
    names = reports.channel_names(channels)
    facts = (fct.where(F.col("message_text").isNotNull())
             .select("message_id", "channel_fk", "message_text", "message_views", "full_message_timestamp")
             .join(names, "channel_fk", "inner"))
    texts = facts.select(F.col("message_id").alias("id"), F.lower("message_text").alias("lower_text"))
    found = trigram_index.find_patterns(texts, queries.select("pattern").distinct())
    hits = (found.withColumnRenamed("id", "message_id").join(queries, "pattern")
            .join(facts.select("message_id", "full_message_timestamp"), "message_id"))
    w = Window.partitionBy("key").orderBy(F.desc_nulls_first("full_message_timestamp"), F.desc("message_id"))
    newest = (hits.select("key", "message_id", F.row_number().over(w).alias("rank"))
              .where(F.col("rank") <= reports.SEARCH_MAX))
    top = newest.join(facts, "message_id")
    found = (expand(asks.select("request_id", "key", "row_limit"), top)
             .where(F.col("rank") <= F.col("row_limit")))
    out = _result(found.withColumn("status", F.lit("ok")), message_id=F.col("message_id"),
                  channel_username=F.col("_channel"), message_text=F.col("message_text"),
                  message_views=F.col("message_views"),
                  full_message_timestamp=F.col("full_message_timestamp"))
    missing = asks.join(top.select("key").distinct(), "key", "left_anti")
    return out.unionByName(_result(missing.withColumn("status", F.lit("not_found"))
                                   .withColumn("rank", F.lit(None))))


def answer(requests: DataFrame, built: marts_ops.Marts) -> DataFrame:
    """One row per request and result rank, with status ok, not_found or invalid."""
    checked = validate(requests).checkpoint(eager=True)
    invalid = _result(checked.where(F.col("status") == "invalid").withColumn("rank", F.lit(None)))
    return (invalid
            .unionByName(_top_answers(checked, built.fct_image_detections))
            .unionByName(_activity_answers(checked, built.fct_messages, built.dim_channels, built.dim_dates))
            .unionByName(_search_answers(checked, built.fct_messages, built.dim_channels)))


def answer_report_requests(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Answer every logged request against marts built from the stored raw tables."""
    from chanlake.session import checkpoint_root
    checkpoint_root(spark)
    built = jobs.build(spark, folder, run_ts)
    # Three endpoints read the marts: materialise them once.
    fct = built.fct_messages.checkpoint(eager=True)
    built = marts_ops.Marts(built.stg_messages, built.stg_images, built.dim_channels.checkpoint(eager=True),
                            built.dim_dates, fct,
                            built.fct_image_detections.checkpoint(eager=True))
    return answer(read_table(spark, folder, "report_requests"), built)
