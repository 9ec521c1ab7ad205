"""Whole-word search over posts: an index of words, and requests answered from it.

A word is a letter or digit with all letters, digits and marks that follow it;
words are compared in lower case, accents count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*"
DEFAULT_LIMIT, MAX_LIMIT = 100, 500
POST = ("message_timestamp", "message_id")


def words_of(text: Column) -> Column:
    """The distinct words of a text, sorted."""
    return F.array_sort(F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)))


def index_words(messages: DataFrame) -> DataFrame:
    """One row per word and staged message that holds it, laid out for lookups by word.

    Rows are range-partitioned by word and time, so a reader skips files by
    their statistics and a word of very many posts spans several tasks.
    """
    rows = messages.select(F.explode(words_of(F.col("message_text"))).alias("word"), *POST).distinct()
    return rows.repartitionByRange("word", *POST).sortWithinPartitions("word", *POST)


def search_requests(requests: DataFrame) -> DataFrame:
    """``request_id``, ``words`` and ``row_limit`` of the logged search requests that can have results."""
    limit = F.coalesce("row_limit", F.lit(DEFAULT_LIMIT))
    asked = requests.where((F.col("endpoint") == "search") & (F.length("param") >= 2) & limit.between(1, MAX_LIMIT))
    return (asked.select("request_id", words_of(F.col("param")).alias("words"), limit.alias("row_limit"))
            .where(F.size("words") > 0).distinct())


def answer(requests: DataFrame, index: DataFrame) -> DataFrame:
    """``request_id``, ``rank``, ``message_id``: the newest posts that hold all words of a request.

    Equal word sets are searched once.  A search starts from the posts of its
    rarest word and looks the other words up for those posts only, so a common
    word never brings in all its posts.
    """
    asked = requests.select("words").distinct()
    each = asked.select("words", F.explode("words").alias("word"))
    posts = index.join(each.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("_n"))
    # A word that no post holds has no count, and its set no result.
    rarest = (each.join(posts, "word", "left").groupBy("words")
              .agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), "word")).alias("_rarest"))
              .where("_rarest.n > 0").select("words", F.col("_rarest.word").alias("word")))
    found = rarest.join(index, "word")
    single = found.where(F.size("words") == 1).select("words", *POST)
    others = (found.where(F.size("words") > 1)
              .select("words", *POST, F.explode(F.array_remove("words", F.col("word"))).alias("word")))
    several = (others.join(index, ["word", *POST], "left_semi").groupBy("words", *POST).agg(F.count("*").alias("_n"))
               .where(F.col("_n") == F.size("words") - 1).select("words", *POST))
    newest = Window.partitionBy("words").orderBy(F.desc("message_timestamp"), F.desc("message_id"))
    ranked = (single.unionByName(several).withColumn("rank", F.row_number().over(newest))
              .where(F.col("rank") <= MAX_LIMIT))
    return (requests.join(ranked, "words").where(F.col("rank") <= F.col("row_limit"))
            .select("request_id", "rank", "message_id"))
