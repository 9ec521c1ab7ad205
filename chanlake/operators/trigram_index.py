"""Substring search for many patterns at once, through an index of character trigrams.

A text can only match a pattern if it holds every trigram of the pattern's
literal parts.  Posts are looked up by the rarest of these, and only they are
compared with the pattern; patterns without a trigram are compared with all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.operators.joins import broadcast_if_small

# Overlapping runs of three characters, found at every place of the text.
TRIGRAM = r"(?s)(?=(...))"
# What stands between the wildcards of a LIKE pattern; a backslash makes the next character literal.
LITERALS = r"(?s)((?:\\.|[^%_\\])+)"
# Patterns compared with all texts in one broadcast; more are compared in chunks.
MAX_PATTERNS_PER_PASS = 20_000


def trigrams(text: Column) -> Column:
    """The distinct trigrams of a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(TRIGRAM), F.lit(1)))


def pattern_trigrams(pattern: Column) -> Column:
    """The trigrams that every text holds that a LIKE pattern matches."""
    literals = F.regexp_extract_all(pattern, F.lit(LITERALS), F.lit(1))
    return F.array_distinct(F.flatten(F.transform(literals, lambda part: F.regexp_extract_all(
        F.regexp_replace(part, r"(?s)\\(.)", "$1"), F.lit(TRIGRAM), F.lit(1)))))


def index_trigrams(texts: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """``(trigram, id)`` for each trigram that a text (``id``, ``lower_text``) holds, or only the ``wanted`` ones."""
    index = texts.select(F.explode(trigrams(F.col("lower_text"))).alias("trigram"), "id")
    return index if wanted is None else index.join(broadcast_if_small(wanted), "trigram", "left_semi")


def rarest_trigrams(patterns: DataFrame, index: DataFrame) -> DataFrame:
    """``(pattern, trigram)``: the trigram of each pattern that fewest texts hold; none if some trigram is in no text."""
    each = patterns.select("pattern", F.explode("trigrams").alias("trigram"))
    held = index.groupBy("trigram").agg(F.count("*").alias("texts"))
    rarest = F.min(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "trigram"))
    return (each.join(held, "trigram", "left").groupBy("pattern").agg(rarest.alias("rarest"))
            .where("rarest.texts > 0").select("pattern", "rarest.trigram"))


def matches(lower_text: Column, pattern: Column) -> Column:
    """Whether a text matches a LIKE pattern, both in lower case; a plain ``%word%`` is searched without a regex."""
    needle = F.substring(pattern, F.lit(2), F.length(pattern) - 2)
    plain = pattern.startswith("%") & pattern.endswith("%") & ~needle.rlike(r"[%_\\]")
    return F.when(plain, F.contains(lower_text, needle)).otherwise(F.like(lower_text, pattern))


def _compare_all(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Pairs of texts and patterns that match, every pattern compared with every text, a bounded number at a time."""
    chunks = -(-patterns.count() // MAX_PATTERNS_PER_PASS) or 1
    dealt = patterns.withColumn("chunk", F.pmod(F.xxhash64("pattern"), F.lit(chunks)))
    found = [texts.join(F.broadcast(dealt.where(F.col("chunk") == chunk)), matches(F.col("lower_text"), F.col("pattern")))
             .select("pattern", "id") for chunk in range(chunks)]
    pairs = found[0]
    for part in found[1:]:
        pairs = pairs.unionByName(part)
    return pairs


def find_patterns(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(pattern, id)`` for every text that matches a pattern.

    ``texts`` has ``id`` (unique) and ``lower_text``, ``patterns`` has distinct
    LIKE patterns in lower case as ``pattern``.  The index holds only trigrams
    that some pattern needs, and is written to the checkpoint folder once: it
    is first counted, then searched.  Matches equal those of a full scan.
    """
    asked = patterns.select("pattern", pattern_trigrams(F.col("pattern")).alias("trigrams")).checkpoint()
    indexed = asked.where(F.size("trigrams") > 0)
    index = index_trigrams(texts, indexed.select(F.explode("trigrams").alias("trigram")).distinct()).checkpoint()
    candidates = rarest_trigrams(indexed, index).join(index, "trigram").select("pattern", "id")
    found = candidates.join(texts, "id").where(matches(F.col("lower_text"), F.col("pattern"))).select("pattern", "id")
    short = asked.where(F.size("trigrams") == 0).select("pattern")
    return found if short.isEmpty() else found.unionByName(_compare_all(texts, short))
