"""Positions of pattern matches, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: Column, group: int = 0) -> Column:
    """All matches from left to right, as structs of start, end and text; ``value`` is the text of ``group``.

    Positions are code points; between two matches lies one piece of the text
    split at the pattern, which gives the distance.
    """
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(group)) if group else whole
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("value"))
    found = F.aggregate(
        F.arrays_zip(whole.alias("whole"), values.alias("value"), F.slice(gaps, 1, F.size(whole)).alias("gap")),
        F.array(start),
        lambda done, item: F.concat(done, F.array(F.struct(
            (F.element_at(done, -1)["end"] + F.length(item["gap"])).alias("start"),
            (F.element_at(done, -1)["end"] + F.length(item["gap"]) + F.length(item["whole"])).alias("end"),
            item["value"].alias("value")))))
    none = F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)")
    return F.when(F.rlike(text, pattern), F.slice(found, 2, F.size(whole))).otherwise(none)
