"""Prices quoted in posts, by the object classes detected in their photos."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.functions.dates import utc_date


def quoted_prices(text: Column, currency: str) -> Column:
    """All prices in a text: a number, spaces, tabs or line breaks, and the currency as a word of its own.

    Commas in a number are ignored; a number with several points is no price.
    """
    quoted = rf"(?<![0-9,.])([0-9,.]+)[ \t\r\n]*(?iu:{re.escape(currency)})(?![\p{{L}}\p{{Nd}}])"
    numbers = F.transform(F.regexp_extract_all(text, F.lit(quoted), F.lit(1)), lambda found: F.replace(found, F.lit(","), F.lit("")))
    return F.transform(F.filter(numbers, lambda found: found.rlike(r"^[0-9]+(\.[0-9]+)?$")), lambda found: found.cast("double"))


def product_prices(fct: DataFrame, fct_detections: DataFrame, currency: str = "ETB") -> DataFrame:
    """Per detected class and month: posts that quote prices, how many prices, and their median.

    A post counts for each distinct class found in its photos.
    """
    month = F.date_format(utc_date(F.col("full_message_timestamp")), "yyyy-MM")
    quotes = (fct.select("message_id", month.alias("month"), quoted_prices(F.col("message_text"), currency).alias("prices"))
              .select("message_id", "month", F.posexplode("prices").alias("place", "price")))
    classes = (fct_detections.where("detected_object_class IS NOT NULL").select("message_id", "detected_object_class").distinct())
    return (quotes.join(classes, "message_id").groupBy("detected_object_class", "month")
            .agg(F.count_if(F.col("place") == 0).alias("posts"), F.count("*").alias("prices"),
                 F.median("price").alias("median_price")))
