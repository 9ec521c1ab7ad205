"""Profiling the stored JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions.json import json_type, json_value_text


def document_keys(raw_messages: DataFrame) -> DataFrame:
    """One row per message and top-level key: json_key, json_type, json_value.

    With repeated keys the last counts; object and array values are given as
    their JSON text.
    """
    entries = raw_messages.select(
        "message_id",
        F.explode(F.try_parse_json("raw_json").try_cast("map<string,variant>")).alias("json_key", "_v"))
    return entries.select("message_id", "json_key", json_type("_v").alias("json_type"),
                          json_value_text("_v").alias("json_value"))


# Reference SQL (DuckDB) over the stored raw messages, for tests of the profile.
DOCUMENT_KEYS_SQL = """
SELECT m.message_id, e.key AS json_key,
       CASE json_type(e.value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       json_extract_string(e.value, '$') AS json_value
FROM stored_messages m, json_each(m.raw_json) e
"""
