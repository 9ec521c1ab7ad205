"""Numbers read as text keep the spelling that the document gives them."""

import json
import random

import pytest
from pyspark.sql import functions as F

from chanlake.functions.json import field_as_spelled
from chanlake.operators.staging import stg_messages


class Number(str):
    """A number by its spelling."""


def as_text(value):
    return value if value is None or isinstance(value, str) else {True: "true", False: "false"}[value]


def test_spelling_of_any_field(spark):
    draw = random.Random(2)
    values = ["1.50", "1e3", "100.0", "-0.10", "2E-7", "7", "-12", "1234567890123456789012", '"5.10"', '"a \\"x\\": 1.0, "', "null",
              "true", '"\\\\"', '"' + "long 1.5 " * 2000 + '"', '{"sender_id": 9.90}', "[1.5]"]
    texts = []
    for _ in range(300):
        fields = [(draw.choice(["sender_id", "id", "x", "sender_id 2.0"]), draw.choice(values)) for _ in range(draw.randrange(1, 6))]
        fields.append(("sender_id", draw.choice(values[:14])))
        draw.shuffle(fields)
        texts.append("{" + ", ".join(f'"{key}" : {value}' for key, value in fields) + "}")
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    read = docs.select("n", field_as_spelled("text", F.try_parse_json("text"), "sender_id").alias("found"))
    for number, found in read.collect():
        want = json.loads(texts[number], parse_int=Number, parse_float=Number)["sender_id"]
        if not isinstance(want, (dict, list)):
            assert found == as_text(want), texts[number][:200]


@pytest.mark.parametrize("options", [{}, {"views": "lenient"}, {"key_aliases": False}])
def test_staged_senders(spark, options):
    raw = [(place, f'{{"sender_id":{number},"message":"hello","views":3}}') for place, number in enumerate(["1.50", "1e3", "100.0", "42"])]
    messages = spark.createDataFrame(raw, "message_id bigint, raw_json string").selectExpr(
        "*", "'shop' AS channel_username", "timestamp'2024-01-01' AS message_timestamp")
    rows = stg_messages(messages, **options).orderBy("message_id").collect()
    assert [(row.sender_id, row.message_views) for row in rows] == [("1.50", 3), ("1e3", 3), ("100.0", 3), ("42", 3)]
