"""The trigram index finds exactly what comparing every pattern with every text finds."""

import random

from pyspark.sql import functions as F

from chanlake.operators import trigram_index

ALPHABET = ["a", "b", "c", "ab", "é", "🙂", "ቃ", "σς", "%", "_", "\\", " ", "\n", "."]


def test_matches_of_a_full_scan(spark):
    draw = random.Random(11)
    texts = [(number, "".join(draw.choices(ALPHABET, k=draw.randrange(0, 30)))) for number in range(400)]
    texts += [(1000, "x" * 50_000 + "needle"), (1001, None)]
    literal = ["".join("\\" + char if char in "%_\\" else char for char in "".join(draw.choices(ALPHABET, k=length)))
               for length in (1, 2, 2, 3, 3, 3, 4, 4, 5, 6) for _ in range(6)]
    patterns = {f"%{part}%" for part in literal} | {f"%{one}%{two}%" for one, two in zip(literal, literal[7:])}
    patterns |= {"%", "%_%", "%a_b%", "%___%", "%needle%", "%absent from all%", "ab%", "%c_a_b%"}
    posts = spark.createDataFrame(texts, "id int, lower_text string")
    asked = spark.createDataFrame([(pattern,) for pattern in patterns], "pattern string")
    found = {tuple(row) for row in trigram_index.find_patterns(posts, asked).collect()}
    scanned = posts.crossJoin(asked).where(F.expr("lower_text LIKE pattern")).select("pattern", "id").collect()
    assert found == {tuple(row) for row in scanned}
    assert len({pattern for pattern, _ in found}) > 30


def test_nothing_to_search(spark):
    posts = spark.createDataFrame([(1, "some text")], "id int, lower_text string")
    asked = spark.createDataFrame([("%some%",)], "pattern string")
    assert trigram_index.find_patterns(posts.where("false"), asked).collect() == []
    assert trigram_index.find_patterns(posts, asked.where("false")).collect() == []
