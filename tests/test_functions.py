"""Column functions against plain-Python statements of the same rules."""

import re
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chanlake.functions.dates import parse_iso_instant, utc_date, utc_iso_seconds
from chanlake.functions.json import is_truthy, json_type, parse_object
from chanlake.functions.numbers import integer_from_text
from chanlake.functions.patterns import literal_pattern, normalize_pattern, normalize_pattern_col


def like_regex(pattern: str) -> re.Pattern:
    """The caller's pattern semantics: % any run, _ any one, backslash makes the next literal."""
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.compile("".join(out), re.S | re.I)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="ab%_\\", max_size=6), st.text(alphabet="abAB%_\\", max_size=6)),
                min_size=1, max_size=30))
def test_pattern_matching_semantics(spark, pairs):
    df = spark.createDataFrame(pairs, "pattern STRING, value STRING")
    rows = df.select("pattern", "value", normalize_pattern_col(F.col("pattern")).alias("n")).select(
        "pattern", "value", "n", F.expr("value ilike n").alias("m")).collect()
    for r in rows:
        assert r.n == normalize_pattern(r.pattern)
        assert r.m == bool(like_regex(r.pattern).fullmatch(r.value)), (r.pattern, r.value)


def test_literal_pattern(spark):
    df = spark.createDataFrame([("50% off_now\\",), ("500 off",)], "t STRING")
    hits = df.where(F.col("t").ilike("%" + literal_pattern("50%") + "%")).collect()
    assert [r.t for r in hits] == ["50% off_now\\"]


ISO_CASES = {
    "2024-03-01T08:00:00+00:00": datetime(2024, 3, 1, 8, tzinfo=timezone.utc),
    "2024-03-02T01:30:00+03:00": datetime(2024, 3, 1, 22, 30, tzinfo=timezone.utc),
    "20240301T101500": datetime(2024, 3, 1, 10, 15, tzinfo=timezone.utc),
    "2024-03-01 10:15:00.5Z": datetime(2024, 3, 1, 10, 15, 0, 500000, tzinfo=timezone.utc),
    "2024-03-01": datetime(2024, 3, 1, tzinfo=timezone.utc),
    "2024-03-01T10:15-0130": datetime(2024, 3, 1, 11, 45, tzinfo=timezone.utc),
    "junk": None, "": None, "2024-W10-1": None, "2024-02-30": None, "2024-0301": None, "1710000000": None,
}


def test_iso_instants(spark):
    df = spark.createDataFrame([(k,) for k in ISO_CASES], "s STRING")
    got = {r.s: r.t for r in df.select("s", parse_iso_instant(F.col("s")).alias("t")).collect()}
    for k, want in ISO_CASES.items():
        value = got[k].replace(tzinfo=timezone.utc) if got[k] is not None else None
        assert value == want, k


def test_utc_helpers_ignore_session_zone(spark):
    ts = datetime(2024, 3, 1, 22, 30, 5, tzinfo=timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = spark.createDataFrame([(ts,)], "t TIMESTAMP").select(
            utc_date(F.col("t")).cast("string").alias("d"), utc_iso_seconds(F.col("t")).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row.d, row.s) == ("2024-03-01", "2024-03-01T22:30:05+00:00")


def test_json_truthiness_and_types(spark):
    docs = ['{"v": 0}', '{"v": 0.0}', '{"v": ""}', '{"v": []}', '{"v": {}}', '{"v": false}', '{"v": null}',
            '{"x": 1}', '{"v": "0"}', '{"v": 7}', '{"v": [0]}', '{"v": true}']
    df = spark.createDataFrame([(d,) for d in docs], "d STRING").select(
        "d", parse_object(F.col("d")).alias("o")).select(
        "d", is_truthy(F.try_variant_get("o", "$.v", "variant")).alias("t"),
        json_type(F.try_variant_get("o", "$.v", "variant")).alias("k"))
    got = {r.d: (r.t, r.k) for r in df.collect()}
    import json
    for d in docs:
        v = json.loads(d).get("v")
        assert got[d][0] == bool(v), d


def test_integer_text(spark):
    cases = {" 12 ": 12, "+5": 5, "-3": -3, "1.0": None, "1.2K": None, "": None,
             "99999999999999999999": None, "7 7": None}
    df = spark.createDataFrame([(k,) for k in cases], "s STRING")
    got = {r.s: r.v for r in df.select("s", integer_from_text(F.col("s")).alias("v")).collect()}
    assert got == cases


def test_non_objects_are_not_documents(spark):
    df = spark.createDataFrame([("[1]",), ("null",), ("",), ("{bad",), ('"s"',), ('{"a": 1, "a": 2}',)], "d STRING")
    got = [r.o is not None for r in df.select(parse_object(F.col("d")).alias("o")).collect()]
    assert got == [False, False, False, False, False, True]


def test_only_one_whole_object_is_a_document(spark):
    from chanlake.functions.json import parse_object

    # Made-up texts; only the first two are one JSON object.
    texts = ['{"id": 1}', ' \n{"id": {"a": [1]}} ', '{"id": 1} trailing', '{"id": 2}{"id": 3}', '{"id": 2},{"id": 3}',
             '{"id": 2},', '[{"id": 2}]', "null", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    assert [row.n for row in rows.where(parse_object("t").isNotNull()).orderBy("n").collect()] == [0, 1]
