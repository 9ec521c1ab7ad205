"""Secrets in texts: known formats, and strings that look random to a character Markov model.

Everything runs as Spark expressions.  Two first-order models give the
probability of each character after the one before: one for random strings,
one for ordinary identifiers.  A string whose log-likelihood ratio between the
two is high enough is reported although no known format matches it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.llm.spans import matches

# Known formats, in order of precedence: kind, pattern, least length, group whose length counts.
FORMATS = [
    ("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 1),
    ("access", r"AKIA[A-Z0-9]+", 20, 0),
    ("hex", r"[0-9a-f]{24,}", 24, 0),
]
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
SMOOTHING = 0.5
ALPHABET = 66  # characters a candidate can hold, and its start


def known_spans(text: Column) -> Column:
    """Spans of the known formats, by start and then by the order of the formats."""
    def spans(kind: str, pattern: str, least: int, group: int) -> Column:
        long_enough = F.filter(matches(text, F.lit(pattern), group), lambda found: F.length(found["value"]) >= least)
        return F.transform(long_enough, lambda found: F.struct(found["start"], found["end"], F.lit(kind).alias("kind")))

    return sort_spans(F.concat(*(spans(*known) for known in FORMATS)))


def sort_spans(spans: Column) -> Column:
    """Spans by start, then by kind: known formats in their order, others last."""
    ranks = F.create_map(*(F.lit(part) for rank, (kind, *_) in enumerate(FORMATS) for part in (kind, rank)))
    keyed = F.transform(spans, lambda span: F.struct(
        span["start"].alias("start"), F.coalesce(ranks[span["kind"]], F.lit(len(FORMATS))).alias("rank"),
        span["end"].alias("end"), span["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind")))


def transitions(value: Column) -> Column:
    """Each character of a string with the one before it; the first follows a blank."""
    return F.regexp_extract_all(F.concat(F.lit(" "), value), F.lit("(?s)(?=(..))"), F.lit(1))


def train(samples: DataFrame, value: str = "value", random: str = "is_random") -> dict[str, float]:
    """Log-likelihood ratio of each pair of neighbouring characters, from labelled strings.

    Counts all samples.  The result has at most one entry per pair of
    characters that candidates can hold, and ``""`` for unseen pairs.
    """
    pairs = (samples.where(F.length(value) > 0).select(random, F.explode(transitions(F.col(value))).alias("pair"))
             .groupBy(random, "pair").count().where(F.col("pair").rlike(r"^[ A-Za-z0-9+/_=-]{2}$")).collect())
    counts = {(bool(row[random]), row["pair"]): row["count"] for row in pairs}
    before: dict[tuple[bool, str], int] = {}
    for (label, pair), times in counts.items():
        before[label, pair[0]] = before.get((label, pair[0]), 0) + times

    def log_probability(label: bool, pair: str) -> float:
        return math.log((counts.get((label, pair), 0) + SMOOTHING)
                        / (before.get((label, pair[0]), 0) + SMOOTHING * ALPHABET))

    ratios = {pair: log_probability(True, pair) - log_probability(False, pair) for _, pair in counts}
    return {**ratios, "": 0.0}


def random_strings(text: Column) -> Column:
    """Strings as random as a hash of the text, in the alphabets that keys and tokens are written in."""
    digest = F.sha2(text, 256)
    mixed = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    return F.array(mixed, F.translate(mixed, "+/", "-_"), F.translate(mixed, "+/", "09"),
                   F.translate(F.upper(mixed), "+/", "27"), F.translate(F.lower(mixed), "+/", "27"), digest, F.upper(digest))


def identifiers(text: Column) -> Column:
    """Names put together from words of the text, numbers and dates, as in code, paths and links."""
    words = F.regexp_extract_all(text, F.lit("[A-Za-z]{2,12}"), F.lit(0))
    code = F.pmod(F.xxhash64(text), F.lit(1_000_000_007))

    def word(place: int) -> Column:
        return F.lower(F.get(words, ((code + 7 * place) % F.size(words)).cast("int")))

    number, day = (code % 10_000).cast("string"), F.date_add(F.lit("2000-01-01").cast("date"), (code % 12_000).cast("int"))
    one, two, three = word(0), word(1), word(2)
    names = F.array(
        F.concat_ws("_", one, two, three, number), F.concat_ws("-", one, two, day), F.concat_ws("/", one, two, day, three),
        F.concat(one, F.initcap(two), F.initcap(three), number), F.upper(F.concat_ws("_", two, one, number)),
        F.concat_ws("/", one, F.date_format(day, "yyyy/MM/dd"), F.concat_ws("-", two, three)),
        F.concat(one, F.date_format(day, "yyyyMMdd"), F.lit("-"), F.lpad(number, 6, "0")), F.concat_ws("=", one, two, number),
        F.concat(*(F.repeat(F.lit(line), F.lit(10)) for line in "-=_+/"), number))
    return F.when(F.size(words) > 0, F.concat(names, F.regexp_extract_all(text, F.lit("[A-Za-z_]{8,}"), F.lit(0))))


def training_samples(docs: DataFrame, text: str = "text", share: float = 0.05) -> DataFrame:
    """Labelled strings for ``train``, from a ``share`` of the texts that is chosen by hash.

    Random strings come from hashes of these texts, ordinary identifiers from
    their words (see ``random_strings`` and ``identifiers``).
    """
    chosen = docs.select(F.col(text).alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(10_000)) < share * 10_000)
    labelled = F.array(F.struct(random_strings(F.col("text")).alias("values"), F.lit(True).alias("is_random")),
                       F.struct(identifiers(F.col("text")).alias("values"), F.lit(False).alias("is_random")))
    return (chosen.where("text IS NOT NULL").select(F.inline(labelled))
            .select(F.explode("values").alias("value"), "is_random"))


def _pair_table(ratios: dict[str, float]) -> Column:
    """The ratios as an array over the codes of both characters (7 bits each), folded to one constant by Spark."""
    unseen = ratios.get("", 0.0)
    values = [f"{ratios.get(chr(code >> 7) + chr(code & 127), unseen):.4f}" for code in range(1 << 14)]
    return F.split(F.lit(" ".join(values)), " ").cast("array<double>")


def find_secrets(docs: DataFrame, ratios: dict[str, float], text: str = "text", threshold: float = 1.0) -> DataFrame:
    """``docs`` with the secrets of each whole text; input columns with the added names are replaced.

    ``known_secrets`` holds spans of known formats, ``secrets`` these and the
    strings of 20 characters or more, with a digit and outside known spans, for
    which the mean log-likelihood ratio per character is over ``threshold``
    (kind ``random``).  A span has ``start``, ``end`` (code points, end
    exclusive) and ``kind``.  A null or empty text has none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    table = _pair_table(ratios)
    found = (docs.drop("known_secrets", "secrets", "_candidates")
             .withColumn("known_secrets", known_spans(whole))
             .withColumn("_candidates", matches(whole, F.lit(CANDIDATE))))

    def looks_random(value: Column) -> Column:
        total = F.aggregate(transitions(value), F.lit(0.0), lambda total, pair: total + F.get(
            table, F.ascii(pair) * 128 + F.ascii(F.substr(pair, F.lit(2)))))
        return value.rlike("[0-9]") & (total > threshold * F.length(value))

    fresh = F.filter("_candidates", lambda item: ~F.exists(
        "known_secrets", lambda span: (span["start"] < item["end"]) & (item["start"] < span["end"]))
        & looks_random(item["value"]))
    added = F.transform(fresh, lambda item: F.struct(item["start"], item["end"], F.lit("random").alias("kind")))
    return found.withColumn("secrets", sort_spans(F.concat("known_secrets", added))).drop("_candidates")


def span_list(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span (overlaps count once) replaced by ``mark``."""
    done = F.aggregate(
        spans, F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        lambda state, span: F.when(span["end"] <= state["end"], state).otherwise(F.struct(
            F.concat(state["text"], F.when(span["start"] >= state["end"], F.concat(
                F.substr(text, state["end"] + 1, span["start"] - state["end"]), F.lit(mark))).otherwise(F.lit("")))
            .alias("text"), span["end"].alias("end"))))
    return F.when(F.size(spans) > 0, F.concat(done["text"], F.substr(text, done["end"] + 1, F.length(text)))).otherwise(text)
