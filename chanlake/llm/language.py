"""Language identification of mixed-language texts.

A word gets a score per language from its letter trigrams; the script it is
written in narrows the languages that come into question.  The Viterbi
algorithm then labels the words of a text, with a penalty for each switch of
language, so that stray words don't break a passage while real passages in
another language are found.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.texts import add_columns, text_bytes

UNKNOWN = "und"
TRIGRAMS = 1 << 16
CACHED_WORDS = 400_000
WORDS_AT_ONCE = 400_000
_LETTER = regex.compile(r"\p{L}")
_SPACES = bytes.maketrans(bytes(b for b in range(128) if not chr(b).isalpha()),
                          b" " * sum(not chr(b).isalpha() for b in range(128)))
# First code point of each script's main ranges, in order.
SCRIPTS = [(0x0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"),
           (0x600, "arabic"), (0x900, "devanagari"), (0x980, "bengali"), (0xE00, "thai"), (0xE80, "other"),
           (0x1200, "ethiopic"), (0x13A0, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
           (0x3040, "japanese"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
           (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFE00, "other")]
_SCRIPT_STARTS = [start for start, _ in SCRIPTS]


def script_of(word: str) -> str:
    return SCRIPTS[bisect_right(_SCRIPT_STARTS, ord(word[0])) - 1][1]


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of letters and of anything outside ASCII."""
    return text.decode().lower().encode().translate(_SPACES).split()


def trigram_numbers(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all words (one around each byte), and where each word's begin."""
    joined = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    codes = (joined[:-2] * 0x9E3779B1 + joined[1:-1] * 0x85EBCA6B + joined[2:] * 0xC2B2AE35) & 0xFFFFFFFF
    codes = ((codes ^ (codes >> 15)) * 0x2C1B3C6D & 0xFFFFFFFF) >> 16
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 1) - lengths - 1
    inside = np.ones(len(codes), bool)
    inside[(starts + lengths)[:-1]] = False
    return codes[inside] % TRIGRAMS, np.cumsum(lengths) - lengths


@dataclass
class LanguageModel:
    """Log-probability of each hashed trigram per language, and the scripts each language is written in."""

    languages: list[str]
    weights: np.ndarray
    scripts: dict[str, np.ndarray]

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """One row per word with a score per language; languages not written in its script are ruled out."""
        numbers, starts = trigram_numbers(words)
        scores = np.add.reduceat(self.weights[numbers], starts, axis=0)
        for place, word in enumerate(words):
            if word[0] > 127:
                scores[place] += self.scripts.get(script_of(word.decode()), 0)
            else:
                scores[place] += self.scripts.get("latin", 0)
        return scores


RULED_OUT = -1e4


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = 1000) -> LanguageModel:
    """A model from a random sample of about ``rows_per_language`` distinct whole texts of each label in ``lang``.

    Rows without a text or label are left out, and copies of a text count once.
    The sample is chosen by hash of the text, so the same texts give the same
    model; the text with the smallest hash is always in it, so no label is missed.
    """
    labelled = (docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
                .withColumn("hash", F.xxhash64("text")))
    found = (labelled.select("lang", "hash").distinct().groupBy("lang")
             .agg(F.count("*").alias("count"), F.min("hash").alias("least")).collect())
    counts = {row["lang"]: row["count"] for row in found}
    if not counts:
        return LanguageModel([], np.zeros((TRIGRAMS, 0), np.float32), {})
    share = F.create_map(*(F.lit(part) for name, count in counts.items()
                           for part in (name, min(1.0, rows_per_language / count))))
    first = F.create_map(*(F.lit(part) for row in found for part in (row["lang"], row["least"])))
    chosen = (F.pmod("hash", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000) | (F.col("hash") == first[F.col("lang")])
    sample = labelled.where(chosen).groupBy("lang", "hash").agg(F.min("text").alias("text"))

    def count(key: tuple, table: pa.Table) -> pa.Table:
        totals, scripts = np.zeros(TRIGRAMS, np.int64), {}
        for text in text_bytes(table["text"]):
            if words := split_words(text):
                totals += np.bincount(trigram_numbers(words)[0], minlength=TRIGRAMS)
                for word in words:
                    name = "latin" if word[0] < 128 else script_of(word.decode())
                    scripts[name] = scripts.get(name, 0) + 1
        written = [name for name, times in scripts.items() if times >= 0.01 * sum(scripts.values())]
        return pa.table({"lang": [key[0].as_py()], "totals": [totals.tobytes()], "scripts": [written]})

    rows = sorted(sample.groupBy("lang").applyInArrow(count, "lang string, totals binary, scripts array<string>")
                  .collect(), key=lambda row: row["lang"])
    totals = np.stack([np.frombuffer(row["totals"], np.int64) for row in rows], axis=1) + 0.5
    weights = np.log(totals / totals.sum(axis=0))
    weights -= weights.mean(axis=1, keepdims=True)
    scripts = {name: np.array([0 if name in row["scripts"] else RULED_OUT for row in rows], np.float32)
               for name in {name for row in rows for name in row["scripts"]}}
    return LanguageModel([row["lang"] for row in rows], weights.astype(np.float32), scripts)


def viterbi(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of each word, for texts of ``counts`` words whose ``scores`` follow each other.

    All texts advance together, word by word, the longest ones first.
    """
    order = np.argsort(-counts, kind="stable")
    firsts = (np.cumsum(counts) - counts)[order]
    active = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    came_from, labels = [], np.zeros(len(scores), np.int16)
    for step, texts in enumerate(active):
        best = best[:texts]
        top = best.argmax(axis=1)
        switched = best[np.arange(texts), top][:, None] - penalty
        stay = best >= switched
        came_from.append(np.where(stay, np.arange(scores.shape[1]), top[:, None]).astype(np.int16))
        best = np.where(stay, best, switched) + scores[firsts[:texts] + step]
        if step + 1 == len(active) or active[step + 1] < texts:
            done = slice(active[step + 1] if step + 1 < len(active) else 0, texts)
            labels[firsts[done] + step] = best[done].argmax(axis=1)
    for step in range(len(active) - 1, 0, -1):
        texts = np.arange(active[step])
        labels[firsts[:active[step]] + step - 1] = came_from[step][texts, labels[firsts[:active[step]] + step]]
    return labels


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 12.0) -> DataFrame:
    """``docs`` with the language of each whole text; columns with the added names are replaced.

    Adds ``lang_pred`` (the language of most letters), ``score`` (its share of
    them, 0 to 1) and ``lang_spans`` (word positions [start, end) by language).
    A text that is null or has no letter is ``und`` with score 0 and no spans,
    as is every text if the model has learned no language.
    """
    added = "lang_pred string, score double, lang_spans array<struct<lang: string, start: int, end: int>>"

    def work():
        known: dict[bytes, int] = {}
        # Scores by language and number of letters of each known word.
        table = [np.zeros((0, len(model.languages)), np.float32), np.zeros(0, np.int64)]

        def look_up(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
            new = list(set().union(*words).difference(known))
            if len(known) + len(new) > CACHED_WORDS:
                known.clear()
                table[:] = [part[:0] for part in table]
                new = list(set().union(*words))
            if new:
                known.update(zip(new, range(len(known), len(known) + len(new))))
                letters = np.fromiter((len(_LETTER.findall(word.decode())) for word in new), np.int64, len(new))
                table[:] = [np.concatenate(pair) for pair in zip(table, (model.word_scores(new), letters))]
            total = sum(map(len, words))
            places = np.fromiter((known[word] for found in words for word in found), np.int64, total)
            return table[0][places], table[1][places]

        def label(words: list[list[bytes]]) -> Iterator[tuple]:
            counts = np.array([len(found) for found in words], np.int64)
            scores, sizes = look_up(words)
            labels = viterbi(scores, counts, penalty)
            first = 0
            for count in counts:
                own, weights = labels[first:first + count], sizes[first:first + count]
                first += count
                if not count:
                    yield UNKNOWN, 0.0, []
                    continue
                letters = np.bincount(own, weights=weights, minlength=len(model.languages))
                cuts = np.concatenate([[0], np.flatnonzero(own[1:] != own[:-1]) + 1, [count]])
                yield (model.languages[letters.argmax()], float(letters.max() / letters.sum()),
                       [{"lang": model.languages[own[start]], "start": int(start), "end": int(end)}
                        for start, end in zip(cuts, cuts[1:])])

        def compute(texts: list[bytes]) -> tuple[list, list, list]:
            rows, waiting, size = [], [], 0
            for text in texts:
                usable = model.languages and _LETTER.search(text.decode())
                waiting.append(split_words(text) if usable else [])
                size += len(waiting[-1])
                if size >= WORDS_AT_ONCE:
                    rows += label(waiting)
                    waiting, size = [], 0
            rows += label(waiting)
            return tuple(map(list, zip(*rows))) if rows else ([], [], [])

        return compute

    return add_columns(docs, text, added, work)
