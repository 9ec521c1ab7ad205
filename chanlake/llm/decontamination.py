"""Benchmark decontamination: find benchmark passages inside documents.

Every run of ``window`` consecutive words of a benchmark item is a test string
(an item with fewer words is one test string).  Documents are searched for all
test strings at once in the manner of Wu and Manber: a table of shifts for the
last two words in view skips positions where no test string can end, the words
at a possible end select a bucket of test strings, and each of these is
compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.texts import add_columns, plain_words

BLOCK_WORDS = 2


class StringTable:
    """Shift table and suffix buckets for test strings of one length."""

    def __init__(self, strings: Iterable[tuple[bytes, ...]], length: int):
        self.length = length
        self.block = min(BLOCK_WORDS, length)
        self.skip = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = defaultdict(list)
        for string in strings:
            for end in range(self.block, length + 1):
                block = string[end - self.block:end]
                self.shifts[block] = min(self.shifts.get(block, self.skip), length - end)
            self.buckets[string[-self.block:]].append(string)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """(start, test string) of every occurrence, overlapping ones included."""
        shifts, skip, block, length = self.shifts.get, self.skip, self.block, self.length
        end, stop = length, len(words)
        while end <= stop:
            last = tuple(words[end - block:end])
            shift = shifts(last, skip)
            if shift:
                end += shift
                continue
            seen = tuple(words[end - length:end])
            for string in self.buckets[last]:
                if string == seen:
                    yield end - length, string
            end += 1


class Benchmark:
    """All test strings of some benchmark items, by length, with the items they come from."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int):
        self.owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = plain_words((text or "").encode())
            length = min(window, len(words))
            for start in range(len(words) - length + 1 if words else 0):
                self.owners[tuple(words[start:start + length])].add(item)
        by_length = defaultdict(list)
        for string in self.owners:
            by_length[len(string)].append(string)
        self.tables = [StringTable(strings, length) for length, strings in sorted(by_length.items())]

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word spans covered by test strings, and the items these belong to."""
        found = [(start, string) for table in self.tables for start, string in table.find(words)]
        items = {item for _, string in found for item in self.owners[string] if item is not None}
        return merge_spans((start, start + len(string)) for start, string in found), items


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching [start, end) spans joined, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def item_blocks(benchmark: DataFrame, item: str, text: str, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items in blocks of at most ``block_chars`` characters (or one longer item)."""
    block, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        length = len(row[1] or "")
        if block and size + length > block_chars:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += length
    yield block


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                            item_text: str = "text", window: int = 10, block_chars: int = 8_000_000) -> DataFrame:
    """``docs`` with the benchmark passages found in each whole text.

    Adds ``n_words``, ``hit_spans`` (word positions [start, end) covered by a
    test string) and ``hit_items`` (ids of the items found, as sorted strings);
    input columns with these names are replaced.  A null or empty text has no
    words and no hits.  Repeated items count once.  An item without an id takes
    part in the spans but is not listed.

    The benchmark is sent to the tasks in blocks of ``block_chars`` characters,
    one pass over the documents for each, so a task never holds more than that.
    """
    added = "n_words bigint, hit_spans array<struct<start: int, end: int>>, hit_items array<string>"
    found = docs
    for number, items in enumerate(item_blocks(benchmark, item, item_text, block_chars)):
        def work(items=items):
            tables = Benchmark(items, window)

            def compute(texts: list[bytes]) -> tuple[list, list, list]:
                counts, spans, names = [], [], []
                for words in map(plain_words, texts):
                    hits, owners = tables.search(words)
                    counts.append(len(words))
                    spans.append([{"start": start, "end": end} for start, end in hits])
                    names.append(sorted(owners))
                return counts, spans, names

            return compute

        if number:
            found = found.withColumnsRenamed({"hit_spans": "_spans", "hit_items": "_items"})
        found = add_columns(found, text, added, work)
        if number:
            found = (found.withColumn("hit_spans", _union_spans(F.concat("_spans", "hit_spans")))
                     .withColumn("hit_items", F.array_sort(F.array_union("_items", "hit_items")))
                     .drop("_spans", "_items"))
    return found


def _union_spans(spans):
    """Overlapping or touching spans of an array joined."""
    joined = F.aggregate(
        F.array_sort(spans), F.expr("cast(array() as array<struct<start: int, end: int>>)"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (span["start"] <= F.element_at(done, -1)["end"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["end"], span["end"]).alias("end")))),
        ).otherwise(F.concat(done, F.array(span))))
    return F.when(F.size(spans) > 0, joined).otherwise(spans)


def hit_words(spans="hit_spans"):
    """Number of words that the spans cover."""
    return F.aggregate(F.col(spans), F.lit(0).cast("bigint"),
                       lambda total, span: total + (span["end"] - span["start"]))
