"""Exact removal of repeated passages across and within documents.

A passage repeats when ``window`` consecutive words also start earlier: in a
document with a smaller id, or further up in the same one.  The first
occurrence stays and later ones are cut out.

1. Anchors.  Every document is cut into non-overlapping blocks of half a
   window; any repeat of a full window holds one such block whole.  The blocks
   are indexed by hash and probed with the rolling half-window at every
   position of every document.
2. Extension.  Around each hit the full windows are compared by two 64-bit
   hashes over their words, and the earliest occurrence of each is found.  Windows of
   a document that have an earlier occurrence join up to maximal repeats.

Documents are dealt into groups of bounded size.  A group sends each distinct
hash once, packed by index bucket, so a passage that a third of all documents
share costs one entry per group, not one per document.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.texts import deal, text_bytes

GROUP_BYTES = 16_000_000
_STEP = 0x9E3779B97F4A7C15  # odd multiplier of the rolling hash
_CHECK_STEP = 0xC2B2AE3D27D4EB4F  # and of a second one, which settles whether windows are equal
_BLOCK_START, _REPEATED = np.uint32(1), np.uint32(2)


def rolling(words: np.ndarray, size: int, step: int = _STEP) -> np.ndarray:
    """Hash of each run of ``size`` word hashes, by doubling."""
    done, length = None, 0
    part, span = words, 1
    while size:
        if size & 1:
            if done is None:
                done, length = part, span
            else:
                count = max(0, len(done) - span)
                scale = _power(step, span)
                done = done[:count] * scale + part[length:length + count]
                length += span
        size >>= 1
        if size:
            count = max(0, len(part) - span)
            part = part[:count] * _power(step, span) + part[span:span + count]
            span *= 2
    mixed = done ^ (done >> np.uint64(32))
    mixed = mixed * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _power(step: int, exponent: int) -> np.uint64:
    return np.uint64(pow(step, exponent, 1 << 64))


class Group:
    """The documents of one group, in order of id, with hashes of their words."""

    def __init__(self, table: pa.Table, window: int):
        self.table = table.sort_by([("doc", "ascending")])
        self.texts = [text.split() for text in text_bytes(self.table["text"])]
        self.window = window
        self.counts = np.array([len(words) for words in self.texts], np.int64)
        self.firsts = np.cumsum(self.counts) - self.counts
        flat = (word for words in self.texts for word in words)
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, flat), np.uint64, self.counts.sum())
        self.ids = self.table["doc"].to_numpy()

    def starts(self, size: int) -> np.ndarray:
        """Flat positions at which ``size`` words of one document start."""
        room = np.maximum(self.counts - size + 1, 0)
        return np.repeat(self.firsts - np.cumsum(room) + room, room) + np.arange(room.sum())

    def offsets(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document number and position in the document of flat positions."""
        doc = np.searchsorted(self.firsts, starts, side="right") - 1
        return doc, starts - self.firsts[doc]

    def anchors(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flat position, index bucket and key of the rolling half-window at every position."""
        starts = self.starts(self.window // 2)
        hashes = rolling(self.hashes, self.window // 2)[starts]
        return starts, (hashes >> np.uint64(32)) % np.uint64(buckets), (hashes << np.uint64(2)).astype(np.uint32)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flat position and both hashes of every full window."""
        starts = self.starts(self.window)
        mixed = self.hashes ^ (self.hashes >> np.uint64(29))
        return starts, rolling(self.hashes, self.window)[starts], rolling(mixed, self.window, _CHECK_STEP)[starts]


def _firsts(values: np.ndarray) -> np.ndarray:
    """True where a sorted array has a new value."""
    return np.concatenate([[True], values[1:] != values[:-1]]) if len(values) else np.zeros(0, bool)


def _new_pairs(hashes: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """True where a sorted array of pairs has a new one."""
    return _firsts(hashes) | _firsts(checks)


def _packed(part: int, bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row per bucket with each column's values as bytes; ``bucket`` is sorted."""
    at = np.flatnonzero(_firsts(bucket))
    ends = np.append(at[1:], len(bucket))
    return pa.table({"part": pa.array(np.full(len(at), part, np.int32)), "bucket": pa.array(bucket[at].astype(np.int32)),
                     **{name: pa.array([values[a:b].tobytes() for a, b in zip(at, ends)], pa.binary())
                        for name, values in columns.items()}})


def among(hashes: np.ndarray, checks: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """True for each window that is one of the given pairs of hashes."""
    found = np.isin(hashes, pairs[:, 0])
    able = np.flatnonzero(found)
    both = np.concatenate([pairs, np.stack([hashes[able], checks[able]], axis=1)])
    order = np.lexsort((both[:, 1], both[:, 0]))
    number = np.empty(len(both), np.int64)
    number[order] = np.cumsum(_new_pairs(both[order, 0], both[order, 1]))
    found[able] = np.isin(number[len(pairs):], number[:len(pairs)])
    return found


def _unpacked(table: pa.Table, column: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column, and the row each comes from."""
    pieces = [np.frombuffer(piece, kind) for piece in table[column].to_pylist()]
    sizes = [len(piece) for piece in pieces]
    return np.concatenate([*pieces, np.zeros(0, kind)]), np.repeat(np.arange(len(pieces)), sizes)


def _replies(table: pa.Table, rows: np.ndarray, values: np.ndarray, name: str) -> pa.Table:
    """Values sent back to the groups they came from, one row per group."""
    order = np.argsort(rows, kind="stable")
    rows, values = rows[order], values[order]
    at = np.flatnonzero(_firsts(rows))
    ends = np.append(at[1:], len(rows))
    return pa.table({"part": table["part"].combine_chunks().take(pa.array(rows[at])).cast(pa.int32()),
                     "bucket": table["bucket"].combine_chunks().take(pa.array(rows[at])).cast(pa.int32()),
                     name: pa.array([values[a:b].tobytes() for a, b in zip(at, ends)], pa.binary())})


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = 20,
                   group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Texts without the passages that repeat an earlier one.

    Returns ``doc_id``, ``n_words``, ``n_removed`` (words covered by a repeated
    window) and ``kept_text``, the other words joined by single spaces.  Words
    are whatever stands between ASCII white space, unchanged.  Repeats are
    judged on the input, not on what is left of it.  A null text has no words,
    a document shorter than ``window`` (an even number) repeats nothing.  Rows
    with equal ids are one document at the same place: they do not make each
    other repeats.  Rows without an id count as the earliest.

    The rows exchanged grow with the square of the number of groups, so raise
    ``group_bytes`` with the memory of the executors on large inputs.
    """
    if window < 2 or window % 2:
        raise ValueError(f"window must be a positive even number of words, not {window}")
    source = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(-2 ** 63)).alias("doc"),
                         F.col(text).alias("text"))
    dealt, buckets = deal(source, "text", ["doc", "text"], group_bytes)
    groups = dealt.groupBy("part")

    def probe(key: tuple, table: pa.Table) -> pa.Table:
        group = Group(table, window)
        starts, bucket, key32 = group.anchors(buckets)
        block = group.offsets(starts)[1] % (window // 2) == 0
        code = (bucket << np.uint64(32)) | key32
        order = np.argsort(code, kind="stable")
        code, block = code[order], block[order]
        first = np.flatnonzero(_firsts(code))
        flags = np.where(np.logical_or.reduceat(block, first), _BLOCK_START, 0) if len(first) else np.zeros(0)
        times = np.diff(np.append(first, len(code)))
        code = code[first]
        packed = code.astype(np.uint32) | flags.astype(np.uint32) | np.where(times > 1, _REPEATED, 0).astype(np.uint32)
        return _packed(key[0].as_py(), code >> np.uint64(32), {"anchors": packed})

    def match(key: tuple, table: pa.Table) -> pa.Table:
        packed, rows = _unpacked(table, "anchors", np.uint32)
        order = np.argsort(packed, kind="stable")
        packed, rows = packed[order], rows[order]
        codes = packed & ~(_BLOCK_START | _REPEATED)
        new = _firsts(codes)
        first = np.flatnonzero(new)
        if not len(first):
            return _replies(table, rows, codes, "hits")
        flags = np.bitwise_or.reduceat(packed, first)
        times = np.diff(np.append(first, len(codes)))
        hit = ((flags & _BLOCK_START) > 0) & ((times > 1) | ((flags & _REPEATED) > 0))
        hit = hit[np.cumsum(new) - 1]
        return _replies(table, rows[hit], codes[hit], "hits")

    def extend(key: tuple, table: pa.Table, hits: pa.Table) -> pa.Table:
        group = Group(table, window)
        starts, bucket, key32 = group.anchors(buckets)
        values, rows = _unpacked(hits, "hits", np.uint32)
        hit_codes = (hits["bucket"].to_numpy().astype(np.uint64)[rows] << np.uint64(32)) | values
        marked = np.zeros(len(group.hashes) + 1, np.int64)
        marked[starts[np.isin((bucket << np.uint64(32)) | key32, hit_codes)] + 1] = 1
        before = np.cumsum(marked)
        places, hashes, checks = group.windows()
        near = before[places + window // 2 + 1] > before[places]
        places, hashes, checks = places[near], hashes[near], checks[near]
        order = np.lexsort((checks, hashes))  # places ascend: the first of equal windows is the earliest
        chosen = np.sort(order[_new_pairs(hashes[order], checks[order])])
        places, hashes, checks = places[chosen], hashes[chosen], checks[chosen]
        bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        doc, offset = group.offsets(places[order])
        return _packed(key[0].as_py() if table.num_rows else 0, bucket[order], {
            "windows": hashes[order], "checks": checks[order], "docs": group.ids[doc] if len(doc) else np.zeros(0, np.int64),
            "offsets": offset.astype(np.int32)})

    def settle(key: tuple, table: pa.Table) -> pa.Table:
        hashes, rows = _unpacked(table, "windows", np.uint64)
        checks = _unpacked(table, "checks", np.uint64)[0]
        ids, offsets = _unpacked(table, "docs", np.int64)[0], _unpacked(table, "offsets", np.int32)[0]
        order = np.lexsort((offsets, ids, checks, hashes))
        first = _new_pairs(hashes[order], checks[order])
        lead = order[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(order) else order
        later = order[(ids[order] != ids[lead]) | (offsets[order] != offsets[lead])]
        return _replies(table, rows[later], np.stack([hashes[later], checks[later]], axis=1), "repeats").drop(["bucket"])

    def cut(key: tuple, table: pa.Table, repeats: pa.Table) -> pa.Table:
        group = Group(table, window)
        places, hashes, checks = group.windows()
        repeated = _unpacked(repeats, "repeats", np.uint64)[0].reshape(-1, 2)
        gone = among(hashes, checks, repeated)
        order = np.lexsort((checks, hashes))
        first = _new_pairs(hashes[order], checks[order])
        doc, offset = group.offsets(places)
        doc, offset = group.ids[doc][order] if len(doc) else doc, offset[order]
        lead = np.flatnonzero(first)[np.cumsum(first) - 1] if len(first) else np.zeros(0, int)
        gone[order[(doc != doc[lead]) | (offset != offset[lead])]] = True
        change = np.zeros(len(group.hashes) + 1, np.int64)
        np.add.at(change, places[gone], 1)
        np.add.at(change, places[gone] + window, -1)
        keep = np.cumsum(change)[:-1] == 0
        kept, removed = [], []
        for words, start, count in zip(group.texts, group.firsts, group.counts):
            mask = keep[start:start + count]
            removed.append(int(count - mask.sum()))
            kept.append(b" ".join(compress(words, mask)))
        return pa.table({"doc": group.table["doc"].cast(pa.int64()), "n_words": pa.array(group.counts),
                         "n_removed": pa.array(removed, pa.int64()),
                         "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    anchors = groups.applyInArrow(probe, "part int, bucket int, anchors binary")
    hits = anchors.groupBy("bucket").applyInArrow(match, "part int, bucket int, hits binary")
    windows = groups.cogroup(hits.groupBy("part")).applyInArrow(
        extend, "part int, bucket int, windows binary, checks binary, docs binary, offsets binary")
    repeats = windows.groupBy("bucket").applyInArrow(settle, "part int, repeats binary")
    kept = groups.cogroup(repeats.groupBy("part")).applyInArrow(
        cut, "doc bigint, n_words bigint, n_removed bigint, kept_text string")
    return kept.select(F.when(F.col("doc") > -2 ** 63, F.col("doc")).alias(doc_id), "n_words", "n_removed", "kept_text")
