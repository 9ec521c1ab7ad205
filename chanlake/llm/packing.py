"""Packing token sequences: first-fit decreasing in random groups of documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.texts import deal, text_bytes
from chanlake.llm.tokens import TEXTS_AT_ONCE, packed_ids, piece_cache

GROUP_BYTES = 8_000_000
# Special tokens, and accents on their own: some join a small letter but not its capital.  Other texts are put in
# lower case first, which leaves fewer different words to keep.
CASED = b"<|", b"\xcc", b"\xcd"
Piece = tuple[int, int, int]  # document, start, length


class Bins:
    """Open bins in a tournament tree: each inner node knows the largest room below it."""

    def __init__(self, most: int, capacity: int):
        self.leaves = 1 << max(0, (most - 1).bit_length())
        self.room = [capacity] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Put ``size`` into the first bin that has room for it; returns the bin."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        room[node] -= size
        bin_number = node - self.leaves
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return bin_number


def pack(lengths: list[int], capacity: int, least_cut: int) -> list[list[Piece]]:
    """Sequences of pieces that hold ``lengths`` tokens of each document.

    Full sequences are cut off first; the rests go by first-fit decreasing.
    Then the emptiest sequences are dissolved into gaps of ``least_cut`` tokens
    or more, and the one that stays partly filled is cut at powers of two.
    """
    full = [[(doc, start, capacity)] for doc, length in enumerate(lengths)
            for start in range(0, length - capacity + 1, capacity)]
    rests = sorted(((length % capacity, doc) for doc, length in enumerate(lengths) if length % capacity),
                   key=lambda rest: (-rest[0], rest[1]))
    bins = Bins(len(rests), capacity)
    partly: dict[int, list[Piece]] = {}
    for size, doc in rests:
        partly.setdefault(bins.take(size), []).append((doc, lengths[doc] - size, size))
    sequences = sorted(partly.values(), key=lambda pieces: -sum(piece[2] for piece in pieces))
    room = [capacity - sum(piece[2] for piece in pieces) for pieces in sequences]
    front, back = 0, len(sequences) - 1
    while front < back:
        if room[front] < least_cut:
            front += 1
        elif not sequences[back]:
            back -= 1
        else:
            doc, start, length = sequences[back].pop()
            moved = min(length, room[front])
            if moved < length:
                sequences[back].append((doc, start, length - moved))
            sequences[front].append((doc, start + length - moved, moved))
            room[front] -= moved
            room[back] += moved
    last = [sequences.pop(back)] if sequences and room[back] >= least_cut else []
    return full + [pieces for pieces in sequences if pieces] + [part for pieces in last for part in powers_of_two(pieces)]


def powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """The pieces recut into sequences whose lengths are falling powers of two."""
    left = sum(piece[2] for piece in pieces)
    pieces, sequences = pieces[::-1], []
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequences.append([])
        while room:
            doc, start, length = pieces.pop()
            taken = min(length, room)
            sequences[-1].append((doc, start, taken))
            if taken < length:
                pieces.append((doc, start + taken, length - taken))
            room -= taken
    return sequences


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text", doc_id: str = "doc_id",
                   capacity: int = 4096, least_cut: int = 32, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """All documents as pieces of training sequences of at most ``capacity`` tokens.

    A document is its ids by ``tokenizer`` (the path of a file of the
    tokenizers library that ignores case, splits at white space and drops it), without added
    tokens, then ``end_id``.  Returns one row per piece: ``doc_id``, ``start``
    (tokens of the document before it), ``length``, ``ids`` (little-endian
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence.  A null or empty text is ``end_id`` alone.  Repeated rows are
    packed each.

    Documents are dealt at random into groups of about ``group_bytes`` of text
    that are packed independently, so a task holds one group whatever the size
    of the input.
    """
    dealt, _ = deal(docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")), "text", ["doc", "text"],
                    group_bytes)

    def encode(texts: list[bytes]) -> list[bytes]:
        cache, end, encoded = piece_cache(tokenizer, packed_ids, fold=True), packed_ids([end_id]), []
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            words = [(text if any(mark in text for mark in CASED) else text.lower()).split()
                     for text in texts[first:first + TEXTS_AT_ONCE]]
            ids = cache.learn(words)
            encoded += [b"".join(map(ids, found)) + end for found in words]
        return encoded

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc", "ascending"), ("text", "ascending")])
        ids = encode(text_bytes(table["text"]))
        lengths = [len(found) // 4 for found in ids]
        rows = [(doc, start, length, number, offset)
                for number, pieces in enumerate(pack(lengths, capacity, least_cut))
                for (doc, start, length), offset in zip(pieces, offsets(pieces))]
        doc, start, length, number, offset = zip(*rows)
        base = key[0].as_py() << 32
        return pa.table({
            "doc": table["doc"].combine_chunks().take(pa.array(doc)), "start": pa.array(start, pa.int64()),
            "length": pa.array(length, pa.int64()),
            "ids": pa.array([ids[d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, length)], pa.binary()),
            "doc_tokens": pa.array([lengths[d] for d in doc], pa.int64()),
            "sequence_id": pa.array([base + n for n in number], pa.int64()), "offset": pa.array(offset, pa.int64())})

    kind = docs.schema[doc_id].dataType.simpleString()
    return dealt.groupBy("part").applyInArrow(
        fill, f"doc {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
              "offset bigint").withColumnRenamed("doc", doc_id)


def offsets(pieces: list[Piece]) -> list[int]:
    """Where each piece starts in its sequence."""
    at, found = 0, []
    for piece in pieces:
        found.append(at)
        at += piece[2]
    return found
