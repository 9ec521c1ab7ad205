"""SimHash near-duplicates: fingerprints of word shingles, linked within a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.components import smallest_members
from chanlake.llm.gray_index import GrayIndex
from chanlake.llm.texts import add_columns
from chanlake.session import checkpoint_root

SEED = 42
# Byte b spread over eight bytes, one for each of its bits, so that one addition counts eight bits.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
_ADDS = 255  # additions before a byte could overflow


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 of each run of ``words`` lower-cased words (of all words, if there are fewer)."""
    parts = text.lower().split()
    if len(parts) <= words:
        return [xxhash.xxh64_intdigest(b" ".join(parts), SEED)] if parts else []
    shingles = map(b" ".join, zip(*(parts[start:] for start in range(words))))
    return list(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)))


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit fingerprint for each run of ``counts`` hashes: bits set in more than half of them."""
    prints = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return prints
    counts = counts[full]
    pieces = -(-counts // _ADDS)
    first = np.cumsum(pieces) - pieces
    starts = (np.repeat(np.cumsum(counts) - counts, pieces)
              + _ADDS * (np.arange(pieces.sum()) - np.repeat(first, pieces)))
    octets = hashes.view(np.uint8).reshape(-1, 8)
    bits = np.empty((len(full), 64), np.uint8)
    for octet in range(8):
        sums = np.add.reduceat(_SPREAD[octets[:, octet]], starts).view(np.uint8).reshape(-1, 8)
        totals = np.add.reduceat(sums.astype(np.int64), first, axis=0)
        bits[:, 8 * octet:8 * octet + 8] = 2 * totals > counts[:, None]
    prints[full] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()
    return prints


def fingerprints(docs: DataFrame, text: str = "text", words: int = 3, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the 64-bit SimHash of each whole text as a bigint column ``name``.

    Words are split at ASCII white space and lower-cased (A-Z); shingles that
    repeat count each time.  A null text or one without words has fingerprint 0.
    """
    def work():
        def compute(texts: list[bytes]) -> tuple[np.ndarray]:
            hashes = [np.array(shingle_hashes(text, words), np.uint64) for text in texts]
            counts = np.array([len(h) for h in hashes], np.int64)
            return (majority_bits(np.concatenate(hashes), counts).view(np.int64),)
        return compute

    return add_columns(docs, text, f"{name} bigint", work)


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``distance`` bits, directly or in chains.

    ``prints`` has one column of distinct fingerprints.  The 64 bits are cut
    into ``distance + 1`` bands: two near fingerprints agree in one band at
    least, so the fingerprints of a band value meet in one partition, where a
    hierarchical index in Gray order joins them.  A partition returns one link
    per fingerprint at most, so a dense group does not emit all its pairs.
    """
    bands = distance + 1
    edges = [64 * band // bands for band in range(bands + 1)]
    name = prints.columns[0]
    keys = F.array(*(
        F.struct(F.lit(band).alias("band"),
                 F.shiftrightunsigned(F.shiftleft(F.col(name), edges[band]), 64 - edges[band + 1] + edges[band])
                 .alias("value"))
        for band in range(bands)))
    dealt = (prints.select(F.col(name).alias("code"), F.explode(keys).alias("key"))
             .select("key.band", "key.value", "code").repartition("band", "value").select("band", "code"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.zeros(0, np.int32), np.zeros(0, np.int64)),
                 *((batch["band"].to_numpy(), batch["code"].to_numpy()) for batch in batches)]
        band, code = (np.concatenate(column) for column in zip(*parts))
        code = code.view(np.uint64)
        for number in range(bands):
            codes = code[band == number]
            turn = np.uint64(edges[number])
            if turn:  # the band's bits lead, so that its values lie together in Gray order
                codes = (codes << turn) | (codes >> (np.uint64(64) - turn))
            if len(codes) < 2:
                continue
            index = GrayIndex(codes)
            labels = index.components(distance, edges[number + 1] - edges[number])
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            codes = index.codes
            if turn:
                codes = (codes >> turn) | (codes << (np.uint64(64) - turn))
            yield pa.RecordBatch.from_arrays([pa.array(codes[linked].view(np.int64)),
                                              pa.array(codes[labels[linked]].view(np.int64))], names=["a", "b"])

    return dealt.mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 3,
                    distance: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint`` and ``component_id``, without the text.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id reachable over links, the
    document's own included (null if no document of the component has an id).
    Repeated rows get the same component.  Only fingerprints and ids are
    shuffled, and copies are merged per fingerprint before any comparison.
    """
    prints = fingerprints(docs, text, words).drop("component_id")
    if text != doc_id:
        prints = prints.drop(text)
    checkpoint_root(docs.sparkSession)
    prints = prints.checkpoint()
    groups = group_fingerprints(prints.select("fingerprint", doc_id), doc_id, distance)
    return prints.join(groups.drop("root"), "fingerprint", "left")


def group_fingerprints(prints: DataFrame, doc_id: str, distance: int) -> DataFrame:
    """Each distinct fingerprint with its ``component_id`` and ``root``, a fingerprint that names the component."""
    distinct = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("_smallest"))
    roots = smallest_members(near_links(distinct.select("fingerprint"), distance))
    owners = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    owners = owners.withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = owners.groupBy("root").agg(F.min("_smallest").alias("component_id"))
    return owners.join(firsts, "root").select("fingerprint", "root", "component_id")


def keep_one(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 3,
             distance: int = 3) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, with all its columns.

    Of repeated rows one stays; of a group without ids any one document.  Rows
    are found again by id and a hash of the text, so each text is fingerprinted
    once and copies spread over the tasks of the join.
    """
    checkpoint_root(docs.sparkSession)
    place = (F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("_place"), F.xxhash64(text).alias("_hash"))
    prints = fingerprints(docs.select(*place, F.col(doc_id).alias("_id"), F.col(text).alias("_text")), "_text", words)
    prints = prints.drop("_text").checkpoint()
    groups = group_fingerprints(prints.select("fingerprint", "_id"), "_id", distance)
    first = F.struct(F.col("_id").isNull().alias("none"), "_id", "_place", "_hash")
    firsts = prints.groupBy("fingerprint").agg(F.min(first).alias("_row"))  # copies meet before the join, not in it
    chosen = (firsts.join(groups, "fingerprint").groupBy(F.col("root").alias("_root")).agg(F.min("_row").alias("_row"))
              .select("_root", "_row._place", "_row._hash"))
    rows = docs.select(*place, F.struct("*").alias("_kept"))
    return rows.join(chosen, ["_place", "_hash"]).dropDuplicates(["_root"]).select("_kept.*")
