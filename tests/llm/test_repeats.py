"""Repeated passages, benchmark passages and near-duplicates against plain-Python statements."""

import random

import numpy as np
import pytest
import xxhash

from chanlake.llm.components import smallest_members
from chanlake.llm.decontamination import find_benchmark_passages, hit_words
from chanlake.llm.gray_index import GrayIndex, gray_rank
from chanlake.llm.simhash import fingerprints, keep_one, near_duplicates
from chanlake.llm.substring_dedup import among, remove_repeats


def words(seed, count, vocabulary=50):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(count)]


PASSAGE = " ".join(words(1, 30, 10_000))
ODD_ROWS = [
    (1, f"start {PASSAGE} end"), (2, f"{PASSAGE}"), (3, f"other words {PASSAGE} and {PASSAGE}"),
    (4, None), (5, ""), (6, " \t\n"), (7, "é ß " * 60), (8, "a b c"), (8, "a b c"), (9, "x " * 3000),
    (10, " ".join(words(2, 200))), (None, PASSAGE), (None, f"later {PASSAGE}"), (11, " ".join(words(2, 200)[50:150])),
]


def without_repeats(rows, window):
    first, kept = {}, []
    rows = [(-2 ** 63 if i is None else i, (text or "").encode().split()) for i, text in rows]
    for i, parts in sorted(rows):
        for start in range(len(parts) - window + 1):
            place = first.setdefault(tuple(parts[start:start + window]), (i, start))
            first[tuple(parts[start:start + window])] = min(place, (i, start))
    for i, parts in rows:
        gone = {start + step for start in range(len(parts) - window + 1)
                if first[tuple(parts[start:start + window])] < (i, start) for step in range(window)}
        kept.append((None if i == -2 ** 63 else i, len(parts), len(gone),
                     b" ".join(part for place, part in enumerate(parts) if place not in gone).decode()))
    return kept


@pytest.mark.parametrize("group_bytes", [400, 10 ** 9])
def test_repeats_are_cut_as_stated(make_docs, group_bytes):
    found = remove_repeats(make_docs(ODD_ROWS, ["1 AS part", "2 AS n_words"]), group_bytes=group_bytes).collect()
    assert sorted(map(tuple, found), key=str) == sorted(without_repeats(ODD_ROWS, 20), key=str)


def test_windows_with_one_equal_hash_are_different(make_docs):
    hashes, checks = np.array([5, 5, 6, 7], np.uint64), np.array([1, 2, 1, 9], np.uint64)
    assert among(hashes, checks, np.array([[5, 2], [6, 2], [7, 9], [8, 1]], np.uint64)).tolist() == [False, True, False, True]
    assert among(hashes, checks, np.zeros((0, 2), np.uint64)).tolist() == [False] * 4
    with pytest.raises(ValueError):
        remove_repeats(make_docs(ODD_ROWS), window=5)


def test_no_documents(make_docs, spark):
    none = make_docs(ODD_ROWS).where("false")
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string")
    assert remove_repeats(none).collect() == []
    assert near_duplicates(none).collect() == []
    assert find_benchmark_passages(none, benchmark).collect() == []
    assert find_benchmark_passages(make_docs(ODD_ROWS), benchmark.where("false")).where("size(hit_spans) > 0").count() == 0


@pytest.mark.parametrize("block_chars", [10, 10 ** 6])
def test_benchmark_passages(make_docs, spark, block_chars):
    items = [(1, PASSAGE.upper()), (2, "short item"), (3, None), (4, "!?"), (1, PASSAGE), (None, "no id here"), (5, "é")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    part = " ".join(PASSAGE.split()[5:16])
    rows = [(1, f"some {part} some"), (2, "a Short, ITEM; no id here short item"), (3, None), (4, " ".join(part.split()[:9])),
            (5, PASSAGE), (6, "é É"), (6, "é É")]
    found = find_benchmark_passages(make_docs(rows, ["'old' AS hit_items"]), benchmark, block_chars=block_chars)
    got = sorted((row[0], row[1], row[2], row[3]) for row in found.select("doc_id", "n_words", hit_words(), "hit_items").collect())
    assert got == [(1, 13, 11, ["1"]), (2, 8, 7, ["2"]), (3, 0, 0, []), (4, 9, 0, []), (5, 30, 30, ["1"]),
                   (6, 2, 1, ["5"]), (6, 2, 1, ["5"])]


def simhash(text):
    parts = (text or "").encode().lower().split()
    shingles = [parts[start:start + 3] for start in range(max(1, len(parts) - 2))] if parts else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(code >> bit & 1 for code in hashes) > len(hashes))


def test_fingerprints(make_docs):
    rows = [(number, row[1]) for number, row in enumerate(ODD_ROWS)]
    found = {row.doc_id: row.fingerprint % 2 ** 64 for row in fingerprints(make_docs(rows)).collect()}
    assert found == {number: simhash(text) for number, text in rows}


def linked(codes, distance):
    root = list(range(len(codes)))
    for one in range(len(codes)):
        for other in range(one):
            if (codes[one] ^ codes[other]).bit_count() <= distance:
                low, high = sorted((root[one], root[other]))
                root = [low if label == high else label for label in root]
    return {frozenset(codes[i] for i in range(len(codes)) if root[i] == label) for label in set(root)}


def test_gray_index_finds_every_link():
    draw = random.Random(5)
    codes = {draw.getrandbits(64) for _ in range(150)}
    for code in list(codes)[:60]:
        for _ in range(4):
            code ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            codes.add(code)
    index = GrayIndex(np.array(sorted(codes), np.uint64))
    labels = index.components(3)
    found = {}
    for code, label in zip(index.codes.tolist(), labels.tolist()):
        found.setdefault(label, set()).add(code)
    assert {frozenset(group) for group in found.values()} == linked(sorted(codes), 3)
    assert gray_rank(np.array([0, 1, 3, 2, 6], np.uint64)).tolist() == [0, 1, 2, 3, 4]


def test_long_chains_are_one_component(spark):
    chain = [(node, node + 1) for node in range(100, 160)] + [(5, 7), (7, 5), (9, 9)]
    found = {row.node: row.root for row in smallest_members(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {**{node: 100 for node in range(101, 161)}, 7: 5}


def test_near_duplicates_and_the_one_that_stays(make_docs):
    text = " ".join(words(3, 400, 10_000))
    rows = [(30, text), (20, text + " x"), (20, text + " x"), (40, " ".join(words(4, 400, 10_000))), (50, None), (51, ""),
            (None, text), (None, "alone without id")]
    docs = make_docs(rows, ["7 AS fingerprint", "8 AS component_id", "9 AS _hash"])
    assert (simhash(text) ^ simhash(text + " x")).bit_count() <= 3
    groups = sorted((row.doc_id or 0, row.component_id or 0) for row in near_duplicates(docs).collect())
    assert groups == [(0, 0), (0, 20), (20, 20), (20, 20), (30, 20), (40, 40), (50, 50), (51, 50)]
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 20, 40, 50]
