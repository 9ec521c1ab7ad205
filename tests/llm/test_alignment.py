"""Aligned tokens against both libraries on whole texts, and against comparing every pair of tokens."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chanlake.llm import alignment

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], file) for file in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def plain():
    """Tokens of a text as (id, start, end) by each library."""
    first, second = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    names = alignment.ByteLevelSide(FIRST).tokens

    def spans(tokens):
        at, found = 0, []
        for number, token in tokens:
            found.append((number, at, at + len(token)))
            at += len(token)
        return found, b"".join(token for _, token in tokens)

    def encode(text):
        if not text:
            return [], []
        a, a_bytes = spans([(number, names[number]) for number in first.encode(" " + text, add_special_tokens=False).ids])
        pieces = [(number, second.id_to_piece(number)) for number in second.encode(text)]
        b, b_bytes = spans([(number, bytes([int(name[3:5], 16)]) if second.is_byte(number) else name.replace("▁", " ").encode())
                            for number, name in pieces])
        return (a, b) if a_bytes == b_bytes == (" " + text).encode() else ([], [])

    return encode


def expected(a, b):
    pairs = [(x, y) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
    links = [(x, y) for x, y in pairs if x[2] == y[2]]
    groups, done = [], 0
    for x, y in links:
        groups.append("|".join(",".join(str(number) for number, start, end in side if done <= start and end <= x[2]) for side in (a, b)))
        done = x[2]
    return len(a), len(b), len(pairs), ";".join(groups), [x[0] << 32 | y[0] for x, y in links]


def odd_texts():
    draw = random.Random(7)
    parts = ["the", "The", "ing", "n't", " ", " ", "  ", "\n", "\r", "\r\n", "\t", "\v", " ", "　", "é", "日本", "🙂", "<|endoftext|>",
             "</s>", "<0x0A>", ";\r", "12345", "...", "'s", "\x00", "\x1c", "ß", "--"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(1, 25))) for _ in range(400)]
    return texts + [None, "", " ", "\n", "a", "a", "has ▁ inside", "x" * 3000, "a  b\n\n  c ", "ends with space ", "▁"]


def test_tokens_cover_the_same_bytes(make_docs, plain):
    texts = odd_texts()
    docs = make_docs(list(enumerate(texts)), ["1 AS n_a", "'x' AS links", "2 AS place"])
    rows = alignment.align_tokens(docs, FIRST, SECOND).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows):
        assert (row.n_a, row.n_b, row.n_overlaps, row.groups, row.links) == expected(*plain(text)), repr(text)


def test_links_are_weighed_over_all_documents(make_docs):
    texts = ["the cat saw the dog", "the cat", None, "The unbelievable cat, the the", "", "the cat"]
    aligned = alignment.align_tokens(make_docs(list(enumerate(texts))), FIRST, SECOND).checkpoint()
    times = Counter(link for row in aligned.collect() for link in row.links)
    best = {link: all(times[link] >= times[other] for other in times if other % 2 ** 32 == link % 2 ** 32) for link in times}
    links = {row.doc_id: row.links for row in aligned.collect()}
    weighed = alignment.weigh_links(aligned, alignment.count_links(aligned)).collect()
    assert {row.doc_id: (row.n_links, row.n_best, row.count_sum) for row in weighed} == {
        doc: (len(found), sum(best[link] for link in found), sum(times[link] for link in found)) for doc, found in links.items()}


def test_no_documents(make_docs):
    aligned = alignment.align_tokens(make_docs([(1, "x")]).where("false"), FIRST, SECOND)
    assert alignment.weigh_links(aligned, alignment.count_links(aligned)).collect() == []


def test_a_piece_that_repeats_is_aligned_once(monkeypatch):
    compared, overlaps = [], alignment.overlaps
    monkeypatch.setattr(alignment, "overlaps", lambda a, b: compared.extend(a["id"]) or overlaps(a, b))
    aligner = alignment.Aligner(alignment.Side(alignment.ByteLevelSide(FIRST)), alignment.Side(alignment.PieceSide(SECOND)))
    once, often = aligner.align([b"the cat", b"the cat" + b" the cat" * 50])
    assert len(compared) == once[0] == 2 and often[0] == 2 * 51
    assert [row[0] for row in aligner.align([b"the cat the cat"])] == [4] and len(compared) == 2


def test_a_changed_piece_leaves_its_neighbours_aligned(plain, monkeypatch):
    monkeypatch.setattr(alignment, "PIECES_AT_ONCE", 3)
    aligner = alignment.Aligner(alignment.Side(alignment.ByteLevelSide(FIRST)), alignment.Side(alignment.PieceSide(SECOND)))
    texts = ["▁", "some words stand ▁ beside\nothers ", "beside some", "words\nothers stand ", "words ▁"]
    for text, row in zip(texts, aligner.align([text.encode() for text in texts]), strict=True):
        assert (*row[:4], row[4].tolist()) == expected(*plain(text)), repr(text)
    assert [row[0] for row in aligner.align(["▁".encode()])] == [0]
