"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both tokenizers split the same bytes.  Texts are cut into pieces that neither
joins, about a word each, and each different piece is aligned once while it is
kept.  An as-of join, keyed by piece, finds for every token start the other
side's token that covers it; both directions together give all overlaps, and
overlaps whose ends are equal close a group of tokens that cover the same bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import chain, compress, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chanlake.llm.texts import add_columns
from chanlake.llm.tokens import _SPACE, load_tokenizer

# Text from a space or line feed that follows a visible character to the next one: neither tokenizer joins tokens across.
_INNER = _SPACE.replace("\t-\r ", "\t\v-\r")
_PIECES = re.compile(f"[{_SPACE}]+[^{_SPACE}]*(?:[{_INNER}][{_SPACE}]*[^{_SPACE}]*)*")
CACHED_CHARACTERS = 2_500_000
BYTES_AT_ONCE = 250_000
PIECES_AT_ONCE = 1000
ROWS_AT_ONCE = 500
ALIGNED = "n_a bigint, n_b bigint, n_overlaps bigint, groups string, links array<bigint>"
Aligned = tuple[str, bytes, int, int, int]  # groups, links, numbers of tokens by both sides, overlaps


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + place): byte for place, byte in enumerate(others)}


class ByteLevelSide:
    """A byte-level BPE file of the tokenizers library; special strings in a text are plain text."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.tokenizer.encode_special_tokens = True

    @cached_property
    def tokens(self) -> list[bytes]:
        alphabet, size = _byte_alphabet(), self.tokenizer.get_vocab_size()
        return [bytes(alphabet[char] for char in self.tokenizer.id_to_token(number)) for number in range(size)]

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return [item.ids for item in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


class PieceSide:
    """A sentencepiece model that puts a space before each text and falls back to bytes."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)

    @cached_property
    def tokens(self) -> list[bytes]:
        names = [self.model.id_to_piece(number) for number in range(self.model.get_piece_size())]
        return [bytes([int(name[3:5], 16)]) if self.model.is_byte(number) else name.replace("▁", " ").encode()
                for number, name in enumerate(names)]

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """The model adds the space that most pieces start with, but none to an empty text; before a line feed it is one too many."""
        space = [self.model.piece_to_id("▁")]
        found = self.model.encode([piece.removeprefix(" ") for piece in pieces], num_threads=1)
        return [(ids or space) if piece[0] == " " else ids[1:] for piece, ids in zip(pieces, found)]


class Side:
    """One tokenizer with the bytes and the name of each of its ids."""

    def __init__(self, encoder: ByteLevelSide | PieceSide):
        self.encoder, self.tokens = encoder, pa.array(encoder.tokens, pa.binary())
        self.sizes = np.array([len(token) for token in encoder.tokens], np.int64)
        names = [str(number) for number in range(len(encoder.tokens))]
        # Three texts per id: followed by a comma, by the mark between the sides, by the end of a group.
        self.names = pa.array([name + end for name in names for end in ",|;"])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts, how many each has, and whether they have the bytes of the text."""
        found = self.encoder.encode(texts)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int64, counts.sum())
        same = pc.equal(_joined(self.tokens.take(pa.array(ids)), counts), pa.array(texts, pa.string()).cast(pa.binary()))
        return ids, counts, same.to_numpy(zero_copy_only=False)


def _joined(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """Runs of ``counts`` values, each run joined to one."""
    cuts = np.concatenate([[0], np.cumsum(counts)])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values), pa.scalar("", values.type))


def _tokens(ids: np.ndarray, sizes: np.ndarray, piece_ends: np.ndarray) -> pd.DataFrame:
    """All tokens of a batch with their piece and byte range; places go on from piece to piece."""
    ends = np.cumsum(sizes[ids])
    return pd.DataFrame({"piece": np.searchsorted(piece_ends, ends), "start": ends - sizes[ids], "end": ends,
                         "id": ids, "place": np.arange(len(ids))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of tokens that share bytes, as places in ``a`` and ``b``, with whether they end together."""
    other = ["piece", "start", "end", "place"]
    by_a = pd.merge_asof(a[other], b[other].assign(begin=b["start"]), on="start", by="piece", suffixes=("_a", "_b"))
    by_b = pd.merge_asof(b[other], a[other].assign(begin=a["start"]), on="start", by="piece", suffixes=("_b", "_a"))
    by_b = by_b[by_b["begin"] < by_b["start"]]  # tokens that start together were found from the other side
    both = pd.concat([by_a, by_b], ignore_index=True)
    return both.assign(together=both["end_a"] == both["end_b"])[["place_a", "place_b", "piece", "together"]]


def _names_in_order(tokens: pd.DataFrame, closing: np.ndarray, mark: int) -> tuple[np.ndarray, np.ndarray]:
    """For each token, which of the names has what follows it, and the number of the token's group."""
    last = np.zeros(len(tokens), np.int64)
    last[closing] = 1
    return tokens["id"].to_numpy() * 3 + last * mark, np.cumsum(last) - last


class Aligner:
    """Aligned tokens of pieces of text; pieces that repeat are aligned once while they are kept.

    No token crosses the end of a piece, so a text's groups are those of its pieces.
    """

    def __init__(self, first: Side, second: Side):
        self.sides = first, second
        self.names = pa.concat_arrays([first.names, second.names])
        self.known: dict[str, Aligned | None] = {}
        self.characters = 0

    def learn(self, texts: list[list[str]]) -> None:
        """Align the pieces of some texts that are not known yet.

        Those of one text are encoded together: in their order they are a text with the same pieces.
        """
        if self.characters > CACHED_CHARACTERS:
            self.known, self.characters = {}, 0
        groups = []
        for found in texts:
            new = [piece for piece in dict.fromkeys(found) if piece not in self.known]
            self.known.update(dict.fromkeys(new))
            self.characters += sum(map(len, new))
            groups += [new[start:start + PIECES_AT_ONCE] for start in range(0, len(new), PIECES_AT_ONCE)]
        while groups:  # a piece that is changed when encoded alone stays unaligned
            groups = [[piece] for group in self._align(groups) if len(group) > 1 for piece in group]

    def _align(self, groups: list[list[str]]) -> list[list[str]]:
        """Keep what :meth:`align` needs of each piece; returns the groups that a tokenizer changes."""
        encoded = [side.encode(["".join(group) for group in groups]) for side in self.sides]
        same = encoded[0][2] & encoded[1][2]
        pieces = list(chain.from_iterable(compress(groups, same)))
        ends = np.cumsum(pc.binary_length(pa.array(pieces, pa.string())).to_numpy(zero_copy_only=False), dtype=np.int64)
        a, b = (_tokens(ids[np.repeat(same, counts)], side.sizes, ends) for side, (ids, counts, _) in zip(self.sides, encoded))
        shared = overlaps(a, b)
        links = shared[shared["together"]].sort_values("place_a")
        at_a, at_b = links["place_a"].to_numpy(), links["place_b"].to_numpy()
        names_a, group_a = _names_in_order(a, at_a, 1)
        names_b, group_b = _names_in_order(b, at_b, 2)
        # A group is the tokens of the first side, then those of the second.
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        names = self.names.take(pa.array(np.concatenate([names_a, names_b + len(self.sides[0].names)])[order]))
        n_a, n_b, n_overlaps, n_links = (np.bincount(rows["piece"], minlength=len(pieces)) for rows in (a, b, shared, links))
        codes = (a["id"].to_numpy()[at_a] << 32 | b["id"].to_numpy()[at_b]).tobytes()
        cuts = [0, *(8 * np.cumsum(n_links)).tolist()]
        self.known.update(zip(pieces, zip(_joined(names, n_a + n_b).to_pylist(),
                                          [codes[start:end] for start, end in pairwise(cuts)],
                                          n_a.tolist(), n_b.tolist(), n_overlaps.tolist())))
        return list(compress(groups, ~same))

    def align(self, texts: list[bytes]) -> Iterator[tuple]:
        """The values of ``ALIGNED`` for each text."""
        pieces = [_PIECES.findall(" " + text.decode()) if text else [] for text in texts]
        self.learn(pieces)
        for found in pieces:
            parts = [self.known[piece] for piece in found]
            if not all(parts):
                parts = []
            groups, links, *counts = (map(itemgetter(place), parts) for place in range(5))
            yield *map(sum, counts), "".join(groups)[:-1], np.frombuffer(b"".join(links), np.int64)


@cache
def _aligner(first: str, second: str) -> Aligner:
    """The aligner of two tokenizers, kept by a worker process from task to task."""
    return Aligner(Side(ByteLevelSide(first)), Side(PieceSide(second)))


def align_tokens(docs: DataFrame, first: str, second: str, text: str = "text") -> DataFrame:
    """``docs`` with the tokens of each whole text by two tokenizers, aligned by the bytes they cover.

    ``first`` is the path of a byte-level BPE file, ``second`` of a
    sentencepiece model that adds a space before a text; the first tokenizer
    gets that space too.  Adds the numbers of tokens ``n_a`` and ``n_b``,
    ``n_overlaps`` (pairs that share bytes), ``groups`` (`a1,a2|b1;a3|b2`: the
    ids of each smallest run of tokens that cover the same bytes) and
    ``links`` (first id * 2^32 + second id of each pair that ends together,
    one per group).  Columns of these names are replaced; repeated rows stay.
    A null or empty text has no tokens, nor has one that a tokenizer changes
    (such as a text with U+2581, which stands for the space in the second).
    """
    def work():
        aligner = _aligner(first, second)

        def compute(texts: list[bytes]) -> list[list]:
            return [list(values) for values in zip(*aligner.align(texts))] or [[] for _ in range(5)]

        return compute

    return add_columns(docs, text, ALIGNED, work, BYTES_AT_ONCE)


def count_links(aligned: DataFrame) -> pd.DataFrame:
    """How often each pair of ids is linked (``link``, ``times``), and whether no pair of its second id is more frequent (``best``).

    Of two tokens that end together, one ends with the bytes of the other.  So
    there are at most as many pairs as the tokens of both vocabularies have
    bytes, however large the corpus: the result fits in the driver and tasks.
    """
    counts = (aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("times"))
              .toPandas().astype("int64").sort_values("link", ignore_index=True))
    second = counts["link"] & 0xFFFFFFFF
    return counts.assign(best=counts["times"] == counts.groupby(second)["times"].transform("max"))


def weigh_links(aligned: DataFrame, counts: pd.DataFrame) -> DataFrame:
    """``aligned`` without ``links``, with ``n_links``, ``n_best`` (links that are ``best``) and ``count_sum`` (their ``times`` added up)."""
    session = aligned.sparkSession
    known = session.sparkContext.broadcast(tuple(counts[name].to_numpy() for name in ("link", "times", "best")))
    kept = [name for name in aligned.columns if name not in ("links", "n_links", "n_best", "count_sum")]
    schema = aligned.select(*kept, F.lit(0).cast("bigint").alias("n_links"), F.lit(0).cast("bigint").alias("n_best"),
                            F.lit(0).cast("bigint").alias("count_sum")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, times, best = known.value
        for batch in (batch.slice(start, ROWS_AT_ONCE) for batch in batches for start in range(0, len(batch), ROWS_AT_ONCE)):
            links = batch.column("links")
            ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy(zero_copy_only=False))])
            at = np.searchsorted(link, links.flatten().to_numpy(zero_copy_only=False))
            sums = [np.diff(np.concatenate([[0], np.cumsum(values[at])])[ends]) for values in (best.astype(np.int64), times)]
            columns = [batch.column(name) for name in kept] + [pa.array(values) for values in (np.diff(ends), *sums)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return aligned.select(*kept, "links").mapInArrow(run, schema)
