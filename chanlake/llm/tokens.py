"""Token counts of whole texts, and the tokenizer helpers shared with packing.

Texts longer than a chunk are encoded in overlapping chunks.  Two neighbouring
chunks are spliced where both start a new pre-token inside their overlap, away
from the cut ends: pre-tokens are found from left to right, so from such a
place on both see the same text and give the same tokens.  An overlap without
such a place is widened.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import DataFrame
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from chanlake.llm.texts import add_columns

# White space as the tokenizers see it (Unicode's White_Space property).
_SPACE = "\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# Punctuation after a letter always starts a pre-token of its own (an apostrophe may not).
_ENDINGS = '.,;:!?*%$&#)"'
_ENDING_BYTES = _ENDINGS.encode()
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
Value = int | bytes
CACHED_PIECES = 1_000_000
TEXTS_AT_ONCE = 256


def tokenizer_path(file: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def load_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def letters_tokenizer(tokenizer: Tokenizer) -> Tokenizer:
    """A tokenizer for words of the letters a to z, which ``tokenizer`` mostly takes as they are.

    Then only its model has work to do.  A tokenizer that changes or cuts them is returned itself.
    """
    normal = tokenizer.normalizer.normalize_str(_LETTERS) if tokenizer.normalizer else _LETTERS
    cut = tokenizer.pre_tokenizer.pre_tokenize_str(normal) if tokenizer.pre_tokenizer else [(normal, None)]
    if [part for part, _ in cut] != [_LETTERS]:
        return tokenizer
    plain = Tokenizer(tokenizer.model)
    plain.normalizer, plain.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.Sequence([])
    return plain


class PieceCache:
    """What the tokenizer gives for pieces of text that it never joins, each encoded once while it is kept.

    ``value`` turns the ids of a piece into something that can be added up.
    With ``fold``, the tokenizer ignores case.
    """

    def __init__(self, tokenizer: Tokenizer, value: Callable[[list[int]], Value], fold: bool = False):
        self.tokenizer, self.value, self.fold = tokenizer, value, fold
        self.letters = letters_tokenizer(tokenizer)
        self.known: dict[bytes | str, Value] = {}  # pieces and the parts they are split into

    def learn(self, texts: Iterable[list]) -> Callable[[bytes | str], Value]:
        """Encode the pieces of some texts that are not known yet; returns the lookup."""
        if len(self.known) > CACHED_PIECES:
            self.known = {}
        known = self.known
        fresh = set().union(*texts).difference(known)
        words = {piece for piece in fresh if piece.isalpha() and piece.islower() and piece.isascii()}
        split = [(piece, self._split(piece)) for piece in fresh.difference(words)]
        parts = {part for _, parts in split for part in parts}.difference(known, words)
        stems = {part for part in parts if part.isalpha() and part.islower() and part.isascii()}
        self._encode(self.letters, [*words, *stems])
        self._encode(self.tokenizer, list(parts.difference(stems)))
        known.update((piece, known[parts[0]] if len(parts) == 1 else known[parts[0]] + known[parts[1]])
                     for piece, parts in split if parts[0] != piece)
        return known.__getitem__

    def _encode(self, tokenizer: Tokenizer, parts: list[bytes | str]) -> None:
        encoded = tokenizer.encode_batch_fast([part if isinstance(part, str) else part.decode() for part in parts],
                                              add_special_tokens=False)
        self.known.update(zip(parts, [self.value(item.ids) for item in encoded]))

    def _split(self, piece: bytes | str) -> tuple[bytes | str, ...]:
        """A piece without the punctuation that ends it, and that; one holding a special token stays whole."""
        endings, special = (_ENDINGS, "<|") if isinstance(piece, str) else (_ENDING_BYTES, b"<|")
        if special in piece:
            return (piece,)
        stem = piece.rstrip(endings)
        last = stem[-1:]
        parts = (stem, piece[len(stem):]) if len(stem) < len(piece) and last.isascii() and last.isalpha() else (piece,)
        return tuple([part.lower() if part.isascii() else part for part in parts]) if self.fold else parts


@cache
def piece_cache(path: str, value: Callable[[list[int]], Value], fold: bool = False) -> PieceCache:
    """The cache for one tokenizer file, kept by a worker process from task to task."""
    return PieceCache(load_tokenizer(path), value, fold)


def packed_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class ChunkedEncoder:
    """Counts the tokens of a text of any length in chunks of bounded size."""

    def __init__(self, tokenizer: Tokenizer, chunk: int, overlap: int):
        self.tokenizer, self.chunk, self.overlap = tokenizer, chunk, overlap
        self.margin = 2 + max((len(token.content) for token in tokenizer.get_added_tokens_decoder().values()), default=0)

    def boundaries(self, text: str, start: int, end: int) -> tuple[int, dict[int, int]]:
        """Tokens of text[start:end], and how many of them precede each start of a pre-token."""
        encoded = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        words, places, last = encoded.word_ids, {}, None
        for number, (word, (offset, _)) in enumerate(zip(words, encoded.offsets)):
            if word != last or word is None:
                places[start + offset] = number
                last = word
        return len(words), places

    def count(self, text: str) -> int:
        total, skipped = 0, 0
        start, end = 0, min(self.chunk, len(text))
        tokens, places = self.boundaries(text, start, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                begin = max(start, end - overlap)
                stop = min(len(text), end + max(self.chunk, overlap))
                next_tokens, next_places = self.boundaries(text, begin, stop)
                low = begin + self.margin if begin > start else start
                common = [place for place in next_places
                          if low <= place <= end - self.margin and places.get(place, -1) >= skipped]
                if common or begin == start:
                    break
                overlap *= 2
            if common:
                splice = common[len(common) // 2]
                total += places[splice] - skipped
                skipped = next_places[splice]
            start, end, tokens, places = begin, stop, next_tokens, next_places
        return total + tokens - skipped


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", chunk: int = 32_768,
                 overlap: int = 512) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text; columns of these names are replaced.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers
    library whose pre-tokens never continue past the start of white space.
    No special tokens are added; their strings inside a text count as the
    library has it.  A null or empty text has no tokens.  Texts of up to
    ``chunk`` characters are encoded at once, with pieces that repeat looked
    up, longer ones in chunks that overlap by ``overlap`` characters or more.
    """
    def work():
        pieces_known = piece_cache(tokenizer, len)
        chunked = ChunkedEncoder(pieces_known.tokenizer, chunk, overlap)

        def compute(texts: list[bytes]) -> tuple[list[int], list[int]]:
            counts = []
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                part = [text.decode() for text in texts[first:first + TEXTS_AT_ONCE]]
                pieces = [_PIECES.findall(text) if len(text) <= chunk else [] for text in part]
                tokens = pieces_known.learn(pieces)
                counts += [sum(map(tokens, found)) if found else chunked.count(text) if text else 0
                           for text, found in zip(part, pieces)]
            return list(map(len, texts)), counts

        return compute

    return add_columns(docs, text, "n_bytes bigint, n_tokens bigint", work)
