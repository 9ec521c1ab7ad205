"""Shared steps of the corpus operators: texts as bytes, and rows dealt into groups."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes that separate words of prose: everything ASCII but digits and letters.
_NOT_IN_WORDS = bytes(b for b in range(128) if not chr(b).isalnum())
_PLAIN_WORDS = bytes.maketrans(_NOT_IN_WORDS, b" " * len(_NOT_IN_WORDS))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of each text; a null counts as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and any non-ASCII characters."""
    return text.lower().translate(_PLAIN_WORDS).split()


def cut_batch(batch: pa.RecordBatch, text: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about ``most_bytes`` of text; a longer text is a slice of its own."""
    start = size = 0
    for end, length in enumerate(pc.binary_length(batch.column(text)).to_pylist()):
        if size and size + (length or 0) > most_bytes:
            yield batch.slice(start, end - start)
            start, size = end, 0
        size += length or 0
    yield batch.slice(start)


def add_columns(docs: DataFrame, text: str, added: str,
                work: Callable[[], Callable[[list[bytes]], Iterable[list]]], most_bytes: int | None = None) -> DataFrame:
    """``docs`` with new columns computed from the whole of each text.

    ``added`` is the DDL of the new columns; a column of the input with one of
    these names is replaced.  ``work()`` runs once per task and returns the
    function from a batch of texts to one list of values per new column.
    ``most_bytes`` bounds the text of a batch where the values take much memory.
    """
    fields = StructType.fromDDL(added)
    kept = [name for name in docs.columns if name == text or name not in fields.names]
    source = docs.select(*kept)
    out_names = [name for name in kept if name not in fields.names]
    schema = StructType([source.schema[name] for name in out_names] + fields.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(fields).types
        compute = work()
        if most_bytes:
            batches = (part for batch in batches for part in cut_batch(batch, text, most_bytes))
        for batch in batches:
            columns = [batch.column(batch.schema.get_field_index(name)) for name in out_names]
            values = compute(text_bytes(batch.column(batch.schema.get_field_index(text))))
            new = [pa.array(value, type=kind) for value, kind in zip(values, types)]
            yield pa.RecordBatch.from_arrays(columns + new, names=schema.names)

    return source.mapInArrow(run, schema)


def deal(docs: DataFrame, text: str, keys: list[str], group_bytes: int, name: str = "part") -> tuple[DataFrame, int]:
    """``docs`` with a random group number (by hash of ``keys``); a group holds about ``group_bytes`` of text.

    The number of groups follows the size of all texts, so groups stay equally
    large however much the input grows.  Also returns that number.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(1, math.ceil(size / group_bytes))
    return docs.withColumn(name, F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")), parts
