"""Integers read from text or JSON values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chanlake.functions.json import is_json_integer, type_name

# A signed decimal integer with optional blanks around it.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def integer_from_text(text: Column, type_: str = "bigint") -> Column:
    """The integer in ``text``, or null when it holds none or it overflows ``type_``."""
    digits = F.regexp_extract(text, INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast(type_))


def integer_from_json(value: Column, type_: str = "bigint", t: Column | None = None) -> Column:
    """A JSON integer, or a JSON string holding one; null otherwise or on overflow.

    ``t`` is the value's ``type_name`` when already computed.
    """
    t = type_name(value) if t is None else t
    return (F.when(is_json_integer(value, t), value.try_cast(type_))
            .when(t == "STRING", integer_from_text(value.try_cast("string"), type_)))
