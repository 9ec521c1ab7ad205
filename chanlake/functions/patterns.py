"""Case-insensitive LIKE patterns supplied by report callers.

In a caller's pattern ``%`` matches any run of characters, ``_`` any one
character, and a backslash makes the next character literal.  Spark's LIKE
rejects a backslash before an ordinary character, so such a backslash is
dropped (the character is literal either way), and a trailing lone backslash
stands for itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPECIAL = ("%", "_", "\\")


def normalize_pattern(pattern: str) -> str:
    """Rewrite a caller's pattern into one Spark's LIKE accepts with the same meaning."""
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            if i + 1 == len(pattern):
                out.append("\\\\")
            elif pattern[i + 1] in SPECIAL:
                out.append("\\" + pattern[i + 1])
            else:
                out.append(pattern[i + 1])
            i += 2
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def literal_pattern(text: str) -> str:
    """A LIKE pattern matching ``text`` character for character."""
    return "".join("\\" + ch if ch in SPECIAL else ch for ch in text)


def normalize_pattern_col(pattern: Column) -> Column:
    """``normalize_pattern`` as a column expression, for patterns held in a table."""
    # An odd run of backslashes at the end gets one more, so the last one
    # is escaped; then escape pairs are read left to right, keeping the
    # backslash only before a special character.
    evened = F.regexp_replace(pattern, r"(?<!\\)((?:\\\\)*)\\$", "$1" + "\\\\" * 2)
    return F.regexp_replace(evened, r"(?s)(\\[%_\\])|\\(.)", "$1$2")


def matches(value: Column, pattern: str) -> Column:
    """Case-insensitive match of ``value`` against a caller's whole-value pattern."""
    return value.ilike(normalize_pattern(pattern))


def contains_pattern(value: Column, query: str, literal: bool = False) -> Column:
    """Case-insensitive ``%query%`` match; ``literal`` takes every character as itself."""
    body = literal_pattern(query) if literal else normalize_pattern(query)
    return value.ilike("%" + body + "%")
