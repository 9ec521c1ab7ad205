"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part of a composite surrogate key.
NULL_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns) -> Column:
    """Lowercase hex MD5 of the parts as text joined by '-', NULL parts replaced.

    For a single non-null column this is the MD5 of its UTF-8 bytes.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_PART))
             for c in columns]
    joined = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(joined)
