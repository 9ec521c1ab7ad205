"""Row filters on expensive derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, tested after ``df`` is computed.

    A plain ``where`` on a column derived from parsed JSON is pushed by the
    optimizer below the projections that compute it, with the whole
    derivation inlined into the filter, so every document is parsed twice
    (and before any repartition).  Expressed as a generator that emits the
    row when the condition holds, the test stays above its inputs and each
    column is computed once.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row))))
