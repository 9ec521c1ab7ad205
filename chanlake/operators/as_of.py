"""As-of joins: each row with the state that held at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, states: DataFrame, on: tuple[str, ...], at: str, since: str,
               order: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ``state``: the row of ``states`` with equal ``on`` that was the last to start by then.

    A state holds from ``since`` until the next one starts; of states that
    start at the same time the last by ``order`` holds.  A row without a time
    in ``at`` is later than all.  ``state`` is null for a row older than every
    state, or with a null in ``on``.  Rows and states are merged in one sort per
    key, so a key with many of both costs their sum, not their product.
    """
    marks = [F.col(name).alias(f"_order{place}") for place, name in enumerate(order)]
    state, row = F.struct(*states.columns), F.struct(*rows.columns)
    starts = states.select(*on, F.col(since).alias("_at"), F.lit(0).alias("_side"), *marks, state.alias("_state"))
    asked = rows.select(*on, F.col(at).alias("_at"), F.lit(1).alias("_side"), row.alias("_row"))
    merged = starts.unionByName(asked, allowMissingColumns=True)
    in_time = (Window.partitionBy(*on).orderBy(F.asc_nulls_last("_at"), "_side", *(f"_order{place}" for place in range(len(order))))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = F.when(F.expr(" AND ".join(f"{name} IS NOT NULL" for name in on)), F.last("_state", ignorenulls=True).over(in_time))
    return merged.select("_row", known.alias("state")).where("_row IS NOT NULL").select("_row.*", "state")
