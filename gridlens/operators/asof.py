"""As-of join: each row takes the latest state at or before its own time.

A range join would pair every row with every earlier state.  Here the distinct
times of both sides are sorted once, the last state seen so far is the answer
for a time, and rows then look up their own time by equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STATE, _SLICE, _PRIOR = "as-of state", "as-of slice", "as-of prior"


def _lookup(rows: DataFrame, other: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Left join that adds ``value``; null keys are equal."""
    renamed = other.select(*(F.col(k).alias(f"as-of key {k}") for k in keys), value)
    match = F.lit(True)
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"as-of key {k}"))
    return rows.join(renamed, match, "left").select(*rows.columns, value)


def as_of_join(rows: DataFrame, states: DataFrame, by: Sequence[str], time: str, take: Sequence[str],
               slice_of: Column | None = None) -> DataFrame:
    """``rows`` with the columns ``take`` of the latest state of equal ``by`` whose ``time`` is not after theirs.

    Both frames have the columns ``by`` and ``time``.  All rows stay, in any
    order: without such a state, or without a time, the taken columns are null.
    Of several states at one time the one with the greatest taken values counts.
    Nulls in ``by`` are equal.  One key may hold most of the times, so its times
    are sorted in slices; ``slice_of`` names a value of ``time`` that never
    decreases with it, by default its month.
    """
    columns, by = rows.columns, list(by)
    piece = (F.trunc(time, "month") if slice_of is None else slice_of).alias(_SLICE)
    state = F.struct(*take)
    no_state = F.lit(None).cast(states.select(state.alias("s")).schema["s"].dataType)
    moments = (rows.select(*by, time, no_state.alias(_STATE)).unionByName(states.select(*by, time, state.alias(_STATE)))
               .filter(F.col(time).isNotNull()).groupBy(*by, time).agg(F.max(_STATE).alias(_STATE)).select("*", piece))
    # What a slice starts with: the last state of the slices before it, a row for each slice.
    last = F.max(F.when(F.col(_STATE).isNotNull(), F.struct(time, _STATE)))[_STATE]
    before = Window.partitionBy(*by).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    prior = (moments.groupBy(*by, _SLICE).agg(last.alias(_STATE))
             .select(*by, _SLICE, F.last(_STATE, ignorenulls=True).over(before).alias(_PRIOR)))
    so_far = Window.partitionBy(*by, _SLICE).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    known = moments.select(*by, time, _SLICE, F.last(_STATE, ignorenulls=True).over(so_far).alias(_STATE))
    known = _lookup(known, prior, [*by, _SLICE], _PRIOR).select(*by, time, F.coalesce(_STATE, _PRIOR).alias(_STATE))
    return _lookup(rows, known, [*by, time], _STATE).select(*columns, *(F.col(_STATE)[c].alias(c) for c in take))
