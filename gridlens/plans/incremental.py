"""Incremental refresh of the measurement tables.

A refresh reads only staged rows loaded at or after the target's newest load
(the mark), maps and reduces them exactly as a full build does, and merges
them into the target: a key present in both takes the new row, other rows
stay, nothing is deleted.  The mark is inclusive, so rows at the boundary are
read again and the merge is idempotent; loads older than the mark that arrive
later are never read (a full rebuild picks them up).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.history import ntz_literal
from gridlens.operators.merge import merge_upsert, newest_load, require_same_schema


def since_mark(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Staged rows loaded at or after the target's newest load; all rows if it is empty.

    The mark is one value, computed first and pushed into the scan as a literal.
    """
    mark = newest_load(target)
    if mark is None:
        return staged
    if isinstance(mark, dt.datetime):
        mark_col = F.lit(mark.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    else:
        mark_col = ntz_literal(mark)
    return staged.filter(F.col("loaded_at") >= mark_col)


def merge_new_loads(target: DataFrame, staged: DataFrame, measure: Callable[[DataFrame], DataFrame],
                    key: str, written: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``target`` with the staged rows since its mark merged in.

    ``measure`` maps and reduces staged rows.  The merge reads the resulting
    batch several times, so ``written`` stores it first and returns the stored
    table.  A batch with other columns or types than the target is refused
    before anything is written.
    """
    updates = measure(since_mark(staged, target))
    require_same_schema(target, updates)
    return merge_upsert(target, written(updates), [key], month_of="measured_at")
