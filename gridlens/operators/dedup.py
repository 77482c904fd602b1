"""Keep the latest row of every key.

The ranking is an aggregate, ``max`` of a struct whose leading fields are the
ranking columns, instead of ``row_number`` over a window.  An aggregate is
combined map-side before the shuffle, so a key that holds a third of all rows
still sends at most one row per input partition across the network, and the
task that owns a hot key merges those few rows instead of ranking all of them.
Spark plans a struct-valued ``max`` as a sort-based aggregate: each map task
sorts only its own input split, which ``spark.sql.files.maxPartitionBytes``
bounds, and spills if it must.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       nulls_rank_high: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys`` (nulls grouping together): the greatest by ``order``.

    ``order`` is compared column by column, all descending.  Columns listed in
    ``nulls_rank_high`` rank a null above any value; the others rank it below.
    Remaining columns break any tie left, so the result never depends on row
    order.  Output columns keep the input's order.
    """
    keys = list(keys)
    # A ranking column is in the struct once: rows are sorted and shuffled with everything they hold.
    payload = [c for c in df.columns if c not in keys and c not in order]
    rank_fields = []
    for i, c in enumerate(order):
        if c in nulls_rank_high:
            rank_fields.append(F.col(c).isNull().alias(f"__rank{i}_null"))
        rank_fields.append(F.col(c).alias(c))
    best = F.max(F.struct(*rank_fields, *[F.col(c).alias(c) for c in payload])).alias("__best")
    reduced = df.groupBy(*keys).agg(best)
    return reduced.select(*[F.col(k) for k in keys],
                          *[F.col("__best")[c].alias(c) for c in df.columns if c not in keys]
                          ).select(*df.columns)
