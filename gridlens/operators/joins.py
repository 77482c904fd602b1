"""Lookups of large tables against catalogs.

Catalogs hold distinct entities, so they are tiny next to the measurements, but
their size is not promised.  These joins carry no hints: Spark broadcasts a
catalog below ``spark.sql.autoBroadcastJoinThreshold`` bytes, by its statistics
or while the job runs, and shuffles a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _match(equal: Sequence[str], null_safe: Sequence[str], prefix: str) -> Column:
    cond = F.lit(True)
    for c in equal:
        cond = cond & (F.col(c) == F.col(prefix + c))
    for c in null_safe:
        cond = cond & F.col(c).eqNullSafe(F.col(prefix + c))
    return cond


def lookup_semi(df: DataFrame, catalog: DataFrame, equal: Sequence[str] = (),
                null_safe: Sequence[str] = (), how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` that have (``left_semi``) or lack (``left_anti``) a catalog match.

    ``equal`` columns match by plain equality, so a null never matches;
    ``null_safe`` columns also match null to null.
    """
    prefix = "__lookup_"
    cols = list(equal) + list(null_safe)
    cat = catalog.select(*[F.col(c).alias(prefix + c) for c in cols]).distinct()
    return df.join(cat, _match(equal, null_safe, prefix), how)


def pair_join(df: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Inner join that pairs each row with every dimension row of equal ``on``.

    A key repeated in the dimension repeats the row, as a plain SQL join does.
    """
    return df.join(dim, on, "inner")
