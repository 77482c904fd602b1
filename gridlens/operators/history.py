"""Type-2 history of a catalog: versions open and close as the catalog changes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.expressions import surrogate_key, timestamp_key_text
from gridlens.operators.joins import lookup_semi

SCD_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal that never passes through the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def open_versions(current: DataFrame, key: Sequence[str], as_of: Column) -> DataFrame:
    """Every row of ``current`` as a new open version valid from ``as_of``."""
    return current.select(
        *current.columns,
        surrogate_key(*[F.col(k) for k in key], timestamp_key_text(as_of)).alias("scd_id"),
        as_of.alias("updated_at"),
        as_of.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def scd2_snapshot(history: DataFrame | None, current: DataFrame, key: Sequence[str],
                  check_cols: Sequence[str], as_of: dt.datetime | str) -> DataFrame:
    """One snapshot run of ``current`` onto ``history``.

    A version is a key's row of checked columns, compared null-safely.  Open
    versions whose row is no longer in ``current`` close at ``as_of`` (a
    vanished key closes with no tombstone row); rows of ``current`` without an
    identical open version open one.  Closed versions are left untouched, so
    a key that returns opens a new version after a gap.
    """
    as_of_col = ntz_literal(as_of)
    row_cols = list(dict.fromkeys([*key, *check_cols]))
    if history is None:
        return open_versions(current, key, as_of_col)
    history = history.select(*current.columns, *SCD_COLUMNS)
    is_open = F.col("valid_to").isNull()
    closed = history.filter(~is_open)
    open_rows = history.filter(is_open)
    still_open = lookup_semi(open_rows, current, null_safe=row_cols)
    closing = (lookup_semi(open_rows, current, null_safe=row_cols, how="left_anti")
               .withColumn("valid_to", as_of_col))
    opening = open_versions(
        lookup_semi(current, open_rows, null_safe=row_cols, how="left_anti"), key, as_of_col)
    return closed.unionByName(still_open).unionByName(closing).unionByName(opening)
