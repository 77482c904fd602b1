"""Taking loads back: measurement tables as if the loads of a period had never come.

Most rows don't depend on the withdrawn loads, so only months are computed anew
that hold a value from one of them, or an entity whose catalog entry they had
shaped.  Of these, only months with a changed row are written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.operators.history import ntz_literal
from gridlens.operators.joins import lookup_semi
from gridlens.sources import storage
from gridlens.sources.monthly import MonthlyTable, measured_month


@dataclass(frozen=True)
class Feed:
    """One measurement table and what it is made from.

    ``measure`` turns staged rows into measurements with the catalog that the
    remaining loads give, ``candidates`` into the rows among which it picks the
    latest; ``entities`` holds the ``entity`` keys of catalog entries that
    differ between all loads and the remaining ones.
    """

    name: str
    key: str
    value: str
    entity: str
    staged: DataFrame
    measure: Callable[[DataFrame], DataFrame]
    candidates: Callable[[DataFrame], DataFrame]
    entities: DataFrame


def changed_entries(before: DataFrame, after: DataFrame, entity: str) -> DataFrame:
    """Keys of catalog entries that only one of two catalogs holds in this form."""
    columns = before.columns
    return (lookup_semi(before, after, null_safe=columns, how="left_anti").select(entity)
            .union(lookup_semi(after, before, null_safe=columns, how="left_anti").select(entity)).distinct())


def loaded_between(start: dt.datetime, end: dt.datetime) -> Column:
    return (F.col("loaded_at") >= ntz_literal(start)) & (F.col("loaded_at") < ntz_literal(end))


def withdraw_loads(feed: Feed, table: MonthlyTable, start: dt.datetime, end: dt.datetime, work_dir: str) -> DataFrame:
    """Withdraw the loads stored from ``start`` up to ``end`` from ``table``; returns the rows that changed.

    A row is ``removed``, ``restored`` to an earlier load's value, or ``added``
    because a catalog without the withdrawn loads maps it.  The staged rows stay
    as they are, so withdrawing the same loads again finds nothing to change.
    """
    spark, withdrawn = table.spark, loaded_between(start, end)
    remaining = feed.staged.filter(~withdrawn)
    month = measured_month().alias("month")
    current = table.read()
    shaped = lookup_semi(feed.candidates(remaining), feed.entities, equal=[feed.entity]).select(month) if feed.entities.head(1) else None
    touched = current.filter(withdrawn).select(month).union(lookup_semi(current, feed.entities, equal=[feed.entity]).select(month))
    months = {r.month for r in (touched if shaped is None else touched.union(shaped)).distinct().collect()}

    repaired = storage.read_table(spark, storage.write_table(
        feed.measure(remaining.filter(measured_month().isin(*months))), f"{work_dir}/{feed.name}/repaired"), current.schema)
    compared = ["time_trunc", "measured_at", feed.value, "source_percentage", "request_id", "loaded_at"]
    sides = [df.select(feed.key, F.struct(*compared).alias(side)) for df, side in ((table.read(months), "old"), (repaired, "new"))]
    both = sides[0].join(sides[1], feed.key, "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    either = lambda column: F.coalesce(F.col("old")[column], F.col("new")[column]).alias(column)
    changes = both.select(
        F.lit(feed.name).alias("feed"), F.col(feed.key).alias("measurement_id"), either("time_trunc"), either("measured_at"),
        F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("restored").alias("change"),
        F.col("old")[feed.value].alias("old_value"), F.col("new")[feed.value].alias("new_value"),
        F.col("old.loaded_at").alias("old_loaded_at"), F.col("new.loaded_at").alias("new_loaded_at"))
    changes = storage.read_table(spark, storage.write_table(changes, f"{work_dir}/{feed.name}/changes"), changes.schema)
    changed_months = {r.month for r in changes.select(month).distinct().collect()}
    if changed_months:
        table.replace_months(repaired.filter(measured_month().isin(*changed_months)), changed_months)
    return changes
