"""Keyed upserts and the schema guard that runs before them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DRIFT_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), True),
    T.StructField("change", T.StringType(), True),
    T.StructField("target_type", T.StringType(), True),
    T.StructField("update_type", T.StringType(), True),
])


class SchemaDriftError(ValueError):
    """An update batch does not have the target table's columns and types."""


def schema_drift(target: T.StructType, updates: T.StructType) -> list[tuple]:
    """Differences between two schemas: added, removed or retyped columns.

    Names compare exactly; types are Spark type names.
    """
    tgt = {f.name: f.dataType for f in target.fields}
    upd = {f.name: f.dataType for f in updates.fields}
    rows = []
    for f in updates.fields:
        if f.name not in tgt:
            rows.append((f.name, "added", None, f.dataType.simpleString()))
        elif tgt[f.name] != f.dataType:
            rows.append((f.name, "retyped", tgt[f.name].simpleString(), f.dataType.simpleString()))
    for f in target.fields:
        if f.name not in upd:
            rows.append((f.name, "removed", f.dataType.simpleString(), None))
    return rows


def schema_drift_frame(spark: SparkSession, target: T.StructType,
                       updates: T.StructType) -> DataFrame:
    return spark.createDataFrame(schema_drift(target, updates), DRIFT_SCHEMA)


def require_same_schema(target: DataFrame, updates: DataFrame) -> None:
    """Refuse a merge when the batch adds, removes or retypes a column."""
    drift = schema_drift(target.schema, updates.schema)
    if drift:
        raise SchemaDriftError(f"update batch does not match the target: {drift}")


def split_by_touched_months(target: DataFrame, updates: DataFrame,
                            month_of: str) -> tuple[DataFrame, DataFrame]:
    """``target`` rows outside and inside the months that ``updates`` touch.

    ``month_of`` names a timestamp column of both frames that is part of their
    key, so a key's month never changes and rows outside the touched months
    cannot meet any update.  Both halves come from a broadcast join against
    the touched-month set, so the target itself is never shuffled.  That set
    is broadcast without counting it first: months of a timestamp number
    under 120,000 over the whole timestamp range, whatever the data volume.
    Null times form one month of their own.
    """
    def month(c: str) -> Column:
        return F.trunc(F.to_date(c), "month")

    touched = F.broadcast(updates.select(month(month_of).alias("__touched_month")).distinct())
    in_touched = month(month_of).eqNullSafe(F.col("__touched_month"))
    return (target.join(touched, in_touched, "left_anti"),
            target.join(touched, in_touched, "left_semi"))


def merge_upsert(target: DataFrame, updates: DataFrame, key: Sequence[str],
                 month_of: str | None = None) -> DataFrame:
    """Target rows whose key is not updated, plus every update row.

    Matched keys take the update, new keys are inserted and nothing is
    deleted.  Plain Parquet cannot be changed in place, so the caller writes
    the result to a new location.  With ``month_of`` (see
    :func:`split_by_touched_months`) only the months the batch touches meet
    the key join; the rest of the table passes straight through.
    """
    require_same_schema(target, updates)
    key = list(key)
    if month_of is None:
        kept = target.join(updates.select(*key), key, "left_anti")
        return kept.unionByName(updates)
    untouched, candidates = split_by_touched_months(target, updates, month_of)
    kept = candidates.join(updates.select(*key), key, "left_anti")
    return untouched.unionByName(kept).unionByName(updates)


def newest_load(df: DataFrame, column: str = "loaded_at") -> object:
    """The newest load time in a table, or None when it is empty."""
    return df.agg(F.max(column)).first()[0]
