"""Generic data checks.  Each returns the violating rows; no rows means a pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.joins import lookup_semi


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values held by more than one row, with how many."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("records")).filter(F.col("records") > 1))


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Column tuples held by more than one row (nulls group together), with how many."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("records"))
            .filter(F.col("records") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose value is outside the list; nulls pass."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def check_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows whose value lies outside [lo, hi]; nulls pass."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).between(lo, hi))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows with a non-null key that no parent row holds."""
    parent_keys = parent.select(F.col(field).alias(col))
    return lookup_semi(child.filter(F.col(col).isNotNull()), parent_keys, equal=[col],
                       how="left_anti")
