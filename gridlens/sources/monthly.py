"""Tables of which each new version writes only the months that it changes.

Plain Parquet can't be changed in place.  A version therefore holds the months
it rewrote, and a small list of which version wrote each month last; publishing
that list is what makes the version visible.  Months nobody touches keep their
files, however often the table is updated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.sources import schemas, storage

NO_MONTH = "none"
"""Stands for the month of rows without a time."""
_MONTHS = "measured_month string, version long"


def measured_month(time: str = "measured_at") -> Column:
    """The month in which a row was measured, as text."""
    return F.coalesce(F.date_format(time, "yyyy-MM"), F.lit(NO_MONTH))


class MonthlyTable:
    """A table with a ``measured_at`` column under ``root``, in versions numbered from 0."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def versions(self) -> int:
        return len([p for p in storage.list_children(self.spark, f"{self.root}/months") if storage.is_complete_table(self.spark, p)])

    def months(self) -> dict[str, int]:
        """Version by month; months number a few hundred, whatever the size of the table."""
        version = self.versions() - 1
        if version < 0:
            return {}
        return dict(map(tuple, self.spark.read.schema(_MONTHS).parquet(f"{self.root}/months/{version:06d}").collect()))

    def read(self, months: set[str] | None = None) -> DataFrame:
        """The newest version, or only some months of it."""
        paths = [f"{self.root}/rows/{version:06d}/measured_month={month}" for month, version in self.months().items()
                 if months is None or month in months]
        if not paths:
            return self.spark.createDataFrame([], schemas.nullable(self.schema))
        return self.spark.read.schema(schemas.nullable(self.schema)).parquet(*paths)

    def replace_months(self, rows: DataFrame, months: set[str] | None = None) -> None:
        """A new version in which ``rows`` are all that ``months`` hold; by default, all that the table holds.

        Rows of other months are not allowed.  A month without rows disappears.
        """
        version, known = self.versions(), self.months()
        path = f"{self.root}/rows/{version:06d}"
        dealt = rows.select(*self.schema.fieldNames(), measured_month().alias("measured_month")).hint("rebalance", "measured_month")
        storage.write_table(dealt, path, partition_by=["measured_month"], reuse_complete=True)
        written = {p.rstrip("/").rsplit("measured_month=", 1)[1] for p in storage.list_children(self.spark, path) if "measured_month=" in p}
        if months is not None and not written <= months:
            raise ValueError(f"rows of months that are not to be replaced: {sorted(written - months)}")
        kept = {} if months is None else {m: v for m, v in known.items() if m not in months}
        listed = self.spark.createDataFrame([*kept.items(), *((m, version) for m in written)], _MONTHS)
        storage.write_table(listed.coalesce(1), f"{self.root}/months/{version:06d}")
