"""Intermediate tables in the cluster's shared folder, and Arrow functions over partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from gridlens.sources.runtime import ship_package
from gridlens.sources.storage import new_work_dir, remove_own


class Stage:
    """Tables that one run writes under the shared checkpoint folder.

    A written table cuts the lineage: when an executor is lost, later steps
    read the files again instead of recomputing everything before them.
    """

    def __init__(self, label: str):
        self.label = label
        self._paths: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return the written table."""
        spark = df.sparkSession
        path = new_work_dir(spark, self.label)
        df.write.parquet(path)
        table = spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = path
        table._kept_by = self  # ids stay unique while the table lives
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table that this stage wrote, once nothing reads it any more."""
        path = self._paths.pop(id(table), None)
        if path:
            remove_own(table.sparkSession, path)

    def drop_all_but(self, result: DataFrame) -> None:
        """Delete every table of this stage except ``result``, which must be one of them."""
        for table, path in list(self._paths.items()):
            if table != id(result):
                remove_own(result.sparkSession, path)
                del self._paths[table]


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor.

    Python workers outlive their tasks, so each task gives Arrow's free memory back.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)
