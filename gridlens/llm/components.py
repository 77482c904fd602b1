"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.stages import Stage, map_batches


#: Links that one task merges; each takes about 200 bytes there.
LINKS_PER_TASK = 500_000


class UnionFind:
    """Disjoint sets over whatever can be hashed and ordered; the smallest member is the root."""

    def __init__(self):
        self.parent: dict = {}

    def find(self, x):
        root = x
        while (up := self.parent.setdefault(root, root)) != root:
            root = up
        while x != root:
            self.parent[x], x = root, self.parent[x]
        return root

    def union(self, a, b) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)


def _stars(sets: UnionFind) -> pa.RecordBatch:
    pairs = [(x, r) for x in list(sets.parent) if (r := sets.find(x)) != x]
    return pa.record_batch([pa.array([p[0] for p in pairs], pa.int64()),
                            pa.array([p[1] for p in pairs], pa.int64())], names=["a", "b"])


def _merge(sets: UnionFind, batch: pa.RecordBatch) -> None:
    for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
        sets.union(a, b)


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of links by one link from every node to the smallest it reaches in the batch."""
    for batch in batches:
        sets = UnionFind()
        _merge(sets, batch)
        yield _stars(sets)


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same for all links of a partition together."""
    sets = UnionFind()
    for batch in batches:
        _merge(sets, batch)
    yield _stars(sets)


def _toward_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Point every node's larger (or smaller) neighbours at the smallest node around it."""
    around = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = around.join(least, "a")
    if larger:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).filter("a > b"))


def connected_components(links: DataFrame, stage: Stage) -> DataFrame:
    """Columns ``node`` and ``root`` for every node with a link; the root is the smallest node reachable.

    ``links`` has two integer columns ``a`` and ``b``; their order, repeats and
    loops don't matter.  Tasks of bounded size merge their own links with
    union-find, which leaves one link per node and task.  As long as there is
    more than one task, two steps then bring the parts together: every node's
    larger neighbours, and after that its smaller ones, are pointed at the
    smallest node around it.  About log(nodes) turns are enough.  Minima are
    combined before the shuffle and the joins have one row per node on one
    side, so a node with very many links is spread over tasks.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    now = stage.keep(map_batches(ordered, _merge_batches, "a long, b long").distinct())
    seen = None
    while True:
        tasks = 1 + now.count() // LINKS_PER_TASK
        merged = stage.keep(map_batches(now.repartition(tasks), _merge_partition, "a long, b long"))
        stage.drop(now)
        if tasks == 1:
            return merged.select(F.col("a").alias("node"), F.col("b").alias("root"))
        now = stage.keep(_toward_smallest(_toward_smallest(merged, True).distinct(), False).distinct())
        stage.drop(merged)
        # Written links are complete and distinct, so equal count and hash sum mean that nothing moved.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
