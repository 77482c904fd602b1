"""Connected components of a graph whose edges don't fit on one machine.

Each turn links all neighbours of a node to the smallest one they know of,
first the larger neighbours and then the smaller ones.  Links keep connecting
what they connected, and chains shrink to stars after a number of turns that
grows with the logarithm of their length, not with the length itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.sources import storage


def _link_to_least(links: DataFrame, wanted: str) -> DataFrame:
    """Link the ``wanted`` neighbours ``b`` of each node ``a`` to the smallest of the node and its neighbours.

    The smallest one is a value per node, combined before the shuffle however
    many neighbours a node has.
    """
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.filter(wanted).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _shorten(links: DataFrame) -> DataFrame:
    """One turn over links from a larger node ``a`` to a smaller one ``b``."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    down = _link_to_least(both, "b > a").distinct()
    own = down.groupBy("a").agg(F.min("b").alias("b"))
    return _link_to_least(down, "b < a").filter("a <> b").unionByName(own).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Each node that has an edge, as ``node``, with the smallest node it is connected to, as ``component``.

    Edges have no direction and may be repeated; one from a node to itself keeps
    the node.  An edge with a null end says nothing and is left out.  Every turn
    is written to the shared checkpoint folder, so a lost executor costs one turn.
    """
    spark = edges.sparkSession
    known = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    nodes = known.select(F.col("a").alias("node")).union(known.select("b")).distinct()
    links = known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    before = last_path = None
    while True:
        path = storage.new_work_dir(spark, "components")
        links.write.parquet(path)
        if last_path:
            storage.remove_own(spark, last_path)
        links, last_path = spark.read.schema(links.schema).parquet(path), path
        # The same links again, by their number and the sum of their hashes, are all stars.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
        before, links = now, _shorten(links)
