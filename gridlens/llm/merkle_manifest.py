"""A Merkle manifest: one digest that stands for a whole table, and a short proof for each row.

Rows are leaves.  Inside a group they are ordered, and every run of ``fanout``
neighbours is hashed into one parent until a single node, the group's subroot,
is left; the subroots are joined in the same way into the root.  Whoever knows
the root can check one row with its proof alone, without the other rows.

A level is one join of its nodes with themselves: each looks up the computed
places of its siblings, and the first node of a run emits the parent.  Nodes are
joined on their place, so a group that holds most rows is spread like any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.stages import Stage

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A step of a proof lists a run's digests with this mark in the own place; steps are separated.
OWN, NEXT = "*", "|"


def record_digest(*values: str | Column) -> Column:
    """Digest of some values in order; each is written with its length, so no two lists look alike."""
    def written(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof; the leaf itself where the proof is null."""
    climbed = F.aggregate(F.split(proof, r"\|"), leaf, lambda node, step: F.sha2(F.replace(step, F.lit(OWN), node), 256))
    return F.when(proof.isNull(), leaf).otherwise(climbed)


def proof_digests(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf's siblings up and from left to right."""
    return F.translate(F.coalesce(proof, F.lit("")), OWN + NEXT, "")


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def _placed(stage: Stage, rows: DataFrame) -> DataFrame:
    """Nodes from rows of ``tree``, ``rank``, ``digest`` and ``record``: places from 0 in each tree, and its size.

    Rows are range-partitioned over all trees and numbered inside the partitions;
    the partitions' row counts then give what lies before each.
    """
    order = ["tree", "rank", "digest", "row"]
    written = stage.keep(rows.withColumn("row", F.monotonically_increasing_id()))
    ordered = stage.keep(written.repartitionByRange(*order).sortWithinPartitions(*order)
                         .select("tree", "digest", "record", F.monotonically_increasing_id().alias("at"))
                         .withColumn("part", F.shiftright("at", 33)))
    before = Window.partitionBy("of").orderBy("in").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy(F.col("tree").alias("of"), F.col("part").alias("in")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
             .select("of", "in", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("n").over(Window.partitionBy("of")).alias("size")))
    return stage.keep(ordered.join(parts, _same("tree", "of") & (F.col("part") == F.col("in")))
                      .select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "digest", "record"))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add ``step``: the digests of each node's run in order, its own replaced by a mark."""
    slot = F.col("place") % fanout
    found = nodes
    for offset in range(1, fanout):
        sibling = F.col("place").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("place") - slot + (slot + offset) % fanout
        others = nodes.select(F.col("tree").alias("other_tree"), F.col("place").alias("other_place"), F.col("digest").alias(f"other{offset}"))
        found = found.join(others, _same("tree", "other_tree") & (sibling == F.col("other_place")), "left").drop("other_tree", "other_place")
    around = F.array(F.lit(OWN), *(f"other{offset}" for offset in range(1, fanout)))
    run = F.transform(F.sequence(F.lit(0), F.lit(fanout - 1)), lambda at: F.get(around, F.pmod(at - slot, F.lit(fanout)).cast("int")))
    return found.select(*nodes.columns, F.array_join(run, "").alias("step"))


def _climb(stage: Stage, nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees level by level: the levels with more than one node, and each tree's top with its level."""
    levels: list[DataFrame] = []
    tops = []
    most = nodes.agg(F.max("size")).first()[0] or 0
    no_record = F.lit(None).cast(nodes.schema["record"].dataType)
    while True:
        tops.append(nodes.filter("size = 1").withColumn("level", F.lit(len(levels))))
        if most <= 1:
            return levels, reduce(DataFrame.unionByName, tops)
        levels.append(stage.keep(_with_siblings(nodes.filter("size > 1"), fanout)))
        nodes = levels[-1].filter(F.col("place") % fanout == 0).select(
            "tree", F.floor(F.col("place") / fanout).alias("place"), F.ceil(F.col("size") / fanout).alias("size"),
            F.sha2(F.replace("step", F.lit(OWN), "digest"), 256).alias("digest"), no_record.alias("record"))
        most = -(-most // fanout)


def _descend(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Hand proofs down from the tops (``tree``, ``level``, ``digest``, ``record``, ``subroot``, ``proof``) to the leaves."""
    below = None
    for number in range(len(levels), -1, -1):
        here = tops.filter(F.col("level") == number).select("tree", F.lit(0).cast("long").alias("place"), "digest", "record", "subroot", "proof")
        if below is not None:
            parents = below.select(F.col("tree").alias("of"), F.col("place").alias("parent"), "subroot", F.col("proof").alias("above"))
            here = levels[number].join(
                parents, _same("tree", "of") & (F.floor(F.col("place") / fanout) == F.col("parent"))).select(
                "tree", "place", "digest", "record", "subroot", F.concat_ws(NEXT, "step", "above").alias("proof")).unionByName(here)
        below = here
    return below


def build_manifest(rows: DataFrame, digest: Column, group: Column, order: list[Column], keep: list[str], *, fanout: int = 2) -> DataFrame:
    """A row for each row of ``rows``: the columns ``keep``, then ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``digest`` is a row's leaf, ``group`` decides its tree (null is a group of its
    own, and the first), and ``order`` its place there.  Rows that tie are ordered
    by their digests; equal rows each have a leaf.  ``proof`` is read by ``fold``
    and ``proof_digests``; it is null when the table has a single row.  An empty
    table has an empty manifest.  Columns of any name may be kept.
    """
    if fanout < 2:
        raise ValueError("a parent needs at least two places for children")
    stage = Stage("merkle-manifest")
    leaves = _placed(stage, rows.select(group.alias("tree"), F.struct(*(c.alias(f"k{i}") for i, c in enumerate(order))).alias("rank"),
                                        digest.alias("digest"), F.struct(*(F.col(f"`{c}`") for c in keep)).alias("record")))
    levels, subroots = _climb(stage, leaves, fanout)
    upper_leaves = _placed(stage, subroots.select(
        F.lit(0).alias("tree"), F.struct("tree").alias("rank"), "digest", F.struct("tree", "level", "record").alias("record")))
    upper_levels, tops = _climb(stage, upper_leaves, fanout)
    top = tops.first()
    proved = _descend(upper_levels, tops.withColumn("subroot", F.col("digest")).withColumn("proof", F.lit(None).cast("string")), fanout)
    found = _descend(levels, stage.keep(proved.select("record.*", "digest", F.col("digest").alias("subroot"), "proof")), fanout)
    out = stage.keep(found.select("record", F.col("digest").alias("leaf"), "subroot", F.lit(top and top.digest).cast("string").alias("root"), "proof"))
    stage.drop_all_but(out)
    return out.select(*(F.col("record").getField(c).alias(c) for c in keep), "leaf", "subroot", "root", "proof")


def verified_documents(docs: DataFrame, received: Column) -> DataFrame:
    """The manifest of ``docs`` by language, and whether each document as received still fits the root.

    ``received`` is the ``record_digest`` of the copy's fields, computed from columns of ``docs``.
    """
    key, copy = "doc_id", "received copy"
    manifest = build_manifest(docs.withColumn(copy, received), record_digest(*DOCUMENT_FIELDS), F.col("lang"), [F.col(key)], [key, copy])
    folded = manifest.withColumn("folded_root", fold(F.col(copy), F.col("proof")))
    return folded.select(key, "leaf", "subroot", "root", F.sha2(proof_digests(F.col("proof")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
