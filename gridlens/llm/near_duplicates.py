"""Near-duplicate documents by SuperMinHash, banding, exact verification and union-find.

Documents are sets of five-word shingles over lower-cased words.  Two are
linked when their sets' Jaccard similarity is at least the threshold; a group
is everything reachable over links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.stages import Stage, map_batches
from gridlens.llm.superminhash import signatures
from gridlens.llm.words import mix, shingles, split_words, text_blocks

SHINGLE_WORDS = 5
#: Two sets are linked when 100 * intersection >= 75 * union.
MIN_PERCENT = 75
#: 32 bands of 4 slots: a pair at the threshold shares no band once in 190,000 times.
BANDS, BAND_SLOTS = 32, 4
#: A candidate cluster with more documents or shingles than this is compared in several blocks.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 256, 2_000_000
#: Slots that two signatures of 128 must share before texts of a large cluster meet; a pair at the threshold shares 96,
#: and fewer than 68 once in 30 million times.
LEAST_SHARED_SLOTS = 68
#: Signatures that one task compares with each other or with as many others.
BLOCK_SIGNATURES = 2048


def _sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted."""
    found, first = shingles(split_words(texts), SHINGLE_WORDS)
    return [np.unique(found[first[i]:first[i + 1]]) for i in range(len(first) - 1)]


def _digests(sets: list[np.ndarray]) -> np.ndarray:
    """128 bits for each set, as two integers: equal sets have equal digests."""
    out = np.zeros((len(sets), 2), np.uint64)
    for i, s in enumerate(sets):
        scrambled = mix(s)
        out[i] = scrambled.sum(), (scrambled * (scrambled | np.uint64(1))).sum()
    return mix(out)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_blocks(whole, "text"):
            sets = _sets(batch.column("text"))
            sizes = np.array([len(s) for s in sets])
            owner = np.repeat(np.arange(len(sets)), sizes)
            ranks = signatures(np.concatenate(sets), owner, len(sets), BANDS * BAND_SLOTS)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
            for slot in range(BAND_SLOTS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + ranks[:, slot::BAND_SLOTS])
            digests = _digests(sets).astype(np.int64)
            filled = bands[sizes > 0].astype(np.int64).ravel()
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()),
                 pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(filled)),
                 # The lowest byte of a rank is random, so different ranks rarely agree in it.
                 pa.array([row.tobytes() for row in ranks.astype(np.uint8)], pa.binary())],
                names=["doc_id", "row_key", "n_shingles", "set_a", "set_b", "bands", "slots"])


def _common(mine: np.ndarray, bounds: np.ndarray, holders: np.ndarray, documents: int) -> np.ndarray:
    """How many of the shingles ``mine`` each document has, from the lists of their holders."""
    lengths = np.diff(bounds)[mine]
    mine, lengths = mine[lengths > 1], lengths[lengths > 1]
    ends = np.cumsum(lengths)
    out = np.zeros(documents, np.int64)
    at = 0
    while at < len(mine):
        # About a million entries at a time, so a very long document needs no more memory than others.
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + (1 << 20), side="right")))
        n, first = lengths[at:to], bounds[mine[at:to]]
        entry = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
        out += np.bincount(holders[entry], minlength=documents)
        at = to
    return out


def _linked(nodes: np.ndarray, similar: Callable[[int, np.ndarray], np.ndarray]) -> pa.Table:
    """A link from each node to one node of its group, where ``similar(i, others)`` tells which others node ``i`` matches.

    A node is compared only with those that no group has reached yet.  When
    all resemble the first one, they meet it and nobody else.
    """
    reached_by = np.arange(len(nodes))
    waiting = np.arange(len(nodes))
    while len(waiting):
        first, waiting = waiting[0], waiting[1:]
        open_nodes = [first]
        while open_nodes and len(waiting):
            match = similar(open_nodes.pop(), waiting)
            reached_by[waiting[match]] = first
            open_nodes.extend(waiting[match])
            waiting = waiting[~match]
    moved = reached_by != np.arange(len(nodes))
    return pa.table({"a": pa.array(nodes[moved], pa.int64()), "b": pa.array(nodes[reached_by[moved]], pa.int64())})


def _verify(table: pa.Table) -> pa.Table:
    """Link the documents of a block whose full sets are similar enough.

    Intersections are counted through an inverted list of the shingles, one
    document against all others, so no pair is ever written out.
    """
    table = table.combine_chunks()
    sets = [s for batch in table.to_batches() for block in text_blocks(batch, "text") for s in _sets(block.column("text"))]
    digests = _digests(sets).astype(np.int64)
    # Rows that share the identifier of the wanted document but have another text drop out here.
    same = (digests[:, 0] == table.column("set_a").to_numpy()) & (digests[:, 1] == table.column("set_b").to_numpy())
    nodes, rows = np.unique(np.where(same, table.column("node").to_numpy(), -1), return_index=True)
    nodes, rows = nodes[nodes >= 0], rows[nodes >= 0]
    if len(nodes) < 2:
        return _linked(nodes[:0], lambda i, others: others)
    sizes = np.array([len(sets[r]) for r in rows])
    member = np.repeat(np.arange(len(nodes)), sizes)
    _, shingle = np.unique(np.concatenate([sets[r] for r in rows]), return_inverse=True)
    holders = member[np.argsort(shingle, kind="stable")]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    own = np.concatenate([[0], np.cumsum(sizes)])

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        common = _common(shingle[own[i]:own[i + 1]], bounds, holders, len(nodes))[others]
        return 100 * common >= MIN_PERCENT * (sizes[others] + sizes[i] - common)

    return _linked(nodes, similar)


def _compare_signatures(table: pa.Table) -> pa.Table:
    """Link the documents of a block whose signatures share enough slots."""
    slots = np.frombuffer(b"".join(table.column("slots").to_pylist()), np.uint8).reshape(table.num_rows, -1)
    return _linked(table.column("node").to_numpy(),
                   lambda i, others: np.count_nonzero(slots[others] == slots[i], axis=1) >= LEAST_SHARED_SLOTS)


def _clusters(links: DataFrame, stage: Stage) -> DataFrame:
    """Every linked ``node`` with the smallest of its cluster, ``root``, which has a row as well."""
    found = connected_components(links, stage)
    return found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())


def _part(first: Column, parts: Column) -> Column:
    return (first + F.pmod(F.xxhash64("node"), parts)).cast("int")


def _blocks_needed(documents: Column, shingles_held: Column) -> Column:
    return F.ceil(F.greatest(documents / BLOCK_DOCUMENTS, shingles_held / BLOCK_SHINGLES)).cast("int")


def _take_apart(members: DataFrame, stage: Stage) -> DataFrame:
    """Split large clusters into those of documents with similar signatures.

    Pages of one template share bands by chance and chain up to one cluster;
    128 bytes a page tell them apart before any text is read.
    """
    parts = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SIGNATURES).cast("int").alias("parts"))
    pairs = (members.join(parts, "root").withColumn("part", _part(F.lit(0), F.col("parts")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("root", "node", "slots", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right")))
    return _clusters(pairs.groupBy("root", "left", "right").applyInArrow(_compare_signatures, "a long, b long"), stage)


def _verified_links(members: DataFrame, texts: DataFrame, stage: Stage) -> DataFrame:
    """Links between the documents of each cluster, confirmed on their full sets; enough of them to connect every group.

    First each block of a cluster is compared within itself and with the
    cluster's root.  In a group of copies that connects nearly all.  Documents
    that the root doesn't reach then meet all blocks; those that it reaches are
    in one group already and need not meet each other.
    """
    def compare(dealt: DataFrame) -> DataFrame:
        return stage.keep(texts.join(dealt.select("row_key", "node", "set_a", "set_b", "root", "left", "right"), "row_key")
                          .groupBy("root", "left", "right").applyInArrow(_verify, "a long, b long"))

    blocks = members.groupBy("root").agg(_blocks_needed(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    counted = members.join(blocks, "root")
    own = F.when(F.col("node") == F.col("root"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(_part(F.lit(0), F.col("blocks"))))
    first = compare(counted.withColumn("left", F.explode(own)).withColumn("right", F.col("left")))

    reached = connected_components(first, stage).select("node", F.col("root").alias("least"))
    split = stage.keep(counted.filter("blocks > 1").join(reached, "node", "left")
                       .withColumn("apart", F.coalesce("least", "node") != F.col("root")).drop("blocks", "least", "slots"))
    side = lambda apart: _blocks_needed(F.count_if(F.col("apart") == apart), F.sum(F.when(F.col("apart") == apart, F.col("n_shingles"))))
    sides = split.groupBy("root").agg(side(False).alias("joined"), side(True).alias("rest")).filter("rest > 0")
    last = F.col("joined") + F.col("rest") - 1
    again = (split.join(sides, "root")
             .withColumn("part", F.when(F.col("apart"), _part(F.col("joined"), F.col("rest"))).otherwise(_part(F.lit(0), F.col("joined"))))
             .withColumn("other", F.explode(F.sequence(F.when(F.col("apart"), 0).otherwise(F.col("joined")), last)))
             .withColumn("left", F.least("part", "other")).withColumn("right", F.greatest("part", "other")))
    return first.unionByName(compare(again))


def _row_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents; one row for every row of ``docs``.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``row_key`` (the identifier, or for a missing
    one a hash of the text), ``n_shingles``, ``component_id`` (the smallest
    identifier in the group) and ``kept``, true where both are equal.

    A text with fewer than five words is one shingle.  Missing, empty and blank
    texts have none and stay alone, under their own identifier.  Repeated rows
    are equal documents and share a group.  A document without identifier takes
    part in links; it is ``kept`` only when nobody in its group has one, and
    then the one with the smallest hash is.

    Equal sets are one node of the graph, so copies never meet each other.
    Sharing a band joins nodes into candidate clusters; large ones are first
    taken apart by whole signatures.  Every cluster is then compared on full
    sets in blocks of bounded size, so a huge one is spread over tasks.
    """
    stage = Stage("near-duplicates")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _row_key().alias("row_key"))
    described = stage.keep(map_batches(
        keyed, _describe, "doc_id long, row_key long, n_shingles long, set_a long, set_b long, bands array<long>, slots binary"))
    nodes = stage.keep(
        described.filter("n_shingles > 0").groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"),
             F.first("bands").alias("bands"), F.first("slots").alias("slots"))
        .withColumn("node", F.monotonically_increasing_id()))

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
    near = _clusters(
        banded.join(shared, "band").filter("node > first").select(F.col("node").alias("a"), F.col("first").alias("b")), stage)
    members = stage.keep(near.join(nodes.drop("bands", "first_id"), "node"))
    large = members.groupBy("root").agg(_blocks_needed(F.count("*"), F.sum("n_shingles")).alias("blocks")).filter("blocks > 1")
    apart = _take_apart(members.join(large, "root", "left_semi"), stage)
    members = members.join(large, "root", "left_anti").unionByName(apart.join(nodes.drop("bands", "first_id"), "node"))
    links = _verified_links(members, keyed.select("row_key", "text"), stage)

    groups = connected_components(links, stage)
    labelled = nodes.select("node", "set_a", "set_b", "first_id", "row_key").join(groups, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"), F.min("row_key").alias("least_key"))
    of_set = labelled.join(smallest, "root").select("set_a", "set_b", "component_id", "least_key")
    alone = F.col("n_shingles") == 0
    keeper = F.when(alone, F.col("row_key")).otherwise(F.coalesce("component_id", "least_key"))
    return (described.drop("bands", "slots").join(of_set, ["set_a", "set_b"], "left")
            .select("doc_id", "row_key", "n_shingles",
                    F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
                    (F.col("row_key") == keeper).alias("kept")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs``, with all its columns, for every group of near duplicates.

    It is the one with the group's smallest identifier.  Repeated rows stay once.
    """
    kept = near_duplicate_groups(docs).filter("kept").select(F.col("row_key").alias("near duplicate key")).distinct()
    return (docs.withColumn("near duplicate key", _row_key()).join(kept, "near duplicate key", "left_semi")
            .dropDuplicates(["near duplicate key"]).select(*docs.columns))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document: its shingle count, the group's smallest id and whether it is kept."""
    groups = near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
