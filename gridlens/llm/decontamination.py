"""Benchmark passages inside documents, found by SimHash fingerprints of item-sized windows.

Each benchmark item has a 64-bit fingerprint of its words.  Windows of a
document with as many words as the item get one too.  Pieces of the fingerprints
tell which items may lie within the radius of a window's, and the weighted
similarity of their five-word shingles decides.  Only windows and items that
share one of the item's rarest shingles meet at all: without one they can't be
similar enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.stages import Stage, map_batches
from gridlens.llm.words import shingles, split_words, text_blocks

SHINGLE_WORDS = 5
#: Least weighted Jaccard similarity of a window's and an item's shingles.
LEAST_SIMILARITY = 0.75
#: Fingerprints that differ in at most this many of 64 bits are compared.
RADIUS = 23
#: Bytes of benchmark text that are sent to the executors at once; a larger benchmark takes several passes.
BENCHMARK_BLOCK_BYTES = 16 << 20

_PIECES = 8
#: With 8 pieces and at most 23 differing bits, some piece differs in at most two bits.
_NEAR = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)) <= 2
_SIEVE_BITS = 22
#: Pairs of a window and an item that are looked at together.
_PAIRS = 1 << 18


def _folded(text: Column) -> Column:
    """Lower case in any alphabet, with the German sharp s as its capitals spell it."""
    return F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))


def _running_bits(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Running sums over words of plus or minus the word's weight, for each of 64 bits."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    out = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum((2 * bits - 1) * weights[:, None].astype(np.int32), axis=0, out=out[1:])
    return out


def _fingerprint(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return np.packbits(running[end] > running[start], axis=1).view(np.uint64).ravel()


class BenchmarkIndex:
    """Items by word count and by every piece of their fingerprint."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = split_words(pa.array(texts, pa.string()), lower=False)
        hashes, first = shingles(words, SHINGLE_WORDS)
        weight = _shingle_weights(words)
        lengths = (words.end - words.start).astype(np.int64)
        running = _running_bits(words.hash, lengths)
        prints = _fingerprint(running, words.first[:-1], words.first[1:])
        # Items below five words have no full shingle and can't be told from ordinary text.
        usable = np.flatnonzero(words.counts >= SHINGLE_WORDS)
        self.ids = [ids[i] for i in usable]
        self.prints = prints[usable]
        self.weights = [dict(zip(hashes[first[i]:first[i + 1]].tolist(), weight[first[i]:first[i + 1]].tolist(), strict=True))
                        for i in usable]
        self.known = np.unique(np.concatenate([hashes[first[i]:first[i + 1]] for i in usable] or [np.zeros(0, np.uint64)]))
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[self.known >> np.uint64(64 - _SIEVE_BITS)] = True
        self.n_words = words.counts[usable]
        self.totals = np.array([sum(w.values()) for w in self.weights])
        self._index_rarest()

    def _index_rarest(self) -> None:
        """For each item, shingles with more than a quarter of its weight, those of the fewest items first.

        A window that holds none of them shares less than three quarters of the item's weight.
        """
        held = np.array([h for w in self.weights for h in w], np.uint64)
        kinds, number = np.unique(held, return_counts=True)
        items_with = dict(zip(kinds.tolist(), number.tolist(), strict=True))
        pairs = []
        for item, weights in enumerate(self.weights):
            left = (1 - LEAST_SIMILARITY) * self.totals[item]
            for shingle in sorted(weights, key=items_with.__getitem__):
                pairs.append((shingle, item))
                left -= weights[shingle]
                if left < 0:
                    break
        pairs.sort()
        self.rarest, first = np.unique(np.array([p[0] for p in pairs], np.uint64), return_index=True)
        self.rare_first = np.append(first, len(pairs))
        self.rare_items = np.array([p[1] for p in pairs], np.int64)

    def meetings(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of a text's shingles that are among an item's rarest, each with the item."""
        if not len(self.rarest):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.rarest, hashes), len(self.rarest) - 1)
        places = np.flatnonzero(self.rarest[at] == hashes)
        first, n = self.rare_first[at[places]], np.diff(self.rare_first)[at[places]]
        return np.repeat(places, n), self.rare_items[np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())]

    def within_radius(self, prints: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Which windows have a fingerprint close enough to that of the item beside them."""
        mine, theirs = (p.view(np.uint8).reshape(-1, _PIECES) for p in (prints, self.prints[items]))
        some_piece = np.flatnonzero(_NEAR[mine, theirs].any(axis=1))
        return some_piece[np.bitwise_count(prints[some_piece] ^ self.prints[items[some_piece]]) <= RADIUS]


def _shingle_weights(words) -> np.ndarray:
    """Bytes in each shingle's words: long, rare words count for more than short, common ones."""
    lengths = np.concatenate([[0], np.cumsum(words.end - words.start)])
    counts = np.where(words.counts >= SHINGLE_WORDS, words.counts - SHINGLE_WORDS + 1, np.minimum(words.counts, 1))
    at = np.repeat(words.first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
    last = np.minimum(at + SHINGLE_WORDS, np.repeat(words.first[1:], counts))
    return lengths[last] - lengths[at]


def find_passages(texts: pa.Array, index: BenchmarkIndex) -> list[tuple[int, int, int, int, float]]:
    """Text row, item identifier, first word, words and similarity of each item's best window in each text."""
    words = split_words(texts, lower=False)
    hashes, first = shingles(words, SHINGLE_WORDS)
    known = index.sieve[hashes >> np.uint64(64 - _SIEVE_BITS)]
    maybe = np.flatnonzero(known)
    at = np.minimum(np.searchsorted(index.known, hashes[maybe]), max(0, len(index.known) - 1))
    known[maybe] = index.known[at] == hashes[maybe] if len(index.known) else False
    if not known.any():
        return []
    weight = _shingle_weights(words)
    shared = np.concatenate([[0], np.cumsum(np.where(known, weight, 0))])
    found: dict[tuple[int, int], tuple[float, int, int]] = {}
    enough = LEAST_SIMILARITY * index.totals.min()
    for row in np.flatnonzero((shared[first[1:]] - shared[first[:-1]] >= enough) & (words.counts >= SHINGLE_WORDS)).tolist():
        own, of_words = slice(int(first[row]), int(first[row + 1])), slice(int(words.first[row]), int(words.first[row + 1]))
        places, items = index.meetings(hashes[own])
        if not len(places):
            continue
        running = _running_bits(words.hash[of_words], words.end[of_words] - words.start[of_words])
        here, weights, sums = hashes[own], weight[own], shared[own.start:own.stop + 1]
        # All windows of the item's length that cover the meeting place, some places at a time.
        covering = index.n_words[items] - SHINGLE_WORDS + 1
        upto = np.cumsum(covering)
        at = 0
        while at < len(places):
            to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + _PAIRS, side="right")))
            n = covering[at:to]
            back = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            start, item = np.repeat(places[at:to], n) - back, np.repeat(items[at:to], n)
            start, item = np.unique(np.stack([start[start >= 0], item[start >= 0]]), axis=1)
            end = np.minimum(start + index.n_words[item] - SHINGLE_WORDS + 1, len(here))
            # A window that shares less than this with all items together can't be similar enough to one.
            likely = sums[end] - sums[start] >= LEAST_SIMILARITY * index.totals[item]
            start, end, item = start[likely], end[likely], item[likely]
            close = index.within_radius(_fingerprint(running, start, end + SHINGLE_WORDS - 1), item)
            for a, b, i in zip(start[close].tolist(), end[close].tolist(), item[close].tolist(), strict=True):
                similarity = _similarity(index.weights[i], here[a:b], weights[a:b])
                if similarity >= LEAST_SIMILARITY and similarity > found.get((row, i), (0,))[0]:
                    found[row, i] = similarity, a, b + SHINGLE_WORDS - 1 - a
            at = to
    return [(row, index.ids[item], start, n, similarity) for (row, item), (similarity, start, n) in sorted(found.items())]


def _similarity(item: dict[int, int], hashes: np.ndarray, weight: np.ndarray) -> float:
    window = dict(zip(hashes.tolist(), weight.tolist(), strict=True))
    both = sum(w for h, w in window.items() if h in item)
    return both / (sum(window.values()) + sum(item.values()) - both)


def _searches(benchmark: DataFrame) -> Iterator[tuple[Callable[[pa.Array], list], Callable[[DataFrame], DataFrame]]]:
    """For each block of the benchmark: how to search texts for it, and what to do with the outcome.

    Every item is in one block.  The outcome of one of several blocks is written
    at once, so that a single block is in memory at a time, here and on executors.
    """
    context, stage = benchmark.sparkSession.sparkContext, Stage("benchmark-blocks")
    items = benchmark.filter("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), _folded(F.col("text")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BENCHMARK_BLOCK_BYTES
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = BenchmarkIndex([r.item_id for r in rows], [r.text for r in rows])
        if index.ids:
            shared = context.broadcast(index)
            yield lambda texts, shared=shared: find_passages(texts, shared.value), stage.keep if blocks > 1 else lambda outcome: outcome
            if blocks > 1:
                shared.destroy()


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, one row for each of its items.

    Returns ``doc_id``, ``item_id``, ``first_word``, ``n_words`` (the most
    similar window) and ``similarity``.  Missing, empty and very short texts
    hold nothing, and items with fewer than five words are not looked for.
    Repeated documents and repeated items are each reported.
    """
    folded = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _folded(F.col("text")).alias("text"))
    schema = "doc_id long, item_id long, first_word long, n_words long, similarity double"

    def search(find: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in text_blocks(whole, "text", 1 << 20):
                    found = find(batch.column("text"))
                    rows, *rest = zip(*found, strict=True) if found else [()] * 5
                    kinds = [pa.int64()] * 3 + [pa.float64()]
                    yield pa.record_batch([batch.column("doc_id").take(pa.array(rows, pa.int64())),
                                           *(pa.array(c, k) for c, k in zip(rest, kinds, strict=True))],
                                          names=["doc_id", "item_id", "first_word", "n_words", "similarity"])
        return run

    out = docs.sparkSession.createDataFrame([], schema)
    for find, settle in _searches(benchmark):
        out = out.unionByName(settle(map_batches(folded, search(find), schema)))
    return out


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    def clean(find: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in text_blocks(whole, folded, 1 << 20):
                    keep = np.ones(batch.num_rows, bool)
                    keep[[row for row, *_ in find(batch.column(folded))]] = False
                    yield batch.select(names).filter(pa.array(keep))
        return run

    names, folded = docs.columns, "folded text"
    for find, settle in _searches(benchmark):
        docs = settle(map_batches(docs.withColumn(folded, _folded(F.col("text"))), clean(find), docs.schema))
    return docs


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored document that holds a benchmark item, with the place and the similarity."""
    return benchmark_passages(spark.read.parquet(f"{source_dir}/documents.parquet"),
                              spark.read.parquet(f"{source_dir}/benchmark.parquet"))
