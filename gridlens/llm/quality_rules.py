"""Quality rules: gradient-boosted trees over document statistics.

The trees are trained here on labelled documents, with monotonic constraints
where a statistic may only count against a document (symbols, repetition), and
flattened into arrays so that numpy scores a whole batch at once.  Two plain
limits come first: very short and mostly repetitive texts are always rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.llm.stages import Stage, map_batches
from gridlens.llm.statistics import COUNTS, document_statistics, one_label, with_statistics
from gridlens.sources.runtime import ship_package

#: A text with fewer words is rejected.
LEAST_WORDS = 50
#: A text with a larger percentage of its words in repeated three-word runs is rejected.
MOST_REPEATED_PERCENT = 50
#: Labelled documents that the trees are trained on at most, chosen by a hash of their identifier.
TRAINING_ROWS = 200_000
#: A document is kept when the trees give it at least this probability of good quality.
LEAST_PROBABILITY = 0.5

#: What the trees see, and how the probability of good quality may move with it: up (1), down (-1) or either way (0).
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "repeated_share": -1,
    "duplicate_lines": -1,
    "distinct_share": 0,
    "short_words": 0,
    "upper_share": -1,
    "marks_per_word": -1,
    "digits_per_word": 0,
    "stops_per_word": 0,
    "words_per_line": 0,
}


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of ``FEATURES`` per document; a text without words has zeros."""
    n = {k: np.asarray(v, float) for k, v in counts.items()}
    words = np.maximum(n["n_words"], 1)
    return np.column_stack([
        np.log1p(n["n_words"]), n["word_chars"] / words, n["n_symbols"] / words, n["n_repeat_words"] / words,
        n["n_dup_lines"] / np.maximum(n["n_lines"], 1), n["n_distinct"] / words, n["n_short"] / words,
        n["n_upper"] / np.maximum(n["n_upper"] + n["n_lower"], 1), n["n_marks"] / words, n["n_digits"] / words,
        n["n_stops"] / words, np.log1p(n["n_words"] / np.maximum(n["n_lines"], 1))])


@dataclass
class Trees:
    """All nodes of all trees in flat arrays; a leaf points to itself and holds its value."""

    root: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.root:
            at = np.full(len(x), root)
            for _ in range(self.depth):
                at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += self.value[at]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, monotonic: list[int], *, trees: int = 60, depth: int = 3, rate: float = 0.15,
          bins: int = 64, least_weight: float = 1.0, penalty: float = 1.0) -> Trees:
    """Boost trees on the logistic loss, with splits at quantiles of each feature.

    For a constrained feature, a split whose sides stand in the wrong order is
    not taken, and the values below a split stay on their side of its middle;
    so the whole model is monotonic in that feature.
    """
    if not len(y) or y.min() == y.max():
        prior = float(y.mean()) if len(y) else 1.0
        none = np.zeros(0, int)
        return Trees(none, none, none.astype(float), none, none, none.astype(float), 0, 20.0 if prior else -20.0)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)])
    base = float(np.log(y.mean() / (1 - y.mean())))
    score = np.full(len(y), base)
    nodes: list[list] = []
    roots = []

    def leaf_value(gradient: float, weight: float, low: float, high: float) -> float:
        return float(np.clip(gradient / (weight + penalty), low, high))

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        """Add the subtree for these rows and return its index."""
        me = len(nodes)
        value = leaf_value(gradient[rows].sum(), weight[rows].sum(), low, high)
        nodes.append([0, 0.0, me, me, value * rate])
        best = (1e-6, None)
        for f, cuts in enumerate(edges if level < depth else []):
            g = np.cumsum(np.bincount(binned[rows, f], gradient[rows], len(cuts) + 1))
            h = np.cumsum(np.bincount(binned[rows, f], weight[rows], len(cuts) + 1))
            gl, hl, gr, hr = g[:-1], h[:-1], g[-1] - g[:-1], h[-1] - h[:-1]
            vl, vr = np.clip(gl / (hl + penalty), low, high), np.clip(gr / (hr + penalty), low, high)
            gain = gl * vl - (hl + penalty) * vl**2 / 2 + gr * vr - (hr + penalty) * vr**2 / 2 - (
                g[-1] * value - (h[-1] + penalty) * value**2 / 2)
            gain[(hl < least_weight) | (hr < least_weight) | (monotonic[f] * (vr - vl) < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (f, k, vl[k], vr[k]))
        if best[1]:
            f, k, vl, vr = best[1]
            side = binned[rows, f] <= k
            middle = (vl + vr) / 2
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)),
                      -1: ((middle, high), (low, middle))}[monotonic[f]]
            nodes[me][:2] = f, float(edges[f][k])
            nodes[me][2] = grow(rows[side], level + 1, *bounds[0])
            nodes[me][3] = grow(rows[~side], level + 1, *bounds[1])
        return me

    everything = np.arange(len(y))
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        roots.append(grow(everything, 0, -np.inf, np.inf))
        one = _flatten(nodes, roots[-1:], depth, 0.0)
        part = one.probability(x)
        score += np.log(part / (1 - part))
    return _flatten(nodes, roots, depth, base)


def _flatten(nodes: list[list], roots: list[int], depth: int, base: float) -> Trees:
    feature, threshold, left, right, value = zip(*nodes, strict=True)
    return Trees(np.array(roots), np.array(feature), np.array(threshold), np.array(left), np.array(right),
                 np.array(value), depth, base)


def _verdict(counts: dict[str, np.ndarray], model: Trees) -> dict[str, np.ndarray]:
    words, repeated = counts["n_words"], counts["n_repeat_words"]
    failed = (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * words)
    probability = model.probability(features(counts))
    return {"base_failed": failed, "probability": probability, "kept": ~failed & (probability >= LEAST_PROBABILITY)}


def train_rules(statistics: DataFrame, labels: DataFrame) -> Trees:
    """Train the trees on documents with a quality label.

    ``statistics`` are the counts of all documents.  At most ``TRAINING_ROWS``
    labelled ones are used, the same ones every time.  Without labels of both
    kinds, every document gets the probability of the kind there is, or 1.
    """
    rows = (statistics.join(one_label(labels), "doc_id").orderBy(F.xxhash64("doc_id"), *COUNTS)
            .limit(TRAINING_ROWS).select("label", *COUNTS).toPandas())
    return train(features({k: rows[k].to_numpy() for k in COUNTS}), rows["label"].to_numpy(float), list(FEATURES.values()))


def judge_statistics(statistics: DataFrame, model: Trees) -> DataFrame:
    """Add ``base_failed``, ``probability`` and ``kept`` to a table of document statistics."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _verdict({k: batch.column(k).to_numpy() for k in COUNTS}, model)
            yield pa.record_batch([*batch.columns, *map(pa.array, found.values())], names=[*batch.schema.names, *found])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in statistics.dtypes)
    return map_batches(statistics, judge, f"{kinds}, base_failed boolean, probability double, kept boolean")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass rules learned from ``labels``, with all their columns.

    Missing and empty texts are rejected.  Texts are counted once: the counts are
    written beside them, for training and for the verdicts.
    """
    column = "text statistics"
    counted = Stage("quality-filter").keep(with_statistics(docs, column))
    model = train_rules(counted.select(F.col("doc_id").cast("long").alias("doc_id"), f"`{column}`.*"), labels)
    ship_package(docs.sparkSession)

    @F.pandas_udf(T.BooleanType())
    def kept(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(_verdict({k: counts[k].to_numpy() for k in COUNTS}, model)["kept"])

    return counted.filter(kept(F.col(column))).select(*docs.columns)


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of every document, whether it fails a plain limit, and whether it is kept."""
    statistics = Stage("quality-rules").keep(document_statistics(spark.read.parquet(f"{source_dir}/documents.parquet")))
    model = train_rules(statistics, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return judge_statistics(statistics, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "probability")
