"""A quality classifier: regularised quadratic discriminant analysis.

Each class of documents (poor and good) is a normal distribution over
transformed document statistics.  Class covariances are shrunk towards the
pooled one, and its diagonal.  A document's score comes from the difference of
its two log densities, computed with cached Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.stages import Stage, map_batches
from gridlens.llm.statistics import COUNTS, document_statistics, one_label

#: A document whose remainder of crc32(doc_id) by this number is 0 is held out from training.
FOLDS = 5
#: A score from here on predicts good quality.
LEAST_SCORE = 0.3
#: Share of the pooled covariance in each class's, and share of the diagonal in the result.
POOLED_SHARE, DIAGONAL_SHARE = 0.1, 0.1


def transformed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Statistics made roughly normal: logarithms of sizes and square roots of shares."""
    n = {k: np.asarray(v, float) for k, v in counts.items()}
    words = np.maximum(n["n_words"], 1)
    share = lambda part, whole: np.sqrt(part / np.maximum(whole, 1))
    return np.column_stack([
        np.log1p(n["n_words"]), np.log1p(n["word_chars"] / words), share(n["n_symbols"], words),
        share(n["n_repeat_words"], words), share(n["n_dup_lines"], n["n_lines"]),
        np.log1p(n["n_distinct"]) / np.log1p(words), share(n["n_short"], words),
        share(n["n_upper"], n["n_upper"] + n["n_lower"]), share(n["n_marks"], words), share(n["n_digits"], words),
        share(n["n_stops"], words), np.log1p(n["n_words"] / np.maximum(n["n_lines"], 1))])


@dataclass
class Discriminant:
    """Per class: mean, inverse Cholesky factor of the covariance, and log weight."""

    means: np.ndarray
    whiten: np.ndarray
    offset: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that label 1 holds, from 0 to 1."""
        if not len(self.means):
            return np.full(len(x), self.offset[0])
        density = [self.offset[c] - 0.5 * (((x - self.means[c]) @ self.whiten[c].T) ** 2).sum(axis=1) for c in (0, 1)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0], -500, 500)))


def fit(count: np.ndarray, total: np.ndarray, products: np.ndarray) -> Discriminant:
    """Fit from each class's row count, sums and sums of products.

    With fewer than two rows of either class there is nothing to tell apart:
    every score is then the share of label 1, or 1 without labels.
    """
    d = total.shape[1]
    if count.min() < 2:
        return Discriminant(np.zeros((0, d)), np.zeros((0, d, d)),
                            np.array([count[1] / count.sum() if count.sum() else 1.0]))
    means = total / count[:, None]
    spread = products / count[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(count / count.sum(), spread, 1)
    small = 1e-4 * np.eye(d)
    whiten, offset = [], []
    for c in (0, 1):
        covariance = (1 - POOLED_SHARE) * spread[c] + POOLED_SHARE * pooled
        covariance = (1 - DIAGONAL_SHARE) * covariance + DIAGONAL_SHARE * np.diag(np.diag(covariance)) + small
        factor = np.linalg.cholesky(covariance)
        whiten.append(np.linalg.inv(factor))
        offset.append(np.log(count[c] / count.sum()) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(whiten), np.array(offset))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum 1, x and the products of x over this partition's rows of each class."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        x = transformed({k: batch.column(k).to_numpy() for k in COUNTS})
        x = np.column_stack([np.ones(len(x)), x])
        label = batch.column("label").to_numpy()
        for c in np.unique(label):
            sums[int(c)] = sums.get(int(c), 0) + x[label == c].T @ x[label == c]
    for c, m in sums.items():
        yield pa.record_batch([pa.array(np.full(m.size, c, np.int32)), pa.array(np.arange(m.size, dtype=np.int32)),
                               pa.array(m.ravel())], names=["label", "cell", "total"])


def train_classifier(statistics: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on all labelled documents among ``statistics``.

    Only sums leave the executors: a few hundred numbers, whatever the corpus's size.
    """
    labelled = statistics.join(one_label(labels), "doc_id")
    cells = map_batches(labelled, _moments, "label int, cell int, total double").groupBy("label", "cell").agg(
        F.sum("total").alias("total")).collect()
    d = transformed({k: np.zeros(1) for k in COUNTS}).shape[1] + 1
    moments = np.zeros((2, d * d))
    for cell in cells:
        moments[cell.label, cell.cell] = cell.total
    moments = moments.reshape(2, d, d)
    return fit(moments[:, 0, 0], moments[:, 0, 1:], moments[:, 1:, 1:])


def score_documents(statistics: DataFrame, model: Discriminant) -> DataFrame:
    """Add ``score`` to a table of document statistics; empty texts are scored like any other."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(transformed({k: batch.column(k).to_numpy() for k in COUNTS}))
            yield pa.record_batch([*batch.columns, pa.array(found)], names=[*batch.schema.names, "score"])

    return map_batches(statistics, score, ", ".join(f"`{n}` {kind}" for n, kind in statistics.dtypes) + ", score double")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, with its fold; held-out documents never train the model."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == 0
    statistics = Stage("quality-classifier").keep(
        document_statistics(spark.read.parquet(f"{source_dir}/documents.parquet")).withColumn("held_out", held_out))
    model = train_classifier(statistics.filter("not held_out"), spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score_documents(statistics, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
