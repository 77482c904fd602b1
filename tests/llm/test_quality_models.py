import random

import numpy as np
import pytest

from gridlens.llm import quality_classifier, quality_rules
from gridlens.llm.statistics import COUNTS, document_statistics


def _random_problem(n, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    return x, ((x[:, 0] - x[:, 1] ** 2 + 0.3 * rng.normal(size=n)) > -0.5).astype(float)


def test_trees_learn_and_keep_their_constraints():
    x, y = _random_problem(3000, 1)
    model = quality_rules.train(x, y, [1, 0, -1])
    x_new, y_new = _random_problem(2000, 2)
    assert ((model.probability(x_new) > 0.5) == y_new).mean() > 0.88
    for feature, direction in ((0, 1), (2, -1)):
        moved = np.repeat(x_new[:200], 30, axis=0)
        moved[:, feature] = np.tile(np.linspace(-4, 4, 30), 200)
        steps = np.diff(model.probability(moved).reshape(200, 30), axis=1) * direction
        assert steps.min() >= -1e-12


@pytest.mark.parametrize("label", [0.0, 1.0, None])
def test_models_without_two_kinds_of_labels(label):
    y = np.full(4, label) if label is not None else np.zeros(0)
    trees = quality_rules.train(np.zeros((len(y), 2)), y, [0, 0])
    assert (trees.probability(np.zeros((3, 2))) > 0.5).tolist() == [label != 0] * 3
    counts = np.array([float((y == 0).sum()), float((y == 1).sum())])
    scores = quality_classifier.fit(counts, np.zeros((2, 2)), np.zeros((2, 2, 2))).score(np.zeros((3, 2)))
    assert scores.tolist() == [0.0 if label == 0 else 1.0] * 3


def _read(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {r.doc_id: r.quality for r in _read(spark, folder, "labels").collect()}
    scores = [r for r in quality_classifier.document_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    good, poor = ([r.score for r in scores if labels[r.doc_id] == kind] for kind in (1, 0))
    assert len(poor) > 5
    assert np.mean([g > p for g in good for p in poor]) > 0.95
    assert np.mean([r.predicted == labels[r.doc_id] for r in scores]) > 0.9


def test_rules_learned_from_some_labels_hold_for_others(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels, statistics = _read(spark, folder, "labels"), document_statistics(_read(spark, folder, "documents"))
    model = quality_rules.train_rules(statistics, labels.filter("doc_id % 2 = 0"))
    judged = quality_rules.judge_statistics(statistics, model).join(labels.filter("doc_id % 2 = 1"), "doc_id").filter("not base_failed").collect()
    assert np.mean([r.kept == bool(r.quality) for r in judged]) > 0.95


def test_filter_keeps_rows_and_columns(spark):
    rng = random.Random(8)
    prose = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(120)) for _ in range(30)]
    rows = [(i, t, 1) for i, t in enumerate(prose)] + [(None, prose[0], 2), (50, None, 3), (51, "", 3), (52, "same words " * 60, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    everything = quality_rules.train(np.zeros((0, len(quality_rules.FEATURES))), np.zeros(0), list(quality_rules.FEATURES.values()))
    out = quality_rules.keep_good_documents(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert out.schema == docs.schema
    assert sorted(map(tuple, out.collect()), key=str) == sorted(rows[:31], key=str)
    statistics = document_statistics(docs)
    assert [r.kept for r in quality_rules.judge_statistics(statistics, everything).collect()].count(True) == 31
    assert quality_rules.judge_statistics(statistics.limit(0), everything).count() == 0
    assert len(COUNTS) == len(set(COUNTS))
