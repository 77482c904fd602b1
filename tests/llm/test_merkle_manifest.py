import hashlib
import random

import pytest
from pyspark.sql import functions as F

from gridlens.llm.merkle_manifest import build_manifest, fold, proof_digests, record_digest, verified_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(digests, fanout):
    """The top and, for each leaf, its siblings in order."""
    siblings = [[] for _ in digests]
    members = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        parents, above = [], []
        for at in range(0, len(digests), fanout):
            run = digests[at:at + fanout]
            for k in range(len(run)):
                for leaf in members[at + k]:
                    siblings[leaf] += run[:k] + run[k + 1:]
            parents.append(_h(*run))
            above.append(sum(members[at:at + fanout], []))
        digests, members = parents, above
    return digests[0], siblings


def _brute_force(rows, fanout):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))) for lang in langs]
    trees = [_tree([_leaf(r) for r in g], fanout) for g in groups]
    root, above = _tree([t[0] for t in trees], fanout)
    return sorted((_leaf(r), subroot, root, "".join(own + up)) for g, (subroot, siblings), up in zip(groups, trees, above)
                  for r, own in zip(g, siblings))


def _rows(n, seed):
    rng = random.Random(seed)
    return [(i, rng.choice(["web", None]), rng.choice(["en", "en", "en", "é", "zu", None]), rng.choice([None, 3]),
             rng.choice([None, "", "a*b|c", "x" * 70_000, "ñandú"])) for i in range(n)]


@pytest.mark.parametrize("fanout, n", [(2, 90), (2, 1), (3, 61), (5, 40)])
def test_manifest_equals_a_tree_built_by_hand(spark, fanout, n):
    rows = _rows(n, n)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    out = build_manifest(docs, record_digest(*docs.columns), F.col("lang"), [F.col("doc_id")], ["doc_id"], fanout=fanout)
    found = out.select("leaf", "subroot", "root", proof_digests(F.col("proof")).alias("p"),
                       fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert sorted(tuple(r)[:4] for r in found) == _brute_force(rows, fanout)
    assert all(r.folded == r.root for r in found)


def test_missing_and_repeated_ids_and_clashing_columns(spark):
    rows = [(None, "a", "en", 1, "x")] * 3 + [(1, "a", "en", 1, "y")] * 2 + [(1, "b", None, 1, "y")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit(1)).withColumn("tree", F.lit(2)).withColumn("a.b", F.lit(3))
    out = build_manifest(docs, record_digest("doc_id", "source", "lang", "n_chars", "text"), F.col("lang"), [F.col("doc_id")],
                         ["digest", "tree", "a.b"])
    assert out.columns == ["digest", "tree", "a.b", "leaf", "subroot", "root", "proof"]
    found = [(r.leaf, r.subroot, r.root, "".join(c for c in r.proof if c not in "*|")) for r in out.collect()]
    assert sorted(found) == _brute_force(rows, 2)


def test_a_changed_copy_does_not_fit_the_root(spark):
    docs = spark.createDataFrame(_rows(30, 4), SCHEMA)
    text = F.when(F.col("doc_id") == 7, "changed").otherwise(F.col("text"))
    found = verified_documents(docs, record_digest("doc_id", "source", "lang", "n_chars", text)).collect()
    assert [r.doc_id for r in found if not r.verified] == [7]
    assert len(found) == 30


def test_empty_table_and_wrong_fanout(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert verified_documents(docs, record_digest("text")).count() == 0
    with pytest.raises(ValueError):
        build_manifest(docs, F.lit("x"), F.col("lang"), [], [], fanout=1)
