import random

import pytest

from gridlens.llm import components, near_duplicates
from gridlens.llm.components import UnionFind, connected_components
from gridlens.llm.near_duplicates import near_duplicate_groups, one_of_each_group
from gridlens.llm.stages import Stage


def _set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _groups_by_hand(rows):
    sets, groups = {i: _set(t) for i, t in rows}, UnionFind()
    for a in sets:
        groups.find(a)
        for b in sets:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= 75 * len(sets[a] | sets[b]):
                groups.union(a, b)
    return {i: (len(sets[i]), groups.find(i)) for i in sets}


def _rows():
    """Families of edited copies, exact copies, odd texts and unrelated ones, all invented."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = [(0, None), (1, ""), (2, "  "), (3, "one two"), (4, "One two"), (5, "one two three")]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(20, 200))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    return rows


@pytest.mark.parametrize("block", [256, 3])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("gridlens.llm.near_duplicates.BLOCK_DOCUMENTS", block)
    monkeypatch.setattr("gridlens.llm.near_duplicates.BLOCK_SIGNATURES", block)
    rows = _rows()
    docs = spark.createDataFrame([(i, t, "x", 9) for i, t in rows], "doc_id long, text string, node string, component_id int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert found == _groups_by_hand(rows)


def _chain_and_template(pages):
    """Invented pages: half of each is one template; besides, a chain in which only neighbours are near duplicates."""
    rng = random.Random(8)
    template = " ".join(f"t{i}" for i in range(60))
    rows = [(i, template + " " + " ".join(f"p{rng.randrange(10 ** 9)}" for _ in range(60))) for i in range(pages)]
    return rows + [(pages + i, " ".join(f"c{j}" for j in range(8 * i, 8 * i + 100))) for i in range(40)]


def test_template_pages_are_told_apart_before_texts_meet(spark, monkeypatch):
    read, verify = spark.sparkContext.accumulator(0), near_duplicates._verify

    def counting(table):
        read.add(table.num_rows)
        return verify(table)

    monkeypatch.setattr(near_duplicates, "_verify", counting)
    docs = spark.createDataFrame(_chain_and_template(2000), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert found == {i: min(i, 2000) for i in range(2040)}
    assert read.value < 200


def test_documents_that_the_root_does_not_reach_meet_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    rows = _chain_and_template(30)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()} == _groups_by_hand(rows)


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text, 1), (3, text + " end", 2), (3, text + " end", 2), (None, text, 3), (None, "only here and nowhere else at all", 4),
            (None, "only here and nowhere else at all", 4), (8, None, 5), (9, "", 6)]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, near int")).collect()
    assert sorted(r.near for r in kept) == [2, 4, 5, 6]
    assert kept[0].asDict().keys() == {"doc_id", "text", "near"}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("per_task", [1_000_000, 20])
def test_components_equal_union_find(spark, monkeypatch, per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", per_task)
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(7, 7)] + [(rng.randint(100, 200), rng.randint(100, 200)) for _ in range(60)]
    groups = UnionFind()
    for a, b in links:
        groups.union(a, b)
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(3), Stage("test"))
    assert {r.node: r.root for r in found.collect()} == {x: r for x in list(groups.parent) if (r := groups.find(x)) != x}
