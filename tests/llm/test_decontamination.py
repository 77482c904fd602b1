import random
import tracemalloc

import pyarrow as pa
import pytest

from gridlens.llm.decontamination import BenchmarkIndex, benchmark_passages, find_passages, without_benchmark_passages


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def test_items_are_found_and_clean_documents_left_alone(spark, monkeypatch):
    rng = random.Random(7)
    items = [(i, _words(rng, rng.randint(12, 60))) for i in range(30)] + [(90, "too short"), (91, None), (None, "x"), (92, "")]
    docs, want = [(900, None), (901, ""), (902, "one two"), (903, _words(rng, 20_000))], set()
    for i, (item, text) in enumerate(items[:30]):
        words = text.split()
        changed = [*words[:-1], "CHANGED!"]
        half = words[:len(words) // 2]
        for k, part in enumerate((words, changed, [w.upper() for w in words], half)):
            docs.append((10 * i + k, " ".join([_words(rng, rng.randint(0, 80)), *part, _words(rng, rng.randint(0, 80))])))
            if k < 3:
                want.add((10 * i + k, item))
    docs += [(5000, items[0][1]), (5000, items[0][1])]
    table = spark.createDataFrame([(*d, i) for i, d in enumerate(docs)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    # Small blocks, so that the benchmark takes several passes.
    monkeypatch.setattr("gridlens.llm.decontamination.BENCHMARK_BLOCK_BYTES", 3000)
    found = benchmark_passages(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want | {(5000, 0)}
    assert sum(r.doc_id == 5000 for r in found) == 2
    clean = without_benchmark_passages(table, benchmark)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in docs} - {d for d, _ in want} - {5000}


@pytest.mark.parametrize("seed", [209, 1280, 1897, 1947])
def test_cut_items_whose_fingerprints_differ_in_many_bits(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    item = [word() for _ in range(rng.randint(8, 20))]
    cut = rng.randint(1, 3)
    text = " ".join([word() for _ in range(30)] + item[cut:] + [word() for _ in range(30)])
    assert [found[:2] for found in find_passages(pa.array([text]), BenchmarkIndex([1], [" ".join(item)]))] == [(0, 1)]


def test_a_text_that_holds_the_whole_benchmark():
    rng = random.Random(11)
    items = [_words(rng, 12) for _ in range(4000)]
    index = BenchmarkIndex(list(range(4000)), items)
    tracemalloc.start()
    found = find_passages(pa.array([" ".join(items)]), index)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(item, start) for _, item, start, _, _ in found] == [(i, 12 * i) for i in range(4000)]
    assert peak < 300 << 20


def _all_windows(text, items):
    """Each item's greatest weighted similarity to a window of its length."""
    def shingles(words):
        return {tuple(words[i:i + 5]): sum(len(w.encode()) for w in words[i:i + 5]) for i in range(len(words) - 4)}

    best, words = {}, text.split()
    for i, item in enumerate(items):
        own = shingles(item.split())
        for start in range(len(words) - 4):
            window = shingles(words[start:start + len(item.split())])
            both = sum(w for s, w in window.items() if s in own)
            best[i] = max(best.get(i, 0), both / (sum(own.values()) + sum(window.values()) - both))
    return {i: s for i, s in best.items() if s >= 0.75}


def test_passages_equal_a_search_of_all_windows():
    rng = random.Random(12)
    # Items that share a long beginning, whole or changed in the text.
    opening = _words(rng, 9)
    items = [f"{opening} {_words(rng, rng.randint(3, 25))}" if i % 2 else _words(rng, rng.randint(6, 30)) for i in range(24)]
    for _ in range(12):
        parts = []
        for item in rng.sample(items, 6):
            words = item.split()
            if rng.random() < 0.6:
                words[rng.choice([0, -1, len(words) // 2])] = "changed"
            parts += [*words[rng.randint(0, 1):], _words(rng, rng.randint(0, 6))]
        text = " ".join(parts)
        found = {item: similarity for _, item, _, _, similarity in find_passages(pa.array([text]), BenchmarkIndex(list(range(24)), items))}
        assert found == pytest.approx(_all_windows(text, items))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    docs = spark.createDataFrame([(1, "a b c d e f g")], none.schema)
    assert benchmark_passages(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert benchmark_passages(none, spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")).count() == 0
