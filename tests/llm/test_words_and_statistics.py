import collections
import random
import re

import numpy as np
import pyarrow as pa

from gridlens.llm.statistics import COUNTS, count_text, document_statistics
from gridlens.llm.superminhash import signatures
from gridlens.llm.words import shingles, split_words

ODD_TEXTS = [None, "", " ", "\n", "a", "a\n\na", "a a a a", "é é\né é\r\né é", "x|y <b> #1", "w" * 300_000 + " tail", "  no-break"]


def _random_texts(n):
    rng = random.Random(1)
    bits = ["a", "b ", "é\n", "a ", "\n", " ", "#", "c d e ", "\r", "𝒳"]
    return ["".join(rng.choice(bits) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_words_equal_a_regular_expression():
    texts = ODD_TEXTS + _random_texts(300)
    words = split_words(pa.array(texts, pa.string()), lower=False)
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end, strict=True)]
    assert found == [w for t in texts for w in _words(t)]
    by_hash = collections.defaultdict(set)
    for h, w in zip(words.hash.tolist(), found, strict=True):
        by_hash[h].add(w)
    assert len(by_hash) == len(set(found)) and all(len(s) == 1 for s in by_hash.values())


def test_shingles_stay_inside_rows_and_ignore_ascii_case():
    found, first = shingles(split_words(pa.array(["A b c d e f", "x", None, "a B C d E f", "a b c"])), 5)
    assert np.diff(first).tolist() == [2, 1, 0, 2, 1]
    assert found[first[0]:first[1]].tolist() == found[first[3]:first[4]].tolist()
    assert len(set(found.tolist())) == 4


def _counts_by_hand(text):
    text, words = text or "", _words(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = collections.Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if _words(line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered))


def test_statistics_equal_a_count_by_hand():
    texts = ODD_TEXTS + _random_texts(1000)
    found = count_text(pa.array(texts, pa.string()))
    assert list(zip(*(found[k].tolist() for k in list(COUNTS)[:5]), strict=True)) == [_counts_by_hand(t) for t in texts]


def test_statistics_of_an_empty_table(spark):
    assert document_statistics(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_estimate_similarity_with_little_error():
    rng = np.random.default_rng(5)
    errors = []
    for shared in (0, 30, 100, 180):
        common = rng.integers(0, 1 << 63, shared).astype(np.uint64)
        for _ in range(20):
            a, b = (np.concatenate([common, rng.integers(0, 1 << 63, 200 - shared).astype(np.uint64)]) for _ in "ab")
            s = signatures(np.concatenate([a, b]), np.repeat([0, 1], 200), 2, 128)
            errors.append((s[0] == s[1]).mean() - shared / (400 - shared))
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < 0.045


def test_signature_does_not_depend_on_order_or_on_other_sets():
    rng = np.random.default_rng(6)
    a, b = rng.integers(0, 1 << 63, 7).astype(np.uint64), rng.integers(0, 1 << 63, 500).astype(np.uint64)
    together = signatures(np.concatenate([b, a]), np.repeat([0, 1], [500, 7]), 2, 64)
    assert (signatures(a[::-1], np.zeros(7, int), 1, 64)[0] == together[1]).all()
