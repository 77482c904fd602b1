import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlens.llm.fill_in_middle import LineCounter, chunk_ends, document_transformations, fill_in_middle, restore


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _plainly(doc_id, text):
    """The same result, by cutting the text into its lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = _sha(f"7:{'' if doc_id is None else doc_id}")
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(lines)
    if not text or re.search("<[PSM]>", text):
        return doc_id, n, "plain", None, None, _sha(text), _sha(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, form, len(prefix), len(middle), _sha(output), _sha(text)


def test_documents_equal_a_plain_cut(spark, sf_small, tmp_path):
    line = "Über große Wörter 🙂 und kleine\n"
    odd = [None, "", "\n", "\n\n\n", "no end", "a\nb", "has <M> inside\nit", "<", "<P\n>", "a" * 300_000, "\n" * 50_000, line * 9_000, "\r\n x y\n"]
    rows = [(i, text) for i, text in enumerate(odd * 3)] + [(None, "x\ny\nz"), (4, "no end"), (4, "no end")]
    rows += [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in document_transformations(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted((_plainly(*row) for row in rows), key=str)


@given(st.lists(st.text(alphabet="ab\né🙂", max_size=60), min_size=1, max_size=5), st.integers(0, 40))
def test_counted_lines_equal_split_lines(texts, n):
    whole = [t.encode() for t in texts]
    bounds = np.cumsum([0, *map(len, whole)])
    ends = chunk_ends(np.frombuffer(b"".join(whole), np.uint8), bounds)
    counter = LineCounter()
    for text, start, end in zip(texts, bounds, bounds[1:]):
        # Cut everywhere, too: the result doesn't depend on where chunks end.
        for own in ((ends[(ends > start) & (ends <= end)] - start).tolist(), list(range(1, end - start + 1))):
            counted = counter.text(text.encode(), own)
            first = "".join(re.findall(r"[^\n]*\n|[^\n]+", text)[:n])
            assert counted.after_lines(min(n, counted.n_lines)) == (len(first.encode()), len(first))


def test_shared_passages_become_shared_chunks():
    rng = np.random.default_rng(3)
    shared = rng.integers(97, 123, 20_000, dtype=np.uint8).tobytes()
    counter, chunks = LineCounter(), []
    for before in (b"", b"another start\n" * 7):
        data = np.frombuffer(before + shared, np.uint8)
        ends = chunk_ends(data, np.array([0, len(data)])).tolist()
        chunks.append(counter.text(data.tobytes(), ends).chunks)
    assert len({id(c) for c in chunks[0]} & {id(c) for c in chunks[1]}) >= 0.9 * len(chunks[0])


@pytest.mark.parametrize("cut, suffix_first, forms", [(0, 50, {"plain"}), (100, 0, {"psm"}), (100, 100, {"spm"})])
def test_shares_of_forms_and_other_columns(spark, cut, suffix_first, forms):
    docs = spark.createDataFrame([(i, f"a{i}\nb\nc", i) for i in range(20)], "fim int, text string, `a b` int")
    made = fill_in_middle(docs, F.col("`a b`"), cut_percent=cut, suffix_first_percent=suffix_first)
    assert made.columns == ["text", "a b", "fim"]
    rows = made.withColumn("back", restore(F.col("fim.output"), F.col("fim.form"))).collect()
    assert {r.fim.form for r in rows} == forms and all(r.back == r.text for r in rows) and len(rows) == 20


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "text string"), F.lit(1)).count() == 0
