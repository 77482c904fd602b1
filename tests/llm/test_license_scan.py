import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlens.llm.license_rules import BASE_PHRASES, RULES, Rule
from gridlens.llm.license_scan import Signatures, document_licenses, find_licenses, outermost, split_text

# Made-up notices, as authors write them.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": {"apache-2"},
    "Released under the MIT License.": {"mit"},
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
    "the GNU Lesser General Public License v2.1 or any later version": {"lgpl-2.1-or-later"},
    "# SPDX-License-Identifier: BSD-3-Clause": {"spdx-bsd-3-clause"},
    "Take the MIT License or Apache 2.0": {"mit", "apache-2"},
    "Wir reden mit allen. License?": set(),
    "": set(),
}


@pytest.mark.parametrize("text, labels", NOTICES.items())
def test_labels_of_notices(text, labels):
    signatures = Signatures(RULES)
    assert {RULES[i].label for *_, i in outermost(signatures.find(split_text(text.encode())))} == labels


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_every_match_holds_the_keywords_of_its_rule(data):
    for rule in RULES:
        text = data.draw(st.from_regex(re.compile(rule.pattern, re.ASCII), fullmatch=True)).encode()
        assert rule.keywords <= set(text.split(b" ")), (rule, text)


@given(st.lists(st.tuples(st.integers(0, 9), st.integers(1, 5), st.integers(1, 3), st.integers(0, 9)), max_size=12, unique=True))
def test_covered_detections_go(drawn):
    found = [(first, first + length, priority, rule) for first, length, priority, rule in drawn]

    def covered(d):
        return any(o[0] <= d[0] and d[1] <= o[1] and o[2] >= d[2] and (o[:2] != d[:2] or (-o[2], o[3]) < (-d[2], d[3])) for o in found)

    assert sorted(outermost(found)) == sorted(d for d in found if not covered(d))


def test_an_inner_detection_of_higher_priority_stays(spark):
    rules = (Rule("any", "licensed (?:[^ ]+ )+here", 1), Rule("mit", "mit license", 2), Rule("name", "license", 1))
    docs = spark.createDataFrame([("licensed: MIT license, here",)], "text string")
    assert [s.label for s in find_licenses(docs, rules).first().licenses.spans] == ["any", "mit"]


def _places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    found = sorted((i, label) for label, p in phrases.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split())
    return len(words), [i for i, _ in found], ",".join(sorted({label for _, label in found}))


def test_places_of_phrases_equal_a_plain_search(spark, sf_small, tmp_path):
    rows = [(1, None), (2, ""), (3, "CC-BY-NC cc by.nc\x00cc by ncé"), (3, "CC-BY-NC cc by.nc\x00cc by ncé"), (None, "İ under the MIT license"),
            (5, "word " * 200_000 + " Apache License, Version 2 apache license version 20")]
    given_texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    spark.createDataFrame(rows + given_texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in document_licenses(spark, str(tmp_path)).collect()]
    wanted = []
    for doc_id, text in rows + given_texts:
        n, places, labels = _places(text)
        wanted.append((doc_id, n, len(places), min(places, default=None), max(places, default=None), labels))
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([("x", 1, "old")], "text string, `a b` int, licenses string")
    found = find_licenses(docs)
    assert found.columns == ["text", "a b", "licenses"]
    assert found.select("`a b`", "licenses.n_words").first() == (1, 1)
    assert find_licenses(docs.filter(F.lit(False))).count() == 0
    assert [p.label for p in BASE_PHRASES] == ["mit", "apache-2", "cc-by-nc"]
