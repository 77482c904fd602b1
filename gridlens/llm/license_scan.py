"""License notices in texts, found by ordered signature rules.

A text is reduced to its words (letters, digits and everything beyond ASCII, in
lower case), and every rule is a regular expression over them.  A rule runs only
on texts that hold the words which each of its matches needs.  Where detections
lie inside one another, the outer one counts, unless the inner one has a higher
priority.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.license_rules import BASE_PHRASES, GRANTED, RULES, VERSIONED, Rule
from gridlens.llm.stages import map_batches
from gridlens.llm.words import text_blocks

_SPAN = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("priority", pa.int32())])
_PLACE = pa.struct([("label", pa.string()), ("first_word", pa.int64())])
_FOUND = ("struct<n_words:bigint,spans:array<struct<label:string,first_word:bigint,end_word:bigint,priority:int>>,"
          "places:array<struct<label:string,first_word:bigint>>>")

# Digits, letters in lower case and all bytes beyond ASCII; everything else becomes a space.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isdigit() or 97 <= c <= 122 else 32 for c in range(256))

Detection = tuple[int, int, int, int]
"""First word, end word, priority, and the rule's place in the list."""


def split_text(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; a missing text has none."""
    # Only spaces are left between words, so no other white space can split them.
    return [w for w in (text or b"").translate(_WORD_BYTES).split(b" ") if w]


class Signatures:
    """Rules made ready to search words."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        # Every place counts, so matches are looked for ahead of each word and may overlap.
        self._compiled = [(i, rule, re.compile(b"(?<= )(?=(" + rule.pattern.encode() + b") )")) for i, rule in enumerate(rules)]
        self._gates = frozenset().union(*(rule.keywords for rule in rules))

    def find(self, words: list[bytes]) -> list[Detection]:
        """All matches of all rules, in no order."""
        held = self._gates.intersection(words)
        wanted = [(i, rule, pattern) for i, rule, pattern in self._compiled if rule.keywords <= held]
        if not wanted:
            return []
        line = b" " + b" ".join(words) + b" "
        found = []
        for i, rule, pattern in wanted:
            at = first = 0
            for match in pattern.finditer(line):
                start, end = match.span(1)
                first += line.count(b" ", at, start)
                at = start
                found.append((first - 1, first + match[1].count(b" "), rule.priority, i))
        return found


def outermost(found: list[Detection]) -> list[Detection]:
    """Drop detections inside one of the same or a higher priority; of equal ones the earliest rule's stays."""
    kept: list[Detection] = []
    furthest: dict[int, int] = {}
    for detection in sorted(found, key=lambda d: (d[0], -d[1], -d[2], d[3])):
        _, end, priority, _ = detection
        if all(reached < end for above, reached in furthest.items() if above >= priority):
            kept.append(detection)
        furthest[priority] = max(end, furthest.get(priority, 0))
    return kept


def find_licenses(docs: DataFrame, rules: tuple[Rule, ...] = RULES, phrases: tuple[Rule, ...] = BASE_PHRASES) -> DataFrame:
    """Add ``licenses`` to every row of ``docs``: ``n_words``, ``spans`` and ``places``.

    ``spans`` are the detections that no other one covers, by first word, with an
    exclusive end.  ``places`` are all places of ``phrases``, covered or not.  A
    missing or empty text has no words and no detections.  All rows stay, repeated
    ones too, and so do all columns; an earlier column ``licenses`` is replaced.
    """
    docs = docs.drop("licenses")
    signatures, wanted = Signatures(rules), Signatures(phrases)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                n_words, spans, places = [], [], []
                for text in block.column("text").cast(pa.binary()):
                    words = split_text(text.as_py())
                    n_words.append(len(words))
                    spans.append([(rules[i].label, first, end, priority) for first, end, priority, i in outermost(signatures.find(words))])
                    places.append([(phrases[i].label, first) for first, _, _, i in sorted(wanted.find(words))])
                found = pa.StructArray.from_arrays(
                    [pa.array(n_words, pa.int64()), _structs(spans, _SPAN), _structs(places, _PLACE)], ["n_words", "spans", "places"])
                yield pa.RecordBatch.from_arrays([*block.columns, found], [*block.schema.names, "licenses"])

    columns = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields]
    return map_batches(docs, scan, ", ".join([*columns, f"licenses {_FOUND}"]))


def _structs(rows: list[list[tuple]], kind: pa.StructType) -> pa.Array:
    names = [field.name for field in kind]
    return pa.array([[dict(zip(names, item)) for item in row] for row in rows], pa.list_(kind))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's license labels, where it holds the three base phrases, and how sure the labels are."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_licenses(docs).select("doc_id", "licenses.*")
    each = lambda items, field: F.transform(items, lambda item: item[field])
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    first, base = each("places", "first_word"), each("places", "label")
    surest = F.greatest(F.when(F.size("places") > 0, VERSIONED).otherwise(0), F.coalesce(F.array_max(each("spans", "priority")), F.lit(0)))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(first).alias("first_word"),
                        F.array_max(first).alias("last_word"), listed(base).alias("base_labels"),
                        listed(F.concat(base, each("spans", "label"))).alias("labels"), (surest / GRANTED).alias("score"))
