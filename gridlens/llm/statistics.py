"""Counts that describe a document's text: words, symbols, letters, repetition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.llm.stages import map_batches
from gridlens.llm.words import hash_spans, mix, split_words, text_blocks

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"

#: What each count is, in the order of the columns.
COUNTS = {
    "n_words": "runs of characters other than white space",
    "word_chars": "characters in words",
    "n_symbols": "characters of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of three words that occur twice or more in the text",
    "n_lines": "lines with a word",
    "n_distinct": "different words",
    "n_short": "words of one byte",
    "n_upper": "letters A to Z",
    "n_lower": "letters a to z",
    "n_digits": "digits",
    "n_marks": "exclamation and question marks",
    "n_stops": "full stops and commas",
    "n_foreign": "characters outside ASCII",
}


def _table(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[[ord(c) for c in characters]] = True
    return out


_CLASSES = {
    "n_symbols": _table(SYMBOLS),
    "n_upper": _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_lower": _table("abcdefghijklmnopqrstuvwxyz"),
    "n_digits": _table("0123456789"),
    "n_marks": _table("!?"),
    "n_stops": _table(".,"),
}
# The first byte of a character is any byte but 10xxxxxx; outside ASCII it is 11xxxxxx.
_CLASSES["n_foreign"] = np.arange(256) >= 0xC0
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of ``flags`` are set between each row's bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def _repeated(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether its row holds it again, and whether it is a later copy."""
    key = mix(value + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, later


def count_text(texts: pa.Array) -> dict[str, np.ndarray]:
    """All of ``COUNTS`` for each text; null counts as empty."""
    words = split_words(texts, lower=False)
    rows, data = len(texts), words.data
    out = {"n_words": words.counts}
    bounds = words.bounds
    for name, table in _CLASSES.items():
        out[name] = _per_row(table[data], bounds)
    chars = np.concatenate([[0], np.cumsum(_FIRST_BYTE[data])])
    row = np.repeat(np.arange(rows), words.counts)
    out["word_chars"] = np.bincount(row, chars[words.end] - chars[words.start], rows).astype(np.int64)
    out["n_short"] = np.bincount(row[words.end - words.start == 1], minlength=rows)
    _, later = _repeated(row, words.hash)
    out["n_distinct"] = words.counts - np.bincount(row[later], minlength=rows)

    covered = np.zeros(len(row), bool)
    if len(row) >= 3:
        whole = row[2:] == row[:-2]
        runs = mix(mix(words.hash[:-2]) + words.hash[1:-1] * np.uint64(3)) + words.hash[2:]
        again = np.zeros(len(runs), bool)
        again[whole], _ = _repeated(row[:-2][whole], runs[whole])
        for shift in range(3):
            covered[shift:len(runs) + shift] |= again
    out["n_repeat_words"] = np.bincount(row[covered], minlength=rows)

    cuts = np.unique(np.concatenate([np.flatnonzero(data == 10), bounds[:-1] - 1, bounds[1:] - 1, [-1, len(data) - 1]]))
    start, end = cuts[:-1] + 1, cuts[1:] + 1
    end = end - (data[end - 1] == 10)
    worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[worded], end[worded]
    line_row = np.searchsorted(bounds, start, side="right") - 1
    _, later = _repeated(line_row, hash_spans(data, start, end))
    out["n_lines"] = np.bincount(line_row, minlength=rows)
    out["n_dup_lines"] = np.bincount(line_row[later], minlength=rows)
    return {name: out[name].astype(np.int64) for name in COUNTS}


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_blocks(whole, "text"):
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, count_text(batch.column("text")).values())],
                                  names=["doc_id", *COUNTS])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and all of ``COUNTS`` for every row of ``docs``, from the whole text."""
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), _describe,
                       "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS))


def with_statistics(docs: DataFrame, column: str) -> DataFrame:
    """``docs`` with all of ``COUNTS`` in a struct ``column`` beside its own columns."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_blocks(whole, "text"):
                counts = pa.StructArray.from_arrays([pa.array(c) for c in count_text(batch.column("text")).values()], list(COUNTS))
                yield pa.RecordBatch.from_arrays([*batch.columns, counts], [*batch.schema.names, column])

    counts = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])
    return map_batches(docs, describe, T.StructType([*docs.schema.fields, T.StructField(column, counts)]))


def one_label(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of the documents whose quality marks agree."""
    return (labels.filter("doc_id is not null and quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
            .agg(F.min("quality").cast("int").alias("label"), F.max("quality").cast("int").alias("most"))
            .filter("label = most").drop("most"))
