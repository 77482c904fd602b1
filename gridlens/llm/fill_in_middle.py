"""Fill-in-the-middle training texts: a document cut in three, with its middle moved to the end.

Cuts fall between lines.  Where they fall is found from summaries of chunks, not
by going through every text again: a rolling hash cuts texts into chunks that
depend on their content only, so passages that documents share become the same
chunks.  The line ends and characters of a chunk are counted when it is first
seen; sums over a document's chunks then tell which chunk holds a cut.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.stages import map_batches
from gridlens.llm.words import text_blocks, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
#: Documents out of a hundred that are cut, and how many of those begin with their suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 100, 50

#: A chunk ends where the top bits of the hash are zero: once in 512 bytes on average.
_CHUNK_BITS = 9
#: Such places in close succession, as in runs of one character, end a single chunk.
_LEAST_CHUNK = 32
#: Bytes of chunks that a task remembers before it starts afresh.
_MOST_REMEMBERED = 32 << 20

# A fixed random number for each byte value.
_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


@dataclass(frozen=True)
class Chunk:
    """Ends of the lines in a chunk, as bytes and characters from its start, and its number of characters."""

    line_ends: np.ndarray
    characters_before: np.ndarray
    characters: int


def summarise(chunk: bytes) -> Chunk:
    data = np.frombuffer(chunk, np.uint8)
    ends = np.flatnonzero(data == 0x0A) + 1
    # Every character has one byte that doesn't continue another.
    counted = np.cumsum((data & 0xC0) != 0x80)
    return Chunk(ends, counted[ends - 1], int(counted[-1]))


def chunk_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where chunks end in a block of texts; every text's end is one.

    The hash of a place covers the 32 bytes before it.  It is summed by doubling:
    the hash of 2n bytes comes from those of two neighbouring runs of n bytes.
    """
    rolling = _GEAR[data]
    for n in (1, 2, 4, 8, 16):
        before = np.zeros_like(rolling)
        before[n:] = rolling[:-n] << np.uint32(n)
        rolling = rolling + before
    places = np.flatnonzero(rolling >> np.uint32(32 - _CHUNK_BITS) == 0) + 1
    apart = np.diff(places, prepend=-_LEAST_CHUNK) >= _LEAST_CHUNK
    return np.union1d(places[apart], bounds[1:])


class LineCounter:
    """Finds the ends of given lines, from remembered summaries of chunks."""

    def __init__(self) -> None:
        self._known: dict[bytes, Chunk] = {}
        self._size = 0

    def summary(self, chunk: bytes) -> Chunk:
        # The chunk itself is the key, so equal hashes of different chunks can't be confused.
        known = self._known.get(chunk)
        if known is None:
            if self._size > _MOST_REMEMBERED:
                self._known.clear()
                self._size = 0
            known = self._known[chunk] = summarise(chunk)
            self._size += len(chunk) + 24 * len(known.line_ends) + 400
        return known

    def text(self, text: bytes, ends: list[int]) -> "CountedText":
        """A text whose chunks end at ``ends``."""
        starts = [0, *ends[:-1]]
        chunks = [self.summary(text[a:b]) for a, b in zip(starts, ends)]
        return CountedText(text, starts, chunks, [0, *accumulate(len(c.line_ends) for c in chunks)],
                           [0, *accumulate(c.characters for c in chunks)])


@dataclass(frozen=True)
class CountedText:
    """A text with running sums of line ends and characters over its chunks."""

    text: bytes
    starts: list[int]
    chunks: list[Chunk]
    lines: list[int]
    characters: list[int]

    @property
    def n_lines(self) -> int:
        return self.lines[-1] + (self.text != b"" and not self.text.endswith(b"\n"))

    def after_lines(self, n: int) -> tuple[int, int]:
        """Bytes and characters in the first ``n`` lines."""
        if n == 0:
            return 0, 0
        if n > self.lines[-1]:
            return len(self.text), self.characters[-1]
        at = bisect_left(self.lines, n) - 1
        chunk, nth = self.chunks[at], n - self.lines[at] - 1
        return self.starts[at] + int(chunk.line_ends[nth]), self.characters[at] + int(chunk.characters_before[nth])


def _draw(key: str, at: int, seed: int) -> Column:
    """The ``at``-th number below 2^32 that a row's key and the seed decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key), 256)
    return F.conv(F.substring(digest, 8 * at + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, key: Column, *, seed: int = SEED, cut_percent: int = CUT_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Add ``fim`` to every row of ``docs``: ``lines``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``psm`` texts are prefix, suffix, middle, each after its mark; ``spm`` texts
    begin with the suffix.  ``plain`` texts stay as they are: empty and missing
    ones, those that hold a mark already, and those that ``cut_percent`` leaves
    out.  A row's ``key`` alone decides its draws, so equal keys draw alike; a
    missing key draws as an empty one.  All rows and columns stay; an earlier
    column ``fim`` is replaced.
    """
    docs = docs.drop("fim")
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    drawn = docs.withColumn("fim", F.coalesce(key.cast("string"), F.lit("")))
    drawn = drawn.withColumn("fim", F.array(*(_draw("fim", i, seed) for i in range(4))))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = LineCounter()
        for batch in batches:
            for block in text_blocks(batch, "text"):
                data, bounds = text_bytes(block.column("text"))
                ends = chunk_ends(data, bounds)
                whole, first_end = data.tobytes(), np.searchsorted(ends, bounds, side="right")
                rows = []
                for row, (h1, h2, h3, h4) in enumerate(block.column("fim").to_pylist()):
                    counted = counter.text(whole[bounds[row]:bounds[row + 1]],
                                           (ends[first_end[row]:first_end[row + 1]] - bounds[row]).tolist())
                    rows.append(_rearranged(counted, marks, h1, h2, h3 % 100 < cut_percent, h4 % 100 < suffix_first_percent))
                lines, forms, prefixes, middles, outputs = zip(*rows)
                found = pa.StructArray.from_arrays(
                    [pa.array(lines, pa.int64()), pa.array(forms, pa.string()), pa.array(prefixes, pa.int64()),
                     pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string())],
                    ["lines", "form", "prefix_chars", "middle_chars", "output"])
                yield pa.RecordBatch.from_arrays([*block.columns[:-1], found], block.schema.names)

    columns = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields]
    return map_batches(drawn, rearrange, ", ".join(
        [*columns, "fim struct<lines:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"]))


def _rearranged(counted: CountedText, marks: list[bytes], h1: int, h2: int, cut: bool, suffix_first: bool) -> tuple:
    text, n = counted.text, counted.n_lines
    if not text or not cut or any(mark in text for mark in marks):
        return n, "plain", None, None, text
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    (a, a_chars), (b, b_chars) = counted.after_lines(first), counted.after_lines(second)
    prefix, suffix = marks[0] + text[:a], marks[1] + text[b:]
    start = suffix + prefix if suffix_first else prefix + suffix
    return n, "spm" if suffix_first else "psm", a_chars, b_chars - a_chars, start + marks[2] + text[a:b]


def restore(output: Column, form: Column) -> Column:
    """The document's text, from a rearranged text and its form."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))  # nothing stands before the first mark
    part = lambda at: F.get(parts, F.lit(at))
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output))


def document_transformations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: its form, its parts' lengths, and digests of the output and its inverse."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    made = fill_in_middle(docs, F.col("doc_id")).select("doc_id", "fim.*")
    return made.select("doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
