"""SentencePiece models run by the ``tokenizers`` library.

The model file is read here as a protocol buffer, and its normaliser, space
marker, scores and byte fallback are rebuilt as a ``tokenizers`` pipeline, whose
batches run on several threads.  Words that come again are remembered.  The
``sentencepiece`` library serves to verify that both give the same pieces.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from gridlens.llm.stages import map_batches
from gridlens.llm.words import text_blocks

MARKER = "▁"
#: Threads on which one task encodes a batch.
THREADS = 2
#: Words whose tokens a task remembers before it starts anew; each takes about 250 bytes.
REMEMBERED_WORDS = 400_000
#: New words that the original library encodes in one text, to compare them with the rebuilt tokenizer's.
VERIFIED_TOGETHER = 256

# Field numbers and values of SentencePiece's public model format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE = 1, 2, 4, 6
_UNIGRAM, _BPE = 1, 2
_MODEL_TYPE, _BYTE_FALLBACK = 3, 35
_CHARACTER_MAP, _DUMMY_PREFIX, _FEWER_SPACES = 2, 3, 4


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            length = number() if kind == 2 else {1: 8, 5: 4}[kind]
            yield field, message[at:at + length]
            at += length


def _merges(pieces: dict[str, float]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, the best-scored result first.

    Among equal scores (runs of spaces) the longer result comes first, which
    makes a run grow from its left end as the original does.
    """
    joins = [(-score, -len(piece), piece[:i], piece[i:]) for piece, score in pieces.items()
             for i in range(1, len(piece)) if piece[:i] in pieces and piece[i:] in pieces]
    return [(left, right) for _, _, left, right in sorted(joins)]


def rebuild_tokenizer(model: bytes) -> Tokenizer:
    """The ``tokenizers`` pipeline of a unigram or BPE model."""
    parts: dict[int, list] = {_PIECES: [], _TRAINER: [b""], _NORMALIZER: [b""]}
    for field, value in _fields(model):
        parts.setdefault(field, []).append(value)
    pieces = []
    for raw in parts[_PIECES]:
        piece = dict(_fields(raw))
        pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, _NORMAL)))
    trainer, normalizer = dict(_fields(parts[_TRAINER][-1])), dict(_fields(parts[_NORMALIZER][-1]))
    unknown = next(i for i, (_, _, kind) in enumerate(pieces) if kind == _UNKNOWN)
    fallback = bool(trainer.get(_BYTE_FALLBACK, 0))
    if trainer.get(_MODEL_TYPE, _UNIGRAM) == _BPE:
        ordinary = {text: score for text, score, kind in pieces if kind in (_NORMAL, _USER_DEFINED)}
        core = models.BPE({text: i for i, (text, _, _) in enumerate(pieces)}, _merges(ordinary),
                          unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback)
    elif trainer.get(_MODEL_TYPE, _UNIGRAM) == _UNIGRAM:
        core = models.Unigram([(text, score) for text, score, _ in pieces], unknown, fallback)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(normalizer[_CHARACTER_MAP])] if normalizer.get(_CHARACTER_MAP) else []
    if normalizer.get(_FEWER_SPACES, 1):
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if normalizer.get(_DUMMY_PREFIX, 1):
        steps.append(normalizers.Prepend(MARKER))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    strip = [decoders.Strip(" ", 1, 0)] if normalizer.get(_DUMMY_PREFIX, 1) else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer


class ParityError(ValueError):
    """The rebuilt tokenizer and the model's own library disagree about a text."""


class Encoder:
    """A rebuilt tokenizer that encodes every distinct word once.

    That is exact as long as no piece reaches from a word over the marker that
    starts the next one; otherwise each text counts as one word.  Each new word
    is also encoded with the ``sentencepiece`` library, and both must agree.
    """

    def __init__(self, model: bytes):
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        self._words = rebuild_tokenizer(model)
        self._original = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._normalize = self._words.normalizer.normalize_str
        if self._normalize("a  b\u00a0\ufb01 ") == f"{MARKER}a{MARKER}{MARKER}b\u00a0\ufb01{MARKER}":
            # The normaliser does no more than mark spaces, which Python does faster.
            self._normalize = lambda text: MARKER + text.replace(" ", MARKER)
        self._prefixed = self._normalize("a").startswith(MARKER)
        # The original library must be able to read a single word as it stands inside a text.
        readable = self._prefixed or self._normalize(" a").startswith(MARKER)
        # Texts are normalised as a whole, before they are cut into words.
        self._words.normalizer = normalizers.Sequence([])
        self._apart = readable and not any(MARKER in piece.lstrip(MARKER) for piece in self._words.get_vocab())
        self._split = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+" if self._apart else r"(?s).+").findall
        self._known: dict[str, bytes] = {}  # a word's tokens as 32-bit integers

        # What each token stands for, as bytes: byte tokens may be parts of a character.
        self._bytes = pa.array([bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace(MARKER, " ").encode()
                                for p, _ in sorted(self._words.get_vocab().items(), key=lambda item: item[1])], pa.binary())
        if self._prefixed:
            # A text's first token loses the space that encoding put there; such tokens follow the ordinary ones.
            first = [b.removeprefix(b" ") for b in self._bytes.to_pylist()]
            self._bytes = pa.concat_arrays([self._bytes, pa.array(first, pa.binary())])
        self._first = len(self._bytes) - self._words.get_vocab_size()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The tokens of each text."""
        split = [self._split(self._normalize(t)) if t else [] for t in texts]
        words = list(chain.from_iterable(split))
        distinct = list(set(words))
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        new = [w for w in distinct if w not in self._known]
        found = self._words.encode_batch_fast(new, add_special_tokens=False)
        ids = [e.ids for e in found]
        self._verify(new, ids)
        self._known.update(zip(new, (array("i", i).tobytes() for i in ids), strict=True))

        place = dict(zip(distinct, range(len(distinct)), strict=True))
        word = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
        tokens = [self._known[w] for w in distinct]
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
        flat = np.frombuffer(b"".join(tokens), np.int32)
        first = np.cumsum(lengths) - lengths
        each = lengths[word]
        ends = np.concatenate([[0], np.cumsum(each)])
        values = flat[np.repeat(first[word] - ends[:-1], each) + np.arange(ends[-1])]
        bounds = ends[np.concatenate([[0], np.cumsum([len(w) for w in split], dtype=np.int64)])]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))

    def _verify(self, words: list[str], tokens: list[list[int]]) -> None:
        """Compare words with the original library, many in one text where they can't influence each other."""
        together, alone = [], []
        for i, word in enumerate(words):
            (together if self._apart and word[0] == MARKER != word[-1] else alone).append(i)
        groups = [together[i:i + VERIFIED_TOGETHER] for i in range(0, len(together), VERIFIED_TOGETHER)] + [[i] for i in alone]
        for group, expected in zip(groups, self._encode_originally(["".join([words[i] for i in g]) for g in groups]), strict=True):
            if expected != list(chain.from_iterable([tokens[i] for i in group])):
                single = self._encode_originally([words[i] for i in group])
                wrong = [words[i] for i, found in zip(group, single, strict=True) if found != tokens[i]]
                raise ParityError(f"the rebuilt tokenizer differs from the model's own library on {wrong[:3]}")

    def _encode_originally(self, marked: list[str]) -> list[list[int]]:
        """Tokens of normalised texts by the original library, which puts a text's first marker there itself."""
        skip = 1 if self._prefixed else 0
        found = self._original.encode([text[skip:].replace(MARKER, " ") for text in marked], num_threads=THREADS)
        if skip and MARKER in marked:  # a space at a text's end: no text consists of this marker alone
            found[marked.index(MARKER)] = self._original.encode("a ")[len(self._original.encode("a")):]
        return found

    def forget(self) -> None:
        """Free the remembered words; a Python worker outlives its task."""
        self._known.clear()

    def decode(self, tokens: pa.ListArray) -> pa.BinaryArray:
        """The text of each list of tokens, as UTF-8."""
        values = tokens.values.to_numpy().copy()
        start = tokens.offsets.to_numpy()
        values[start[:-1][np.diff(start) > 0]] += self._first
        return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, self._bytes.take(pa.array(values))), b"")


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> Encoder:
    return Encoder(model)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text and decode it again.

    Returns ``doc_id``, ``tokens``, ``n_tokens`` and ``restored``, true when
    decoding gives exactly the text.  Missing and empty texts have no tokens and
    count as restored.  ``model_path`` is a file of the machine that starts the
    job; its content goes to the executors.  A task fails if any word is encoded
    differently from how ``sentencepiece`` does it.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _loaded(model.value)
        for whole in batches:
            for batch in text_blocks(whole, "text", 1 << 20):
                column = batch.column("text").fill_null("")
                tokens = encoder.encode(column.to_pylist())
                restored = pc.equal(encoder.decode(tokens), column.cast(pa.binary()))
                yield pa.record_batch([batch.column("doc_id"), tokens, pc.list_value_length(tokens).cast(pa.int64()), restored],
                                      names=["doc_id", "tokens", "n_tokens", "restored"])
        encoder.forget()

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run,
                       "doc_id long, tokens array<int>, n_tokens long, restored boolean")


def document_tokens(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document; the model defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), path)
