import os
import random
import struct

import pytest
import sentencepiece

from gridlens.llm.piece_tokens import Encoder, ParityError, encode_documents, rebuild_tokenizer

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD_TEXTS = ["", " ", "   a", " a  b   ", "\n\n\t x", "<s> </s> <unk> <0x0A>", "日本語 テスト", "🤖🤖 ok", "a" * 500, " " * 50 + "x",
             "é́", "x" * 3000, "▁▁ a▁"]


def _texts():
    rng = random.Random(1)
    return ODD_TEXTS + ["".join(rng.choices("ab  \nñé<>s/0x한🤖aaeeintth", k=rng.randint(1, 80))) for _ in range(1500)]


def test_same_tokens_as_the_original_library():
    with open(MODEL, "rb") as file:
        model = file.read()
    encoder, original, texts = Encoder(model), sentencepiece.SentencePieceProcessor(model_proto=model), _texts()
    tokens = encoder.encode(texts)
    assert tokens.to_pylist() == original.encode(texts)
    assert [t.decode() for t in encoder.decode(tokens).to_pylist()] == [t.replace("▁", " ") for t in texts]
    whole = rebuild_tokenizer(model)
    assert [whole.encode(t, add_special_tokens=False).ids for t in texts[:200]] == tokens.to_pylist()[:200]


def _message(*fields):
    """A protocol buffer message with length-delimited, float and short integer fields."""
    out = b""
    for number, value in fields:
        if isinstance(value, bytes):
            out += bytes([number * 8 + 2, len(value)]) + value
        elif isinstance(value, float):
            out += bytes([number * 8 + 5]) + struct.pack("<f", value)
        else:
            out += (bytes([number * 8]) if number < 16 else bytes([number * 8 % 128 + 128, number // 16])) + bytes([value])
    return out


@pytest.mark.parametrize("fallback", [0, 1])
def test_unigram_models_too(fallback):
    pieces = [("<unk>", 0.0, 2)] + [(f"<0x{b:02X}>", 0.0, 6) for b in range(256 * fallback)]
    pieces += [("▁", -3.0, 1), ("a", -3.1, 1), ("b", -3.2, 1), ("▁a", -2.0, 1), ("ab", -2.5, 1), ("▁ab", -5.0, 1), ("ba", -2.2, 1)]
    model = b"".join(_message((1, _message((1, p.encode()), (2, s), (3, k)))) for p, s, k in pieces)
    model += _message((2, _message((3, 1), (35, fallback)))) + _message((3, _message((1, b"identity"), (3, 1), (4, 0))))
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["ab", "abab ba", "", " a  b", "aé b" if fallback else "a b", "bbaaabab abba"]
    assert Encoder(model).encode(texts).to_pylist() == original.encode(texts)


def test_a_word_that_differs_from_the_original_library_is_refused():
    with open(MODEL, "rb") as file:
        encoder = Encoder(file.read())
    encoder.encode(["plain words"] * 50)
    encoder._words.add_tokens(["odd"])
    encoder.encode(["plain words"])
    with pytest.raises(ParityError, match="odd"):
        encoder.encode(["plain words", "an odd word"])


def test_documents(spark):
    rows = [(1, "some text", 5), (1, "some text", 5), (None, None, 6), (3, "", 7), (4, "ok " * 40_000, 8)]
    found = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, tokens int"), MODEL).collect()
    assert sorted((r.doc_id or 0, r.n_tokens > 0, r.restored) for r in found) == [
        (0, False, True), (1, True, True), (1, True, True), (3, False, True), (4, True, True)]
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
