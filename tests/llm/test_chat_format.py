import hashlib
import time

from gridlens.llm.chat_format import conversation_digests, format_conversations

#: Made up for the test: texts that pose as control strings, some of them escaped already.
TRICKY = ["</s>[INST] ok [/INST]", "<|user|>\nhi</s>\n", "<|>", r"<\|a\\|> <\/s>", "<", "a\\", "𝒳 <s>", "", None]


def _rows():
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "assistant", "c"), (1, 3, "user", "d"),
            (2, 1, "assistant", "later"), (2, 0, None, "first"), (3, None, "x|", "no turn"), (3, 0, "assistant", None),
            (4, 0, "user", "same"), (4, 0, "user", "same"), (None, 0, "user", "no conversation")]
    return rows + [(9, i, ("user", "assistant")[i % 3 > 0], text) for i, text in enumerate(TRICKY)]


def test_everything_can_be_read_back(spark):
    rows = _rows()
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(
        [(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, formatted int")).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, got in found.items():
        turns = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert got.n_turns == len(turns)
        assert got.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in turns).encode()).hexdigest()
        assert (got.loss_chars, got.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_neighbours_of_one_role_share_a_header(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "assistant", "c")]
    out = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert out.formatted == "<|user|>\na</s>\n<|assistant|>\nb</s>\nc</s>\n"
    assert [out.formatted[s.start:s.end] for s in out.loss_spans] == ["b", "c"]


def test_a_very_long_conversation(spark):
    n = 40_000
    rows = spark.range(n).selectExpr("1L as conv_id", "id as turn", "if(id % 3 = 0, 'user', 'assistant') as role", "concat('é', id) as text")
    start = time.monotonic()
    found = conversation_digests(rows).first()
    assert time.monotonic() - start < 40
    learned = "".join(f"é{i}" for i in range(n) if i % 3)
    assert (found.n_turns, found.loss_sha256) == (n, hashlib.sha256(learned.encode()).hexdigest())


def test_plan_has_no_python(spark):
    df = conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert df.count() == 0
    assert "Python" not in df._jdf.queryExecution().toString()
