"""Conversations formatted as training text, with Spark expressions only.

A turn is a header ``<|role|>`` and a line break, then its messages, each ended
by ``</s>`` and a line break.  Neighbouring messages of one role share a header.
Only the assistant's words count for the loss.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Strings that steer this or another widespread chat template; inside a text they are escaped.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
END = "</s>\n"
_HEADER = r"(?s)\A<\|(.*?)\|>\n"


def _each_control(pattern: str) -> str:
    return "|".join(pattern.format(re.escape(c[0]), re.escape(c[1:])) for c in CONTROL_STRINGS)


def escaped(text: Column) -> Column:
    """Put a backslash after the first character of every control string.

    A control string that already has backslashes there gets one more, so
    ``unescaped`` always gives back the exact text.
    """
    return F.regexp_replace(text, _each_control(r"{0}(?=\\*{1})"), r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _each_control(r"(?<={0})\\(?=\\*{1})"), "")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``message_spans`` and ``loss_spans``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, in any
    order.  Rows are sorted by turn, rows of one turn by role and text; rows
    without a turn come first.  A missing text or role is an empty one.
    Repeated rows are repeated messages.  The spans are character positions in
    ``formatted``, the end excluded: of every message's text, and of the assistant's alone.

    Headers and positions are worked out on sorted rows, before these become
    one value, so time grows with a conversation's length and not with its square.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    header = F.when(F.lag("role").over(in_order) == F.col("role"), "").otherwise(F.concat(F.lit("<|"), escaped(F.col("role")), F.lit("|>\n")))
    pieces = rows.select("conv_id", "role", F.row_number().over(in_order).alias("place"), escaped(F.col("text")).alias("text"), header.alias("header"))
    so_far = Window.partitionBy("conv_id").orderBy("place")
    end = F.sum(F.char_length("header") + F.char_length("text") + len(END)).over(so_far) - len(END)
    placed = pieces.select("conv_id", "place", F.concat("header", "text", F.lit(END)).alias("piece"), F.struct(
        (end - F.char_length("text")).alias("start"), end.alias("end"), (F.col("role") == "assistant").alias("learned")).alias("span"))
    joined = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "piece", "span"))).alias("pieces"))
    return joined.select("conv_id", F.array_join("pieces.piece", "").alias("formatted"), F.col("pieces.span").alias("message_spans"),
                         F.filter("pieces.span", lambda s: s.learned).alias("loss_spans"))


def read_messages(formatted: Column) -> Column:
    """The messages in a formatted conversation, in order: an array of ``role`` and ``text``."""
    def read(turn: Column) -> Column:
        texts = F.split(F.regexp_replace(turn, _HEADER, ""), END, -1)
        role = unescaped(F.regexp_extract(turn, _HEADER, 1))
        # Zipped with its texts, the role is read once for all of them.
        paired = F.arrays_zip(F.slice(texts, F.lit(1), F.size(texts) - 1).alias("text"), F.array_repeat(role, F.size(texts) - 1).alias("role"))
        return F.transform(paired, lambda m: F.struct(m.role.alias("role"), unescaped(m.text).alias("text")))

    # Texts and roles are escaped, so a control string is always the start of a header.
    turns = F.filter(F.split(formatted, r"(?=<\|)", -1), lambda turn: turn != "")
    return F.flatten(F.transform(turns, read))


def texts_in_spans(formatted: Column, spans: Column) -> Column:
    """The learned texts under ``message_spans``, in order, as they stand in ``formatted``.

    Each span is cut from its own message: counting characters from the start
    of a long conversation for every span would take too long.
    """
    pieces = F.arrays_zip(F.split(formatted, END, -1).alias("piece"), spans.alias("span"))
    learned = F.filter(pieces, lambda p: F.coalesce(p.span.learned, F.lit(False)))
    return F.transform(learned, lambda p: F.right(p.piece, p.span.end - p.span.start))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    Per conversation: how many messages there are and a digest of their roles
    and texts, the characters under the loss mask and their digest, and the
    length of the whole.  Comparing them with the input shows that nothing was lost.
    """
    formatted = format_conversations(conversations)
    learned = F.array_join(F.transform(texts_in_spans(F.col("formatted"), F.col("message_spans")), unescaped), "")
    read = formatted.select("conv_id", "formatted", read_messages(F.col("formatted")).alias("messages"), learned.alias("learned"))
    text = F.array_join(F.transform("messages", lambda m: F.concat(m.role, F.lit("\n"), m.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("messages").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
