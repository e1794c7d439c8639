"""Chat formatting that is read back before it is trusted.

A conversation is rendered with marks around each turn, parsed again by the
same grammar, and compared with its source.  Where a text holds a mark or
another control string of chat models, the two differ; the conversation is then
rendered with control strings escaped by a backslash, which reading undoes, and
compared once more.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that tokenizers of chat models read as marks, this template's first.
CONTROLS = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
TRAINED_ROLE = "assistant"

_CONTROL = "(?:" + "|".join(map(re.escape, CONTROLS)) + ")"
_MARK = r"(?<!\\)" + _CONTROL


def escaped(text: Column) -> Column:
    """``text`` with a backslash before each control string."""
    return F.regexp_replace(text, _CONTROL, r"\\$0")


def unescaped(text: Column) -> Column:
    """Undoes :func:`escaped`."""
    return F.regexp_replace(text, rf"\\({_CONTROL})", "$1")


def rendered(turns: Column) -> Column:
    """The pieces of text that make up ``turns`` (role, text), with whether a model is trained on each."""
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(F.concat(F.lit(TURN), t["role"], F.lit(f"\n{TEXT}")).alias("text"), F.lit(False).alias("trained")),
                F.struct(t["text"].alias("text"), (t["role"] == TRAINED_ROLE).alias("trained")),
                F.struct(F.lit(f"\n{END}\n").alias("text"), F.lit(False).alias("trained")),
            ),
        )
    )


def joined(pieces: Column) -> Column:
    """The text that pieces make up."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def parsed(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation.

    A turn is its mark, a role, the text mark, a text and the end mark.  What
    doesn't read so gives a null text.
    """
    turns = F.transform(F.split(formatted, rf"(?<!\\){re.escape(TURN)}"), lambda turn: F.split(turn, _MARK))
    field = lambda part: unescaped(F.left(part, F.char_length(part) - 1))  # without the line end before a mark
    return F.transform(
        F.slice(turns, 2, F.greatest(F.size(turns) - 1, F.lit(0))),
        lambda parts: F.struct(
            field(F.get(parts, F.lit(0))).alias("role"), F.when(F.size(parts) == 3, field(F.get(parts, F.lit(1)))).alias("text")
        ),
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conversations`` (conv_id, turn, role, text): conv_id, formatted and pieces.

    ``pieces`` are the consecutive parts of ``formatted``; ``trained`` marks
    those under the loss mask, the assistant's texts.  Turns are ordered by
    number (null first), then role and text; repeated rows are turns of their
    own.  A null role or text is an empty one, and rows with a null conv_id are
    one conversation.  Other columns are ignored.  A conversation that can't be
    read back as it was fails the job.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(row)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    grouped = conversations.groupBy("conv_id").agg(turns.alias("turns"))
    safe = F.transform("turns", lambda t: F.struct(escaped(t["role"]).alias("role"), escaped(t["text"]).alias("text")))
    plain = grouped.withColumn("plain", rendered(F.col("turns")))
    chosen = plain.withColumn(
        "pieces", F.when(parsed(joined(F.col("plain"))) == F.col("turns"), F.col("plain")).otherwise(rendered(safe))
    )
    formatted = chosen.withColumn("formatted", joined(F.col("pieces")))
    same = F.coalesce(parsed(F.col("formatted")) == F.col("turns"), F.lit(False))
    checked = F.when(same, F.col("formatted")).otherwise(F.raise_error(F.lit("a conversation can't be read back")).cast("string"))
    return formatted.select("conv_id", checked.alias("formatted"), "pieces")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Checksums of what can be read back from each formatted conversation."""
    formatted = format_conversations(conversations).withColumn("turns", parsed(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("pieces", lambda p: p["trained"]), lambda p: unescaped(p["text"])), "")
    return formatted.withColumn("trained", trained).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
