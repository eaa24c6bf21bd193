"""Chat turns to training texts with a loss mask, in Spark expressions only.

The turns of a conversation are collected and sorted.  Adjacent turns of one
role form one message, and each message becomes segments of text that are either
learnt or not.  The segments joined are the training text:

    <|im_start|>user<|im_sep|>Hello<|im_next|>Are you there?<|im_end|><|im_start|>assistant<|im_sep|>Yes.<|im_end|>

A control string inside a text or role gets a backslash after its first
character (``</s>`` becomes ``<\\/s>``), and one that already has backslashes gets
one more, so every text can be read back exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SAYS, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
# The marks above and the control strings that chat tokenizers commonly know.
CONTROL = (START, SAYS, NEXT, END, "<|endoftext|>", "<s>", "</s>", "<unk>", "<pad>", "<<SYS>>", "<</SYS>>",
           "[INST]", "[/INST]")
_TAILS = {first: "|".join(re.escape(mark[1:]) for mark in CONTROL if mark[0] == first) for first in "<["}
_PLAIN = "|".join(rf"(?<=\{first})(?=\\*+(?:{tails}))" for first, tails in _TAILS.items())
_ESCAPED = "|".join(rf"(?<=\{first})\\(?=\\*+(?:{tails}))" for first, tails in _TAILS.items())


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, _PLAIN, r"\\")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, _ESCAPED, "")


def _segment(text: Column, learnt: Column) -> Column:
    return F.struct(text.alias("text"), learnt.alias("learnt"))


def chat_segments(turns: DataFrame, learnt_role: str = "assistant", conversation_col: str = "conv_id",
                  turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conversation, segments): one row per conversation, ``segments`` of (text, learnt).

    Turns are ordered by number, then role, then text, with nulls first, so ties
    and repeated rows keep a fixed order and none is dropped.  Null roles and
    texts count as empty.  Rows without a conversation id form one conversation.
    Only the four named columns are read.  A conversation is one training text
    and is built in one task.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    talks = (turns.groupBy(F.col(conversation_col)).agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
             .withColumn("_firsts", F.filter(
                 F.sequence(F.lit(0), F.size("_turns") - 1),
                 lambda i: (i == 0) | (F.get("_turns", i).role != F.get("_turns", i - 1).role))))
    messages = F.transform("_firsts", lambda first, k: F.struct(
        F.get("_turns", first).role.alias("role"),
        F.transform(F.slice("_turns", first + 1, F.coalesce(F.get("_firsts", k + 1), F.size("_turns")) - first),
                    lambda said: said.text).alias("texts")))

    def segments(message: Column) -> Column:
        head = F.concat(F.lit(START), escaped(message.role), F.lit(SAYS))
        said = F.transform(message.texts, lambda text, i: F.array(
            _segment(F.when(i == 0, head).otherwise(F.lit(NEXT)), F.lit(False)),
            _segment(escaped(text), message.role == learnt_role)))
        return F.concat(F.flatten(said), F.array(_segment(F.lit(END), F.lit(False))))

    return (talks.withColumn("_messages", messages)
            .select(conversation_col, F.flatten(F.transform("_messages", segments)).alias("segments")))


def training_text(segments: Column) -> Column:
    return F.array_join(segments.text, "")


def learnt_text(segments: Column) -> Column:
    """What the loss covers, as it was said: the learnt segments one after the other."""
    return F.array_join(F.transform(F.filter(segments, lambda part: part.learnt), lambda part: unescaped(part.text)), "")


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a training text, in order and as they were said."""
    messages = F.transform(F.filter(F.split(text, re.escape(START), -1), lambda _, i: i > 0),
                           lambda message: F.split(message, re.escape(SAYS), 2))
    return F.flatten(F.transform(messages, lambda message: F.transform(
        F.split(F.regexp_replace(message[1], re.escape(END) + r"\z", ""), re.escape(NEXT), -1),
        lambda said: F.struct(unescaped(message[0]).alias("role"), unescaped(said).alias("text")))))
