"""Training examples from conversations: one for every reply, with all turns before it as context.

An example is the beginning of its conversation's formatted text up to a reply, and only that
reply is trained on.  Turns are first formatted as parts, and an example consists of the parts
up to its own reply.  ``whole_examples`` writes the examples out, each with its whole context.

Every turn stands between control strings.  Where a text holds the characters that start a
control string, a backslash parts them; reading takes it out again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What stands before a turn's role and after its text, and what a line feed in a role becomes.
START, END, ROLE_BREAK = "<|im_start|>", "<|im_end|>", "<|line|>"


def escape(text: Column) -> Column:
    """Part ``<`` and ``|`` by one more backslash than stands between them."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def original(text: Column) -> Column:
    """Take out the backslashes that ``escape`` put in."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_part(part: str) -> tuple[str, str]:
    """The role and the text of a formatted turn."""
    role, _, text = part.removeprefix(START).partition("\n")
    return unescape(role.replace(ROLE_BREAK, "\n")), unescape(text[:text.rindex(END)])


def example_parts(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str,
                  trained_role: str = "assistant") -> DataFrame:
    """Format every turn and number the examples that end with a reply of ``trained_role``.

    Returns the id, ``example`` (from 1; turns after the last reply have a number without a
    reply), ``part`` (the turn's place), the formatted ``text``, ``context_chars`` before it in
    its conversation, and for a reply where its trained characters start and end in ``text``.

    Turns go by ``turn_col``, null first, equal ones by role and text.  Null roles and texts are
    empty; rows without an id are one conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"))
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"),
                        F.concat(head, escape(text), F.lit(END + "\n")).alias("text"), F.length(head).alias("head"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    trained = F.col("role") == trained_role
    return rows.select(
        "conv_id",
        (F.coalesce(F.sum(trained.cast("long")).over(before), F.lit(0)) + 1).alias("example"),
        F.row_number().over(order).alias("part"), "text",
        F.coalesce(F.sum(F.length("text").cast("long")).over(before), F.lit(0)).alias("context_chars"),
        F.when(trained, F.col("head")).alias("loss_start"),
        F.when(trained, F.length("text") - len(END) - 1).alias("loss_end"))


def whole_examples(parts: DataFrame, rest: bool = False) -> DataFrame:
    """Write every example out with its whole context.

    Returns the id, ``example``, ``text``, and where its trained characters start and end.  With
    ``rest``, turns after the last reply make one more example without trained characters, and
    ``last`` tells which example holds its whole conversation.  The result grows with the square
    of a conversation's length.
    """
    in_order = Window.partitionBy("conv_id").orderBy("part")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    written = parts.withColumns({"text": F.array_join(F.collect_list("text").over(so_far), ""),
                                 "last": F.lead("part").over(in_order).isNull()})
    return written.where(F.col("loss_start").isNotNull() | (F.col("last") & F.lit(rest))).select(
        "conv_id", "example", "text", (F.col("context_chars") + F.col("loss_start")).alias("loss_start"),
        (F.col("context_chars") + F.col("loss_end")).alias("loss_end"), *["last"] * rest)


def read_turns(text: Column) -> Column:
    """The turns of an example, each as role, line feed, text, line feed."""
    def said(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        start = F.length(role) + 2
        said_text = F.substr(part, start, F.length(part) - start - len(END))
        return F.concat(original(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))), F.lit("\n"),
                        original(said_text), F.lit("\n"))

    turns = F.split(text, re.escape(START))
    return F.transform(F.slice(turns, F.lit(2), F.size(turns)), said)


def digest_parts(parts: DataFrame) -> DataFrame:
    """Write all examples out and read the conversations back from them, to compare them with their source.

    Returns the id, ``n_turns``, the SHA-256 of all turns (role, line feed, text, line feed), the
    characters and the SHA-256 of all trained text, and the characters of the longest example.
    """
    trained = F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    turns = F.when(F.col("last"), read_turns(F.col("text")))
    read = whole_examples(parts, rest=True).select(
        F.col("conv_id").cast("long"), "example", original(trained).alias("trained"), F.length("text").alias("chars"),
        turns.alias("turns")).select(
        "conv_id", "example", "trained", "chars", F.size("turns").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"))
    replies = F.array_sort(F.collect_list(F.when(F.col("trained").isNotNull(), F.struct("example", "trained"))))
    return read.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(replies["trained"], "").alias("trained"), F.max("chars").cast("long").alias("formatted_chars")).select(
        "conv_id", "n_turns", "turns_sha256", F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
