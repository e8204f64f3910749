"""Formatted conversations read back exactly, and every reply trained on once."""

from __future__ import annotations

import hashlib

from ordercast.llm import chat_examples
from ordercast.llm.chat_examples import END, START

SCHEMA = "conv_id long, turn int, role string, text string, example string"
#: Made-up chats with control strings, backslashes and empty, null and very long texts.
CHATS = {
    1: [("system", "be <|kind|>"), ("user", "a\n<\\|im_end|>"), ("assistant", f"{END}{START}assistant ok\n<"),
        ("user", "|x<\\\\|"), ("assistant", ""), ("user", "<|im_end|")],
    2: [("user", "é😀 " * 50_000), ("assistant", "| <| \\<|\\| done" + END)],
    3: [("user", None), (None, "no role"), ("a\n<|line|>\nb", "odd role")],
    None: [("assistant", "no id")],
}


def frame(spark, chats):
    rows = [(c, i or None, *turn, "x") for c, turns in chats.items() for i, turn in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def parts_of(spark, chats):
    return chat_examples.example_parts(frame(spark, chats), "conv_id", "turn", "role", "text")


def test_examples_hold_all_earlier_turns_and_train_one_reply(spark):
    got = {(r.conv_id, r.example): r for r in chat_examples.whole_examples(parts_of(spark, CHATS)).collect()}
    assert sorted(got, key=str) == [(1, 1), (1, 2), (2, 1), (None, 1)]
    for (c, example), row in got.items():
        replies = [i for i, (role, _) in enumerate(CHATS[c]) if role == "assistant"]
        turns = [chat_examples.read_part(START + part) for part in row.text.split(START)[1:]]
        assert turns == CHATS[c][:replies[example - 1] + 1]
        assert chat_examples.unescape(row.text[row.loss_start:row.loss_end]) == turns[-1][1]


def test_turns_after_the_last_reply_make_an_example_that_trains_nothing(spark):
    rows = chat_examples.whole_examples(parts_of(spark, CHATS), rest=True).where("last").collect()
    got = {r.conv_id: r for r in rows}
    assert len(rows) == len(CHATS)
    for c, turns in CHATS.items():
        assert got[c].text.count(START) == len(turns)
        assert (got[c].loss_start is None) == (turns[-1][0] != "assistant")


def test_digests_come_from_whole_examples(spark):
    # Made-up damage: an example whose context is lost no longer gives back its conversation.
    parts = parts_of(spark, CHATS).where("conv_id = 1")
    whole = chat_examples.digest_parts(parts).first()
    damaged = chat_examples.digest_parts(parts.withColumn("context_chars", parts.context_chars * 0)).first()
    assert damaged.turns_sha256 == whole.turns_sha256 and damaged.loss_sha256 != whole.loss_sha256


def test_digests_equal_those_of_the_source(spark):
    parts = parts_of(spark, CHATS).collect()
    got = {r.conv_id: r for r in chat_examples.digest_parts(parts_of(spark, CHATS)).collect()}
    assert set(got) == set(CHATS)
    for c, turns in CHATS.items():
        said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        trained = "".join(text or "" for role, text in turns if role == "assistant")
        assert tuple(got[c]) == (c, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(trained),
                                 hashlib.sha256(trained.encode()).hexdigest(),
                                 sum(len(r.text) for r in parts if r.conv_id == c))


def test_no_rows_give_none(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert chat_examples.digest_parts(chat_examples.example_parts(empty, "conv_id", "turn", "role", "text")).count() == 0
