"""Formatted chats read back as the turns they were made of. All chat turns here are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from costlake.llm.chat import chat_text, formatted, loss_texts, recovered

SHAPE = "conv_id long, turn long, role string, text string, segments string"


def read_back(spark, rows):
    chats = formatted(spark.createDataFrame([(*r, "own") for r in rows], SHAPE)).select(
        "conv_id", chat_text(F.col("segments")).alias("chat"), loss_texts(F.col("segments")).alias("loss"))
    return {r.conv_id: r for r in chats.withColumn("turns", recovered(F.col("chat"))).collect()}


def expected(rows):
    chats = {}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")):
        chats.setdefault(conv_id, []).append((role or "", text or ""))
    return chats


def test_any_chat_reads_back(spark):
    draw = random.Random(3)
    pieces = ["[INST]", "[/INST]", "<s>", "</s>", "[SYS]", "[/SYS]", "[TURN]", "[/TURN]", "\\", "[", "<", "/", "INST]", "s>",
              "[\\INST]", "<\\\\/s>", "[s>", "$1", "\n", " ", "word", "é\U0001f600", "]", "%0A"]
    roles = ["user", "assistant", "system", "tool", "", None, "a\nb", "[TURN]", "User %2F"]
    rows = [(c % 150, draw.choice([None, 0, 1, 2, 3]), draw.choice(roles),
             draw.choice([None, "".join(draw.choices(pieces, k=draw.randrange(9)))])) for c in range(900)]
    rows += [(None, 1, "user", "of no chat"), (500, 0, "user", "long " * 50_000 + "</s>"), (500, 1, "assistant", "fine")]
    got = read_back(spark, rows)
    want = expected(rows)
    assert got.keys() == want.keys()
    for conv_id, turns in want.items():
        assert [tuple(t) for t in got[conv_id].turns] == turns
        assert got[conv_id].loss == [text for role, text in turns if role == "assistant"]


def test_only_conflicting_texts_are_escaped(spark):
    got = read_back(spark, [(1, 0, "system", "Be kind."), (1, 1, "user", "a < b [1]"), (1, 2, "assistant", "say </s>"),
                            (1, 3, "tool", "42")])
    assert got[1].chat == "[SYS]Be kind.[/SYS][INST]a < b [1][/INST]<s>say <\\/s></s>[TURN]tool\n42[/TURN]"


def test_texts_outside_the_grammar_are_no_chats(spark):
    wrong = ["stray", "[INST]open", "[INST]a[/SYS]", "[INST]a[INST]b[/INST]", "<s>a</s> ", "[TURN]no role[/TURN]"]
    rows = spark.createDataFrame([(t,) for t in [*wrong, "<s></s>", ""]], "chat string")
    got = {r.chat: r.turns for r in rows.select("chat", recovered(F.col("chat")).alias("turns")).collect()}
    assert all(got[t] is None for t in wrong)
    assert [tuple(t) for t in got["<s></s>"]] == [("assistant", "")] and got[""] == []


def test_no_turns_make_no_chats(spark):
    assert formatted(spark.createDataFrame([], SHAPE)).count() == 0
