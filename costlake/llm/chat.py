"""Write chats as training text that can be read back without loss.

The text follows a small grammar: a chat is any number of turns, and each turn stands between two marks. Texts may hold
the marks themselves, so every turn is read back after it is written; where that gives another turn, its text is
escaped. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before and after a turn, by role. Turns of other roles name theirs in a first line, URL-encoded.
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("[TURN]", "[/TURN]")
#: A turn: an opening mark and everything up to the next closing mark.
TURN = r"(?s)(?:\[(?:SYS|INST|TURN)\]|<s>).*?(?:\[/(?:SYS|INST|TURN)\]|</s>)"
#: The first character of a mark, and what follows. Backslashes between them escape it, one more each time.
FIRST, REST = r"[\[<]", r"/?(?:SYS\]|INST\]|TURN\]|s>)"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash in every mark and every escaped mark."""
    return F.regexp_replace(text, rf"({FIRST}\\*)({REST})", r"$1\\$2")


def restored(text: Column) -> Column:
    """The text that ``escaped`` was given; a text without escaped marks stays as it is."""
    return F.regexp_replace(text, rf"({FIRST}\\*)\\({REST})", "$1$2")


def segments(role: Column, text: Column) -> Column:
    """A turn as an array of segments (text, loss): the mark before it, its text and the mark after it."""
    before = F.concat(F.lit(OTHER[0]), F.url_encode(role), F.lit("\n"))
    after = F.lit(OTHER[1])
    for name, (opening, closing) in MARKS.items():
        before, after = F.when(role == name, opening).otherwise(before), F.when(role == name, closing).otherwise(after)
    return F.array(*(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in (
        (before, F.lit(False)), (text, role == "assistant"), (after, F.lit(False)))))


def chat_text(parts: Column) -> Column:
    """The training text that the segments make up."""
    return F.array_join(F.transform(parts, lambda s: s["text"]), "")


def loss_texts(parts: Column) -> Column:
    """The texts under the loss mask as they were before escaping, in order."""
    return F.transform(F.filter(parts, lambda s: s["loss"]), lambda s: restored(s["text"]))


def recovered(text: Column) -> Column:
    """The turns (role, text) of a training text, or null if it doesn't follow the grammar."""
    def turn(part: Column) -> Column:
        inner = F.substring(part, F.lit(len(OTHER[0]) + 1), F.length(part) - sum(map(len, OTHER)))
        head = F.substring_index(inner, "\n", 1)
        read = F.when(part.startswith(OTHER[0]) & part.endswith(OTHER[1]) & inner.contains("\n"), F.struct(
            F.try_url_decode(head).alias("role"),
            F.substring(inner, F.length(head) + 2, F.length(inner)).alias("text")))
        for name, (opening, closing) in MARKS.items():
            inner = F.substring(part, F.lit(len(opening) + 1), F.length(part) - len(opening) - len(closing))
            read = F.when(part.startswith(opening) & part.endswith(closing),
                          F.struct(F.lit(name).alias("role"), inner.alias("text"))).otherwise(read)
        return read

    units = F.regexp_extract_all(text, F.lit(TURN), F.lit(0))
    turns = F.transform(units, turn)
    sound = (F.array_join(units, "") == text) & F.forall(
        turns, lambda t: t.isNotNull() & t["role"].isNotNull() & ~t["text"].rlike(FIRST + REST))
    return F.when(sound, F.transform(turns, lambda t: F.struct(t["role"].alias("role"), restored(t["text"]).alias("text"))))


def formatted(turns: DataFrame) -> DataFrame:
    """The chats of ``turns`` (conv_id, turn, role, text) as training texts: conv_id and segments (text, loss).

    ``chat_text`` joins a chat's segments; its loss counts on the texts of assistant turns. Turns come in order of turn,
    null last, then of role and text; repeated rows are turns each. A null role or text is an empty one. Turns with a
    null conv_id form a chat of their own. Other columns are not read. An empty table has no chats.

    A turn whose plain writing reads back as this very turn stays plain. Marks never reach from one turn into the next,
    so a chat whose turns read back does so as a whole.
    """
    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    source = F.array(F.struct("role", "text"))
    back = recovered(chat_text(segments(F.col("role"), F.col("text"))))
    written = plain.withColumn("written", F.when(back.eqNullSafe(source), F.col("text")).otherwise(escaped(F.col("text"))))
    place = F.struct(F.col("turn").isNull().alias("last"), "turn", "role", "text", "written")
    return (written.groupBy("conv_id").agg(F.array_sort(F.collect_list(place)).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", lambda t: segments(t["role"], t["written"]))).alias("segments")))
