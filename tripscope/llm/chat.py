"""Chat formatting that reads back to the very turns it was made from.

Each turn is written between the control strings of its role. A parser for that
grammar reads the result again; where the turns it finds differ from the source,
because a text holds control strings of its own, these are escaped. All steps are
DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What stands before and after a text, by role. Any other role is named in its turn.
TEMPLATE = {
    "system": ("<<SYS>>\n", "\n<</SYS>>\n"),
    "user": ("[INST] ", " [/INST]\n"),
    "assistant": ("<s> ", " </s>\n"),
}
NAMED = ("[ROLE] ", " [TEXT] ", " [/ROLE]\n")

# A control string within a text gets one more backslash after its first character.
_CONTROL = r"(</?SYS>>|/?s>|/?INST\]|/?ROLE\]|TEXT\])"
_ESCAPE = r"([<\[])(\\*)" + _CONTROL
_UNESCAPE = r"([<\[])\\(\\*)" + _CONTROL
_TURN = "(?s)" + "|".join(
    r"\Q" + r"\E.*?\Q".join(marks) + r"\E" for marks in [*TEMPLATE.values(), NAMED])


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1$2$3")


def _between(turn: Column, before: Column | int, after: int) -> Column:
    return F.substring(turn, before + F.lit(1), F.length(turn) - before - F.lit(after))


def _by_role(role: Column, known, other: Column) -> Column:
    return reduce(lambda rest, name: F.when(role == name, known(*TEMPLATE[name])).otherwise(rest), TEMPLATE, other)


def render(role: Column, text: Column) -> Column:
    """One turn between its control strings."""
    return _by_role(role, lambda before, after: F.concat(F.lit(before), text, F.lit(after)),
                    F.concat(F.lit(NAMED[0]), role, F.lit(NAMED[1]), text, F.lit(NAMED[2])))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role, text``."""
    def read(turn: Column) -> Column:
        name_end = F.instr(turn, NAMED[1]) - 1
        found = F.struct(
            unescape(F.substring(turn, F.lit(len(NAMED[0]) + 1), name_end - len(NAMED[0]))).alias("role"),
            unescape(_between(turn, name_end + len(NAMED[1]), len(NAMED[2]))).alias("text"))
        for role, (before, after) in TEMPLATE.items():
            found = F.when(F.startswith(turn, F.lit(before)), F.struct(
                F.lit(role).alias("role"), unescape(_between(turn, F.lit(len(before)), len(after))).alias("text"))).otherwise(found)
        return found

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), read)


def format_chats(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """Format conversations from rows ``conv_id, turn, role, text``.

    Returns one row per conversation: ``conv_id, formatted, loss_spans, exact``.
    ``loss_spans`` holds start (from 0) and length, in characters, of the texts of
    role ``learn`` within ``formatted``. ``exact`` tells that parsing gives back
    every role and text. Turns are ordered by ``turn``, then role and text; repeated
    rows are turns of their own. Null roles and texts are empty; rows without a
    ``conv_id`` form one conversation.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = F.array(F.struct("role", "text"))
    plain = parse(render(F.col("role"), F.col("text"))) == same
    rows = (rows.withColumn("plain", plain)
            .withColumn("shown_role", F.when(F.col("plain"), F.col("role")).otherwise(escape(F.col("role"))))
            .withColumn("shown", F.when(F.col("plain"), F.col("text")).otherwise(escape(F.col("text")))))
    known = _by_role(F.col("role"), lambda before, after: F.lit(len(before)), F.length("shown_role") + len(NAMED[0] + NAMED[1]))
    piece = _by_role(F.col("role"), lambda before, after: F.concat(F.lit(before), F.col("shown"), F.lit(after)),
                     F.concat(F.lit(NAMED[0]), "shown_role", F.lit(NAMED[1]), "shown", F.lit(NAMED[2])))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = (rows.withColumn("piece", piece).withColumn("place", F.row_number().over(order))
              .withColumn("start", F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("piece") + known))
    span = F.when(F.col("role") == learn, F.struct("place", F.col("start").cast("int").alias("start"), F.length("shown").alias("length")))
    chats = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "piece", "role", "text"))).alias("turns"),
        F.array_sort(F.collect_list(span)).alias("spans"))
    formatted = F.array_join("turns.piece", "")
    return chats.withColumn("formatted", formatted).select(
        "conv_id", "formatted",
        F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("loss_spans"),
        (parse(F.col("formatted")) == F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))).alias("exact"))


def read_back(chats: DataFrame) -> DataFrame:
    """Digests of formatted conversations, from ``formatted`` and ``loss_spans`` alone.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` and ``loss_chars`` the texts under the loss mask, one after another.
    """
    turns, loss = parse(F.col("formatted")), F.array_join(F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    return chats.withColumn("turns", turns).withColumn("loss", loss).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "exact")
