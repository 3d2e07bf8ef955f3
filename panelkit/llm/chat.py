"""Training windows of conversations: turn marks, repeated context and a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import running_total, stored

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings that must not stand inside a text: any <|...|>, and <s>, </s>, [INST], [/INST].
CONTROL = r"([<\[])(?=\||/?s>|/?INST\])"
TOKEN = r"[A-Za-z0-9\x{80}-\x{10FFFF}]+|[!-/:-@\[-`{-~]"  # the token count of a text: its words and punctuation marks
TURNS_PER_BUCKET = 1000


def escape(text: Column) -> Column:
    """Break control strings by a backslash after their first character; backslashes are doubled."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as windows of at most ``budget`` tokens.

    Prefix sums of the turns' tokens cut a conversation into cells; a window holds the turns
    inside one cell, or the one turn that crosses into the next. It starts with the
    conversation's opening system turn and up to ``history`` tokens of the turns before it,
    both repeated without loss. A system turn that would take over half of what the history leaves
    of the budget stands in the first window alone, so windows never consist mainly of repetition. A turn
    is never cut, so one that is larger than the budget makes a window of its own. Returns conv_id, ``first`` (tokens before the window: its place),
    ``text``, ``new_from`` (characters that repeat earlier turns) and ``loss``, the character
    spans (start, length) of the assistant texts to learn from: each text once. Null roles and
    texts count as empty; rows with equal turn numbers run by role and text; other columns are
    ignored. No conversations, no rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head, body = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR)), escape(F.col("text"))
    # Counting tokens is the costly step, so the counts are stored before several steps read them.
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = stored(rows.withColumn("tokens", F.regexp_count(F.concat(head, body, F.lit(END)), F.lit(TOKEN))))
    order = ["turn", "role", "text"]
    opening = (rows.groupBy("conv_id").agg(F.min(F.struct(*order, "tokens")).alias("system"))
               .where((F.col("system.role") == "system") & (2 * F.col("system.tokens") <= budget - history)).select("conv_id", F.col("system.tokens").alias("system_tokens")))
    rows = rows.join(opening, "conv_id", "left")
    room = F.greatest(F.lit(1), budget - history - F.coalesce("system_tokens", F.lit(0)))
    rows = running_total(rows, "conv_id", F.floor(F.col("turn") / TURNS_PER_BUCKET), [F.col(c) for c in order], F.col("tokens"), "start")
    cell, last = F.floor(F.col("start") / room), F.floor((F.col("start") + F.col("tokens") - 1) / room)
    rows = rows.select("conv_id", "role", head.alias("head"), body.alias("body"), "start", F.col("system_tokens").isNotNull().alias("has_system"),
                       room.alias("room"), cell.alias("cell"), (last > cell).alias("crosses"))
    rows = stored(rows.select(
        "conv_id", "role", F.concat("head", "body", F.lit(END)).alias("piece"), F.length("head").alias("text_at"),
        F.length("body").alias("text_length"), "start", "has_system", "room", "cell", "crosses"))
    windows = rows.groupBy("conv_id", "cell", "crosses").agg(
        F.min("start").alias("first"), F.max("room").alias("room"), F.max("has_system").alias("has_system"))
    near = windows.select("conv_id", "first", F.explode(F.sequence(
        F.floor(F.greatest(F.lit(0), F.col("first") - history) / F.col("room")), F.floor(F.col("first") / F.col("room")))).alias("cell"))
    nothing = F.lit(None).cast("struct<start:int,length:int>")
    new = rows.join(windows.select("conv_id", "cell", "crosses", "first"), ["conv_id", "cell", "crosses"]).select(
        "conv_id", "first", F.lit(2).alias("part"), "start", "piece",
        F.when(F.col("role") == "assistant", F.struct(F.col("text_at").alias("start"), F.col("text_length").alias("length")))
        .otherwise(nothing).alias("loss"))
    repeated = (near.join(rows, ["conv_id", "cell"])
                .where((F.col("start") < F.col("first")) & (F.col("start") >= F.col("first") - history)
                       & ~((F.col("start") == 0) & F.col("has_system")))
                .select("conv_id", "first", F.lit(1).alias("part"), "start", "piece", nothing.alias("loss")))
    system = (windows.where("first > 0 and has_system").select("conv_id", "first")
              .join(rows.where("start = 0 and has_system").select("conv_id", "start", "piece"), "conv_id")
              .select("conv_id", "first", F.lit(0).alias("part"), "start", "piece", nothing.alias("loss")))
    pieces = new.unionByName(repeated).unionByName(system).groupBy("conv_id", "first").agg(
        F.sort_array(F.collect_list(F.struct("part", "start", "piece", "loss"))).alias("pieces"))
    ends = F.aggregate("pieces", F.array(F.lit(0)), lambda at, p: F.concat(at, F.array(F.element_at(at, -1) + F.length(p["piece"]))))
    spans = F.filter(F.zip_with("pieces", F.slice("ends", 1, F.size("pieces")), lambda p, at: F.struct(
        (p["loss"]["start"] + at).alias("start"), p["loss"]["length"].alias("length"))), lambda s: s["length"].isNotNull())
    return pieces.withColumn("ends", ends).select(
        "conv_id", "first", F.array_join(F.col("pieces.piece"), "").alias("text"),
        F.element_at("ends", F.size(F.filter("pieces", lambda p: p["part"] < 2)) + 1).alias("new_from"), spans.alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows.

    Returns conv_id, n_turns, ``turns`` (role, line feed, text, line feed for each turn),
    ``learned`` (all text under the loss mask) and ``formatted_chars``.
    """
    new = F.expr("substring(text, new_from + 1)")
    turns = F.replace(F.replace(F.replace(new, F.lit(START), F.lit("")), F.lit(SEPARATOR), F.lit("\n")), F.lit(END), F.lit("\n"))
    count = (F.length(new) - F.length(F.replace(new, F.lit(END), F.lit("")))) / len(END)
    learned = F.array_join(F.transform("loss", lambda s: F.substring(F.col("text"), s["start"] + 1, s["length"])), "")
    read = windows.select("conv_id", F.length("text").alias("chars"), count.cast("long").alias("n"), F.struct(
        "first", unescape(turns).alias("turns"), unescape(learned).alias("learned")).alias("part"))
    return read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                       F.sort_array(F.collect_list("part")).alias("parts")).select(
        "conv_id", "n_turns", F.array_join("parts.turns", "").alias("turns"),
        F.array_join("parts.learned", "").alias("learned"), "formatted_chars")
