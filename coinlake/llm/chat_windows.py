"""Formatting conversations into training windows of a token budget.

Running sums of the turns' tokens cut a conversation into spans of whole
turns. Every window begins with the conversation's system turn and repeats
the last turns before its span, so that it can be read on its own. The loss mask
covers assistant texts of the span only: a text that a window repeats is
never a target again.

A window holds at most ``budget`` tokens of its own span unless one turn has
more than half of that by itself; turns are never cut. Tokens are estimated as
a quarter of the UTF-8 bytes.

Marks inside texts are escaped with a backslash between ``<`` and ``|`` and can be restored.

Results for odd rows: a NULL text or role counts as empty; turns are ordered by
turn, role and text, NULL turns first; repeated rows are turns like any other;
a NULL conversation id is a conversation of its own. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY_TURNS = 2
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """One more backslash in everything that could be read as a mark, so that none is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_windows(conversations: DataFrame, budget: int = BUDGET, history_turns: int = HISTORY_TURNS) -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (from 1), ``text``, ``repeated`` (leading turns that are
    not new) and ``loss``: start and length, in characters, of each target in ``text``."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = turns.withColumns({"place": F.row_number().over(order), "tokens": F.ceil(F.octet_length("text") / 4) + 1})
    opening = (F.col("place") == 1) & (F.col("role") == "system")
    so_far = F.sum(F.when(opening, 0).otherwise(F.col("tokens"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    turns = turns.withColumn("span", F.greatest(F.ceil(so_far / (budget // 2)), F.lit(1)))
    # Spans without a turn of their own leave no gap in the numbers.
    begins = F.coalesce((F.col("span") != F.lag("span").over(order)).cast("int"), F.lit(1))
    turns = turns.withColumn("begins", begins).withColumn("window", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    later = [F.when(F.lead("begins", i).over(order) == 1, F.lead("window", i).over(order)) for i in range(1, history_turns + 1)]
    last = F.max("window").over(Window.partitionBy("conv_id"))
    shown = F.when(opening, F.sequence(F.lit(1).cast("long"), last)).otherwise(F.array_compact(F.array("window", *later)))
    shown = turns.withColumn("shown", shown).select("conv_id", "place", "role", "text", F.col("window").alias("own"), F.explode("shown").alias("window"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    piece = F.struct("place", (F.col("own") != F.col("window")).alias("old"), "role", head.alias("head"), escape(F.col("text")).alias("body"))
    windows = shown.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(piece)).alias("turns"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("loss"))

    def mark(state: Column, t: Column) -> Column:
        target = F.struct((state["at"] + F.length(t["head"]) + 1).alias("start"), F.length(t["body"]).alias("length"))
        loss = F.when((t["role"] == "assistant") & ~t["old"], F.concat(state["loss"], F.array(target))).otherwise(state["loss"])
        return F.struct((state["at"] + F.length(t["head"]) + F.length(t["body"]) + len(END)).alias("at"), loss.alias("loss"))

    return windows.select(
        "conv_id",
        "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        F.size(F.filter("turns", lambda t: t["old"])).alias("repeated"),
        F.aggregate("turns", start, mark)["loss"].alias("loss"),
    )


def window_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say when they are read back: turns, targets and their digests."""
    parts = F.filter(F.split("text", r"<\|end\|>"), lambda p: p != "")
    fields = F.transform(parts, lambda p: F.split(F.substring(p, len(TURN) + 1, 2**31 - 1), r"<\|text\|>", 2))
    new = F.slice(fields, F.col("repeated") + 1, F.greatest(F.size(fields) - F.col("repeated"), F.lit(0)))
    said = F.array_join(F.transform(new, lambda f: F.concat(unescape(f[0]), F.lit("\n"), unescape(f[1]), F.lit("\n"))), "")
    targets = F.array_join(F.transform("loss", lambda x: unescape(F.substring(F.col("text"), x["start"], x["length"]))), "")
    read = windows.select("conv_id", F.struct("window", F.size(new).alias("n"), said.alias("said"), targets.alias("targets"), F.length("text").alias("chars")).alias("w"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"))
    loss = F.array_join("w.targets", "")

    def total(name: str) -> Column:
        return F.aggregate(F.col(f"w.{name}"), F.lit(0).cast("long"), lambda a, b: a + b)

    return whole.select(
        "conv_id",
        total("n").alias("n_turns"),
        F.sha2(F.array_join("w.said", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        total("chars").alias("formatted_chars"),
    )
