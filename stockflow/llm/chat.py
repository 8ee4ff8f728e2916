"""Rebuild conversations from their event log and format them as training text.

A log holds whole messages, streamed deltas, edits and regenerations. Events are partitioned
by conversation and ordered by sequence; a window tells which events a later edit or
regeneration has overtaken, and what survives is folded into final messages. Messages are
then rendered with turn marks, and the assistant's texts are the part to learn.

Control strings inside a text are escaped: each ``<`` that backslashes and a ``|`` follow gets
one more backslash, so no text can open or close a turn, and taking one away restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
#: Events that replace a message and drop the messages after it.
REPLACING = ("edit", "regenerate")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def messages(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, position, role, text) of a log.

    ``events`` has conv_id, seq, position (of the message in its conversation), kind, role and
    text. A ``message`` or ``delta`` adds its text to the message at its position, an ``edit``
    replaces the message by its text, a ``regenerate`` by what follows it; both drop all later
    messages. Null texts are empty, an unknown or null kind counts as ``message``, events with
    equal seq apply by position, kind and text, and a message has the role of its first event.
    """
    order = Window.partitionBy("conv_id").orderBy(
        F.desc("seq"), F.desc("position"), F.desc("kind"), F.desc("text"))
    later = order.rowsBetween(Window.unboundedPreceding, -1)
    replaced_from = F.min(F.when(F.col("kind").isin(*REPLACING), F.col("position"))).over(later)
    alive = (events.withColumn("from", replaced_from)
             .withColumn("nth", -F.row_number().over(order))
             .where("from IS NULL OR position < from"))
    text = F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit("")))
    parts = F.array_sort(F.collect_list(F.struct("nth", text.alias("text"))))
    return alive.groupBy("conv_id", "position").agg(
        F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"),
        F.min_by(F.coalesce("role", F.lit("")), "nth").alias("role"))


def render(final: DataFrame) -> DataFrame:
    """Columns conv_id, formatted and learned: one row per conversation.

    ``learned`` lists the half-open code-point ranges of ``formatted`` under the loss mask, one
    per assistant text. Roles are written with backslashes and line breaks escaped.
    """
    role = F.replace(F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(START), escape(role), F.lit("\n"))
    turns = final.select("conv_id", "position", "role", head.alias("head"), escape("text").alias("body"))
    whole = F.length("head") + F.length("body") + len(END)
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(whole).over(so_far), F.lit(0)) + F.length("head")
    turns = turns.withColumn("begin", begin.cast("long"))
    row = F.array_sort(F.collect_list(F.struct(
        "position", F.concat("head", "body", F.lit(END)).alias("turn"), "begin",
        (F.col("begin") + F.length("body")).alias("end"), (F.col("role") == LEARNED_ROLE).alias("learn"))))
    return turns.groupBy("conv_id").agg(row.alias("t")).select(
        "conv_id", F.array_join(F.transform("t", lambda t: t["turn"]), "").alias("formatted"),
        F.transform(F.filter("t", lambda t: t["learn"]),
                    lambda t: F.struct(t["begin"].alias("start"), t["end"].alias("end"))).alias("learned"))


def format_conversations(events: DataFrame) -> DataFrame:
    """Formatted text and loss ranges of every conversation in an event log."""
    return render(messages(events))


def turns_of(formatted: Column) -> Column:
    """Roles and texts read back from a formatted conversation."""
    chunks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda c: c != "")

    def parse(chunk: Column) -> Column:
        head = F.substring_index(chunk, "\n", 1)
        body = F.substring(chunk, F.length(head) + 2, F.length(chunk) - F.length(head) - 1 - len(END))
        # A doubled backslash is split off first, so that it cannot join a following n.
        role = F.array_join(F.transform(F.split(unescape(head), r"\\\\"),
                                        lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    return F.transform(chunks, parse)


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text under the loss mask, read back and joined."""
    return F.array_join(F.transform(learned, lambda r: unescape(
        F.substring(formatted, (r["start"] + 1).cast("int"), (r["end"] - r["start"]).cast("int")))), "")
