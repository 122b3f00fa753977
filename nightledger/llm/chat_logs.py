"""Rebuild conversations from their event logs and format them for training.

A log has one event a row: conv_id, seq (order within the conversation), message (number of the message), role,
kind and text. Kinds: ``delta`` appends streamed text to its message, ``edit`` replaces the message's text,
``regenerate`` discards it so that the deltas that follow build a new answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Strings that chat templates use for control, without their first character.
CONTROL = r"(?:\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"
# One mark more after the first character hides a control string; a string that has marks already gets one more.
MARK = "⁠"
HIDE = rf"([<\[])({MARK}*{CONTROL})"
SHOW = rf"([<\[]){MARK}({MARK}*{CONTROL})"


def hide_control(text: Column) -> Column:
    return F.regexp_replace(text, HIDE, f"$1{MARK}$2")


def show_control(text: Column) -> Column:
    """The inverse of ``hide_control``."""
    return F.regexp_replace(text, SHOW, "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: conv_id, message, role and text.

    Events fold message by message, in order of seq, so a conversation of any length is spread over tasks. A
    null text is empty; an event of another kind, or none, counts as a delta. Events with the same seq are taken
    in order of kind and text. The role is that of the message's last event; a message whose last event is
    ``regenerate`` is empty.
    """
    one = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    logs = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(one)).alias("log"))
    places = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i + 1).otherwise(F.lit(1)))
    logs = logs.withColumn("since", F.array_max(places))
    live = F.slice("log", F.col("since"), F.size("log"))
    texts = F.transform(live, lambda e: F.when(e["kind"].eqNullSafe("regenerate"), F.lit("")).otherwise(e["text"]))
    return logs.select("conv_id", "message", F.element_at("log", -1)["role"].alias("role"), F.array_join(texts, "").alias("text"))


def format_messages(messages: DataFrame) -> DataFrame:
    """Add to each message its part of the formatted conversation and where the loss applies.

    Columns: conv_id, message, formatted, loss_start and loss_length (code points within ``formatted``). A
    conversation's text is its parts in order of message. Loss covers exactly the text of assistant messages.
    Line breaks in a role are written as ``\\n``; a null role is empty.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    parts = messages.select("conv_id", "message", "role", F.concat(F.lit(START), hide_control(role), F.lit("\n")).alias("head"),
                            hide_control(F.coalesce("text", F.lit(""))).alias("body"))
    answer = F.col("role").eqNullSafe("assistant")
    return parts.select("conv_id", "message", F.concat("head", "body", F.lit(END + "\n")).alias("formatted"),
                        F.length("head").alias("loss_start"), F.when(answer, F.length("body")).otherwise(0).alias("loss_length"))


def read_messages(formatted: DataFrame) -> DataFrame:
    """The messages back from their formatted parts: conv_id, message, role, text, and loss_text under the mask."""
    inner = F.substring("formatted", F.lit(len(START) + 1), F.length("formatted") - len(START) - len(END) - 1)
    cut = F.instr(inner, "\n")
    role = show_control(F.substring(inner, F.lit(1), cut - 1))
    # a doubled backslash is set aside while the line breaks come back
    role = F.replace(F.replace(F.replace(role, F.lit("\\\\"), F.lit("\x00")), F.lit("\\n"), F.lit("\n")), F.lit("\x00"), F.lit("\\"))
    masked = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length"))
    return formatted.select("conv_id", "message", role.alias("role"),
                            show_control(F.substring(inner, cut + 1, F.length(inner))).alias("text"),
                            show_control(masked).alias("loss_text"), F.length("formatted").alias("formatted_chars"))
