"""Preference training examples from pairs of conversations.

A pair is a chosen and a rejected conversation. The turns they begin with in
common are rendered once, as the prompt; what follows in each becomes its
completion, in segments that say whether a model learns from them: it does from
what the assistant says, not from markers and other roles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def turn_lists(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array of (role, text) in order, from one row per turn.

    Turns without a conversation's id are left out, a turn given twice counts
    once, and different turns of the same number follow each other by role and text.
    """
    once = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text").distinct()
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return once.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def opening(turn: Column) -> Column:
    return F.concat(F.lit(START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def closing(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END))


def completion(turns: Column) -> Column:
    """Two segments for each turn: the opening marker, never learned, and the text with its end."""
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    said = lambda t: F.coalesce(t["role"] == "assistant", F.lit(False))
    return F.flatten(F.transform(turns, lambda t: F.array(segment(opening(t), F.lit(False)), segment(closing(t), said(t)))))


def preference_examples(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``prompt``, ``shared_turns``, and ``chosen`` and ``rejected`` as segments (text, learned).

    ``chosen`` and ``rejected`` come as arrays of (role, text); a null array is
    an empty conversation, and a null role or text counts as an empty one where it is
    rendered. Where one conversation is the beginning of the other, its
    completion is empty; equal ones are all prompt. The prompt and a completion's
    segments, joined, are the whole conversation.
    """
    empty = F.array().cast("array<struct<role: string, text: string>>")
    both = pairs.withColumns({c: F.coalesce(c, empty) for c in ("chosen", "rejected")})
    parting = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), False).cast("int")
    counted = both.withColumn("shared_turns", F.when(parting > 0, parting - 1).otherwise(F.size("chosen")))
    shared = F.slice("chosen", F.lit(1), F.col("shared_turns"))
    prompt = F.array_join(F.transform(shared, lambda t: F.concat(opening(t), closing(t))), "")
    rest = {c: completion(F.slice(c, F.col("shared_turns") + 1, F.size(c))) for c in ("chosen", "rejected")}
    return counted.withColumns({"prompt": prompt} | rest)
