"""Preference data: chosen and rejected conversations as paired completions.

Two conversations about the same request begin with the same turns. Their longest
common beginning is rendered once, as the prompt; what follows in each is its
completion. Spans say which characters of a completion the model is trained on: the
assistant's words, not the user's turns or the markup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    """One row per conversation, its turns in order. A turn delivered twice counts once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.where("conv_id is not null").groupBy("conv_id")
            .agg(F.array_sort(F.collect_set(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name)))


def _heading(turn: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), turn["role"], F.lit("\n"))


_ENDING = "<|im_end|>\n"


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_heading(t), t["text"], F.lit(_ENDING))), "")


def _trained_spans(turns: Column, role: str) -> Column:
    """Spans of that role's texts, with the mark that ends the turn, in the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(_heading(turn))
        end = begin + F.length(turn["text"]) + len(_ENDING) - 1
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(
            turn["role"] == role, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda done: done["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Pair the conversations of both tables by ``conv_id``.

    Both have ``conv_id, turn, role, text``. Gives ``conv_id``, ``prompt_turns`` (the
    length of the common beginning), ``prompt``, ``chosen``, ``rejected``, and
    ``chosen_spans`` and ``rejected_spans``: the trained characters of each completion, ``end``
    exclusive. Null roles and texts count as empty. Turns with the same number are
    ordered by role and text. When one conversation is the beginning of the other, its
    completion is empty; when they are equal, both are. Conversations in one
    table only are left out. A conversation is one record, so it has to fit in a row.
    """
    pairs = _turns(chosen, "chosen").join(_turns(rejected, "rejected"), "conv_id")
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int")

    def rest(name: str) -> Column:
        return F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.size(name) - F.col("prompt_turns"), F.lit(0)))

    split = pairs.withColumn("prompt_turns", shared).select(
        "conv_id", "prompt_turns", F.slice("chosen", F.lit(1), F.col("prompt_turns")).alias("prompt"),
        rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
    return split.select(
        "conv_id", "prompt_turns", *[_render(F.col(c)).alias(c) for c in ("prompt", "chosen", "rejected")],
        *[_trained_spans(F.col(c), trained_role).alias(f"{c}_spans") for c in ("chosen", "rejected")])
