"""Preference pairs for training on chosen and rejected answers, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conversations(turns: DataFrame, name: str) -> DataFrame:
    """One row per ``pair_id`` with its turns (``role``, ``text``) in order, repeated rows once."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit("user"))
    ordered = F.sort_array(F.collect_set(F.struct("turn", role.alias("role"), text.alias("text"))))
    held = F.transform(ordered, lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text")))
    return turns.where("pair_id is not null").groupBy("pair_id").agg(held.alias(name))


def header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit("<|end|>\n"))


def segments(turns: Column, trained_role: str) -> Column:
    """Rendered turns in parts, each with whether it is ``trained`` on: what ``trained_role`` says."""

    def parts(turn: Column) -> Column:
        said = F.struct(body(turn).alias("text"), (turn["role"] == trained_role).alias("trained"))
        return F.array(F.struct(header(turn).alias("text"), F.lit(False).alias("trained")), said)

    return F.flatten(F.transform(turns, parts))


def format_preferences(chosen: DataFrame, rejected: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row for each ``pair_id`` that both tables of turns (``pair_id``, ``turn``, ``role``, ``text``) hold.

    The longest run of equal turns that opens both conversations is rendered
    once, as ``prompt`` of ``prompt_turns`` turns.  ``chosen`` and ``rejected``
    hold what follows in either, in parts that say whether training counts them.
    Equal conversations are all prompt; one that only opens the other has an
    empty completion.  Null texts count as empty, null roles as ``user``, turns
    of one number are ordered by role and text, rows without ``pair_id`` are
    left out and other columns ignored.
    """
    pairs = conversations(chosen, "chosen").join(conversations(rejected, "rejected"), "pair_id")
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    # Place of the first difference; 0 if there is none.
    pairs = pairs.withColumn("differ", F.array_position(same, F.lit(False)).cast("int"))
    turns = F.when(F.col("differ") > 0, F.col("differ") - 1).otherwise(F.size("chosen"))
    pairs = pairs.withColumn("prompt_turns", turns)
    prompt = F.transform(F.slice("chosen", 1, F.col("prompt_turns")), lambda turn: F.concat(header(turn), body(turn)))

    def completion(name: str) -> Column:
        rest = F.slice(name, F.col("prompt_turns") + 1, F.size(name))
        return segments(rest, trained_role).alias(name)

    return pairs.select("pair_id", "prompt_turns", F.array_join(prompt, "").alias("prompt"), completion("chosen"), completion("rejected"))
