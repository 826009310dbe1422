"""Preference formatting: turns pairs of a chosen and a rejected conversation into one prompt and
two completions.

Both conversations of a pair begin alike. Their longest common prefix of turns is rendered once,
as the prompt; what follows in each is its completion. A completion comes with a mask: the spans
of characters a model learns from, which are the assistant's words and their end mark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn.role, F.lit("unknown")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn.text, F.lit("")), F.lit(END + "\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def _spans(turns: Column) -> Column:
    """Begin and end (characters) of the assistant's words in the rendered turns."""
    nothing = F.expr("CAST(array() AS array<struct<begin: int, end: int>>)")

    def add(so_far: Column, turn: Column) -> Column:
        begin = so_far.at + F.length(_head(turn))
        end = begin + F.length(_body(turn))
        span = F.array(F.struct(begin.alias("begin"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn.role == "assistant", F.concat(so_far.spans, span)).otherwise(so_far.spans).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda end: end.spans)


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row for each `pair_id`: `shared_turns`, `prompt`, and for each side `chosen` and
    `rejected` its completion and its mask (`chosen_mask`, `rejected_mask`: spans of characters).

    `turns` has `pair_id`, `side` ('chosen' or 'rejected'), `turn`, `role` and `text`, in any
    order. Turns go by their number, ties by role and text; exact repeats of a row count once. A
    null text is an empty turn. Pairs without an id, pairs with only one side, and pairs whose
    sides are equal or of which one ends where the other goes on hold no preference and give no
    row."""
    turn = F.struct("turn", "role", "text")
    side = lambda name: F.sort_array(F.collect_set(F.when(F.col("side") == name, turn))).alias(name)
    pairs = turns.where(F.col("pair_id").isNotNull()).groupBy("pair_id").agg(side("chosen"), side("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: a.role.eqNullSafe(b.role) & a.text.eqNullSafe(b.text) & a.isNotNull() & b.isNotNull())
    shared = pairs.withColumn("shared_turns", (F.array_position(same, False) - 1).cast("int"))
    told_apart = shared.where((F.col("shared_turns") >= 0) & (F.col("shared_turns") < F.least(F.size("chosen"), F.size("rejected"))))
    rest = {s: F.slice(s, F.col("shared_turns") + 1, F.size(s)) for s in ("chosen", "rejected")}
    return told_apart.select(
        "pair_id",
        "shared_turns",
        _render(F.slice("chosen", 1, F.col("shared_turns"))).alias("prompt"),
        *[_render(r).alias(s) for s, r in rest.items()],
        *[_spans(r).alias(f"{s}_mask") for s, r in rest.items()],
    )
