"""Training examples from pairs of a chosen and a rejected conversation.

Both conversations of a pair begin alike.  The turns they share are rendered
once as the prompt; what follows makes two completions.  Only what the
assistant says in a completion is to be learnt: its spans are listed, all other
text is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")


def _rendered(role: Column, text: Column) -> tuple[Column, Column]:
    """What stands before a turn's own words, and those with the closing line feed."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n")), F.concat(text, F.lit("\n"))


def _learnt_spans(turns: Column, side: str) -> Column:
    """Where the assistant's own words stand in the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def mark(state: Column, turn: Column) -> Column:
        head, words = _rendered(turn[side]["role"], turn[side]["text"])
        begin = state["at"] + F.length(head)
        end = begin + F.length(words)
        spans = F.when(turn[side]["role"] == "assistant", F.concat(state["spans"], F.array(F.struct(begin.alias("start"), end.alias("end")))))
        return F.struct(end.alias("at"), F.coalesce(spans, state["spans"]).alias("spans"))

    return F.aggregate(turns, start, mark, lambda s: s["spans"])


def format_preferences(turns: DataFrame, pair: str = "pair_id", side: str = "side", turn: str = "turn", role: str = "role",
                       text: str = "text") -> DataFrame:
    """One row per pair with ``prompt``, ``n_prompt_turns`` and, for each side, its
    completion and the spans of it that count (``chosen``, ``chosen_spans``, ...).

    ``side`` is ``chosen`` or ``rejected``; other rows and ones without a pair are
    left out.  Every distinct turn stays, in the order of turn numbers, with
    unnumbered turns last; turns that share a number are ordered by role and
    text.  The sides are compared position by position.  A null role reads
    ``user``, a null text as empty.  A pair that lacks a side gets null for it
    and an empty prompt; equal conversations are all prompt, with empty
    completions.  Spans count code points.
    """
    said = F.struct(F.col(turn).isNull().alias("unnumbered"), F.col(turn).alias("turn"),
                    F.coalesce(F.col(role), F.lit("user")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    pairs = (turns.where(F.col(side).isin(*SIDES) & F.col(pair).isNotNull()).groupBy(F.col(pair).alias("pair_id"))
             .agg(*[F.array_sort(F.collect_set(F.when(F.col(side) == s, said))).alias(s) for s in SIDES]))
    own = [F.transform(s, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))) for s in SIDES]
    pairs = pairs.select("pair_id", F.zip_with(*own, lambda a, b: F.struct(a.alias(SIDES[0]), b.alias(SIDES[1]))).alias("turns"))
    differs = F.transform("turns", lambda t: ~t["chosen"].eqNullSafe(t["rejected"]))
    first = F.array_position(differs, F.lit(True)).cast("int")
    pairs = pairs.withColumn("n_prompt_turns", F.when(first == 0, F.size("turns")).otherwise(first - 1))

    def joined(part: Column, name: str) -> Column:
        return F.array_join(F.transform(part, lambda t: F.concat(*_rendered(t[name]["role"], t[name]["text"]))), "")

    out = {"prompt": joined(F.slice("turns", 1, F.col("n_prompt_turns")), "chosen")}
    for name in SIDES:
        rest = F.filter(F.slice("turns", F.col("n_prompt_turns") + 1, F.size("turns")), lambda t: t[name].isNotNull())
        there = F.exists("turns", lambda t: t[name].isNotNull())
        out[name] = F.when(there, joined(rest, name))
        out[f"{name}_spans"] = F.when(there, _learnt_spans(rest, name))
    return pairs.withColumns(out).drop("turns")
