"""Format pairs of a preferred and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, END = "<|%s|>\n", "\n"


def _side(name: str) -> Column:
    """The turns of one side in order; a turn that is there twice counts once."""
    return F.array_sort(F.collect_set(F.when(F.col("side") == name, F.struct("turn", "role", "text"))))


def _segments(turns: Column) -> Column:
    """Each turn as its header and its text; only what the assistant says is to be learnt."""
    before, after = HEADER.split("%s")
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(F.concat(F.lit(before), t["role"], F.lit(after)).alias("text"), F.lit(False).alias("learn")),
                F.struct(F.concat(t["text"], F.lit(END)).alias("text"), (t["role"] == "assistant").alias("learn")),
            ),
        )
    )


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: what both conversations begin with, and how each goes on.

    ``turns`` has ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role``
    and ``text``.  The longest common run of first turns is rendered once, as
    ``prompt`` (``n_common`` turns).  ``chosen`` and ``rejected`` hold the rest as
    segments of ``text`` with ``learn``: whether the loss counts there.  Equal
    conversations leave both empty, and a missing side leaves all to the other.
    Turns without a pair, side or number are no part of any conversation; a null
    role or text is an empty one.
    """
    known = turns.where(F.col("pair_id").isNotNull() & F.col("turn").isNotNull() & F.col("side").isin("chosen", "rejected"))
    known = known.select("pair_id", "side", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = known.groupBy("pair_id").agg(_side("chosen").alias("a"), _side("rejected").alias("b"))
    shorter = F.least(F.size("a"), F.size("b"))
    said = lambda side, k: F.struct(F.get(side, k)["role"], F.get(side, k)["text"])
    parted = F.array_min(F.filter(F.sequence(F.lit(0), shorter), lambda k: (k == shorter) | (said(F.col("a"), k) != said(F.col("b"), k))))
    pairs = pairs.withColumn("n_common", parted)
    rest = lambda side: _segments(F.slice(side, F.col("n_common") + 1, F.greatest(F.size(side) - F.col("n_common"), F.lit(0))))
    prompt = F.array_join(F.transform(_segments(F.slice("a", 1, F.col("n_common"))), lambda s: s["text"]), "")
    return pairs.select("pair_id", "n_common", prompt.alias("prompt"), rest("a").alias("chosen"), rest("b").alias("rejected"))
