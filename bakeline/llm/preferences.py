"""Format preference data: a shared prompt and two completions that differ.

The prompt is the longest run of turns with which the chosen and the rejected conversation
both begin. Turns are compared and marked where they lie, row by row, so a conversation of
any length is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def render(role: Column, text: Column) -> Column:
    """A turn as the model reads it."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n"))


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Split paired conversations into prompt and completions.

    ``turns`` has ``pair_id``, ``side`` ('chosen' or 'rejected'), ``turn``, ``role`` and
    ``text``; other columns are ignored. The result has a row for each turn of a part:
    ``pair_id``, ``part`` ('prompt', 'chosen', 'rejected'), ``turn``, ``rendered``, and
    ``trained``, false where the loss is masked: in the prompt, and in completions for all
    roles but ``trained_role``. A part is the concatenation of its rows by ``turn``.

    Repeated rows count once. Several rows of one turn belong together, by role and text: the turn is
    shared if both sides have the same ones. A null role or text is empty; a turn without
    a number comes last. Rows without a pair or a side can't be paired and are left out.
    Equal conversations are all prompt; of a pair with one side, all is completion.
    """
    last = F.lit(2 ** 63 - 1)
    sides = (turns.filter(F.col("pair_id").isNotNull() & F.col("side").isin("chosen", "rejected"))
             .groupBy("pair_id", F.coalesce(F.col("turn").cast("long"), last).alias("turn"),
                      F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
             .agg(F.max(F.col("side") == "chosen").alias("chosen"), F.max(F.col("side") == "rejected").alias("rejected")))
    parting = (sides.filter(~(F.col("chosen") & F.col("rejected")))
               .groupBy("pair_id").agg(F.min("turn").alias("parting")))
    shared = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    parts = F.when(shared, F.array(F.lit("prompt"))).otherwise(F.array_compact(F.array(
        F.when(F.col("chosen"), F.lit("chosen")), F.when(F.col("rejected"), F.lit("rejected")))))
    return (sides.join(parting, "pair_id", "left")
            .select("pair_id", F.explode(parts).alias("part"), F.nullif("turn", last).alias("turn"),
                    render(F.col("role"), F.col("text")).alias("rendered"), "role")
            .select("pair_id", "part", "turn", "rendered",
                    ((F.col("part") != "prompt") & (F.col("role") == trained_role)).alias("trained")))
