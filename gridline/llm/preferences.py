"""Format pairs of a chosen and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def rendered_turn(turn: Column) -> Column:
    """One turn (role, text) in chat markup; markers inside a text lose their first bar."""
    plain = F.regexp_replace(F.coalesce(turn["text"], F.lit("")), r"<\|(im_start|im_end)\|>", r"<$1|>")
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"), plain, F.lit(CLOSE + "\n"))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, rendered_turn), "")


def reply_mask(turns: Column) -> Column:
    """Where the model's own words stand in the rendered turns: structs of start and end (exclusive), in characters."""
    opening = len(OPEN) + len("assistant") + 1
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(rendered_turn(turn))
        span = F.array(F.struct((state["at"] + opening).alias("start"), (end - 1).alias("end")))
        spans = F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step, lambda s: s["spans"])


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns in the longest common prefix of two conversations."""
    both = F.least(F.size(chosen), F.size(rejected))
    same = F.zip_with(F.slice(chosen, 1, both), F.slice(rejected, 1, both), lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(both).cast("int")


def preference_pairs(pairs: DataFrame) -> DataFrame:
    """Render pairs of conversations: their common turns once as ``prompt``, the rest as two completions.

    ``pairs`` has chosen and rejected, arrays of turns with role and text; all
    other columns are kept, and those named like an added one are replaced.
    Added are shared_turns, prompt, chosen_text, rejected_text, chosen_mask and
    rejected_mask; a mask lists the stretches that count for the loss, which are
    the assistant's texts with their end markers.

    Null conversations count as empty, a null text as an empty one and a null
    role as the user's.  Equal conversations share everything and leave two
    empty completions.
    """
    empty = lambda c: F.coalesce(F.col(c), F.array().cast(dict(pairs.dtypes)[c]))
    shared = shared_turns(empty("chosen"), empty("rejected"))
    rest = lambda c: F.slice(empty(c), F.col("shared_turns") + 1, F.greatest(F.size(empty(c)), F.lit(1)))
    added = pairs.withColumn("shared_turns", shared)
    return added.withColumns({
        "prompt": rendered(F.slice(empty("chosen"), F.lit(1), F.col("shared_turns"))),
        "chosen_text": rendered(rest("chosen")),
        "rejected_text": rendered(rest("rejected")),
        "chosen_mask": reply_mask(rest("chosen")),
        "rejected_mask": reply_mask(rest("rejected")),
    }).drop("chosen", "rejected")


def conversations(turns: DataFrame) -> DataFrame:
    """conv_id and its turns (role, text) in order; turns of equal number are ordered by role and text.

    Each turn without conv_id is a conversation of its own.
    """
    alone = turns.withColumn("_alone", F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return alone.groupBy("conv_id", "_alone").agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")).drop("_alone")
