"""Chat examples by prefix-target expansion.

Every assistant turn becomes an example of its own: the turns before it are its context, and
only the reply is trainable. Turns are marked by control strings; control strings inside texts
are escaped by a backslash, reversibly, so that no text can end its turn or start another.
A conversation that doesn't end with an assistant turn gets one more example, with nothing
trainable, that holds all of it. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# First characters of control strings of this and other common templates: <|…|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
_CONTROL = r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"


def escaped(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, _CONTROL, "$1\\\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def expand_targets(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """(conversation id, n_turns, text, loss_start, loss_end) per example; the trainable part is given in code points.

    Null roles and texts are empty. Turns with equal numbers are ordered by role and text, null numbers
    come first, and repeated rows are turns of their own. Rows with a null conversation id are one conversation.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), escaped(F.col(text_col)).alias("text"))
    marked = F.transform("turns", lambda t: F.concat(F.lit(START), escaped(t["role"]), F.lit(TEXT), t["text"], F.lit(END)))
    conversations = turns.groupBy(conv_col).agg(F.sort_array(F.collect_list(turn)).alias("turns")).withColumn("marked", marked)
    is_reply = F.element_at("turns", F.col("n_turns"))["role"] == "assistant"
    ends = F.filter(
        F.sequence(F.lit(1), F.size("turns")), lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns"))
    )
    end = F.length("text") - len(END)
    return (
        conversations.withColumn("n_turns", F.explode(ends))
        .select(
            conv_col,
            F.col("n_turns").cast("long").alias("n_turns"),
            F.array_join(F.slice("marked", 1, F.col("n_turns")), "").alias("text"),
            F.when(is_reply, F.length(F.element_at("turns", F.col("n_turns"))["text"])).otherwise(0).alias("reply"),
        )
        .select(conv_col, "n_turns", "text", (end - F.col("reply")).alias("loss_start"), end.alias("loss_end"))
    )


def turns_in(text: Column) -> Column:
    """The turns of an example as an array of (role, text)."""
    marked = F.split(F.regexp_replace(text, r"<\|im_end\|>$", ""), r"<\|im_end\|>")
    sides = F.transform(marked, lambda t: F.split(F.substring(t, len(START) + 1, 2**31 - 1), r"<\|im_sep\|>"))
    return F.transform(sides, lambda s: F.struct(unescaped(s[0]).alias("role"), unescaped(s[1]).alias("text")))


def example_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back: turns, trainable text and size."""
    loss = F.struct("n_turns", unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))).alias("text"))
    read = (
        expand_targets(turns)
        .groupBy("conv_id")
        .agg(
            F.max_by("text", "n_turns").alias("longest"),
            F.sort_array(F.collect_list(loss)).alias("losses"),
            F.sum(F.length("text")).cast("long").alias("formatted_chars"),
        )
        .select("conv_id", turns_in(F.col("longest")).alias("turns"), F.array_join("losses.text", "").alias("loss"), "formatted_chars")
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
