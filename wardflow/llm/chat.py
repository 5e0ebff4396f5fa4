"""Chat formatting: one training example for each reply.

Every assistant turn becomes an example of its own: all turns before it are
context, and the loss mask covers that reply's text only. Turns after the last
reply, or a conversation without replies, make a closing example with an empty
mask, so that nothing is lost and the turns can be read back.

The template marks turns with `<|im_start|>` and `<|im_end|>`. In texts, every
`<|` gets a backslash between its two characters (and one more if there are
some already), so no text can pose as a mark; taking one backslash away
restores it. Roles are percent-encoded where needed.

Turns are ordered by turn, role and text; null roles and texts are empty. Rows
without a conversation id form one conversation. An example holds its whole
context, so its size grows with its conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
REPLY_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Columns conv_id, example (from 1), examples (of the conversation), text, loss_start, loss_length (in characters)."""
    turns = conversations.groupBy("conv_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            )
        ).alias("turns")
    )
    marked = turns.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t: F.struct(
                t["role"].alias("role"),
                F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")).alias("head"),
                escaped(t["text"]).alias("body"),
            ),
        ).alias("turns"),
    )
    ends = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (F.get("turns", i - 1)["role"] == REPLY_ROLE) | (i == F.size("turns")),
    )
    context = F.array_join(
        F.transform(F.slice("turns", 1, F.col("end") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END))), ""
    )
    last = F.get("turns", F.col("end") - 1)
    return (
        marked.withColumn("ends", ends)
        .select("conv_id", "turns", F.size("ends").alias("examples"), F.posexplode("ends").alias("example", "end"))
        .select("conv_id", "example", "examples", context.alias("context"), last.alias("last"))
        .select(
            "conv_id",
            (F.col("example") + 1).alias("example"),
            "examples",
            F.concat("context", "last.head", "last.body", F.lit(END)).alias("text"),
            (F.length("context") + F.length("last.head")).alias("loss_start"),
            F.when(F.col("last.role") == REPLY_ROLE, F.length("last.body")).otherwise(0).alias("loss_length"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text, as structs of role and text."""
    parts = F.split(text, r"<\|im_end\|>\n")
    heads = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.substring(p, len(START) + 1, 1 << 30))
    return F.transform(
        heads,
        lambda p: F.struct(
            F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
            unescaped(p.substr(F.length(F.substring_index(p, "\n", 1)) + 2, F.length(p))).alias("text"),
        ),
    )


def read_loss(text: Column, start: Column, length: Column) -> Column:
    """The unescaped text under the loss mask of an example."""
    return unescaped(text.substr(start + 1, length))
