r"""Chat formatting: one training example for every assistant reply.

Each example holds all turns up to a reply, and only that reply is trainable. A turn reads
``<|role|>``, a new line, its text, ``<|end|>`` and a new line. Control strings inside texts
are broken up by a backslash and backslashes are doubled, so the format reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
REPLY_ROLE = "assistant"
# First characters of strings that this or other chat templates act on: <| |> <s> </s> [INST] [/INST]
CONTROL = r"<(?=\||/?s>)|\|(?=>)|\[(?=/?INST\])"


def escaped(text: Column) -> Column:
    """``text`` without any control string, from which :func:`unescaped` restores it."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, reply, n_turns, is_whole, formatted, loss_start, loss_chars) per assistant turn.

    ``conversations`` has a row per turn (conv_id, turn, role, text); equal turn numbers
    are ordered by role and text, null roles and texts are empty, null conv_ids form one
    conversation. ``reply`` counts turns from 0. The trainable part of ``formatted`` starts
    after ``loss_start`` characters. A conversation that ends without a reply gets a last
    example with nothing trainable, so that one example, marked ``is_whole``, always holds
    all turns. A conversation has to fit into one row, as its examples do.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    head = lambda t: F.concat(F.lit("<|"), escaped(t["role"]), F.lit("|>\n"))
    parts = whole.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t["role"] == REPLY_ROLE).alias("is_reply"), head(t).alias("head"), escaped(t["text"]).alias("text"))).alias("turns"))
    size = F.size("turns")
    targets = F.filter(F.sequence(F.lit(0), size - 1),
                       lambda at: F.get(F.col("turns"), at)["is_reply"] | (at == size - 1))
    each = parts.select("conv_id", "turns", F.explode(targets).alias("reply")) \
        .withColumn("last", F.get("turns", F.col("reply")))
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("reply")),
                                      lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
    framed = each.select("conv_id", "reply", (F.col("reply") + 1).cast("long").alias("n_turns"),
                         (F.col("reply") == size - 1).alias("is_whole"), "last",
                         F.concat(before, F.col("last.head")).alias("context"))
    return framed.select("conv_id", "reply", "n_turns", "is_whole",
                         F.concat("context", "last.text", F.lit(END)).alias("formatted"),
                         F.length("context").cast("long").alias("loss_start"),
                         F.when(F.col("last.is_reply"), F.length("last.text")).otherwise(0).cast("long").alias("loss_chars"))


def trainable(formatted: str = "formatted", start: str = "loss_start", chars: str = "loss_chars") -> Column:
    """The text under an example's loss mask, as it was before escaping."""
    return unescaped(F.substring(F.col(formatted), F.col(start).cast("int") + 1, F.col(chars).cast("int")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted example holds."""
    parts = F.split(formatted, r"<\|end\|>\n", -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        unescaped(F.regexp_extract(part, r"(?s)^<\|(.*?)\|>\n", 1)).alias("role"),
        unescaped(F.regexp_replace(part, r"(?s)^<\|.*?\|>\n", "")).alias("text")))


def digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back, to compare with the source.

    conv_id, n_turns, turns_sha256 (role and text of every turn, a new line after each),
    loss_chars and loss_sha256 (all trainable text in order) and formatted_chars (length
    of all examples).
    """
    lines = F.array_join(F.transform(read_turns(F.col("formatted")),
                                     lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.select("conv_id", "reply", F.length("formatted").alias("chars"), trainable().alias("loss"),
                           F.when(F.col("is_whole"), F.sha2(lines, 256)).alias("turns_sha256"),
                           F.when(F.col("is_whole"), F.size(read_turns(F.col("formatted")))).alias("n_turns"))
    whole = read.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("reply", "loss"))), lambda x: x["loss"]), "")
        .alias("loss"), F.sum("chars").cast("long").alias("formatted_chars"))
    return whole.select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
