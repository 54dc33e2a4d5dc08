"""Turns conversations into training examples, one per assistant reply.

Every turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. An
example holds a reply with all turns before it as context, and only the reply
is trainable. All examples of a conversation are prefixes of the same text, so
``render`` stores that text once together with the place of every reply;
``expand`` cuts the examples from it.

Texts and roles may themselves hold control strings, of this template or of
other common ones. They are escaped with a backslash behind their first
character, which ``unescape`` takes back exactly.

Defined cases: a null text or role is empty; repeated turns stay, ordered by
role and text; a turn without a conversation id is a conversation of its own;
turns after the last reply form an example without a trainable part. An empty
table gives an empty result. Columns besides the four named ones are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What the escape must break up: first character, backslashes, remainder.
_CONTROL_TAIL = r"(\|[A-Za-z_]+\|>|/?s>|/?INST\]|/?<?/?SYS>>)"


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL_TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Exact inverse of ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL_TAIL, r"$1$2$3")


def render(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """``(conv_id, text, replies)``: ``replies`` holds ``(start, end)`` of every trainable text.

    A conversation becomes one row, as one example has to hold all of it.
    """
    said = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    body = escape(F.col("text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    pieces = (
        said.withColumn("body", body)
        .withColumn("piece", F.concat(F.lit(START), escape(F.col("role")), F.lit(SEP), F.col("body"), F.lit(END)))
        .withColumn("trained", F.when(F.col("role") == trained_role, F.length("body")))
    )
    placed = pieces.where("conv_id is not null").withColumn("end", F.sum(F.length("piece")).over(in_order))
    gathered = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("end", "piece", "trained"))).alias("p"))
    # Turns without a conversation stay where they are, however many there are.
    alone = F.struct(F.length("piece").cast("long").alias("end"), "piece", "trained")
    gathered = gathered.unionByName(pieces.where("conv_id is null").select("conv_id", F.array(alone).alias("p")))
    last = F.lit(len(END))
    replies = F.transform(
        F.filter("p", lambda x: x["trained"].isNotNull()),
        lambda x: F.struct((x["end"] - last - x["trained"]).alias("start"), (x["end"] - last).alias("end")),
    )
    return gathered.select("conv_id", F.array_join(F.transform("p", lambda x: x["piece"]), "").alias("text"), replies.alias("replies"))


def expand(rendered: DataFrame) -> DataFrame:
    """``(conv_id, example, text, loss_start, loss_end, complete)``, one row per reply.

    ``complete`` marks the example that reaches the end of its conversation.
    Where turns follow the last reply, that is an extra one with a null loss
    span, so that nothing of the conversation is missing.
    """
    size = F.length("text").cast("long")
    nothing = F.lit(None).cast("long")
    spans = F.transform(
        "replies", lambda r: F.struct((r["end"] + len(END)).alias("stop"), r["start"].alias("start"), r["end"].alias("end"))
    )
    tail = F.array(F.struct(size.alias("stop"), nothing.alias("start"), nothing.alias("end")))
    covered = F.exists(spans, lambda s: s["stop"] == size)
    each = rendered.select(
        "conv_id", "text", size.alias("size"), F.posexplode(F.when(covered, spans).otherwise(F.concat(spans, tail))).alias("example", "s")
    )
    return each.select(
        "conv_id", "example", F.col("text").substr(F.lit(1), F.col("s.stop").cast("int")).alias("text"),
        F.col("s.start").alias("loss_start"), F.col("s.end").alias("loss_end"), (F.col("s.stop") == F.col("size")).alias("complete"),
    )


def read_turns(text: Column) -> Column:
    """The ``(role, text)`` turns of a rendered text, control strings restored."""
    pieces = F.filter(F.split(text, r"<\|im_end\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        halves = F.split(piece, r"<\|im_sep\|>", 2)
        return F.struct(
            unescape(halves[0].substr(F.lit(len(START) + 1), F.length(halves[0]))).alias("role"), unescape(halves[1]).alias("text")
        )

    return F.transform(pieces, turn)


def digest(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back.

    Every turn without a conversation id has a row of its own.
    """
    loss = unescape(F.col("text").substr((F.col("loss_start") + 1).cast("int"), (F.col("loss_end") - F.col("loss_start")).cast("int")))
    turns = F.when(F.col("complete"), read_turns(F.col("text")))
    read = examples.select(
        "conv_id", "example", loss.alias("loss"), F.length("text").cast("long").alias("chars"), turns.alias("turns")
    ).select(
        "conv_id", "example", F.coalesce("loss", F.lit("")).alias("loss"), "chars", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
    )
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "")
    alone = read.where("conv_id is null").select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.col("chars").alias("formatted_chars"),
    )
    return read.where("conv_id is not null").groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        F.sum(F.length("loss")).cast("long").alias("loss_chars"), F.sha2(joined, 256).alias("loss_sha256"),
        F.sum("chars").cast("long").alias("formatted_chars"),
    ).unionByName(alone)
