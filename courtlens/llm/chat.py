"""Conversations as training text, with Spark expressions only.

Every run of turns of one role becomes a block::

    <|im_start|>role
    first text<|im_sep|>second text<|im_end|>

Control strings inside a text get a backslash after their first character, so that no text can open or close a block
and the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.llm.columns import let

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: What common chat templates take for control: <|...|>, <s>, </s>, [INST] and [/INST]; any backslashes may stand inside.
CONTROL_TAIL = r"\\*(?:\||/?s>|/?INST\])"
#: Role whose texts a model learns to write.
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])({CONTROL_TAIL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\({CONTROL_TAIL})", "$1$2")


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, the formatted ``text``, and ``segments``.

    The segments are the formatted text in pieces, each with ``learned``: whether a model is trained on it. Turns are
    ordered by turn number (null first), then role and text, so ties give the same result in every run; repeated rows
    are turns of their own. A null role or text counts as empty, a null id as an id like any other. Other input columns
    are ignored. A conversation is one output value, so its turns are collected together.
    """
    row = F.struct(
        F.col(turn).alias("turn"),
        F.url_encode(F.coalesce(role, F.lit(""))).alias("role"),
        escape(F.coalesce(text, F.lit(""))).alias("text"),
    )
    collected = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    firsts = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"]),
    )
    runs = collected.withColumn("firsts", firsts).withColumn(
        "blocks",
        F.transform(
            "firsts",
            lambda first, k: F.struct(
                F.get("turns", first - 1)["role"].alias("role"),
                F.slice("turns", first, F.coalesce(F.get("firsts", k + 1), F.size("turns") + 1) - first).alias("turns"),
            ),
        ),
    )

    def segment(piece: Column, learned: Column) -> Column:
        return F.struct(piece.alias("text"), learned.alias("learned"))

    def segments(block: Column) -> Column:
        """A header or separator before each text, and the end."""
        inside = F.transform(
            block["turns"],
            lambda t, i: F.array(
                segment(F.when(i == 0, F.concat(F.lit(START), block["role"], F.lit("\n"))).otherwise(SEPARATOR), F.lit(False)),
                segment(t["text"], block["role"] == LEARNED_ROLE),
            ),
        )
        return F.concat(F.flatten(inside), F.array(segment(F.lit(END), F.lit(False))))

    return runs.select("conv_id", F.flatten(F.transform("blocks", segments)).alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("text"), "segments"
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of role and original text."""
    blocks = F.filter(F.split(text, F.lit(r"<\|im_start\|>")), lambda _, i: i > 0)  # nothing stands before the first

    def turns(block: Column) -> Column:
        role = F.url_decode(F.substring_index(block, "\n", 1))
        body = F.replace(F.substring(block, F.instr(block, F.lit("\n")) + 1, F.length(block)), F.lit(END), F.lit(""))
        texts = F.split(body, F.lit(r"<\|im_sep\|>"))
        return let(role, lambda r: F.transform(texts, lambda t: F.struct(r.alias("role"), unescape(t).alias("text"))))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, and describe what can be read back from the formatted text and the segments.

    ``turns_sha256`` covers role, newline, text, newline of each turn; ``loss_chars`` and ``loss_sha256`` cover all
    learned text.
    """
    formatted = format_conversations(turns)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"])), "")
    read = formatted.select("conv_id", F.length("text").alias("formatted_chars"), read_turns(F.col("text")).alias("turns"), learned.alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
