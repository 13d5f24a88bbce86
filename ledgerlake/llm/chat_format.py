"""Chat transcripts as one training text per conversation, with a loss mask, in Spark expressions.

Template: every block is ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line
break. Adjacent turns of one role share a block, their texts parted by
``<|im_next|>``. Inside roles and texts ``<|`` is written ``<||``, so no text can
forge a mark and the original turns can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, ROLE_END, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
CLOSE = END + "\n"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_chats(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", learn_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists (start, length) in characters of ``formatted``, counted
    from 0: the texts of ``learn_roles``, without marks. Turns are ordered by
    number, then role, then text, so ties and repeated rows have one order; all
    of them are kept. A NULL role or text counts as empty, a NULL turn number
    comes first, and rows with a NULL conversation id form one conversation.
    Other columns are ignored. A conversation is one output row, so its turns
    meet in one task.
    """
    piece = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    grouped = turns.groupBy(F.col(conv).alias(conv)).agg(
        F.sort_array(F.collect_list(piece)).alias("turns"))

    def opened(t: Column, i: Column) -> Column:
        block = F.concat(F.lit(BLOCK), escape(t["role"]), F.lit(ROLE_END))
        mark = (F.when(i == 0, block)
                .when(F.get("turns", i - 1)["role"] == t["role"], F.lit(NEXT))
                .otherwise(F.concat(F.lit(CLOSE), block)))
        return F.struct(mark.alias("mark"), escape(t["text"]).alias("body"),
                        t["role"].isin(*learn_roles).alias("learn"))

    pieces = grouped.select(conv, F.transform("turns", opened).alias("pieces"))
    no_spans = F.array().cast("array<struct<start:int,length:int>>")

    def spanned(acc: Column, p: Column) -> Column:
        begin = acc["at"] + F.length(p["mark"])
        span = F.array(F.struct(begin.alias("start"), F.length(p["body"]).alias("length")))
        return F.struct((begin + F.length(p["body"])).alias("at"),
                        F.when(p["learn"], F.concat(acc["spans"], span))
                        .otherwise(acc["spans"]).alias("spans"))

    return pieces.select(
        conv,
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["body"])), ""),
                 F.lit(CLOSE)).alias("formatted"),
        F.aggregate("pieces", F.struct(F.lit(0).alias("at"), no_spans.alias("spans")),
                    spanned, lambda acc: acc["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The original (role, text) turns of a formatted conversation, as an array of structs."""
    blocks = F.split(formatted, r"\Q" + BLOCK + r"\E")

    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, ROLE_END, 1)
        begin = F.length(role) + len(ROLE_END)
        body = F.substring(block, begin + 1, F.length(block) - begin - len(CLOSE))
        return F.transform(F.split(body, r"\Q" + NEXT + r"\E"),
                           lambda t: F.struct(unescape(role).alias("role"),
                                              unescape(t).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns_of))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    return F.array_join(F.transform(
        spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def chat_digests(chats: DataFrame, conv: str = "conv_id") -> DataFrame:
    """Checksums of what can be read back from ``format_chats`` output.

    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_sha256`` and ``loss_chars`` cover the text under the loss mask.
    """
    read = chats.select(conv, read_turns(F.col("formatted")).alias("turns"),
                        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
    turns = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        conv, F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
