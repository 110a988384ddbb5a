"""Chat formatting: conversations as training text with marked turns and a loss mask.

The turns of a conversation are collected as structs, sorted, and written out with built-in expressions only.  Adjacent
turns of one role share a block.  A control string inside a text or role gets a backslash after its first character (one
more if it has some already), so no text can forge a marker and every text can be read back exactly.

Turns are ordered by number, then role and text, so ties and repeated rows have a fixed place; each is kept.  Null texts
and roles count as empty, null turn numbers come first, and rows without a conversation id form one conversation.  Other
columns are ignored.  A conversation is one output row, so it must fit in a task's memory.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.common import bound


@dataclass(frozen=True)
class Template:
    """Control strings: a block is ``start`` role ``body`` text, further texts after ``more``, then ``end``.

    ``foreign`` lists control strings of other templates that tokenizers may also act on; they are escaped as well.
    """

    start: str = "<|start|>"
    body: str = "<|body|>"
    more: str = "<|more|>"
    end: str = "<|end|>"
    foreign: tuple[str, ...] = ("<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")

    def _found(self, before_rest: str) -> str:
        """A first character of control strings and ``before_rest``, if the rest of a control string follows."""
        control = (self.start, self.body, self.more, self.end, *self.foreign)
        firsts = "".join(sorted({re.escape(c[0]) for c in control}))
        rests = "|".join(re.escape(c[1:]) for c in control)
        return rf"([{firsts}]\\*){before_rest}(?={rests})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(F.coalesce(text, F.lit("")), self._found(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._found(r"\\"), "$1")


def format_chats(turns: DataFrame, template: Template = Template(), learn: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``pieces``, an array of (text, loss), and ``formatted``, their texts joined.

    ``loss`` marks the texts of role ``learn``, and never a marker.
    """
    t = template
    role = F.coalesce(F.col("role"), F.lit(""))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("turn"), role.alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text")))).alias("turns"))

    def written(x: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)["role"]
        header = F.concat(F.lit(t.start), t.escape(x["role"]), F.lit(t.body))
        mark = (F.when(before == x["role"], F.lit(t.more))
                .when(i == 0, header)
                .otherwise(F.concat(F.lit(t.end), header)))
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("loss")),
                       F.struct(t.escape(x["text"]).alias("text"), (x["role"] == learn).alias("loss")))

    last = F.array(F.struct(F.lit(t.end).alias("text"), F.lit(False).alias("loss")))
    pieces = F.concat(F.flatten(F.transform("turns", written)), last)
    return (grouped.select("conv_id", pieces.alias("pieces"))
            .withColumn("formatted", F.array_join(F.transform("pieces", lambda p: p["text"]), "")))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The (role, text) of every turn in a formatted conversation."""
    inner = "|".join(re.escape(m) for m in (template.body, template.more, template.end))

    def turns(parts: Column) -> Column:
        texts = F.slice(parts, 2, F.size(parts) - 2)
        return F.transform(texts, lambda x: F.struct(template.unescape(parts[0]).alias("role"),
                                                     template.unescape(x).alias("text")))

    blocks = F.split(formatted, re.escape(template.start), -1)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks) - 1),
                                 lambda b: bound(F.split(b, inner, -1), turns)))


def chat_digest(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Counts and digests of each formatted conversation, all taken from what was written."""
    chats = format_chats(turns, template)
    learned = F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: template.unescape(p["text"]))
    back = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                        read_turns(F.col("formatted"), template).alias("turns"),
                        F.array_join(learned, "").alias("learned"))
    told = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars")
