"""Chat formatting: conversations as training text, in segments that say whether they count for the loss.

A template declares the markers, the order that roles may take and the roles that are learned. The
order is a finite-state machine over the turns of a conversation. Every marker starts with the
template's opener, and a text never holds the opener: between its two characters, the escape adds a
backslash to those already there. Reading back takes one away, so every text returns exactly.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, turn order and learned roles. A role's header is opener, role, ``|>`` and a line end.

    The end marker holds a ``|`` behind the opener. Headers write that as ``%7C``, so no role looks like the marker.
    """

    opener: str = "<|"
    end: str = "<||end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if len(self.opener) != 2 or self.opener[0] == self.opener[1] or "\\" in self.opener:
            raise ValueError("the opener needs two different characters, neither a backslash")
        if not re.fullmatch(re.escape(self.opener) + r"\|[^|]+\|>\n", self.end):
            raise ValueError("the end marker is the opener, |, a name, |> and a line end")

    def escape(self, text: Column) -> Column:
        first, second = map(re.escape, self.opener)
        return F.regexp_replace(text, rf"{first}(\\*){second}", rf"\{self.opener[0]}\\$1\{self.opener[1]}")

    def unescape(self, text: Column) -> Column:
        first, second = map(re.escape, self.opener)
        return F.regexp_replace(text, rf"{first}\\(\\*){second}", rf"\{self.opener[0]}$1\{self.opener[1]}")

    def header(self, role: Column) -> Column:
        plain = F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("|"), F.lit("%7C"))
        return F.concat(F.lit(self.opener), plain, F.lit("|>\n"))

    def next_state(self, state: Column, role: Column) -> Column:
        """The role as the new state where it may follow, else null, from which nothing follows."""
        allowed = [(state == before) & role.isin(*after) for before, after in self.follows.items()]
        out = F.when(allowed[0], role)
        for condition in allowed[1:]:
            out = out.when(condition, role)
        return out


TEMPLATE = ChatTemplate()


def format_conversations(conversations: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """``(conv_id, valid_order, segments)`` with one row per conversation.

    ``segments`` holds ``(text, loss)`` in order; their texts joined are the formatted conversation.
    ``valid_order`` says whether the roles follow the template from the first turn to a final role;
    conversations that break it are formatted all the same. Turns come by number, then role and
    text; missing numbers come first. A null role or text counts as empty, repeated rows are
    repeated turns, and rows without a ``conv_id`` form one conversation. Other columns are not read.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        return F.array(
            segment(template.header(t["role"]), F.lit(False)),
            segment(template.escape(t["text"]), t["role"].isin(*template.learned)),
            segment(F.lit(template.end), F.lit(False)),
        )

    last = F.aggregate("turns", F.lit("").cast("string"), lambda state, t: template.next_state(state, t["role"]))
    return turns.select(
        "conv_id",
        F.coalesce(last.isin(*template.final), F.lit(False)).alias("valid_order"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def read_turns(formatted: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """The ``(role, text)`` turns of a formatted conversation."""

    def turn(part: Column) -> Column:
        header = F.substring_index(part, "|>\n", 1)
        role = F.substr(header, F.lit(len(template.opener) + 1))
        plain = F.replace(F.replace(role, F.lit("%7C"), F.lit("|")), F.lit("%25"), F.lit("%"))
        text = F.substr(part, F.length(header) + F.lit(len("|>\n") + 1))
        return F.struct(plain.alias("role"), template.unescape(text).alias("text"))

    parts = F.split(formatted, re.escape(template.end).replace("\\\n", r"\n"))
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def formatted_digests(conversations: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Sizes and digests of every formatted conversation, read back from its segments."""
    formatted = format_conversations(conversations, template).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")
    )
    read = formatted.select(
        "conv_id",
        "valid_order",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), ""
        ).alias("learned"),
    )
    line = F.lit("\n")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "valid_order",
    )
