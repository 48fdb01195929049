"""Conversations as training text, with the parts a model learns from marked.

A template says how turns are marked, which roles follow one another, and whose text counts in the loss.
Texts may hold anything, the marks included: control strings are broken up by a backslash, which
:func:`read_turns` takes out again, so nobody can fake a turn and no text is lost.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, WRONG = "start", "wrong"


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: ``begin``, the role, ``divide``, the text, ``end``."""

    begin: str = "<|im_start|>"
    divide: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    # Control strings of other templates, which texts must not contain either.
    foreign: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    # Roles whose texts count in the loss.
    learned: tuple[str, ...] = ("assistant",)
    # The roles that may follow each role; a conversation may stop after any turn.
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


CHAT = ChatTemplate()


def escaped(text: Column, template: ChatTemplate = CHAT) -> Column:
    """``text`` with backslashes doubled and one put inside every control string."""
    controls = (template.begin, template.divide, template.end, *template.foreign)
    opening = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), opening, r"$0\\")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _in_order(roles: Column, template: ChatTemplate) -> Column:
    """Runs the roles through the template's states; any step it doesn't know leads to a state without exit."""
    steps = [x for state, after in template.order.items() for role in after
             for x in (F.lit(f"{state} {role}"), F.lit(role))]
    return F.aggregate(roles, F.lit(START), lambda state, role: F.coalesce(
        F.element_at(F.create_map(*steps), F.concat_ws(" ", state, role)), F.lit(WRONG))) != WRONG


def formatted_conversations(conversations: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations(conv_id, turn, role, text)``.

    ``segments`` is the conversation's text in pieces, each with ``text`` and ``loss``, whether a model
    learns from it; ``formatted`` is all of it in one. ``valid`` says whether the roles follow the template's
    order; conversations that break it are formatted all the same.

    Turns are sorted by number, those without one last, then by role and text; repeated rows are repeated
    turns. Null roles and texts count as empty, and rows without a ``conv_id`` are one conversation. Other
    columns are ignored; an empty table gives an empty result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").isNull(), "turn", role.alias("role"), text.alias("text"))

    def segment(part: Column, loss: Column) -> Column:
        return F.struct(part.alias("text"), loss.alias("loss"))

    def pieces(t: Column) -> Column:
        head = F.concat(F.lit(template.begin), escaped(t["role"], template), F.lit(template.divide))
        return F.array(segment(head, F.lit(False)),
                       segment(escaped(t["text"], template), t["role"].isin(*template.learned)),
                       segment(F.lit(template.end), F.lit(False)))

    return (conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"),
                    _in_order(F.col("turns.role"), template).alias("valid"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_turns(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns of a formatted conversation, each with ``role`` and ``text``."""
    turn = F.lit("(?s)" + "(.*?)".join(map(re.escape, (template.begin, template.divide, template.end))))
    parts = [F.regexp_extract_all(formatted, turn, F.lit(i)) for i in (1, 2)]
    return F.transform(F.arrays_zip(parts[0].alias("role"), parts[1].alias("text")), lambda t: F.struct(
        unescaped(t["role"]).alias("role"), unescaped(t["text"]).alias("text")))


def conversation_digests(conversations: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Formats conversations and reads them back: counts and digests of their turns and of the learned text."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted_conversations(conversations, template)
            .select("conv_id", "valid", read_turns(F.col("formatted"), template).alias("turns"),
                    learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    "formatted_chars", "valid"))
