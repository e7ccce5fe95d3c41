"""Turning conversations into training text with a loss mask, from a declarative template.

A finite-state machine over the roles checks the order of turns. Each turn becomes text segments, and each segment says
whether the loss covers it. Control strings inside texts are escaped, so the formatted text can be read back exactly.
Runs on DataFrame functions alone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``begin``, the role, ``then``, the text, ``end``.

    ``loss_roles`` are those whose texts are learned. ``order`` maps a role, or ``start``, to the roles that may follow; a
    conversation is valid when it ends with one of ``last``.
    """

    begin: str = "<|"
    then: str = "|>\n"
    end: str = "<|end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)


#: A backslash is doubled, and one put inside each opening and closing mark.
_ESCAPES = (("\\", "\\\\"), ("<|", "<\\|"), ("|>", "|\\>"))


def escape(text: Column) -> Column:
    for plain, safe in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in reversed(_ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id`` with ``segments`` (array of ``text`` and ``loss``), ``formatted`` (their texts joined) and ``valid``.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``. Null roles and texts count as empty. Turns are sorted by ``turn`` (null first), ties
    by role and text; repeated rows stay. Rows without ``conv_id`` form one conversation. Conversations with a wrong
    order of turns are formatted too, with ``valid`` false.
    """
    blank = lambda c: F.coalesce(F.col(c), F.lit(""))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", blank("role").alias("role"), blank("text").alias("text")))).alias("turns"))
    moves = F.create_map(*(F.lit(x) for state, roles in template.order.items() for role in roles for x in (f"{state} {role}", role)))
    state = F.aggregate("turns", F.lit("start"), lambda at, t: F.coalesce(F.try_element_at(moves, F.concat_ws(" ", at, t.role)), F.lit("wrong")))

    def segments(t: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(template.begin), escape(t.role), F.lit(template.then))
        return F.array(part(head, F.lit(False)), part(escape(t.text), t.role.isin(*template.loss_roles)), part(F.lit(template.end), F.lit(False)))

    chats = chats.select("conv_id", state.isin(*template.last).alias("valid"), F.flatten(F.transform("turns", segments)).alias("segments"))
    return chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))


def read_chats(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``, with the escapes undone."""
    quoted = "\\Q" + template.end + "\\E"

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, template.then, 1)
        role = F.substring(head, len(template.begin) + 1, 1 << 30)
        text = piece.substr(F.char_length(head) + len(template.then) + 1, F.char_length(piece))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    pieces = F.split(formatted, quoted)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def learned_text(segments: Column) -> Column:
    """All text that the loss covers, end to end, with the escapes undone."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")
