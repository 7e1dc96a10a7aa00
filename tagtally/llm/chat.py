"""Chat logs: rebuilding messages from events, and rendering them with a loss mask.

An event log has the columns ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and
``text``. The first three name a message, and ``seq`` orders its events. Only built-in functions
are used. The unit of work is a message or a page of turns, never a whole conversation, so a very
long conversation is spread over many tasks.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tagtally.llm.text import coalesce_to_empty_string

MESSAGE_KEY = ("conv_id", "turn", "message_id")

# Events of these kinds discard what the message held. A "delta" adds to it.
REPLACING_KINDS = ("message", "edit", "regenerate")

TURNS_PER_PAGE = 64

_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked: ``turn_start``, the role, ``role_end``, the text, ``turn_end``.

    Inside a role or a text, a backslash is put after the first character of these markers and of
    the ``reserved`` strings, and a backslash is doubled. So no text can forge a turn, and dropping
    the added backslashes gives the text back.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        openers = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or openers & set(control[1:]):
                raise ValueError(
                    f"control string {control!r} needs two characters or more, no backslash, "
                    "and no character after its first with which a control string begins"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        openers = [
            f"{re.escape(mark[0])}(?={re.escape(mark[1:])})" for mark in self.controls
        ]
        return regexp_replace(text, "|".join([r"\\", *openers]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """The final ``role`` and ``text`` of each message of an event log, in any order of rows.

    The text is that of the last message, edit or regenerate event, followed by the deltas from
    that ``seq`` on. The role is the last one named, or empty. An event that is delivered twice
    counts once, a null text is empty, a null ``seq`` comes first, events with the same ``seq`` go
    by their texts, and events of any other kind are ignored. Null is a key like any other.
    """
    event = struct("seq", coalesce_to_empty_string("text").alias("text"))
    is_delta = col("kind") == "delta"
    messages = (
        events.filter(is_delta | col("kind").isin(*REPLACING_KINDS))
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.max(when(isnotnull("role"), struct("seq", "role"))).alias("named"),
            F.max(when(~is_delta, event)).alias("base"),
            sort_array(collect_set(when(is_delta, event))).alias("deltas"),
        )
    )
    current = F.filter(
        "deltas", lambda d: isnull("base.seq") | (d.seq >= col("base.seq"))
    )
    return messages.select(
        *MESSAGE_KEY,
        coalesce_to_empty_string("named.role").alias("role"),
        concat(
            coalesce_to_empty_string("base.text"), array_join(current.text, "")
        ).alias("text"),
    )


def render_pages(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_page: int = TURNS_PER_PAGE,
) -> DataFrame:
    """The formatted ``text`` of each ``conv_id`` and ``page``, with its ``loss_mask``.

    A conversation is the texts of its pages in ascending order. Messages go by ``turn``, null
    last, and then by ``message_id``. The mask lists the ``start`` (from 0) and ``length``, in code
    points, of the escaped text of each turn in a trained role.
    """
    turn = coalesce(col("turn").cast("bigint"), lit(_MAX_LONG))
    role = template.escape(coalesce_to_empty_string("role"))
    piece = struct(
        "turn",
        "message_id",
        concat(lit(template.turn_start), role, lit(template.role_end)).alias("head"),
        template.escape(coalesce_to_empty_string("text")).alias("body"),
        coalesce_to_empty_string("role").isin(*template.trained_roles).alias("trained"),
    )
    pages = (
        messages.select("conv_id", turn.alias("turn"), "message_id", "role", "text")
        .groupBy("conv_id", expr(f"turn div {turns_per_page}").alias("page"))
        .agg(sort_array(collect_list(piece)).alias("pieces"))
    )
    turns = transform(
        "pieces", lambda p: concat(p.head, p.body, lit(template.turn_end))
    )
    return pages.select(
        "conv_id",
        "page",
        array_join(turns, "").alias("text"),
        _build_loss_mask(col("pieces"), len(template.turn_end)).alias("loss_mask"),
    )


def format_chats(
    events: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """The pages of the conversations in an event log: see ``fold_events`` and ``render``."""
    return render_pages(reconstruct_messages(events), template)


def parse_pages(pages: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Add the ``turns`` (role and text) and the ``loss_text`` that each page holds, unescaped."""

    def parse(turn: Column) -> Column:
        halves = split(substr(turn, lit(len(template.turn_start) + 1)), role_end, 2)
        role, text = (template.unescape(halves[half]) for half in (0, 1))
        return struct(role.alias("role"), text.alias("text"))

    def masked(span: Column) -> Column:
        return template.unescape(substr("text", span.start + 1, span.length))

    role_end = re.escape(template.role_end)
    turns = array_remove(split("text", re.escape(template.turn_end)), "")
    return pages.withColumns(
        {
            "turns": transform(turns, parse),
            "loss_text": array_join(transform("loss_mask", masked), ""),
        }
    )


def conversation_digests(
    pages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Counts and SHA-256 digests of what the pages of each conversation hold, for auditing.

    ``turns_sha256`` covers the role and the text of each turn, each followed by a line break.
    SHA-256 cannot be put together from parts, so this audit, unlike the formatting, needs each
    conversation's text in one row.
    """
    lines = transform("turns", lambda t: concat(t.role, lit("\n"), t.text, lit("\n")))
    page = struct("page", array_join(lines, "").alias("lines"), "loss_text")
    conversations = (
        parse_pages(pages, template)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            F.sum(F.length("loss_text")).alias("loss_chars"),
            F.sum(F.length("text")).alias("formatted_chars"),
            sort_array(collect_list(page)).alias("pages"),
        )
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("pages.lines", ""), 256).alias("turns_sha256"),
        "loss_chars",
        sha2(array_join("pages.loss_text", ""), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _build_loss_mask(pieces: Column, closing_chars: int) -> Column:
    def advance(state: Column, piece: Column) -> Column:
        start = state.at + F.length(piece.head)
        length = F.length(piece.body)
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(piece.trained, array_append(state.spans, span)).otherwise(
            state.spans
        )
        return struct(
            (start + length + closing_chars).alias("at"), spans.alias("spans")
        )

    no_spans = array().cast("array<struct<start: int, length: int>>")
    beginning = struct(lit(0).alias("at"), no_spans.alias("spans"))
    return aggregate(pieces, beginning, advance).spans
