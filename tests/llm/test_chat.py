"""All conversations in this module are synthetic test data."""

import hashlib
import random

import pytest

from tagtally.llm.chat import (
    ChatTemplate,
    conversation_digests,
    reconstruct_messages,
    format_chats,
    parse_pages,
    render_pages,
)
from tests.llm.corpus import assert_no_python_udfs, generate_text, table
from tests.support import assert_rows

EVENTS_SCHEMA = "conv_id long, turn long, message_id int, seq int, kind string, role string, text string"
MESSAGES_SCHEMA = (
    "conv_id bigint, turn bigint, message_id int, role string, text string"
)


def test_reconstructs_messages_from_deltas_edits_and_regenerations(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 0, 0, 7, "edit", None, "Hello"),
        (1, 1, 0, 2, "message", "assistant", None),
        (1, 1, 0, 3, "delta", None, "Go "),
        (1, 1, 0, 4, "delta", None, "away"),
        (1, 1, 0, 8, "regenerate", None, "Hi"),
        (1, 1, 0, 9, "delta", None, " there"),
        (1, 1, 0, 9, "delta", None, " there"),
        (1, 1, 0, 10, "delta", None, "!"),
        (1, 1, 0, 11, "delta", None, "!"),
        (1, 1, 0, 12, "delta", None, None),
        (1, 1, 0, 13, "rating", "user", "5"),
        (1, 2, 0, 14, None, "user", "no kind"),
        (2, 0, 0, 5, "delta", None, "b"),
        (2, 0, 0, 5, "delta", None, "c"),
        (2, 0, 0, None, "delta", None, "a"),
        (None, None, None, None, "message", None, None),
    ]
    random.Random(0).shuffle(events)
    assert_rows(
        reconstruct_messages(table(spark, events, EVENTS_SCHEMA)),
        [
            (1, 0, 0, "user", "Hello"),
            (1, 1, 0, "assistant", "Hi there!!"),
            (2, 0, 0, "", "abc"),
            (None, None, None, "", ""),
        ],
    )


def test_loss_mask_covers_escaped_assistant_text(spark):
    messages = [(1, 1, 0, "assistant", "😀</s>"), (1, 0, 0, "user", "a\\")]
    [page] = render_pages(table(spark, messages, MESSAGES_SCHEMA)).collect()
    assert page.text == (
        "<|im_start|>user<|im_sep|>a\\\\<|im_end|>"
        "<|im_start|>assistant<|im_sep|>😀<\\/s><|im_end|>"
    )
    assert [page.text[start : start + length] for start, length in page.loss_mask] == [
        "😀<\\/s>"
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>")]
)
def test_adversarial_text_round_trips_without_injecting_turns(spark, template):
    rng = random.Random(1)
    parts = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "|",
        "[",
        "$1",
        "\n",
        "é😀",
        "<\\/s>",
        "x",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(200)]
    turns = [
        (rng.choice(["user", "assistant", template.turn_end]), text) for text in texts
    ]
    turns.append(("assistant", generate_text(0, 100_000)))
    messages = [(1, turn_index, 0, *turn) for turn_index, turn in enumerate(turns)]

    pages = parse_pages(
        render_pages(table(spark, messages, MESSAGES_SCHEMA), template), template
    )
    pages = pages.orderBy("page").collect()
    assert len(pages) == 4
    assert [tuple(turn) for page in pages for turn in page.turns] == turns
    assert sum(page.text.count(template.turn_end) for page in pages) == len(turns)
    assert "".join(page.loss_text for page in pages) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_digests_sort_null_turns_last_and_break_ties_by_message_id(spark):
    events = [
        (1, None, 0, 0, "message", "assistant", "last"),
        (1, 500, 1, 0, "message", None, None),
        (1, 500, 0, 0, "message", "assistant", "é"),
        (1, -70, 0, 0, "message", "user", "first"),
    ]
    digests = conversation_digests(format_chats(table(spark, events, EVENTS_SCHEMA)))
    assert_no_python_udfs(digests)
    turns_hash = hashlib.sha256(
        "user\nfirst\nassistant\né\n\n\nassistant\nlast\n".encode()
    ).hexdigest()
    loss_hash = hashlib.sha256("élast".encode()).hexdigest()
    assert_rows(digests, [(1, 4, turns_hash, 5, loss_hash, 4 * 32 + 22 + 10)])


def test_empty_event_log_produces_no_digests(spark):
    assert (
        conversation_digests(format_chats(table(spark, [], EVENTS_SCHEMA))).count() == 0
    )


@pytest.mark.parametrize("control", ["#", "###", "<\\x>"])
def test_rejects_control_strings_that_cannot_be_escaped(control):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end=control)
