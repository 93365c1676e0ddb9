"""Chat formatting tests. All conversations, including turn injection attempts, are synthetic."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    get_physical_plan,
)
from tillbook.llm.chat import format_conversations
from tillbook.llm.chat_template import ChatTemplate

pytestmark = pytest.mark.usefixtures("spark")

ROLES = {"s": "system", "u": "user", "a": "assistant", "?": None}


def turns(*rows):
    return make_df(
        rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)


def test_adds_turn_markers_and_limits_loss_to_assistant_text():
    input_df = turns((7, 1, "assistant", "Hello<|im_end|>"), (7, 0, "user", "Hi"))
    (row,) = format_conversations(input_df).collect()
    assert (
        row.text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello␛2<|im_end|>\n"
    )
    assert "".join(segment.text for segment in row.segments) == row.text
    assert [segment.text for segment in row.segments if segment.loss] == ["Hello␛2"]
    assert (row.conv_id, row.piece, row.n_pieces, row.problem) == (7, 0, 1, None)


def test_custom_template_sets_markers_loss_mask_and_role_order():
    template = ChatTemplate(
        turn_start="[",
        role_end=": ",
        turn_end="]",
        separator="",
        escape="\\",
        trained_roles=("bot", "tool"),
        train_turn_end=True,
        transitions={"idle": {"bot": "busy"}, "busy": {"tool": "idle"}},
        final_states=("idle",),
    )
    row = format_conversations(
        turns((1, 0, "bot", "a[0]"), (1, 1, "tool", "\\")), template
    ).first()
    assert (row.text, row.problem) == (r"[bot: a\10\2][tool: \0]", None)
    assert (
        "".join(segment.text for segment in row.segments if segment.loss)
        == r"a\10\2]\0]"
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"turn_end": "###"},
        {"escape": "|"},
        {"role_end": ""},
        {"final_states": ("unknown",)},
    ],
)
def test_rejects_ambiguous_or_invalid_template(changes):
    with pytest.raises(ValueError):
        ChatTemplate(**changes)


def test_arbitrary_roles_and_texts_round_trip():
    rng, template = random.Random(0), ChatTemplate()
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
        "<|im_",
        "end|>",
        "␛",
        "\n",
        *"0124a",
    ]
    injections = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(800)
    ]
    messages = [
        *zip(injections[::2], injections[1::2]),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        ("user", "␛2\n" * 200_000),
    ]
    formatted = format_conversations(
        turns(*((1, n, *turn) for n, turn in enumerate(messages)))
    )
    (parsed_turns,) = formatted.select(template.read_turns(F.col("text"))).first()
    assert list(map(tuple, parsed_turns)) == [
        (role or "", text or "") for role, text in messages
    ]


@pytest.mark.parametrize("turns_per_piece", [1024, 2, 1])
def test_validates_all_short_role_sequences_at_any_chunk_size(turns_per_piece):
    sequences = [
        "".join(roles)
        for length in range(1, 6)
        for roles in product(ROLES, repeat=length)
    ]
    rows = [
        (c, n, ROLES[r], "")
        for c, roles in enumerate(sequences)
        for n, r in enumerate(roles)
    ]
    formatted = format_conversations(turns(*rows), turns_per_piece=turns_per_piece)

    expected = []
    for conv_id, roles in enumerate(sequences):
        valid_prefix_len = re.match("s?(ua)*u?", roles).end()
        status = (None if roles.endswith("a") else "unfinished", None)
        status = (
            status
            if valid_prefix_len == len(roles)
            else ("out_of_order", valid_prefix_len)
        )
        n_chunks = -(-len(roles) // turns_per_piece)
        expected += [(conv_id, chunk, n_chunks, *status) for chunk in range(n_chunks)]
    assert collect_rows(formatted.drop("segments", "text")) == expected


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates():
    messages = list(zip([-5, 0, 0, 0, 0, None], "zabbba", "123445"))
    formatted = format_conversations(turns(*((None, *turn) for turn in messages[::-1])))
    text = "".join(text for _, text in collect_rows(formatted, "piece", "text"))
    assert re.findall(r"\d", text) == list("123445")


def test_handles_empty_input_and_column_conflicts_without_python_udfs():
    assert format_conversations(turns()).isEmpty()
    input_df = turns((1, 0, "user", "Hi"))
    extra_columns = {
        name: F.lit(0)
        for name in (*CONFLICTING_COLUMN_NAMES, "turns", "segments", "piece")
    }
    formatted = format_conversations(input_df.withColumns(extra_columns))
    assert formatted.collect() == format_conversations(input_df).collect()
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(formatted))
