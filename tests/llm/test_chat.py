"""Test chat log formatting against a plain Python event replay. All conversations are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tallyhouse.llm.chat import ChatTemplate, format_conversations
from tallyhouse.sources.files import checkpoint_dataframe
from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.support import assert_rows

EVENT_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", "turn", "message_id", "seq"), pa.int64())
    | dict.fromkeys(("kind", "role", "text"), pa.string())
)
EDGE_CASE_FRAGMENTS = [
    *"\\<>/\n😀a ",
    "<turn>",
    "</turn>",
    "<text>",
    "turn>",
    "<|endoftext|>",
    "<|im_end|>",
    "$1",
]


def make_events_df(spark, events):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(EVENT_SCHEMA.names, e)) for e in events], EVENT_SCHEMA
        )
    )


def decode_conversations(parts, template=ChatTemplate()) -> tuple[dict, dict]:
    """Return each conversation's turns and the text spans covered by its loss mask."""
    turns = defaultdict(list)
    masked = defaultdict(list)
    decoded_columns = template.read_turns(parts.formatted), template.read_masked(
        parts.formatted, parts.loss_spans
    )
    sorted_parts = parts.orderBy(parts.part.asc_nulls_last(), "page")
    for conv_id, page_turns, texts in sorted_parts.select(
        "conv_id", *decoded_columns
    ).collect():
        turns[conv_id] += map(tuple, page_turns)
        masked[conv_id] += texts
    return turns, masked


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    events = [
        (1, 0, 10, 1, "start", "user", "Helo"),
        (1, 1, 11, 2, "start", "assistant", ""),
        (1, 1, 11, 3, "delta", None, "What?"),
        (1, 0, 10, 4, "edit", None, "Hello"),
        (1, 1, 11, 5, "regenerate", None, None),
        (1, 1, 11, 6, "delta", None, "😀 </tu"),
        (1, 1, 11, 6, "delta", None, "😀 </tu"),
        (1, 1, 11, 7, "delta", None, "rn>"),
        (1, 2, 12, 8, "start", "user", "oops"),
        (1, 2, 12, 9, "delete", None, None),
        (1, 2, 12, 10, "delta", None, "late"),
    ]
    formatted = format_conversations(make_events_df(spark, events[::-1]))
    text = "<turn>user<text>Hello</turn>\n<turn>assistant<text>😀 <\\/turn></turn>\n"
    assert_rows(formatted, [(1, 0, 0, text, [(50, 60)])])
    assert text[50:60] == "😀 <\\/turn>"
    assert (
        get_physical_plan(format_conversations(make_events_df(spark, events))).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")],
)
def test_out_of_order_events_match_sequential_replay(spark, template):
    rng, events, messages = random.Random(0), [], {}
    for seq in range(3000):
        conv_id = rng.randrange(30)
        turn = rng.randrange(12)
        kind = rng.choice(["start", "edit", "regenerate", "delete", *["delta"] * 6])
        role, text = ("user", "assistant", "<text>\\")[turn % 3], "".join(
            rng.choices(EDGE_CASE_FRAGMENTS, k=seq % 5)
        )
        events += [(conv_id, turn, turn, seq, kind, role, text)] * rng.choice([1, 1, 2])
        if kind != "delta":
            messages[conv_id, turn, role] = None if kind == "delete" else text
        elif (current_text := messages.get((conv_id, turn, role), "")) is not None:
            messages[conv_id, turn, role] = current_text + text
    rng.shuffle(events)
    expected = defaultdict(list)
    for (conv_id, _, role), text in sorted(
        item for item in messages.items() if item[1] is not None
    ):
        expected[conv_id].append((role, text))

    parts = format_conversations(make_events_df(spark, events), template, part_turns=5)
    turns, masked = decode_conversations(parts, template)
    assert turns == expected
    assert masked == {
        key: [text for role, text in conv_turns if role == "assistant"]
        for key, conv_turns in expected.items()
    }
    assert parts.filter(parts.formatted.contains("<|endoftext|>")).isEmpty()


def test_splits_long_conversation_into_parts(spark):
    events = [(1, turn, turn, turn, "start", "user", str(turn)) for turn in range(2000)]
    parts = format_conversations(make_events_df(spark, events))
    assert parts.count() == 8
    assert decode_conversations(parts)[0] == {
        1: [("user", str(turn)) for turn in range(2000)]
    }


def test_paginates_turns_with_many_messages(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    message_counts = {
        (1, 0): 130,
        (1, 1): 120,
        (1, None): 101,
        (None, 0): 200,
        (2, 0): 50,
        (3, 0): 51,
    }
    events, expected = [], defaultdict(list)
    for (conv_id, turn), message_count in message_counts.items():
        for message_id in range(message_count):
            events += [(conv_id, turn, message_id, 0, "start", "assistant", f"{turn}:")]
            events += [(conv_id, turn, message_id, 1, "delta", None, str(message_id))]
            expected[conv_id].append(f"{turn}:{message_id}")
    random.Random(0).shuffle(events)

    pages = checkpoint_dataframe(
        format_conversations(make_events_df(spark, events), page_messages=100)
    )
    assert decode_conversations(pages)[1] == expected
    full_pages = [
        (1, 0, 0, 100),
        (1, 0, 1, 100),
        (1, None, 0, 100),
        (None, 0, 0, 100),
        (None, 0, 1, 100),
    ]
    partial_pages = [(1, 0, 2, 50), (1, None, 1, 1), (2, 0, 0, 50), (3, 0, 0, 51)]
    assert_rows(
        pages.selectExpr("conv_id", "part", "page", "size(loss_spans)"),
        full_pages + partial_pages,
    )


def test_handles_edge_case_rows(spark):
    long_text = "\\<turn>é" * 100_000
    events = [
        (None, None, None, None, "start", None, None),
        (1, None, 1, 1, "start", "user", "no turn"),
        (1, 0, None, 2, "start", "user", "no id"),
        (1, 0, 2, None, "delta", None, "!"),
        (1, 0, 2, 3, "delta", None, "b"),
        (1, 0, 2, 3, "delta", None, "a"),
        (1, 0, 2, 3, "start", "assistant", ""),
        (1, 0, 2, 4, "rating", None, "ignored"),
        (1, 0, 2, 5, None, None, "ignored"),
        (1, -1, 3, 6, "start", "assistant", None),
        (2, 0, 1, 1, "delta", "assistant", long_text),
    ]
    turns, masked = decode_conversations(
        format_conversations(with_conflicting_columns(make_events_df(spark, events)))
    )
    first_conv_turns = [
        ("assistant", ""),
        ("assistant", "ab!"),
        ("user", "no id"),
        ("user", "no turn"),
    ]
    assert turns == {
        None: [("", "")],
        1: first_conv_turns,
        2: [("assistant", long_text)],
    }
    assert masked == {None: [], 1: ["", "ab!"], 2: [long_text]}


def test_empty_table(spark):
    assert (
        format_conversations(make_events_df(spark, []))
        .select("formatted", "loss_spans")
        .collect()
        == []
    )


@pytest.mark.parametrize(
    "markers", [{"opening": "### "}, {"body": "<turn>"}, {"reserved": ("<a<b>",)}]
)
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
