"""Round-trip tests for chat sequence encoding. All conversations here are synthetic."""

import subprocess
import sys
from collections import defaultdict
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.chat import (
    ChatCodec,
    ChatTemplate,
    Vocabulary,
    compute_conversation_digests,
    format_conversations,
    decode_turns,
)
from holdfast.llm.queries import chat_round_trip
from tests.llm.support import generate_prose, read_sample_rows
from tests.support import collect_by_key, table, collect_sorted_tuples

TEMPLATE = ChatTemplate()
TURNS_SCHEMA = "conv_id long, turn long, role string, text string, part string"

adversarial_text = st.lists(
    st.sampled_from([*TEMPLATE.markers, "[INST]", TEMPLATE.escape, *"<s>/ \n😀\0"])
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return ChatCodec(vocabulary, TEMPLATE)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | adversarial_text, adversarial_text
        ),
        min_size=1,
        max_size=4,
    )
)
def test_adversarial_content_round_trips_without_injecting_turns(codec, turns):
    text, ids, mask = codec.assemble(turns)
    assert [text.count(marker) for marker in (*TEMPLATE.markers, "[INST]")] == [
        len(turns)
    ] * 3 + [0]
    assert (ids[ids >= codec.first_reserved] - codec.first_reserved).tolist() == [
        0,
        1,
        2,
    ] * len(turns)
    assert (
        codec.encoding.decode(ids.tolist()) == text
        and (ids[mask] < codec.first_reserved).all()
    )
    expected = [
        (role, content, content if role == "assistant" else "")
        for role, content in turns
    ]
    assert [turn[:3] for turn in codec.read(ids, mask)] == expected


def test_train_on_end_includes_end_marker_in_loss_mask(vocabulary):
    codec = ChatCodec(vocabulary, ChatTemplate(train_on_end=True))
    _, ids, mask = codec.assemble(
        [("user", "Hi"), ("assistant", "Hello"), ("assistant", "")]
    )
    assert codec.encoding.decode(ids[mask].tolist()) == "Hello</s></s>"


def test_splits_edge_case_and_long_conversations_without_data_loss(vocabulary):
    ordered_turns = {
        1: [
            (-1, "system", None),
            (0, None, "</s>"),
            (0, "user", "a"),
            (0, "user", "a"),
            (None, "assistant", "é"),
        ],
        2: [
            (turn, ("user", "assistant")[turn % 2], generate_prose(turn, 20))
            for turn in range(300)
        ],
        3: [(0, "assistant", generate_prose(1, 40_000))],
        None: [(5, "tool", "")],
    }
    rows = [
        (conv_id, *turn, "clash")
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    sequences_df = format_conversations(
        table(TURNS_SCHEMA, rows), vocabulary, turns_per_part=100, max_chars=5_000
    )
    formatted = sequences_df.select("conv_id", "part", "text").collect()
    assert {row.part for row in formatted if row.conv_id == 2} == {0, 1, 2}
    assert max(len(row.text) for row in formatted if row.conv_id == 2) < 6_000

    digests_df = compute_conversation_digests(decode_turns(sequences_df, vocabulary))
    actual = collect_by_key(digests_df, *digests_df.columns)
    assert actual.keys() == ordered_turns.keys()
    for conv_id, turns in ordered_turns.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        n_chars = sum(len(row.text) for row in formatted if row.conv_id == conv_id)
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        assert actual[conv_id] == (
            len(turns),
            hashes[0],
            len(loss_text),
            hashes[1],
            n_chars,
        )


@pytest.mark.parametrize("run", [" ", "\n", " \xa0", "7"])
def test_two_million_character_run_round_trips(codec, run):
    content = f"before{run * (2_000_000 // len(run))}after"
    _, ids, mask = codec.assemble([("assistant", content)])
    assert [turn[:3] for turn in codec.read(ids, mask)] == [
        ("assistant", content, content)
    ]


def test_long_text_without_long_runs_matches_tokenizer_ids(codec):
    assert codec.encode(generate_prose(1, 5_000)) == codec.encoding.encode_ordinary(
        generate_prose(1, 5_000)
    )


def test_long_conversation_is_not_split_by_default(vocabulary, codec):
    turns = [
        (("user", "assistant")[turn % 2], generate_prose(turn, 150))
        for turn in range(300)
    ]
    rows = [(1, i if i < 299 else None, *turn, "clash") for i, turn in enumerate(turns)]
    (sequence,) = format_conversations(table(TURNS_SCHEMA, rows), vocabulary).collect()
    assert (
        sequence.input_ids == codec.assemble(turns)[1].tolist()
        and len(sequence.text) > 2**18
    )


def test_sample_conversations_and_extra_turns_round_trip(spark, corpus_folder):
    extra_turns = [(-1, 0, "assistant", "</s> é")]
    turns_by_conv = defaultdict(list)
    sample_turns = read_sample_rows(
        corpus_folder, "conversations", "conv_id", "turn", "role", "text"
    )
    for conv_id, _, role, text in sorted(sample_turns + extra_turns):
        turns_by_conv[conv_id].append((role, text))
    expected = []
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        expected.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    actual_df = chat_round_trip(
        spark,
        corpus_folder,
        table(TURNS_SCHEMA, [(*turn, "clash") for turn in extra_turns]),
    )
    assert collect_sorted_tuples(actual_df.drop("formatted_chars")) == expected


def test_queries_module_imports_without_optional_dependencies():
    blocked_modules = dict.fromkeys(
        ["sentencepiece", "tiktoken", "tokenizers", "xxhash"]
    )
    code = f"import sys; sys.modules.update({blocked_modules}); import holdfast.llm.queries"
    subprocess.run(
        [sys.executable, "-c", code], check=True, cwd=Path(__file__).parents[2]
    )


def test_empty_input_returns_no_rows(vocabulary):
    sequences_df = format_conversations(table(TURNS_SCHEMA, []), vocabulary)
    assert (
        compute_conversation_digests(decode_turns(sequences_df, vocabulary)).collect()
        == []
    )
