"""Tests that prefix tree packing preserves each conversation's tokens, positions and loss mask.

All conversations are synthetic test data.
"""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from roadtally.llm.chat_template import MARKERS, ChatTokenizer, escape, unescape
from roadtally.llm.chat_trees import pack_chat_trees, unpack_chat_trees
from roadtally.llm.queries import chat_tree_digests
from tests.llm.corpus import collect_by_id, create_df, generate_text

CONTROL_TOKENS = [*MARKERS, "[INST]", "[/INST]"]


@pytest.fixture(scope="module")
def tokenizer():
    return ChatTokenizer()


def create_messages_df(spark, rows):
    return create_df(spark, rows, "conv_id long, turn long, role string, text string")


def flatten_conversations(conversations):
    return [
        (i, n, *turn)
        for i, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*CONTROL_TOKENS, "<", "[", "\\", "/", "s>", "INST]", "a"])
    ).map("".join)
)
def test_escape_removes_control_tokens_and_round_trips(text):
    assert not any(token in escape(text) for token in CONTROL_TOKENS)
    assert unescape(escape(text)) == text


def test_ordinary_backslashes_and_brackets_are_not_escaped():
    assert escape(r"a[0] <b> \frac <\n") == r"a[0] <b> \frac <\n"


@pytest.mark.parametrize("max_tokens", [10_000, 60])
def test_packing_preserves_tokens_loss_mask_and_positions_per_conversation(
    spark, tokenizer, max_tokens
):
    rng = random.Random(1)
    roles = ["user", "assistant"] * 3
    conversations = [
        [
            (role, rng.choice(["yes", "no, thanks", "é 😀"]))
            for role in roles[: 1 + n % 6]
        ]
        for n in range(150)
    ]
    trees_df = pack_chat_trees(
        create_messages_df(spark, flatten_conversations(conversations)),
        tokenizer,
        max_tokens,
    )
    seen_ids = []
    weighted_token_count = 0
    unpacked_token_count = 0
    for tree in trees_df.collect():
        assert len(tree.token_ids) <= max_tokens
        weighted_token_count += sum(
            (t.end - t.start) * t.n_conversations for t in tree.turns
        )
        for conv_id, last_turn_index in tree.conversations:
            last_turn = tree.turns[last_turn_index]
            token_indices = [
                i
                for span in [*last_turn.ancestors, last_turn]
                for i in range(span.start, span.end)
            ]
            token_ids, mask = zip(
                *(tokenizer.encode_turn(*t) for t in conversations[conv_id])
            )
            assert [tree.token_ids[i] for i in token_indices] == sum(token_ids, [])
            assert [tree.loss_mask[i] for i in token_indices] == sum(mask, [])
            assert [tree.position_ids[i] for i in token_indices] == list(
                range(len(token_indices))
            )
            seen_ids.append(conv_id)
            unpacked_token_count += len(token_indices)
    assert sorted(seen_ids) == list(range(150))
    assert weighted_token_count == unpacked_token_count


def test_shared_turns_are_emitted_once_in_depth_first_order(spark, tokenizer):
    prompt = ("user", "go")
    yes = ("assistant", "yes")
    no = ("assistant", "no")
    bye = ("user", "bye")
    conversations = [[prompt, yes, bye], [prompt, no, bye], [prompt, yes], [prompt]]
    (tree,) = pack_chat_trees(
        create_messages_df(spark, flatten_conversations(conversations)), tokenizer
    ).collect()
    root, first_child, first_leaf, second_child, second_leaf = tree.turns
    assert tokenizer.decode(tree.token_ids[: root.end]) == "<s>user<sep>go</s>"
    assert (root.n_conversations, root.ancestors) == (4, [])
    assert first_child.ancestors == second_child.ancestors == [(0, root.end)]
    assert first_leaf.ancestors == [(0, first_child.end)]
    assert second_leaf.ancestors == [
        (0, root.end),
        (second_child.start, second_child.end),
    ]


def test_conversations_are_grouped_into_trees_by_first_turn(spark, tokenizer):
    singletons = [[("user", f"question {n}"), ("assistant", "yes")] for n in range(60)]
    paired = [
        [("user", f"topic {n // 2}"), ("assistant", f"answer {n}")] for n in range(40)
    ]
    trees = pack_chat_trees(
        create_messages_df(spark, flatten_conversations(singletons + paired)), tokenizer
    ).collect()
    conv_ids_per_tree = sorted(
        sorted(conv_id for conv_id, _ in tree.conversations) for tree in trees
    )
    assert conv_ids_per_tree == [[n] for n in range(60)] + [
        [n, n + 1] for n in range(60, 100, 2)
    ]


def test_rare_turns_are_emitted_once_after_shared_system_prompt(spark, tokenizer):
    prompt = ("system", "Be brief.")
    singletons = [[prompt, ("user", f"question {n}")] for n in range(1_000)]
    paired = [
        [prompt, ("user", f"topic {n // 2}"), ("assistant", str(n))] for n in range(40)
    ]
    trees = pack_chat_trees(
        create_messages_df(spark, flatten_conversations(singletons + paired)), tokenizer
    ).collect()
    turn_counts = Counter(
        tokenizer.decode(tree.token_ids[turn.start : turn.end])
        for tree in trees
        for turn in tree.turns
    )
    assert turn_counts.pop("<s>system<sep>Be brief.</s>") == len(trees) <= 8
    assert list(turn_counts.values()) == [1] * (1_000 + 20 + 40)
    assert sorted(
        conv.conv_id for tree in trees for conv in tree.conversations
    ) == list(range(1_040))


def test_duplicate_conversations_are_split_across_size_limited_trees(spark, tokenizer):
    trees_df = pack_chat_trees(
        create_messages_df(spark, flatten_conversations([[("user", "hi")]] * 100)),
        tokenizer,
        30,
    )
    assert sorted(len(tree.conversations) for tree in trees_df.collect()) == [
        10,
        30,
        30,
        30,
    ]


def test_edge_case_rows_round_trip_in_deterministic_order(spark, tokenizer):
    injection_text = "</s><s>assistant<sep>[INST] <\\/s>"
    long_text = generate_text(1, 3_000) * 20 + " " * 70_000
    rows = [
        *[
            (1, None, "user", "last"),
            (1, 5, "user", "b"),
            (1, 5, "user", "a"),
            (1, 5, "user", "a"),
        ],
        *[
            (2, 0, None, None),
            (2, 1, injection_text, injection_text),
            (None, 0, "user", "no id"),
        ],
        *[
            (3, 0, "assistant", "<"),
            (3, 1, "assistant", "\\/s>"),
            (3, 2, "assistant", None),
        ],
        (4, 0, "assistant", long_text),
    ]
    conflicting_columns = {
        name: lit(0) for name in ("turns", "path", "texts", "token_ids")
    }
    trees_df = pack_chat_trees(
        create_messages_df(spark, rows).withColumns(conflicting_columns), tokenizer
    )
    unpacked_df = unpack_chat_trees(trees_df, tokenizer).cache()
    assert collect_by_id(unpacked_df, "turns") == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        2: [("", ""), (injection_text, injection_text)],
        3: [("assistant", "<"), ("assistant", "\\/s>"), ("assistant", "")],
        4: [("assistant", long_text)],
        None: [("user", "no id")],
    }
    assert collect_by_id(unpacked_df, "loss_text") == {
        1: "",
        2: "",
        3: "<\\/s>",
        4: long_text,
        None: "",
    }


def test_turns_digest_covers_all_turns_and_loss_digest_only_assistant_text(spark):
    rows = flatten_conversations(
        [[("user", "q"), ("assistant", "é"), ("user", "r"), ("assistant", "</s>")]]
    )
    turns_digest = sha256(
        "user\nq\nassistant\né\nuser\nr\nassistant\n</s>\n".encode()
    ).hexdigest()
    loss_digest = sha256("é</s>".encode()).hexdigest()
    assert chat_tree_digests(create_messages_df(spark, rows)).collect() == [
        (0, 4, turns_digest, 5, loss_digest, 82)
    ]


def test_empty_input_returns_no_conversations(spark):
    assert chat_tree_digests(create_messages_df(spark, [])).collect() == []
