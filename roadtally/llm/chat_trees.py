"""Pack conversations into prefix trees so that shared leading turns are trained on only once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_xor,
    col,
    collect_list,
    isnull,
    rank,
    sort_array,
    struct,
    xxhash64,
)

from roadtally.llm.arrays import find_equal_runs
from roadtally.llm.batches import (
    Columns,
    arrow_schema,
    slice_by_size,
    map_arrow_batches,
    to_valid_utf8,
)
from roadtally.llm.chat_template import ChatTokenizer, parse_turns, unescape
from roadtally.llm.words import SPANS_TYPE
from roadtally.operators.bloom import bloom_anti_join, bloom_semi_join

Turn = tuple[str, str]

TREE_SCHEMA = f"""
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    turns array<struct<start: int, end: int, n_conversations: int, ancestors: {SPANS_TYPE}>>,
    conversations array<struct<conv_id: long, last_turn: int>>
"""
_UNPACKED_SCHEMA = """
    conv_id long, formatted string, turns array<struct<role: string, text: string>>,
    loss_text string
"""

_TOKENS_PER_BATCH = 2**18
_TURNS_PER_SLICE = 2**10

# Prefixes shared by more than this many conversations per task are merged within each partition.
# That writes at most one extra copy per task, which is cheaper than shuffling the conversations.
_COMMON_PREFIX_COUNT_PER_TASK = 64


def pack_chat_trees(
    messages_df: DataFrame, tokenizer: ChatTokenizer, max_tokens: int = 8192
) -> DataFrame:
    """Pack rows of `conv_id`, `turn`, `role` and `text` into one `TREE_SCHEMA` row per prefix tree.

    A tree stores each turn once, in depth-first order. A token attends to earlier tokens in its
    turn and to that turn's `ancestors`, a list of token index ranges. Its position id is its offset
    in the original conversation. `n_conversations` is the turn's weight before deduplication.

    Conversations that share a rare prefix are range-partitioned and sorted by their turns. The rest
    are not shuffled again after grouping; prefixes common to all tasks, such as a system prompt,
    are deduplicated within each partition. A tree holds at most `max_tokens` tokens and as many
    conversations; on overflow, the next tree repeats the shared prefix. A conversation longer than
    `max_tokens` is never split.

    A null role or text is treated as empty. Rows are ordered by `turn` (nulls last), then role and
    text. Duplicate rows become repeated turns. Rows with a null `conv_id` form one conversation.
    """
    schema = arrow_schema(TREE_SCHEMA)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, token_count = [], 0
        for tree in _build_trees(_iter_conversations(batches), tokenizer, max_tokens):
            rows.append(vars(tree))
            token_count += len(tree.token_ids)
            if token_count >= _TOKENS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, token_count = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    role = to_valid_utf8("role").alias("role")
    text = to_valid_utf8("text").alias("text")
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", role, text)))
    conversations_df = (
        messages_df.groupBy(col("conv_id").cast("long"))
        .agg(sorted_turns.alias("turns"))
        .selectExpr(
            "conv_id",
            "turns.role AS roles",
            "turns.text AS texts",
            "transform(turns, turn -> xxhash64(turn.role, turn.text)) AS path",
        )
    )
    rare_prefix_ids_df = _find_rare_prefix_conversations(messages_df)
    rare_prefix_df = bloom_semi_join(conversations_df, rare_prefix_ids_df, ["conv_id"])
    return (
        rare_prefix_df.repartitionByRange("path", "conv_id")
        .union(bloom_anti_join(conversations_df, rare_prefix_ids_df, ["conv_id"]))
        .sortWithinPartitions("path", "conv_id")
        .drop("path")
        .mapInArrow(pack, TREE_SCHEMA)
    )


def unpack_chat_trees(trees_df: DataFrame, tokenizer: ChatTokenizer) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns `conv_id`, the `formatted` text, its `turns`, and `loss_text` (the text selected by the
    loss mask). `turns` and `loss_text` are unescaped.
    """

    def unpack(
        token_ids: pa.Array, masks: pa.Array, turns: pa.Array, convs: pa.Array
    ) -> Columns:
        result = {"conv_id": [], "formatted": [], "turns": [], "loss_text": []}
        for i, (tree_turns, tree_convs) in enumerate(
            zip(turns.to_pylist(), convs.to_pylist())
        ):
            tree_tokens = np.array(token_ids[i].values)
            tree_mask = np.array(masks[i].values)
            for conversation in tree_convs:
                last_turn = tree_turns[conversation["last_turn"]]
                spans = [*last_turn["ancestors"], last_turn]
                indices = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in spans]
                )
                tokens, mask = tree_tokens[indices].tolist(), tree_mask[indices]
                formatted = tokenizer.decode(tokens)
                loss_runs = (
                    tokens[pos : pos + n]
                    for pos, n in zip(*find_equal_runs(mask))
                    if mask[pos]
                )
                result["conv_id"].append(conversation["conv_id"])
                result["formatted"].append(formatted)
                result["turns"].append(parse_turns(formatted))
                result["loss_text"].append(
                    "".join(map(unescape, map(tokenizer.decode, loss_runs)))
                )
        return result

    inputs = map(col, ("token_ids", "loss_mask", "turns", "conversations"))
    return map_arrow_batches(trees_df, unpack, _UNPACKED_SCHEMA, *inputs)


def _find_rare_prefix_conversations(messages_df: DataFrame) -> DataFrame:
    """Return the `conv_id`s that share a rare prefix and therefore need to be co-located.

    The result may include false positives. Only hashes are shuffled: a prefix hash combines the
    content and position of each turn. Rows tied on `turn` are each treated as the next turn.
    """
    num_partitions = int(
        messages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    turn_window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"))
    prior_window = Window.partitionBy("conv_id").orderBy("place")
    prior_window = prior_window.rangeBetween(Window.unboundedPreceding, -1)
    content_hash = xxhash64(to_valid_utf8("role"), to_valid_utf8("text")).alias(
        "content"
    )
    prefixes_df = (
        messages_df.select(col("conv_id").cast("long"), "turn", content_hash)
        .withColumn("place", rank().over(turn_window))
        .withColumn("earlier", bit_xor(xxhash64("place", "content")).over(prior_window))
        .select("conv_id", xxhash64("earlier", "content").alias("prefix"))
    )
    counts_df = prefixes_df.groupBy("prefix").count()
    rare_df = counts_df.filter(
        col("count").between(2, _COMMON_PREFIX_COUNT_PER_TASK * num_partitions)
    )
    return bloom_semi_join(prefixes_df, rare_df, ["prefix"]).select("conv_id")


def _iter_conversations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int | None, list[Turn]]]:
    for batch in batches:
        for row_slice in slice_by_size(batch["texts"], _TURNS_PER_SLICE):
            for row in batch[row_slice].to_pylist():
                yield row["conv_id"], list(zip(row["roles"], row["texts"]))


def _build_trees(
    conversations: Iterable[tuple[int | None, list[Turn]]],
    tokenizer: ChatTokenizer,
    limit: int,
) -> Iterator[_TreeBuilder]:
    """Build trees depth first from sorted conversations; each can only branch off the previous."""
    tree = _TreeBuilder()
    for conv_id, turns in conversations:
        prefix_len = tree.shared_turns(turns)
        encoded = [tokenizer.encode_turn(*turn) for turn in turns[prefix_len:]]
        token_count = len(tree.token_ids) + sum(
            len(token_ids) for token_ids, _ in encoded
        )
        fits = len(tree.conversations) < limit and (token_count <= limit or not encoded)
        if tree.conversations and not (prefix_len and fits):
            yield tree
            encoded = [
                tokenizer.encode_turn(*turn) for turn in turns[:prefix_len]
            ] + encoded
            tree = _TreeBuilder()
        tree.add(conv_id, turns, encoded)
    if tree.conversations:
        yield tree


class _TreeBuilder:
    """Builds one `TREE_SCHEMA` row, tracking the path from the root to the last added turn."""

    def __init__(self) -> None:
        self.token_ids: list[int] = []
        self.position_ids: list[int] = []
        self.loss_mask: list[bool] = []
        self.turns: list[dict] = []
        self.conversations: list[tuple[int | None, int]] = []
        self._path: list[tuple[Turn, int]] = []

    def shared_turns(self, turns: list[Turn]) -> int:
        """Return the number of leading turns shared with the last added conversation."""
        matches = [turn == path_turn for turn, (path_turn, _) in zip(turns, self._path)]
        return [*matches, False].index(False)

    def add(
        self, conv_id: int | None, turns: list[Turn], encoded: list[tuple[list, list]]
    ) -> None:
        """Add a conversation, given the tokens and masks of the turns after its shared prefix."""
        prefix_len = len(turns) - len(encoded)
        del self._path[prefix_len:]
        for turn, (token_ids, mask) in zip(turns[prefix_len:], encoded):
            ancestors = self._path_intervals()
            start = len(self.token_ids)
            position = sum(end - begin for begin, end in ancestors)
            self.token_ids += token_ids
            self.position_ids += range(position, position + len(token_ids))
            self.loss_mask += mask
            self._path.append((turn, len(self.turns)))
            bounds = {"start": start, "end": len(self.token_ids)}
            self.turns.append(bounds | {"n_conversations": 0, "ancestors": ancestors})
        for _, turn_index in self._path:
            self.turns[turn_index]["n_conversations"] += 1
        self.conversations.append((conv_id, self._path[-1][1]))

    def _path_intervals(self) -> list[tuple[int, int]]:
        """Return the token intervals along the current path, merging adjacent ones."""
        if not self._path:
            return []
        last_turn = self.turns[self._path[-1][1]]
        intervals = list(last_turn["ancestors"])
        start = last_turn["start"]
        if intervals and intervals[-1][1] == start:
            start, _ = intervals.pop()
        return [*intervals, (start, last_turn["end"])]
