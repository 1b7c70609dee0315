"""Escape, parse and tokenize turns in the `<s>role<sep>text</s>` chat template."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Sequence

import tiktoken

from roadtally.llm.vocabularies import read_vocabulary

TURN_START, ROLE_END, TURN_END = MARKERS = "<s>", "<sep>", "</s>"

# Special tokens, including those of the common [INST] template, are escaped with a backslash after
# the first character. Already escaped tokens get another backslash, so escaping is reversible.
_CONTROL_TAIL = r"\\*(?:/?s>|sep>|/?INST\])"
_NEEDS_BACKSLASH = re.compile(rf"([<\[])(?={_CONTROL_TAIL})")
_HAS_BACKSLASH = re.compile(rf"([<\[])\\(?={_CONTROL_TAIL})")
_TURN = re.compile(f"{TURN_START}(.*?){ROLE_END}(.*?){TURN_END}", re.DOTALL)

# Pre-tokenization pattern applied before byte-level BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Long texts are encoded in chunks of this many characters to bound the maximum word length.
_CHUNK_SIZE = 50_000


def escape(text: str) -> str:
    """Escape special tokens, leaving all other text unchanged."""
    return _NEEDS_BACKSLASH.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _HAS_BACKSLASH.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one `(role, text)` pair per turn."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class ChatTokenizer:
    """A byte-level BPE tokenizer loaded from a rank file, with special token ids appended."""

    def __init__(self, ranks_file: str | os.PathLike | None = None):
        lines = read_vocabulary(ranks_file, "byte_bpe_50k.tiktoken").splitlines()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.marker_ids = {
            marker: i for i, marker in enumerate(MARKERS, max(ranks.values()) + 1)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.marker_ids,
        )

    def encode_turn(self, role: str, text: str) -> tuple[list[int], list[bool]]:
        """Return a turn's token ids and a loss mask that is true only for assistant text."""
        header = [
            self.marker_ids[TURN_START],
            *self._encode(role),
            self.marker_ids[ROLE_END],
        ]
        body = self._encode(text)
        mask = [False] * len(header) + [role == "assistant"] * len(body) + [False]
        return [*header, *body, self.marker_ids[TURN_END]], mask

    def decode(self, token_ids: Sequence[int]) -> str:
        """Decode token ids to text without unescaping it."""
        return self._encoding.decode(token_ids)

    def _encode(self, text: str) -> list[int]:
        text, token_ids = escape(text), []
        for start in range(0, len(text), _CHUNK_SIZE):
            token_ids += self._encoding.encode_ordinary(
                text[start : start + _CHUNK_SIZE]
            )
        return token_ids
