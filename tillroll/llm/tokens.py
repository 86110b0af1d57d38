"""Byte-level BPE token ids."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

# The vocabulary's split rule. Repeats that cannot give characters back make it faster.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# Added to the vocabulary after its last rank.
END_OF_TEXT = "<|endoftext|>"


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; by default that of byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The tokeniser of a rank file, with ``END_OF_TEXT`` as one more token.

    Pass ``allowed_special="all"`` when encoding, so that the string gets its own id inside a text too.
    """
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: max(table.values()) + 1})
