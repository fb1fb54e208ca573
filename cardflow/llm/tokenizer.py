"""Byte-level BPE token ids on executors, from a rank file loaded once per Python worker."""

from __future__ import annotations

import base64
import functools
import os
import re
from pathlib import Path

import numpy as np
import regex
import tiktoken

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The library's own splitter overflows its stack on longer runs of white space.
LONG_RUN = re.compile(r"\s{20000}")
WIDE = re.compile("[\U00010000-\U0010FFFF]")


def rank_file(tokenizer_dir: str | None = None) -> str:
    """Path of the 50k-token rank file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.cache
def token_ranks(path: str) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


@functools.cache
def encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks(path), special_tokens={})


@functools.cache
def token_lengths(path: str) -> np.ndarray:
    """Bytes of each token, by id."""
    ranks = token_ranks(path)
    out = np.zeros(max(ranks.values()) + 1, np.int64)
    out[list(ranks.values())] = [len(token) for token in ranks]
    return out


@functools.cache
def _wide_splitter() -> regex.Pattern:
    return regex.compile(SPLIT_PATTERN)


@functools.cache
def _splitter() -> re.Pattern:
    """The split pattern for texts of characters up to U+FFFF, as plain character ranges: twice as fast."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))

    def ranges(kind: str) -> str:
        runs = regex.findall(f"{kind}+", characters)
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)

    letters, numbers, spaces = ranges(r"\p{L}"), ranges(r"\p{N}"), ranges(r"\s")
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
                      f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


def split_text(text: str) -> list[str]:
    """The pieces of a text that are encoded separately."""
    return (_wide_splitter() if WIDE.search(text) else _splitter()).findall(text)


def encode(path: str, text: str) -> np.ndarray:
    """Token ids of a whole text; strings that look like special tokens are ordinary text."""
    coder = encoding(path)
    if len(text) >= 20000 and LONG_RUN.search(text):
        ids = [i for piece in split_text(text) for i in coder._encode_single_piece(piece)]
        return np.array(ids, np.uint32)
    return np.array(coder.encode_ordinary(text), np.uint32)
