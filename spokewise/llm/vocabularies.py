"""Two public tokenizers, with the bytes that each of their tokens stands for.

Loaded once in each Python worker from a folder of vocabulary files, which every
worker must be able to read.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np


# How byte-level vocabularies cut a text into the runs that their merges stay within.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Vocabulary:
    encode: Callable[[list[str]], list[np.ndarray]]
    tokens: list[bytes]  # the bytes of each id


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies, and its byte.

    Bytes that are visible characters stand for themselves, the others take the characters from 256 on.
    """
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


@cache
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary, whose ids rank its merges; strings of special tokens are ordinary text."""
    from tiktoken import Encoding

    with open(path, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    byte_of = printable_bytes()
    tokens = [bytes(byte_of[c] for c in name) for name in sorted(ids, key=ids.get)]
    ranks = {token: i for i, token in enumerate(tokens)}
    encoding = Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(lambda texts: [encoding.encode_to_numpy(t, disallowed_special=()) for t in texts], tokens)


@cache
def pieces(path: str) -> Vocabulary:
    """A sentence-piece vocabulary, which puts a space before each text and falls back to single bytes."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=path)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    tokens = [bytes([int(n[3:5], 16)]) if processor.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Vocabulary(lambda texts: [np.array(ids, dtype=np.uint32) for ids in processor.encode(texts, num_threads=1)], tokens)

