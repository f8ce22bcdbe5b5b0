"""Token ids of a byte-level BPE vocabulary, and their lossless division into pieces."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary's tokenizer divides a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
VOCABULARY = "byte_bpe_50k.tiktoken"


def default_vocabulary() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=4)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str | None, end_id: int, vocabulary: str) -> np.ndarray:
    """Ids of the whole text followed by ``end_id``; a null text is empty.

    The end-of-text marker, where a text spells it out, is the id after the last rank.
    """
    encoding = _encoding(vocabulary)
    ids: list[int] = []
    for i, part in enumerate((text or "").split(END_OF_TEXT)):
        if i:
            ids.append(encoding.n_vocab)
        ids += encoding.encode_ordinary(part)
    ids.append(end_id)
    return np.array(ids, dtype="<u4")


def piece_starts(length: int, capacity: int) -> list[int]:
    """Where to cut ``length`` ids so that all pieces but the first fill ``capacity``."""
    return [0, *range(length % capacity or capacity, length, capacity)]
