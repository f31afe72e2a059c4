"""Public tokenizer files, read once on the driver and rebuilt once per Python worker.

The files are a few MB at most, so their bytes travel with the task; workers need
no access to the folder they came from.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken

#: How the byte-level vocabularies split text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_FILE_BYTES = 64 << 20


def vocabulary_bytes(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], name)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is over {MAX_FILE_BYTES} bytes, too large to send to every task")
    return path.read_bytes()


@lru_cache(maxsize=2)
def byte_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level BPE encoding of a ``.tiktoken`` rank file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
    )


@lru_cache(maxsize=2)
def token_lengths(ranks: bytes) -> np.ndarray:
    """Bytes of each token of the rank file, by token id."""
    encoding = byte_encoding(ranks)
    return np.array(
        [len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)], np.int64
    )
