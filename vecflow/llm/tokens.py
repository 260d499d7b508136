"""Token ids of texts with a public byte-level BPE vocabulary.

The vocabulary file is read once where the job is submitted and travels with the
tasks (it has under a megabyte), so executors need no file of their own.
"""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import pyarrow as pa

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's authors split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space from this length on is encoded by itself; the look-ahead of ``PATTERN`` fails on a million characters.
LONG_SPACE = 100_000
_SPACE = r"[^\S\x1c-\x1f]"
_LONG_SPACES = re.compile(f"(?<!{_SPACE}){_SPACE}{{{LONG_SPACE},}}")


def read_vocabulary(folder: str | None = None) -> bytes:
    """The vocabulary file from a folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=4)
def encoding(vocabulary: bytes, pattern: str = PATTERN):
    """The encoder of a vocabulary, built once in each Python process."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _ids(text: str, vocabulary: bytes) -> np.ndarray:
    encode = functools.partial(encoding(vocabulary).encode_to_numpy, disallowed_special=())
    if len(text) < LONG_SPACE:
        return encode(text)
    parts, at = [], 0
    for run in _LONG_SPACES.finditer(text):
        # the last character of white space belongs to what follows
        end = run.end() - (run.end() < len(text))
        parts += [encode(text[at:run.start()]), encoding(vocabulary, r"\s+").encode_to_numpy(text[run.start():end], disallowed_special=())]
        at = end
    return np.concatenate([*parts, encode(text[at:])])


def document_ids(texts: pa.Array, vocabulary: bytes, end_id: int):
    """For every text its ids, closed by ``end_id``; null counts as empty."""
    for text in texts:
        yield np.append(_ids(text.as_py() or "", vocabulary), np.uint32(end_id)).astype(np.uint32, copy=False)
