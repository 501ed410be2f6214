"""Public tokenizer vocabularies, read once and serialized with the tasks that use them."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken

# Pre-tokenization regex applied before a `.tiktoken` file's BPE merges. Unlike the standard
# pattern, it matches long whitespace runs in chunks of 1,000 to avoid a regex stack overflow.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{1000}(?=\s\s))*+\s+(?!\S)|\s+"
)

TOKEN_ID = np.dtype("<u4")


class Encoder(NamedTuple):
    encode: Callable[[list[str]], list[list[int]]]
    is_byte_fallback: np.ndarray
    """Mask indexed by token ID, true for tokens that encode raw bytes, not whole characters."""


@dataclass(frozen=True)
class Vocabulary:
    """The name and contents of a tokenizer file."""

    file_name: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a tokenizer file, resolving relative paths against `TOKENIZER_DIR` if it is set."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        return cls(file.name, file.read_bytes())

    @property
    def version(self) -> str:
        """A version identifier made of the file name and a content hash."""
        return f"{self.file_name}@{hashlib.sha256(self.content).hexdigest()[:8]}"

    def encoder(self) -> Encoder:
        """Build the encoder for a SentencePiece `.model` or a `.tiktoken` file."""
        if self.file_name.endswith(".model"):
            return _load_sentencepiece_encoder(self.content)
        if self.file_name.endswith(".tiktoken"):
            return _load_tiktoken_encoder(self.content)
        raise ValueError(f"{self.file_name} is neither a .model nor a .tiktoken file")


def pack_token_ids(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack `ids` into binary values, where value `i` holds the next `counts[i]` `TOKEN_ID`s."""
    offsets = np.append(0, np.cumsum(counts) * TOKEN_ID.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype(TOKEN_ID))]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def unpack_token_ids(packed: pa.Array) -> pa.LargeListArray:
    """Unpack binary values of `TOKEN_ID`s into lists of token IDs."""
    lengths = pc.binary_length(packed).to_numpy() // TOKEN_ID.itemsize
    ids = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), TOKEN_ID)
    return pa.LargeListArray.from_arrays(np.append(0, np.cumsum(lengths)), ids)


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content, num_threads=1)
    return Encoder(model.encode, np.array(model.is_byte(list(range(len(model))))))


def _load_tiktoken_encoder(content: bytes) -> Encoder:
    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    model = tiktoken.Encoding(
        "ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_byte_fallback = np.zeros(model.n_vocab, bool)
    for token, rank in ranks.items():
        is_byte_fallback[rank] = token.decode(errors="ignore").encode() != token
    return Encoder(
        lambda texts: list(map(model.encode_ordinary, texts)), is_byte_fallback
    )
