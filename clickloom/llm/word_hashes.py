"""Vectorized word hashing over a byte buffer, without allocating a string per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickloom.llm.batches import mix64

# Hashing is vectorized over 8-byte blocks, except for long words, which hash faster individually.
_BLOCK_BYTES, _LONG_WORD_BYTES = 8, 48
_MASKS = np.array([(1 << 8 * size) - 1 for size in range(_BLOCK_BYTES + 1)], np.uint64)


def tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word, in order, and the word count of each text.

    Words are split on ASCII whitespace. Hashes are deterministic across processes.
    """
    text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    buffer = b" ".join([b"", *text_bytes, b" " * _BLOCK_BYTES])
    codes = np.frombuffer(buffer, np.uint8)
    is_space = (codes == ord(" ")) | (codes >= ord("\t")) & (codes <= ord("\r"))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    return _hash_spans(buffer, starts, sizes), np.diff(
        np.searchsorted(starts, text_ends), prepend=0
    )


def _hash_spans(buffer: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    blocks = np.ndarray(len(buffer) - _BLOCK_BYTES + 1, "<u8", buffer, strides=(1,))

    def update_hashes(
        hashes: np.ndarray, positions: np.ndarray, bytes_left: np.ndarray
    ) -> np.ndarray:
        return mix64(
            mix64(hashes ^ blocks[positions] & _MASKS.take(bytes_left, mode="clip"))
        )

    hashes = update_hashes(mix64(sizes.view(np.uint64)), starts, sizes)
    pending = np.flatnonzero((sizes > _BLOCK_BYTES) & (sizes <= _LONG_WORD_BYTES))
    for offset in range(_BLOCK_BYTES, _LONG_WORD_BYTES, _BLOCK_BYTES):
        bytes_left = sizes[pending] - offset
        hashes[pending] = update_hashes(
            hashes[pending], starts[pending] + offset, bytes_left
        )
        pending = pending.compress(bytes_left > _BLOCK_BYTES)

    long_indices = np.flatnonzero(sizes > _LONG_WORD_BYTES)
    spans = zip(starts[long_indices].tolist(), sizes[long_indices].tolist())
    digests = (
        xxhash.xxh3_64_intdigest(buffer[start : start + size]) for start, size in spans
    )
    hashes[long_indices] = np.fromiter(digests, np.uint64, len(long_indices))
    return hashes
