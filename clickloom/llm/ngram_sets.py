"""Executor-side routines for the Jaccard join: MinHash sketching and n-gram set comparison."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from clickloom.llm.banding import LshBanding
from clickloom.llm.batches import (
    TokenizedTexts,
    as_lists,
    as_struct,
    hash_words,
    runs,
    mix64,
)

SKETCH_SCHEMA = "node binary, size bigint, bands array<bigint>"
CORE_SCHEMA = "node binary, connected_to binary"
LINKS_SCHEMA = "node binary, n_links bigint, connected_to binary"

# Approximate number of cells per chunk of the indicator matrix used to intersect sets.
_MATRIX_CELLS = 4_000_000


def ngram_sets(texts: pa.Array, ngram_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit n-gram hashes of each text (always at least one)."""
    words = TokenizedTexts.of(texts)
    # Zero-pad each text so that short texts still yield an n-gram and no n-gram spans two texts.
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * ngram_words, np.uint64)
    positions = np.arange(len(words.codes)) + words.owners * ngram_words
    padded[positions] = hash_words(words.distinct)[words.codes]
    hashes = np.zeros(len(padded) - ngram_words, np.uint64)
    for offset in range(ngram_words):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])

    starts = np.cumsum(words.counts + ngram_words) - (words.counts + ngram_words)
    ends = starts + np.maximum(words.counts - ngram_words + 1, 1)
    return [_sorted_distinct(hashes[start:end]) for start, end in zip(starts, ends)]


def sketch(texts: pa.Array, ngram_words: int, banding: LshBanding) -> pa.StructArray:
    """Return the 128-bit digest, size and MinHash band hashes of each text's n-gram set."""
    sets = ngram_sets(texts, ngram_words)
    sizes = np.array([len(ngrams) for ngrams in sets])
    hashes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum(sizes) - sizes

    bands = np.tile(
        np.arange(banding.bands, dtype=np.uint64) << np.uint64(32), (len(sets), 1)
    )
    permuted = np.empty_like(hashes)
    for hash_index in range(banding.bands * banding.rows):
        multiplier, offset = divmod(
            xxhash.xxh3_64_intdigest(b"", seed=hash_index), 1 << 32
        )
        np.multiply(hashes, np.uint32(multiplier | 1), out=permuted)
        permuted += np.uint32(offset)
        band = hash_index // banding.rows
        bands[:, band] = mix64(bands[:, band] + np.minimum.reduceat(permuted, starts))

    digests = pa.array(
        [xxhash.xxh3_128_digest(ngrams.tobytes()) for ngrams in sets], pa.binary()
    )
    return as_struct(node=digests, size=sizes, bands=as_lists(bands.view(np.int64)))


def find_core_nodes(
    block: pa.Table, ngram_words: int, min_similarity: float
) -> pa.Table:
    """Return the nodes with at least `min_similarity` to the block's leader, as `CORE_SCHEMA`."""
    sets = ngram_sets(block["text"].combine_chunks(), ngram_words)
    is_leader = block["is_leader"].to_numpy()
    is_similar = _jaccard_similarities(sets, is_leader, ~is_leader)[0] >= min_similarity
    core_nodes = block["node"].filter(~is_leader).filter(is_similar)
    leader = block["node"].take(np.full(len(core_nodes), is_leader.argmax()))
    return pa.table({"node": core_nodes, "connected_to": leader})


def verify_tile(tile: pa.Table, ngram_words: int, threshold: float) -> pa.Table:
    """Find similar pairs across a tile's two blocks, or within a single-block tile.

    Returns `LINKS_SCHEMA` rows, where `n_links` counts documents rather than nodes.
    """
    sets = ngram_sets(tile["text"].combine_chunks(), ngram_words)
    is_low = tile["is_low"].to_numpy()
    is_high = is_low if is_low.all() else ~is_low
    low_indices = np.flatnonzero(is_low)
    high_indices = np.flatnonzero(is_high)

    is_similar = _jaccard_similarities(sets, is_low, is_high) >= threshold
    rows, columns = np.nonzero(np.triu(is_similar, 1) if is_low.all() else is_similar)
    src = np.concatenate([low_indices[rows], high_indices[columns]])
    dst = np.concatenate([high_indices[columns], low_indices[rows]])

    n_links = np.bincount(src, tile["copies"].to_numpy()[dst], len(sets)).astype(
        np.int64
    )
    connected_to = tile["node"].take(_label_components(len(sets), src, dst))
    links = pa.table(
        {"node": tile["node"], "n_links": n_links, "connected_to": connected_to}
    )
    return links.filter(n_links > 0)


def _jaccard_similarities(
    sets: list[np.ndarray], is_row: np.ndarray, is_column: np.ndarray
) -> np.ndarray:
    """Return the Jaccard matrix of row sets by column sets. Self-comparisons are not meaningful."""
    sizes = np.array([len(ngrams) for ngrams in sets])
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    codes, distinct = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(codes) > 1
    for mask in (is_row, is_column):
        is_shared &= np.bincount(codes[mask[set_ids]], minlength=len(distinct)) > 0
    set_ids = set_ids[is_shared[codes]]
    codes = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

    chunk_width = max(1, min(_MATRIX_CELLS // len(sets), is_shared.sum()))
    order = np.argsort(codes // chunk_width, kind="stable")
    set_ids, codes = set_ids[order], codes[order]
    intersections = np.zeros((is_row.sum(), is_column.sum()))
    for chunk in runs(codes // chunk_width):
        indicators = np.zeros((len(sets), chunk_width), np.float32)
        indicators[set_ids[chunk], codes[chunk] % chunk_width] = 1
        intersections += indicators[is_row] @ indicators[is_column].T
    return intersections / (sizes[is_row, None] + sizes[is_column] - intersections)


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, labels[src], labels[dst])
        labels = labels[labels]
    return labels


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]
