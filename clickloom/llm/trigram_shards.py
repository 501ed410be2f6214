"""Executor-side code for the trigram model: word IDs, shard packets and per-shard scoring.

N-grams are stored as the columns of a word ID matrix, with their last words in the last row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa

from clickloom.llm.batches import runs, iter_slices, mix64
from clickloom.llm.packets import pack_arrays, unpack_arrays
from clickloom.llm.word_hashes import tokenize_and_hash

# The text boundary marker and shortlisted words have short IDs. All other IDs are at least LONG.
SHORT_BITS, LONG_BITS = 16, 48
BOUNDARY, LONG = 0, (1 << SHORT_BITS) - 1

# Packet kinds, in the order a shard must process them.
TRIGRAMS, CONTEXTS, BIGRAMS, WORDS, REQUESTS = range(5)
ALL_SHARDS = -1

PACKET_SCHEMA = "target int, kind int, size bigint, packet binary"
SUMS_SCHEMA = "id bigint, text_hash bigint, surprise bigint, n_predicted bigint"

# Surprisal (negative log probability) is summed in fixed point, so totals are order-independent.
UNITS_PER_NAT = 1 << 20

_ENTRIES_PER_BATCH = 500_000

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Sharding:
    """Assigns n-grams to shards, co-locating each trigram with its last bigram and last word.

    The shard key is the last word if it is rare, and otherwise the last two words. `crowded` holds
    hot keys: bigrams that end too many trigrams for one shard, so those trigrams are salted with
    their first word. Hot bigrams and shortlisted words, both bounded, are replicated to all shards.
    """

    n_shards: int
    crowded: pd.Index

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        last_ids = ngrams[-1]
        if len(ngrams) == 1:
            return np.where(
                last_ids < LONG, ALL_SHARDS, _hash_bucket(last_ids, self.n_shards)
            )
        is_short = last_ids < LONG
        shard_keys = (ngrams[-2] << SHORT_BITS) * is_short | last_ids
        hot_indices = np.flatnonzero(
            (self.crowded.get_indexer(shard_keys) >= 0) & is_short
        )
        shards = _hash_bucket(shard_keys, self.n_shards)
        salted_shards = _hash_bucket(
            shard_keys[hot_indices] + _hash31(ngrams[0, hot_indices]), self.n_shards
        )
        shards[hot_indices] = salted_shards if len(ngrams) == 3 else ALL_SHARDS
        return shards


def count_words(batches: Batches) -> Batches:
    """Yield partial counts `n` for each word `hash` in the texts."""
    word_hashes = (
        tokenize_and_hash(batch["text"])[0].view(np.int64)
        for batch in _slice_batches(batches)
    )
    for table in _coalesce_batches(
        pa.record_batch({"hash": hashes}) for hashes in word_hashes
    ):
        distinct, counts = np.unique(table["hash"].to_numpy(), return_counts=True)
        yield pa.record_batch({"hash": distinct, "n": counts})


def extract_trigram_rows(
    batches: Batches, shortlist: pd.Index, bucket: int, n_buckets: int
) -> Batches:
    """Yield the trigrams whose middle word hashes to `bucket`, as columns `a`, `b` and `c`."""
    for batch in _slice_batches(batches):
        ngrams, _ = _extract_trigrams(batch["text"], shortlist)
        yield pa.record_batch(
            list(ngrams.compress(_hash_bucket(ngrams[1], n_buckets) == bucket, axis=1)),
            ["a", "b", "c"],
        )


def build_model_packets(batches: Batches, kind: int, sharding: Sharding) -> Batches:
    """Build per-shard packets from rows of word IDs followed by a value and a backoff weight."""
    for table in _coalesce_batches(batches):
        *ids, values, backoffs = (column.to_numpy() for column in table.columns)
        ngrams = np.stack(ids)
        if kind == TRIGRAMS:
            yield _build_entry_packets(TRIGRAMS, ngrams, [values], sharding)
            yield _build_entry_packets(CONTEXTS, ngrams[:2], [backoffs], sharding)
        else:
            yield _build_entry_packets(kind, ngrams, [values, backoffs], sharding)


def build_request_packets(
    batches: Batches,
    shortlist: pd.Index,
    sharding: Sharding,
    replica_counts: np.ndarray,
) -> Batches:
    """Build packets of the documents' trigrams for shards with at least one replica.

    Replicas are numbered consecutively across shards. A document uses one replica per shard.
    """
    replica_offsets = np.cumsum(replica_counts) - replica_counts
    for batch in _slice_batches(batches):
        ids = batch["id"].to_numpy()
        text_hashes = batch["text_hash"].to_numpy()
        ngrams, text_indices = _extract_trigrams(batch["text"], shortlist)
        shards = sharding.of(ngrams)
        selected = np.flatnonzero((replica_counts > 0).take(shards))
        shards = shards[selected]
        doc_keys = (ids + text_hashes)[text_indices[selected]]
        targets = replica_offsets[shards] + _hash_bucket(
            doc_keys, replica_counts[shards]
        )
        order = np.argsort(
            targets.astype(np.min_scalar_type(replica_counts.sum())), kind="stable"
        )
        selected = selected[order]
        targets = targets[order]
        packets = []
        for run in runs(targets):
            docs, counts = np.unique(text_indices[selected[run]], return_counts=True)
            word_ids = ngrams.take(selected[run], axis=1).ravel()
            short_ids = np.minimum(word_ids, LONG).astype(np.uint16)
            long_ids = word_ids.compress(word_ids >= LONG)
            packet = pack_arrays(
                ids[docs],
                text_hashes[docs],
                counts.astype(np.int32),
                short_ids,
                long_ids,
            )
            packets.append((targets[run.start], REQUESTS, counts.sum(), packet))
        if packets:
            yield _as_batch(packets)


def score_shards(batches: Batches, unseen_probability: float) -> Batches:
    """Join requests to the model and sum per document. Packets must be sorted by target and kind.

    A context's backoff weight is applied one word early, to the trigram that ends in that context.
    This leaves the document total unchanged and keeps every factor of a trigram in a single shard.
    """
    defaults = {
        TRIGRAMS: [0],
        CONTEXTS: [1],
        BIGRAMS: [0, 1],
        WORDS: [unseen_probability, 1],
    }
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, target_rows in groupby(rows, itemgetter("target")):
        tables = {kind: _ShardLookup([], values) for kind, values in defaults.items()}
        for kind, kind_rows in groupby(target_rows, itemgetter("kind")):
            packets = map(itemgetter("packet"), kind_rows)
            if kind == REQUESTS:
                yield from (_score_packet(packet, tables) for packet in packets)
            else:
                tables[kind] = _ShardLookup(packets, defaults[kind])


class _ShardLookup:
    """Lookup table for one shard and packet kind. Returns `defaults` for missing keys."""

    def __init__(self, packets: Iterable[bytes], defaults: Sequence[float]):
        parts = [unpack_arrays(packet, np.int64, np.float32) for packet in packets]
        parts.append([np.array([-1]), np.array(defaults, np.float32)])
        keys = np.concatenate([np.cumsum(key_deltas) for key_deltas, _ in parts])
        values = np.hstack([values.reshape(len(defaults), -1) for _, values in parts]).T
        # Sorting to detect duplicate keys is much cheaper than having to rebuild the hash table.
        if not np.diff(np.sort(keys)).all():
            unique_indices = _unique_key_indices(keys)
            keys, values = keys[unique_indices], values[unique_indices]
        self._keys = pd.Index(keys)
        self._values = np.ascontiguousarray(values)

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self._values.take(self._keys.get_indexer(keys), axis=0).T.astype(
            np.float64, "C"
        )


def _score_packet(packet: bytes, tables: dict[int, _ShardLookup]) -> pa.RecordBatch:
    ids, text_hashes, counts, short_ids, long_ids = unpack_arrays(
        packet, np.int64, np.int64, np.int32, np.uint16, np.int64
    )
    word_ids = short_ids.astype(np.int64)
    word_ids[np.flatnonzero(short_ids == LONG)] = long_ids
    ngrams = word_ids.reshape(3, -1)
    bigram_keys = _keys(ngrams[1:])
    last_ids = ngrams[2]

    probability, word_backoff = tables[WORDS].get(last_ids)
    higher_order_term, middle_backoff = tables[BIGRAMS].get(bigram_keys)
    is_known = higher_order_term != 0
    seen = np.flatnonzero(is_known)
    higher_order_term[seen] += (
        tables[TRIGRAMS].get(_keys(ngrams.take(seen, axis=1)))[0] / middle_backoff[seen]
    )
    # No word follows the end of a text, so apply the first word's context backoff there instead.
    is_end = last_ids == BOUNDARY
    bigram_keys[is_end] = BOUNDARY
    probability = (probability + higher_order_term) * word_backoff
    # Any other word pair can be a context only if it is a known bigram.
    context_indices = np.flatnonzero(is_known | is_end)
    probability[context_indices] *= tables[CONTEXTS].get(bigram_keys[context_indices])[
        0
    ]

    surprisal = np.rint(-np.log(probability) * UNITS_PER_NAT).astype(np.int64)
    sums = np.add.reduceat(surprisal, np.cumsum(counts) - counts)
    columns = [ids, text_hashes, sums, counts.astype(np.int64)]
    return pa.record_batch(columns, ["id", "text_hash", "surprise", "n_predicted"])


def _extract_trigrams(
    texts: pa.Array, shortlist: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigrams that predict each word and end of text, along with their text indices."""
    hashes, counts = tokenize_and_hash(texts)
    ids = shortlist.get_indexer(hashes.view(np.int64)) + 1
    rare_indices = np.flatnonzero(ids == 0)
    ids[rare_indices] = np.maximum(_truncate_hashes(hashes[rare_indices]), LONG)

    padded = np.insert(ids, np.r_[0, 0, np.cumsum(counts)], BOUNDARY)
    ngrams = np.stack([padded[:-2], padded[1:-1], padded[2:]])
    # Only one boundary marker separates texts, so mask the previous text in each first trigram.
    ngrams[0, np.cumsum(counts + 1)[:-1]] = BOUNDARY
    return ngrams, np.repeat(np.arange(len(texts)), counts + 1)


def _keys(ngrams: np.ndarray) -> np.ndarray:
    """Return each n-gram's lookup key within its shard: its bit-packed short IDs, or a hash."""
    if len(ngrams) == 1:
        return ngrams[0]
    packed = np.zeros(ngrams.shape[1], np.int64)
    hashes = np.zeros(ngrams.shape[1], np.uint64)
    for ids in ngrams:
        packed = packed << SHORT_BITS | ids
        hashes = mix64(hashes + ids.view(np.uint64))
    return np.where(
        ngrams.max(axis=0) < LONG, packed, _truncate_hashes(hashes) | 1 << LONG_BITS
    )


def _build_entry_packets(
    kind: int, ngrams: np.ndarray, values: Sequence[np.ndarray], sharding: Sharding
) -> pa.RecordBatch:
    keys = _keys(ngrams)
    unique_indices = _unique_key_indices(keys)
    keys = keys[unique_indices]
    shards = sharding.of(ngrams)[unique_indices]
    value_matrix = np.array(values, np.float32).take(unique_indices, axis=1)
    order = np.argsort(
        shards.astype(np.min_scalar_type(-sharding.n_shards)), kind="stable"
    )
    packets = []
    for rows in map(order.__getitem__, runs(shards[order])):
        packet = pack_arrays(
            np.diff(keys[rows], prepend=0), value_matrix.take(rows, axis=1).ravel()
        )
        packets.append((shards[rows[0]], kind, len(rows), packet))
    return _as_batch(packets)


def _unique_key_indices(keys: np.ndarray) -> np.ndarray:
    """Return one index per distinct key, sorted by key."""
    order = np.argsort(keys)
    return order.compress(np.r_[True, np.diff(keys[order]) != 0])


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - LONG_BITS)).view(np.int64)


def _hash31(values: np.ndarray) -> np.ndarray:
    """Return a 31-bit hash of each value."""
    return (mix64(values.view(np.uint64)) >> np.uint64(33)).view(np.int64)


def _hash_bucket(values: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Hash each value into `[0, n_buckets)` by multiply-shift, which is much faster than modulo."""
    return _hash31(values) * n_buckets >> 31


def _as_batch(packets: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema(
        {
            "target": pa.int32(),
            "kind": pa.int32(),
            "size": pa.int64(),
            "packet": pa.binary(),
        }
    )
    return pa.record_batch([list(column) for column in zip(*packets)], schema)


def _slice_batches(batches: Batches) -> Batches:
    return (batch[rows] for batch in batches for rows in iter_slices(batch["text"]))


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ENTRIES_PER_BATCH:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
