"""Utilities for processing text within a Spark task in Arrow batches of about 1 MiB."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from clickloom.llm.documents import valid_utf8_text

SLICE_BYTES = 1 << 20
MAX_CACHE_ENTRIES = 400_000

BatchFunction = Callable[[pa.Array], pa.Array]


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive row slices of at most `SLICE_BYTES`, excluding their last row."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64)
    return runs((np.cumsum(sizes) - sizes) // SLICE_BYTES)


def runs(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal values."""
    change_points = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    bounds = [0, *change_points, len(values)] if len(values) else []
    return (slice(start, end) for start, end in pairwise(bounds))


def positions_within_lists(lengths: np.ndarray) -> np.ndarray:
    """Return each flattened element's index within its parent list, given the list lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `SLICE_BYTES`, since several copies of each are held in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", SLICE_BYTES)


def apply_batch_udf(
    make_batch_fn: Callable[[], BatchFunction],
    return_type: str,
    input_col: Column | None = None,
) -> Column:
    """Apply an Arrow UDF to `input_col` (default: `text`), calling `make_batch_fn` once per task."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            for row_slice in iter_slices(batch):
                yield batch_fn(batch[row_slice])
        # Python workers are reused, so free this task's lookup tables before the next task starts.
        del batch_fn
        gc.collect()
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic so the optimizer does not inline the UDF into filters and rerun it.
    batch_udf = arrow_udf(compute, return_type).asNondeterministic()
    return batch_udf(valid_utf8_text() if input_col is None else input_col)


def as_struct(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split on ASCII whitespace into dictionary-encoded words, in order."""

    distinct: pa.Array
    codes: np.ndarray
    """Index of each word in `distinct`."""
    owners: np.ndarray
    """Index of the text that each word belongs to."""
    counts: np.ndarray
    """Word count of each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        words = tokens.filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(words.dictionary, words.indices.to_numpy(), text_indices, counts)

    def total(self, values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum `values`, one integer per distinct word, over the words of each text."""
        weights = np.asarray(values)[self.codes]
        return np.bincount(self.owners, weights, len(self.counts)).astype(np.int64)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer. The multiplier is 2**64 divided by the golden ratio."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


class BatchCache:
    """Memoizes a batch function by string key. The entire cache is cleared when it is full."""

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes]]):
        self._compute = compute
        self._known: dict[str, bytes] = {}

    def __call__(self, keys: Sequence[str]) -> list[bytes]:
        """Return the result for each key, computing any cache misses. Keys must be distinct."""
        if len(self._known) > MAX_CACHE_ENTRIES:
            self._known.clear()
        if missing := [key for key in keys if key not in self._known]:
            self._known.update(zip(missing, self._compute(missing), strict=True))
        return [self._known[key] for key in keys]
