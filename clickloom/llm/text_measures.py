"""Per-text metrics for the quality rules: basic counts, dominant script and tokenizer fertility."""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from clickloom.llm.batches import (
    BatchCache,
    TokenizedTexts,
    BatchFunction,
    as_lists,
    as_struct,
    apply_batch_udf,
    positions_within_lists,
)
from clickloom.llm.vocabularies import Vocabulary, unpack_token_ids

COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FERTILITY_METRICS = ("chars_per_token", "byte_fallback_share", "token_entropy")

SYMBOL_PATTERN = r"[#*$%&|<>]"
WHITE_SPACE = " \t\n\v\f\r"

# Window size in tokens. Entropy is averaged over windows to make it independent of text length.
ENTROPY_WINDOW = 48

# Longer words are tokenized in chunks of this size, as tokenizers slow down on very long words.
WORD_PART_CHARS = 1_000


def text_measures(vocabularies: Sequence[Vocabulary]) -> Column:
    """Return a struct of `COUNT_FIELDS`, `script` and per-vocabulary `FERTILITY_METRICS`."""

    def make_batch_fn() -> BatchFunction:
        calculators = [_FertilityCalculator(vocabulary) for vocabulary in vocabularies]
        return lambda texts: _measure_batch(texts, calculators)

    fields = [f"{name} bigint" for name in COUNT_FIELDS] + ["script string"]
    return apply_batch_udf(
        make_batch_fn,
        ", ".join(fields + [f"{name} array<double>" for name in FERTILITY_METRICS]),
    )


def _measure_batch(
    texts: pa.Array, calculators: Sequence[_FertilityCalculator]
) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    strings = texts.to_pylist()
    word_chars = words.total(pc.utf8_length(words.distinct))
    metrics = np.stack(
        [calculator.measure(words, word_chars) for calculator in calculators], axis=-1
    )
    return as_struct(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=words.total(pc.count_substring_regex(words.distinct, SYMBOL_PATTERN)),
        n_dup_lines=np.array(
            [_count_duplicate_lines(text) for text in strings], np.int64
        ),
        n_repeat_words=_count_repeated_words(words),
        script=_detect_dominant_scripts(strings),
        **{name: as_lists(values) for name, values in zip(FERTILITY_METRICS, metrics)},
    )


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    ngram_ids = words.owners[starts] * len(words.distinct) + words.codes[starts]
    for offset in (1, 2):
        # An n-gram can only repeat if its prefix does, so most candidates are pruned early.
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.distinct) + words.codes[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(words.codes), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return np.bincount(words.owners[covered], minlength=len(words.counts))


def _detect_dominant_scripts(texts: list[str]) -> pa.Array:
    """Return each text's most common script, or null if it has no letters. Break ties by name."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    frequencies = np.bincount(code_points)
    letters = [
        code_point
        for code_point in np.flatnonzero(frequencies)
        if chr(code_point).isalpha()
    ]
    scripts = [
        unicodedata.name(chr(code_point), "OTHER").split()[0] for code_point in letters
    ]
    script_names = [None, *sorted(set(scripts))]
    script_lookup = np.zeros(len(frequencies), np.int16)
    script_lookup[letters] = [script_names.index(script) for script in scripts]

    row_offsets = np.repeat(
        np.arange(len(texts)) * len(script_names), [len(text) for text in texts]
    )
    counts = np.bincount(
        row_offsets + script_lookup[code_points],
        minlength=len(texts) * len(script_names),
    )
    counts = counts.reshape(len(texts), len(script_names))
    counts[:, 0] = 0
    return pa.array(script_names, pa.string()).take(counts.argmax(axis=1))


class _FertilityCalculator:
    """Computes fertility metrics for one vocabulary, tokenizing each word with a leading space."""

    def __init__(self, vocabulary: Vocabulary):
        self._encoder = vocabulary.encoder()
        # SentencePiece adds the leading space itself.
        self._lead = "" if vocabulary.file_name.endswith(".model") else " "
        self._packed_ids = BatchCache(self._encode)

    def measure(self, words: TokenizedTexts, word_chars: np.ndarray) -> np.ndarray:
        packed = self._packed_ids(words.distinct.to_numpy(zero_copy_only=False))
        tokens_by_word = unpack_token_ids(pa.array(packed, pa.large_binary()))
        n_tokens = words.total(pc.list_value_length(tokens_by_word))
        tokens = tokens_by_word.take(words.codes).flatten().to_numpy()
        fallback_indices = np.flatnonzero(self._encoder.is_byte_fallback[tokens])
        n_fallbacks = np.diff(
            np.searchsorted(fallback_indices, np.cumsum(n_tokens)), prepend=0
        )
        divisor = np.maximum(n_tokens, 1)
        return np.array(
            [
                word_chars / divisor,
                n_fallbacks / divisor,
                _mean_window_entropy(tokens, n_tokens),
            ]
        )

    def _encode(self, words: list[str]) -> Iterator[bytes]:
        first_chunk_ids = self._encoder.encode(
            [self._lead + word[:WORD_PART_CHARS] for word in words]
        )
        for word, ids in zip(words, first_chunk_ids):
            for start in range(WORD_PART_CHARS, len(word), WORD_PART_CHARS):
                ids += self._encoder.encode([word[start : start + WORD_PART_CHARS]])[0]
            yield array("I", ids).tobytes()


def _mean_window_entropy(tokens: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Return each text's mean entropy in bits over consecutive windows, right-aligning the last."""
    n_windows = -(-n_tokens // ENTROPY_WINDOW)
    text_indices = np.repeat(np.arange(len(n_tokens)), n_windows)
    sizes = np.minimum(n_tokens, ENTROPY_WINDOW)[text_indices]
    ends = np.cumsum(n_tokens)[text_indices]
    starts = (
        ends
        - n_tokens[text_indices]
        + positions_within_lists(n_windows) * ENTROPY_WINDOW
    )
    offsets = np.arange(ENTROPY_WINDOW, dtype=np.int32)
    positions = np.minimum(starts, ends - sizes)[:, None] + offsets
    # Pad short windows with unique values, which add nothing to the sum of count * log2(count).
    windows = np.where(
        offsets < sizes[:, None],
        tokens.view("<i4").take(positions, mode="clip"),
        ~offsets,
    )
    windows.sort(axis=1)

    is_run_start = np.ones(windows.shape, bool)
    is_run_start[:, 1:] = windows[:, 1:] != windows[:, :-1]
    run_starts = np.flatnonzero(is_run_start)
    terms = (offsets + 1) * np.log2(offsets + 1)
    run_terms = terms[np.diff(run_starts, append=windows.size) - 1]
    term_sums = np.bincount(run_starts // ENTROPY_WINDOW, run_terms, len(text_indices))
    entropies = np.log2(sizes) - term_sums / sizes
    return np.bincount(text_indices, entropies, len(n_tokens)) / np.maximum(
        n_windows, 1
    )
