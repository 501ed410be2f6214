"""Encode documents to token IDs and decode them with a byte-level BPE tokenizer.

The tokenizer is loaded from a `tokenizers` JSON file, and the output matches that library exactly.
The library handles normalization and pre-tokenization, and `bpe_merges` encodes the words. IDs are
packed into one binary value as little-endian uint32, the format that training data loaders read.
No shuffle is required.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from clickloom.llm.batches import BatchCache, BatchFunction, as_struct, apply_batch_udf
from clickloom.llm.bpe_merges import MergeTable
from clickloom.llm.vocabularies import (
    TOKEN_ID,
    Vocabulary,
    unpack_token_ids,
    pack_token_ids,
)

# Characters with the Unicode White_Space property.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Words never extend into trailing whitespace, so each chunk encodes independently of its context.
_CHUNK_PATTERN = re.compile(f"[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+")

# Byte-to-Unicode mapping: printable bytes map to themselves, the rest to code points from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARS = [
    chr(256 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b) for b in range(256)
]


def encode_documents(
    docs_df: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Add a `token_ids` column and, if `decode` is set, the round-tripped text as `decoded`.

    Existing columns with these names are replaced. Special tokens are encoded if present but never
    added. Null or empty text yields no IDs. Rows are encoded independently, without truncation.
    """
    tables = _TokenizerTables(tokenizer_path)

    def make_encode_fn() -> BatchFunction:
        encoder = _Encoder(tables)

        def encode(texts: pa.Array) -> pa.StructArray:
            ids = encoder.encode(texts)
            return as_struct(
                token_ids=ids, **({"decoded": tables.decode(ids)} if decode else {})
            )

        return encode

    schema = "token_ids binary, decoded string" if decode else "token_ids binary"
    encoded_df = docs_df.withColumn(
        "token_ids", apply_batch_udf(make_encode_fn, schema)
    )
    if decode:
        encoded_df = encoded_df.withColumn("decoded", col("token_ids")["decoded"])
    return encoded_df.withColumn("token_ids", col("token_ids")["token_ids"])


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids` into `decoded`, keeping special tokens. Null decodes to an empty string.

    Unknown IDs are skipped. If the tokenizer has no decoder, tokens are joined with spaces.
    """
    tables = _TokenizerTables(tokenizer_path)
    ids = coalesce("token_ids", lit(b""))
    return encoded_df.withColumn(
        "decoded", apply_batch_udf(lambda: tables.decode, "string", ids)
    )


class _TokenizerTables:
    """Tokenizer lookup tables, built once on the driver and shipped to the tasks."""

    def __init__(self, path: str):
        spec = json.loads(Vocabulary.read(path).content)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab_size = max((vocab | self.special).values()) + 1
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], vocab_size
        )

        # Token IDs indexed by code point: row 0 for non-final characters, row 1 for end-of-word.
        self.symbols = np.zeros((2, ord(max(_BYTE_CHARS)) + 1), np.int64)
        for char in _BYTE_CHARS:
            self.symbols[:, ord(char)] = (
                vocab[char],
                vocab[char + (model["end_of_word_suffix"] or "")],
            )
        self.splitter = json.dumps(
            {**spec, "model": {**model, "vocab": {}, "merges": []}}
        )

        self._separator = b"" if spec["decoder"] else b" "
        char_to_byte = {ord(char): byte for byte, char in enumerate(_BYTE_CHARS)}
        id_to_bytes = {
            token_id: token.encode()
            for token, token_id in (vocab | self.special).items()
        }
        if spec["decoder"]:
            base_vocab = {
                token: token_id
                for token, token_id in vocab.items()
                if token not in self.special
            }
            id_to_bytes |= {
                token_id: token.translate(char_to_byte).encode("latin-1")
                for token, token_id in base_vocab.items()
            }
        self._texts = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(vocab_size + 1)],
            pa.binary(),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        id_lists = unpack_token_ids(packed_ids)
        tokens = self._texts.take(
            np.minimum(id_lists.values.to_numpy(), len(self._texts) - 1)
        )
        offsets = id_lists.offsets.to_numpy()
        unknown_indices = pc.indices_nonzero(tokens.is_null()).to_numpy()
        joined = _join_parts(
            tokens.drop_null(),
            offsets - unknown_indices.searchsorted(offsets),
            self._separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


class _Encoder:
    """Encodes and caches distinct text chunks, then concatenates their token IDs per document."""

    def __init__(self, tables: _TokenizerTables):
        self._file = tables
        tokenizer = Tokenizer.from_str(tables.splitter)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(tables.special, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._special_ids = {
            token: TOKEN_ID.type(token_id).tobytes()
            for token, token_id in tables.special.items()
        }
        self._packed_ids = BatchCache(self._encode_chunks)

    def encode(self, texts: pa.Array) -> pa.Array:
        chunk_lists = pa.array(
            [self._chunks(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )
        chunks = chunk_lists.flatten().dictionary_encode()
        packed_ids = self._packed_ids(chunks.dictionary.to_numpy(zero_copy_only=False))
        encoded_chunks = pa.array(packed_ids, pa.binary()).take(chunks.indices)
        return _join_parts(encoded_chunks, chunk_lists.offsets.to_numpy(), b"")

    def _chunks(self, text: str) -> list[str]:
        first, *rest = self._special.split(text)
        chunks = _CHUNK_PATTERN.findall(first)
        for special_token, following_text in zip(rest[::2], rest[1::2]):
            chunks += [special_token, *_CHUNK_PATTERN.findall(following_text)]
        return chunks

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        words, offsets = [], [0]
        for chunk in chunks:
            words += [word for word, _ in self._split(self._normalize(chunk))]
            offsets.append(len(words))
        codes, unique_words = pd.factorize(np.array(words, object))
        packed_ids = _join_parts(
            self._encode_words(unique_words).take(codes), np.array(offsets), b""
        )
        return list(
            map(
                self._special_ids.get, chunks, packed_ids.to_numpy(zero_copy_only=False)
            )
        )

    def _encode_words(self, words: np.ndarray) -> pa.Array:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        is_word_end = np.zeros(len(code_points), np.int8)
        is_word_end[np.cumsum(lengths) - 1] = 1
        ids, word_indices = self._file.merges.encode(
            self._file.symbols[is_word_end, code_points], lengths
        )
        return pack_token_ids(ids, np.bincount(word_indices, minlength=len(words)))


def _join_parts(parts: pa.Array, offsets: np.ndarray, separator: bytes) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), parts), separator
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or (spec["decoder"] or last_step)["type"] != "ByteLevel"
        or any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(token[name] for token in spec["added_tokens"] for name in token_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE with literal special tokens is supported"
        )
