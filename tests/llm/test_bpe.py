import hashlib
import json
import random
import sys
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickloom.llm import bpe_merges, queries
from clickloom.llm.bpe import decode_documents, encode_documents
from clickloom.llm.bpe_merges import MergeTable
from clickloom.llm.vocabularies import TOKEN_ID, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def load_reference_tokenizer(path):
    return Tokenizer.from_str(Vocabulary.read(path).content.decode())


def make_edge_case_texts():
    rng = random.Random(5)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [
        *whitespace,
        " ",
        " ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
    ]
    fragments += [
        "'LL",
        "aa",
        "a",
        "the",
        "ing",
        "!",
        "...",
        "12",
        "Σ",
        "İ",
        "ß",
        "日本",
        "🙂",
        "\x00",
    ]
    fragments += [
        "\N{COMBINING ACUTE ACCENT}",
        "\N{ZERO WIDTH SPACE}",
        "\N{MONGOLIAN VOWEL SEPARATOR}",
    ]
    unicode_chars = [
        chr(p) for p in range(0, sys.maxunicode, 97) if not 0xD800 <= p <= 0xDFFF
    ]
    return [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(400)),
        *("".join(rng.choices(unicode_chars[:2000], k=40)) for _ in range(50)),
        generate_text(1, 10_000).replace(" ", ""),
    ]


def generate_random_merges(seed):
    """Generate 12 BPE merges over two symbols, so repeated and overlapping pairs are common."""
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 12:
        left, right = (rng.randrange(len(vocab)) for _ in range(2))
        if (merged_token := vocab[left] + vocab[right]) not in vocab and len(
            merged_token
        ) < 7:
            merges.append((left, right, len(vocab)))
            vocab.append(merged_token)
    return merges


def apply_merges_sequentially(word, merges):
    word = list(word)
    for left, right, merged in merges:
        pos = 0
        while pos < len(word) - 1:
            if word[pos : pos + 2] == [left, right]:
                word[pos : pos + 2] = [merged]
            pos += 1
    return word


@pytest.mark.parametrize("seed", range(25))
def test_only_incorrect_proposals_fall_back_to_exact_merge(seed):
    words = [word for length in range(1, 9) for word in product((0, 1), repeat=length)]
    symbols = np.concatenate(words)
    lengths = np.array([len(word) for word in words])
    expected = [
        apply_merges_sequentially(word, generate_random_merges(seed)) for word in words
    ]
    merge_table = MergeTable(generate_random_merges(seed), 14)

    def group_by_word(tokens, word_indices):
        return [tokens[word_indices == i].tolist() for i in range(len(words))]

    with patch.object(merge_table, "merge", wraps=merge_table.merge) as merge_spy:
        assert group_by_word(*merge_table.encode(symbols, lengths)) == expected
    proposals = group_by_word(*merge_table.propose(symbols, lengths))
    mismatched_words = [
        word
        for word, proposal, ids in zip(words, proposals, expected)
        if proposal != ids
    ]
    assert merge_spy.call_args.args[0].tolist() == [
        symbol for word in mismatched_words for symbol in word
    ]
    with patch.object(bpe_merges, "SHORT_WORD", 4):
        assert group_by_word(*merge_table.merge(symbols, lengths)) == expected


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE])
def test_encode_and_decode_match_reference_tokenizer(spark, path):
    tokenizer = load_reference_tokenizer(path)
    texts = make_edge_case_texts()
    docs = documents(spark, enumerate(texts)).coalesce(2)
    rows = encode_documents(docs, path, decode=True).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, TOKEN_ID).tolist() == ids, repr(row.text)
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert path == WORD_BPE or row.decoded == (row.text or "")


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE])
def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, path):
    tokenizer = load_reference_tokenizer(path)
    rng = random.Random(1)
    id_sequences = [
        [rng.randrange(limit) for _ in range(30)] for limit in (256, 60_000) * 20
    ]
    rows = [(ids, np.array(ids, TOKEN_ID).tobytes()) for ids in id_sequences] + [
        ([], None)
    ]
    encoded_df = spark.createDataFrame(
        rows, "ids array<int>, token_ids binary"
    ).coalesce(1)
    for row in decode_documents(encoded_df, path).collect():
        assert row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "a b", None, None), (1, None), (1, None)])
    )
    result = encode_documents(
        docs.selectExpr("*", "1 AS token_ids").coalesce(1), WORD_BPE
    )
    assert result.columns == [*docs.columns, "token_ids"]
    assert sorted(len(row.token_ids) for row in result.collect()) == [0, 0, 8]
    assert encode_documents(docs.limit(0), WORD_BPE).collect() == []


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    spec = json.loads(Vocabulary.read(BYTE_BPE).content)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        encode_documents(documents(spark, []), str(tmp_path / "other.json"))


def test_query_digests_match_reference_tokenizer(spark, data_root):
    tokenizer = load_reference_tokenizer(WORD_BPE)
    expected = set()
    for doc_id, text in load_sample_texts(data_root).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, TOKEN_ID).tobytes(),
            tokenizer.decode(ids, False).encode(),
        )
        expected.add(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert (
        set(queries.bpe_round_trip(spark, str(data_root / "sf0.001")).collect())
        == expected
    )
