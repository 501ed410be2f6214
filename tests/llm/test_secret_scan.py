"""Tests for secret scanning. All credentials are fake; random ones come from a seeded generator."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from clickloom.llm import queries
from clickloom.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    assert_no_python_udfs,
    documents,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_reference_spans(text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(spans)]


def detect_secrets(spark, texts, **options):
    rows = (
        find_secrets(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [[(s.kind, row.text[s.start : s.end]) for s in row.secrets] for row in rows]


def test_query_matches_reference_regexes(spark, data_root, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "to\N{KELVIN SIGN}en",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "🙂",
        "é",
    ]
    fragments += ["AKIA", "QWERTY12", "0123abcdef99", "abc", "x.y"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefg",
        "secret=" + "f" * 24,
        *load_sample_texts(data_root).values(),
    ]
    pq.write_table(
        make_documents_table(enumerate(texts)), tmp_path / "documents.parquet"
    )

    result = queries.secret_scan(spark, str(tmp_path))
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = find_reference_spans(texts[row.doc_id])
        kind_counts = Counter(span.split(":")[0] for span in expected)
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            kind_counts[r[0]] for r in REFERENCE_RULES
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("entropy")
        ] == expected
    assert all(
        sum(row[name] for row in rows) for name in ("n_assign", "n_access", "n_hex")
    )
    assert_no_python_udfs(result)


def test_query_assignment_span_starts_at_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    texts = ['🙂 token = "' + "f" * 24 + '"', "password = short", "API_KEY:abcdef"]
    pq.write_table(
        make_documents_table(enumerate(texts)), tmp_path / "documents.parquet"
    )
    rows = queries.secret_scan(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in rows] == ["assign:2:35,hex:11:35", "", "assign:0:14"]


def test_incremental_window_entropy_matches_brute_force(spark):
    rng, window_size = random.Random(1), 12
    texts = [
        "".join(
            rng.choices(string.hexdigits[: rng.randint(1, 22)], k=rng.randint(12, 60))
        )
        for _ in range(200)
    ]

    def entropy(chars):
        return -sum(
            n / window_size * math.log2(n / window_size)
            for n in Counter(chars).values()
        )

    max_entropy_col = max_window_entropy(col("text"), string.hexdigits, window_size)
    for text, actual in (
        documents(spark, enumerate(texts)).select("text", max_entropy_col).collect()
    ):
        windows = [
            text[start : start + window_size]
            for start in range(len(text) - window_size + 1)
        ]
        assert actual == pytest.approx(max(map(entropy, windows)), abs=1e-9)


@pytest.mark.parametrize("characters", CHARACTER_CLASSES, ids=lambda c: c.kind)
def test_detects_random_keys_by_character_class(spark, characters):
    rng = random.Random(2)
    keys = ["".join(rng.choices(characters.alphabet, k=40)) for _ in range(100)]
    detections = detect_secrets(spark, [f"ключ 🙂 {key}." for key in keys], rules=())
    assert (
        sum((characters.kind, key) in spans for key, spans in zip(keys, detections))
        >= 98
    )


def test_sliding_window_detects_key_in_low_entropy_padding(spark):
    padded_key = "A" * 300 + "q7Zp2Lx9Vb4Nk8Rt1Ym6" + "A" * 300
    assert detect_secrets(spark, [padded_key, "A" * 620]) == [
        [("entropy_base64", padded_key)],
        [],
    ]


def test_allow_list_suppresses_entropy_matches_but_not_rule_matches(spark):
    false_positives = [
        "docs/quick-view/jumping_fox/2024/index",
        "subdermatoglyphicwvxz",
        "getQuickBrownFoxJumpsLazy",
        "3f2b8c1e-9a47-4d60-b5e2-7c0d1f8a6e93",
        "q7Zp2Lx9Vb4Nk8Rt1Ym6EXAMPLE",
        "abcdefghijklmnopqrstuvwxyz0123456789",
    ]
    assert all(detect_secrets(spark, false_positives, allow_list=()))
    assert not any(
        detect_secrets(
            spark, [*false_positives, generate_text(1, 2000), "a-b/Cd_" * 30_000]
        )
    )
    assert detect_secrets(spark, ["password=example1"]) == [[("assign", "example1")]]


def test_handles_edge_case_rows(spark):
    repeated_secret_text = "token=abcdef " * 20_000
    docs = with_conflicting_columns(
        documents(spark, [(None, repeated_secret_text), (1, None), (1, None)])
    )
    result = find_secrets(docs.withColumn("secrets", lit(0)))
    assert result.columns == [*docs.columns, "secrets"]
    null_row_spans, duplicate_row_spans, secret_spans = sorted(
        (row.secrets for row in result.collect()), key=len
    )
    assert null_row_spans == duplicate_row_spans == []
    assert [(s.start, s.end) for s in secret_spans] == [
        (13 * n + 6, 13 * n + 12) for n in range(20_000)
    ]
    assert find_secrets(docs.limit(0)).collect() == []
